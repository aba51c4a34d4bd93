"""Grid search and nested cross-validation over blocked tables.

A *fold spec* names the blocks a model trains on and the blocks it scores.  Each
model family turns (fold specs x configurations) into one predictions table
(fold_id, config_idx, id, label, prediction) with all folds and configurations fitted
in shared jobs; scores are then one grouped confusion count.  Comparisons follow the
study's rules: the highest score wins and the earliest configuration wins a tie.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators import knn as KNN
from foldwise.operators import logistic as LR
from foldwise.operators import metrics as M
from foldwise.operators import mlp as MLP
from foldwise.operators import tree as TR
from foldwise.operators.split import fold_groups, outer_plan
from foldwise.session import persist


@dataclass(frozen=True)
class FoldSpec:
    fold_id: int
    train_blocks: tuple
    score_blocks: tuple


def inner_folds(k: int = 6, outer_share: float = 1 / 3, inner_share: float = 1 / 4) -> list[tuple[int, int, FoldSpec]]:
    """(outer, inner, spec) for every inner fold; fold_id = outer * n_inner + inner."""
    out = []
    for o, (train, _test) in enumerate(outer_plan(k, outer_share)):
        groups = fold_groups(sorted(train), inner_share)
        for i, (itrain, ival) in enumerate(groups):
            out.append((o, i, FoldSpec(o * len(groups) + i, tuple(itrain), tuple(ival))))
    return out


def _plan(spark: SparkSession, specs: Sequence[FoldSpec], which: str) -> DataFrame:
    rows = [(s.fold_id, b) for s in specs for b in (s.train_blocks if which == "train" else s.score_blocks)]
    return spark.createDataFrame(rows, "fold_id int, block int")


def fmt(v) -> str:
    return f"{v:g}" if isinstance(v, float) else str(v)


# ---------------------------------------------------------------- families


class Family:
    name = ""

    def configs(self) -> list[dict]:
        raise NotImplementedError

    def describe(self, cfg: dict) -> str:
        raise NotImplementedError

    def predict(self, blocked: DataFrame, features, specs: Sequence[FoldSpec], configs: Sequence[dict]) -> DataFrame:
        """(fold_id, config_idx, sample_id, label, prediction); configs carry their ``config_idx``."""
        raise NotImplementedError


class KNNFamily(Family):
    name = "knn"

    def __init__(self, ks=tuple(range(1, 20, 2)), exact=True):
        self.ks = list(ks)
        self.exact = exact

    def configs(self):
        return [{"config_idx": i, "k": k} for i, k in enumerate(self.ks)]

    def describe(self, cfg):
        return f"k={cfg['k']}"

    def predict(self, blocked, features, specs, configs):
        spark = blocked.sparkSession
        folds = F.collect_list("fold_id").alias("folds")
        train, query = (blocked.join(F.broadcast(_plan(spark, specs, which).groupBy("block").agg(folds)), "block") for which in ("train", "score"))
        votes = KNN.votes(train, query, features, [c["k"] for c in configs], exact=self.exact)
        index = F.get(F.array(*[F.lit(c["config_idx"]) for c in configs]), F.col("at")).alias("config_idx")
        each = votes.select("fold", "qid", "truth", F.posexplode("votes").alias("at", "prediction"))
        return each.select(F.col("fold").alias("fold_id"), index, F.col("qid").alias("sample_id"), F.col("truth").alias("label"), "prediction")


class LogisticFamily(Family):
    name = "logistic"

    def __init__(self, cs=(0.001, 0.01, 0.1, 0.2, 0.5, 1.0, 10.0, 50.0), unpenalised=True):
        self.cs = list(cs)
        self.unpenalised = unpenalised

    def configs(self):
        out = [{"config_idx": i, "penalty": "l2", "c": float(c)} for i, c in enumerate(self.cs)]
        if self.unpenalised:
            out.append({"config_idx": len(self.cs), "penalty": "none", "c": None})
        return out

    def describe(self, cfg):
        return "penalty=none" if cfg["penalty"] == "none" else f"penalty=l2,C={fmt(cfg['c'])}"

    def predict(self, blocked, features, specs, configs):
        spark = blocked.sparkSession
        per_config = F.explode(F.array(*[F.lit(c["config_idx"]) for c in configs])).alias("config_idx")
        train_rows = _plan(spark, specs, "train").select("*", per_config)
        inv_c = {}
        for s in specs:
            for c in configs:
                inv_c[(s.fold_id, c["config_idx"])] = 0.0 if c["c"] is None else 1.0 / c["c"]
        models = LR.fit(blocked, features, train_rows, ["fold_id", "config_idx"], inv_c)
        score_rows = _plan(spark, specs, "score").select("*", per_config)
        pred = LR.predict(blocked, models, score_rows, features)
        return pred.select("fold_id", "config_idx", "sample_id", "label", "prediction", "probability")


class MLPFamily(Family):
    name = "mlp"

    def __init__(self, layers=((4,), (8,), (4, 2), (8, 3), (2, 4, 2)), rates=(0.0001, 0.001, 0.005, 0.01, 0.1), config: MLP.MLPConfig = MLP.MLPConfig()):
        self.layers = [tuple(x) for x in layers]
        self.rates = list(rates)
        self.cfg = config

    def configs(self):
        return [{"config_idx": i, "layers": list(l), "learning_rate": float(r)} for i, (l, r) in enumerate((l, r) for l in self.layers for r in self.rates)]

    def describe(self, cfg):
        return f"layers=({','.join(str(x) for x in cfg['layers'])}),rate={fmt(cfg['learning_rate'])}"

    def predict(self, blocked, features, specs, configs):
        spark = blocked.sparkSession
        mspecs, key = [], {}
        for s in specs:
            for c in configs:
                mid = len(mspecs)
                mspecs.append(MLP.MLPSpec(mid, tuple(c["layers"]), c["learning_rate"], tuple(s.train_blocks)))
                key[mid] = (s.fold_id, c["config_idx"], tuple(s.score_blocks))
        classes = sorted(r[0] for r in blocked.select("label").distinct().collect())
        params = MLP.fit(blocked, features, mspecs, classes, config=self.cfg)
        pred = MLP.predict(blocked, features, mspecs, params, classes, {mid: key[mid][2] for mid in key}, carried=["label"])
        kdf = spark.createDataFrame([(mid, key[mid][0], key[mid][1]) for mid in key], "model_id int, fold_id int, config_idx int")
        return pred.join(F.broadcast(kdf), "model_id").select("fold_id", "config_idx", "sample_id", "label", "prediction")


class CartFamily(Family):
    """Gini trees over (min_leaf, min_split) pairs x max_depth; one tree per (fold, min_leaf) is grown and cut."""

    name = "cart"

    def __init__(self, pairs=((1, 2), (1, 5), (2, 5), (10, 20), (10, 50), (50, 100)), depths=tuple(range(1, 15))):
        self.pairs = [tuple(p) for p in pairs]
        self.depths = list(depths)

    def configs(self):
        out = []
        for leaf, split in self.pairs:
            for d in self.depths:
                out.append({"config_idx": len(out), "max_depth": d, "min_leaf": leaf, "min_split": split})
        return out

    def describe(self, cfg):
        return f"depth={cfg['max_depth']},min_leaf={cfg['min_leaf']},min_split={cfg['min_split']}"

    def predict(self, blocked, features, specs, configs):
        return self._answers(self._routed(blocked, features, specs, configs), configs).select("fold_id", "config_idx", "sample_id", "label", "prediction")

    def confusion(self, blocked, features, specs, configs):
        """Rows are counted by leaf first, so that a leaf's answer to each configuration is found once."""
        routed = self._routed(blocked, features, specs, configs)
        leaves = routed.groupBy("fold_id", "min_leaf", "leaf_path", "label").agg(
            F.count(F.lit(1)).alias("rows"), F.first("trail_n").alias("trail_n"), F.first("trail_label").alias("trail_label")
        )
        return self._answers(leaves, configs).groupBy("fold_id", "config_idx", "label", "prediction").agg(F.sum("rows").alias("cnt"))

    def _routed(self, blocked, features, specs, configs):
        """Scored rows with the leaf they reach in each (fold, leaf size) tree and the nodes on their way."""
        spark = blocked.sparkSession
        leaves = sorted({c["min_leaf"] for c in configs})
        depth = max(c["max_depth"] for c in configs)
        splits = min(c["min_split"] for c in configs)
        per_leaf = F.explode(F.array(*[F.lit(x) for x in leaves])).alias("min_leaf")
        blocks = sorted({b for s in specs for b in s.train_blocks})
        trained = [(b, [(f"{s.fold_id}:{leaf}", leaf) for s in specs if b in s.train_blocks for leaf in leaves]) for b in blocks]
        trees = spark.createDataFrame(trained, "block int, trees array<struct<tree_id: string, min_leaf: int>>")
        tree_id = F.concat_ws(":", F.col("fold_id").cast("string"), F.col("min_leaf").cast("string"))
        # Every (fold, leaf size) tree grows in the same jobs, each with its own leaf size.
        params = TR.TreeParams(criterion="gini", candidates="midpoint", max_depth=depth, min_split=splits, majority_tie="label")
        prof = TR.profiles(blocked.where(F.col("block").isin(blocks)), "block", features, "label", "sample_id").withColumnRenamed("tree_id", "block")
        prof = prof.join(F.broadcast(trees), "block").drop("block")
        all_nodes = TR.grow(prof, params, [0, 1])
        query = blocked.join(F.broadcast(_plan(spark, specs, "score")), "block").select("*", per_leaf)
        rows = query.select(tree_id.alias("tree_id"), "fold_id", "min_leaf", "sample_id", "label", F.array(*[F.col(f).cast("double") for f in features]).alias("x"))
        return TR.route(rows, all_nodes, trail=True)

    def _answers(self, routed, configs):
        """``routed`` once per configuration, with the label of the node at which that configuration stops."""
        spark = routed.sparkSession
        cfg = spark.createDataFrame([(c["config_idx"], c["max_depth"], c["min_leaf"], c["min_split"]) for c in configs], "config_idx int, max_depth int, min_leaf int, min_split int")
        j = routed.join(F.broadcast(cfg), "min_leaf")
        last = F.size("trail_n") - 1
        first_small = F.array_position(F.transform("trail_n", lambda n: n < F.col("min_split")), True)
        stop = F.least(F.col("max_depth"), last, F.when(first_small > 0, first_small - 1).otherwise(last))
        pred = F.element_at("trail_label", (stop + 1).cast("int"))
        return j.withColumn("prediction", pred)


FAMILIES = {"knn": KNNFamily, "logistic": LogisticFamily, "cart": CartFamily, "mlp": MLPFamily}


# ---------------------------------------------------------------- grids and nested CV


#: Digits to which mean scores are compared; the last ones depend on the order of summation.
SCORE_DIGITS = 12


def counted(family: Family, blocked: DataFrame, features, specs: Sequence[FoldSpec], configs: Sequence[dict]) -> DataFrame:
    """(fold_id, config_idx, label, prediction, cnt): predictions counted by the family's own ``confusion``, if it has one."""
    if hasattr(family, "confusion"):
        return family.confusion(blocked, features, specs, configs)
    return M.confusion(family.predict(blocked, features, specs, configs), ["fold_id", "config_idx"])


def fold_scores(conf: DataFrame) -> DataFrame:
    """(fold_id, config_idx, n, accuracy, precision, recall, f1, kappa) of counted predictions."""
    return M.metrics_from_confusion(conf, ["fold_id", "config_idx"])


def grid(family: Family, blocked: DataFrame, features, configs=None, k: int = 6, metric: str = "f1") -> DataFrame:
    """(outer_fold, config_idx, mean_<metric>, best) over the inner folds of each outer fold."""
    spark = blocked.sparkSession
    M.check_metric(metric)
    configs = configs or family.configs()
    folds = inner_folds(k)
    scores = fold_scores(counted(family, blocked, features, [f for _o, _i, f in folds], configs))
    fmap = spark.createDataFrame([(f.fold_id, o, i) for o, i, f in folds], "fold_id int, outer_fold int, inner_fold int")
    mean = f"mean_{metric}"
    per = scores.join(F.broadcast(fmap), "fold_id").groupBy("outer_fold", "config_idx").agg(F.round(F.avg(metric), SCORE_DIGITS).alias(mean))
    w = Window.partitionBy("outer_fold").orderBy(F.col(mean).desc(), F.col("config_idx").asc())
    return per.withColumn("best", F.row_number().over(w) == 1)


def best_by_metric(family: Family, blocked: DataFrame, features, metrics: Sequence[str] = M.METRICS, k: int = 6) -> DataFrame:
    """(metric, config_idx, score): the configuration with the highest mean over all inner folds, for each metric."""
    for name in metrics:
        M.check_metric(name)
    conf = counted(family, blocked, features, [f for _o, _i, f in inner_folds(k)], family.configs())
    means = M.mean_score(fold_scores(conf), metrics, ["config_idx"]).withColumn("score", F.round("mean_score", SCORE_DIGITS))
    first = Window.partitionBy("metric").orderBy(F.col("score").desc_nulls_last(), "config_idx")
    return means.withColumn("place", F.row_number().over(first)).where("place = 1").select("metric", "config_idx", "score")


def majority_scores(blocked: DataFrame, metrics: Sequence[str] = M.METRICS, k: int = 6) -> DataFrame:
    """(metric, majority_score): means over the inner folds for always predicting a fold's commonest training label."""
    counts = {(r["block"], r["label"]): r["count"] for r in blocked.groupBy("block", "label").count().collect()}
    labels = sorted({label for _, label in counts})
    plan = []
    for _o, _i, fold in inner_folds(k):
        seen = {label: sum(counts.get((b, label), 0) for b in fold.train_blocks) for label in labels}
        plan += [(fold.fold_id, b, max(labels, key=lambda label: (seen[label], -label))) for b in fold.score_blocks]
    pred = blocked.select("block", "label").join(F.broadcast(blocked.sparkSession.createDataFrame(plan, "fold_id int, block int, prediction int")), "block")
    return M.mean_fold_score(pred, "fold_id", metrics).select("metric", F.round("mean_score", SCORE_DIGITS).alias("majority_score"))


def nested(family: Family, blocked: DataFrame, features, configs=None, k: int = 6, metric: str = "f1") -> list[dict]:
    """Per outer fold: inner winner by ``metric``, its score on its own outer test blocks and mean over all outer test sets."""
    spark = blocked.sparkSession
    configs = configs or family.configs()
    by_idx = {c["config_idx"]: c for c in configs}
    g = grid(family, blocked, features, configs, k, metric).where("best").collect()
    winners = {r["outer_fold"]: (r["config_idx"], r[f"mean_{metric}"]) for r in g}
    plan = outer_plan(k)
    all_blocks = tuple(range(k))
    specs = [FoldSpec(o, tuple(train), all_blocks) for o, (train, _test) in enumerate(plan)]
    # Refit every outer fold's winner in one pass (each fold keeps only its own winner),
    # scoring every block; scores are then grouped by outer test set.
    chosen = sorted({winners[o][0] for o in range(len(plan))})
    pred = family.predict(blocked, features, specs, [dict(by_idx[c]) for c in chosen])
    keep = spark.createDataFrame([(o, winners[o][0]) for o in range(len(plan))], "fold_id int, config_idx int")
    pred = pred.join(F.broadcast(keep), ["fold_id", "config_idx"], "left_semi")
    tests = spark.createDataFrame([(s, b) for s, (_tr, te) in enumerate(plan) for b in te], "test_set int, block int")
    pred = pred.join(blocked.select("sample_id", "block"), "sample_id").join(F.broadcast(tests), "block")
    score = {(r["fold_id"], r["test_set"]): r[metric] for r in M.metric_table(pred, ["fold_id", "test_set"]).collect()}
    out = []
    for o in range(len(plan)):
        cidx, inner = winners[o]
        row = {"outer_fold": o, "config": by_idx[cidx], "inner_mean": inner, "own": score[(o, o)], "mean_all": round(sum(score[(o, s)] for s in range(len(plan))) / len(plan), SCORE_DIGITS)}
        out.append(row)
    best = max(range(len(out)), key=lambda i: (out[i]["mean_all"], -i))
    for i, r in enumerate(out):
        r["chosen"] = i == best
    return out
