"""Wine model jobs: single models, exploratory grids, nested cross-validation and the holdout.

All jobs start from the prepared table (cleaned, reduced to the features covering 95%
of the ANOVA score, standardised) split into six hash blocks.  The outer folds test
two adjacent blocks at a time from the last; the inner folds validate one block of
the outer training blocks at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.operators import clean as C
from foldwise.operators import features as FS
from foldwise.operators import metrics as M
from foldwise.operators import search as S
from foldwise.operators import tree as TR
from foldwise.operators.split import outer_plan
from foldwise.plans.wine import blocked_wine, cleaned_wine, importance, prepare_train_test
from foldwise.plans.wine_tables import WINE_FEATURES, WINE_LIMITS, read_samples
from foldwise.session import new_output_dir, persist, write_table

TRAIN_BLOCKS = (0, 1, 2, 3)
SCORED_BLOCKS = (4, 5)

KNN_KS = tuple(range(1, 20, 2))
LOGISTIC_GRID_C = (0.001, 0.01, 0.1, 0.2, 0.5, 1.0, 10.0, 50.0)
LOGISTIC_NESTED_C = (0.001, 0.01, 0.1, 0.2, 0.5, 1.0, 10.0)
CART_PAIRS = ((1, 2), (1, 5), (2, 5), (10, 20), (10, 50), (50, 100))
CART_DEPTHS = tuple(range(1, 15))
MLP_GRID_LAYERS = ((4,), (8,), (4, 2), (8, 3), (2, 4, 2))
MLP_GRID_RATES = (0.0001, 0.001, 0.005, 0.01, 0.1)
MLP_NESTED_LAYERS = ((4,), (8,), (4, 2), (8, 3))
MLP_NESTED_RATES = (0.001, 0.005, 0.01)

WINE_TREE = TR.TreeParams(criterion="gini", candidates="midpoint", max_depth=6, majority_tie="label")


def grid_family(name: str) -> S.Family:
    if name == "knn":
        return S.KNNFamily(KNN_KS)
    if name == "logistic":
        return S.LogisticFamily(LOGISTIC_GRID_C)
    if name == "cart":
        return S.CartFamily(CART_PAIRS, CART_DEPTHS)
    return S.MLPFamily(MLP_GRID_LAYERS, MLP_GRID_RATES)


def nested_family(name: str) -> S.Family:
    if name == "knn":
        return S.KNNFamily(KNN_KS)
    if name == "logistic":
        return S.LogisticFamily(LOGISTIC_NESTED_C)
    if name == "cart":
        return S.CartFamily(CART_PAIRS, CART_DEPTHS)
    return S.MLPFamily(MLP_NESTED_LAYERS, MLP_NESTED_RATES)


def _single(spark, tables_dir, family: S.Family, cfg: dict) -> DataFrame:
    blocked, feats = blocked_wine(spark, tables_dir)
    spec = S.FoldSpec(0, TRAIN_BLOCKS, SCORED_BLOCKS)
    return family.predict(blocked, feats, [spec], [dict(cfg, config_idx=0)])


def knn_classify(spark, tables_dir):
    return _single(spark, tables_dir, S.KNNFamily([5]), {"k": 5}).select("sample_id", "prediction")


def knn_approximate(spark, tables_dir):
    """One search without a look across borders: neighbours come from the query's own tile only."""
    return _single(spark, tables_dir, S.KNNFamily([5], exact=False), {"k": 5}).select("sample_id", "prediction")


def logistic_classify(spark, tables_dir):
    out = _single(spark, tables_dir, S.LogisticFamily([10.0], unpenalised=False), {"penalty": "l2", "c": 10.0})
    return out.select("sample_id", "probability", "prediction")


def mlp_classify(spark, tables_dir):
    fam = S.MLPFamily([(8, 3)], [0.01])
    return _single(spark, tables_dir, fam, {"layers": [8, 3], "learning_rate": 0.01}).select("sample_id", "prediction")


def cart_classify(spark, tables_dir):
    fam = S.CartFamily([(1, 2)], [6])
    return _single(spark, tables_dir, fam, {"max_depth": 6, "min_leaf": 1, "min_split": 2}).select("sample_id", "prediction")


# ---------------------------------------------------------------- grids


def _grid(spark, tables_dir, name):
    blocked, feats = blocked_wine(spark, tables_dir)
    fam = grid_family(name)
    cfgs = fam.configs()
    g = S.grid(fam, blocked, feats, cfgs)
    return g, cfgs, fam


def _config_table(spark, cfgs, schema: str, cols):
    return spark.createDataFrame([tuple(c[x] for x in ["config_idx", *cols]) for c in cfgs], schema)


def knn_grid(spark, tables_dir):
    g, cfgs, _ = _grid(spark, tables_dir, "knn")
    ct = _config_table(spark, cfgs, "config_idx int, k int", ["k"])
    return g.join(F.broadcast(ct), "config_idx").select("outer_fold", "k", "mean_f1", "best")


def logistic_grid(spark, tables_dir):
    g, cfgs, _ = _grid(spark, tables_dir, "logistic")
    ct = _config_table(spark, cfgs, "config_idx int, penalty string, c double", ["penalty", "c"])
    return g.join(F.broadcast(ct), "config_idx").select("outer_fold", "config_idx", "penalty", "c", "mean_f1", "best")


def cart_grid(spark, tables_dir):
    g, cfgs, _ = _grid(spark, tables_dir, "cart")
    ct = _config_table(spark, cfgs, "config_idx int, max_depth int, min_leaf int, min_split int", ["max_depth", "min_leaf", "min_split"])
    return g.join(F.broadcast(ct), "config_idx").select("outer_fold", "config_idx", "max_depth", "min_leaf", "min_split", "mean_f1", "best")


def mlp_grid(spark, tables_dir):
    g, cfgs, _ = _grid(spark, tables_dir, "mlp")
    ct = _config_table(spark, cfgs, "config_idx int, layers array<int>, learning_rate double", ["layers", "learning_rate"])
    return g.join(F.broadcast(ct), "config_idx").select("outer_fold", "config_idx", "layers", "learning_rate", "mean_f1", "best")


def best_per_family(spark, tables_dir):
    """Per family, the configuration with the best mean over outer folds of its inner-fold mean F1."""
    blocked, feats = blocked_wine(spark, tables_dir)
    rows = []
    for name in ("knn", "logistic", "cart", "mlp"):
        fam = grid_family(name)
        cfgs = fam.configs()
        per = S.grid(fam, blocked, feats, cfgs).groupBy("config_idx").agg(F.round(F.avg("mean_f1"), S.SCORE_DIGITS).alias("score")).collect()
        best = min(per, key=lambda r: (-r["score"], r["config_idx"]))
        rows.append((name, fam.describe(cfgs[best["config_idx"]]), float(best["score"])))
    return spark.createDataFrame(rows, "family string, config string, score double")


# ---------------------------------------------------------------- nested cross-validation


def nested_rows(spark, tables_dir, name: str) -> list[dict]:
    blocked, feats = blocked_wine(spark, tables_dir)
    return S.nested(nested_family(name), blocked, feats)


def wine_knn_nested_cv(spark, tables_dir):
    rows = nested_rows(spark, tables_dir, "knn")
    data = [(r["outer_fold"], r["config"]["k"], r["inner_mean"], r["own"], r["mean_all"], r["chosen"]) for r in rows]
    return spark.createDataFrame(data, "outer_fold int, best_k int, inner_mean_f1 double, own_f1 double, mean_all_f1 double, chosen boolean")


def wine_logistic_nested_cv(spark, tables_dir):
    rows = nested_rows(spark, tables_dir, "logistic")
    data = [(r["outer_fold"], r["config"]["penalty"], r["config"]["c"], r["inner_mean"], r["own"], r["mean_all"], r["chosen"]) for r in rows]
    return spark.createDataFrame(data, "outer_fold int, penalty string, c double, inner_mean_f1 double, own_f1 double, mean_all_f1 double, chosen boolean")


def wine_cart_nested_cv(spark, tables_dir):
    rows = nested_rows(spark, tables_dir, "cart")
    data = [
        (r["outer_fold"], r["config"]["max_depth"], r["config"]["min_leaf"], r["config"]["min_split"], r["inner_mean"], r["own"], r["mean_all"], r["chosen"])
        for r in rows
    ]
    return spark.createDataFrame(
        data, "outer_fold int, max_depth int, min_leaf int, min_split int, inner_mean_f1 double, own_f1 double, mean_all_f1 double, chosen boolean"
    )


def wine_mlp_nested_cv(spark, tables_dir):
    rows = nested_rows(spark, tables_dir, "mlp")
    data = [(r["outer_fold"], list(r["config"]["layers"]), r["config"]["learning_rate"], r["inner_mean"], r["own"], r["mean_all"], r["chosen"]) for r in rows]
    return spark.createDataFrame(data, "outer_fold int, layers array<int>, learning_rate double, inner_mean_f1 double, own_f1 double, mean_all_f1 double, chosen boolean")


# ---------------------------------------------------------------- holdout


def _holdout_scores(spark, tables_dir, chosen: dict) -> DataFrame:
    """Refit each family's chosen configuration on all prepared training rows; score the holdout."""
    train, test, feats = prepare_train_test(spark, tables_dir)
    test = persist(test)
    distinct_test = test.dropDuplicates(["holdout_id"])
    # Holdout ids become negative so they can never collide with training sample ids.
    table = train.select("sample_id", "label", *feats, F.lit(0).alias("block")).unionByName(
        distinct_test.select((-F.col("holdout_id") - 1).alias("sample_id"), "label", *feats, F.lit(1).alias("block"))
    )
    table = persist(table)
    spec = S.FoldSpec(0, (0,), (1,))
    rows = []
    for name, (fam, cfg) in chosen.items():
        pred = fam.predict(table, feats, [spec], [dict(cfg, config_idx=0)])
        pred = pred.select((-F.col("sample_id") - 1).alias("holdout_id"), "prediction")
        scored = test.select("holdout_id", "label").join(pred, "holdout_id")
        m = M.metric_table(scored).first()
        rows.append((name, fam.describe(cfg), int(m["n"]), float(m["f1"]), float(m["accuracy"]), None if m["kappa"] is None else float(m["kappa"])))
    return spark.createDataFrame(rows, "family string, config string, n_test bigint, weighted_f1 double, accuracy double, kappa double")


def nested_families(spark, tables_dir) -> dict[str, tuple[S.Family, list[dict]]]:
    """Every family with the rows of its nested cross-validation, all on one prepared table."""
    blocked, feats = blocked_wine(spark, tables_dir)
    families = {name: nested_family(name) for name in ("knn", "logistic", "cart", "mlp")}
    return {name: (family, S.nested(family, blocked, feats)) for name, family in families.items()}


def chosen_configs(spark, tables_dir) -> dict:
    found = nested_families(spark, tables_dir)
    return {name: (family, next(r for r in rows if r["chosen"])["config"]) for name, (family, rows) in found.items()}


def wine_final_holdout(spark, tables_dir):
    scores = _holdout_scores(spark, tables_dir, chosen_configs(spark, tables_dir))
    return write_table(scores, f"{new_output_dir(spark, 'wine_final_holdout')}/scores")


def wine_model_study(spark, tables_dir):
    """Nested CV of the four families, the holdout scores of their winners, and the comparison."""
    chosen, cv = {}, {}
    for name, (fam, rows) in nested_families(spark, tables_dir).items():
        win = next(r for r in rows if r["chosen"])
        chosen[name] = (fam, win["config"])
        cv[name] = (win["inner_mean"], win["own"], win["mean_all"], sum(r["own"] for r in rows) / len(rows))
    hold = _holdout_scores(spark, tables_dir, chosen)
    cvdf = spark.createDataFrame(
        [(k, *v) for k, v in cv.items()],
        T.StructType(
            [
                T.StructField("family", T.StringType()),
                T.StructField("inner_mean_f1", T.DoubleType()),
                T.StructField("own_f1", T.DoubleType()),
                T.StructField("mean_all_f1", T.DoubleType()),
                T.StructField("outer_estimate_f1", T.DoubleType()),
            ]
        ),
    )
    out = hold.join(cvdf, "family")
    from pyspark.sql import Window

    return out.withColumn("holdout_rank", F.row_number().over(Window.orderBy(F.col("weighted_f1").desc(), F.col("family"))))


# ---------------------------------------------------------------- choices and predictions


def wine_metric_choice(spark, tables_dir, metrics=M.METRICS):
    """The configuration each metric would choose in each family, beside the score of always predicting the commonest class."""
    blocked, feats = blocked_wine(spark, tables_dir)
    parts = []
    for name in ("knn", "logistic", "cart", "mlp"):
        family = grid_family(name)
        names = spark.createDataFrame([(c["config_idx"], family.describe(c)) for c in family.configs()], "config_idx int, config string")
        best = S.best_by_metric(family, blocked, feats, metrics).join(F.broadcast(names), "config_idx")
        parts.append(best.select(F.lit(name).alias("family"), "metric", "config", "score"))
    chosen = reduce(DataFrame.unionByName, parts)
    return write_table(chosen.join(S.majority_scores(blocked, metrics), "metric"), new_output_dir(spark, "wine_metric_choice")).select(
        "family", "metric", "config", "score", "majority_score"
    )


def wine_score_unlabelled(spark, tables_dir):
    """Which samples without a quality score are good, by a tree fitted on the cleaned samples that have one.

    Samples with too many gaps get no prediction; single gaps take the training median.
    """
    model, cleaned = cleaned_wine(spark, tables_dir)
    keep = FS.selected_features(importance(cleaned))
    nodes = TR.with_tolerance(TR.grow(TR.profiles(cleaned, F.lit("wine"), keep, "label", "sample_id"), WINE_TREE, [0, 1]))

    waiting = C.nullify_invalid(read_samples(spark, tables_dir).where("quality is null").dropDuplicates(["sample_id"]), WINE_LIMITS)
    waiting = write_table(waiting, new_output_dir(spark, "wine_unlabelled"))
    dense = C.drop_sparse_rows(waiting, WINE_FEATURES, model.missing_threshold)
    x = F.array(*[F.col(c) for c in keep])
    routed = TR.route(C.impute(dense, model.medians).select(F.lit("wine").alias("tree_id"), "sample_id", x.alias("x")), nodes)
    leaves = nodes.where("is_leaf").select(F.col("path").alias("leaf_path"), (F.get("class_counts", F.lit(1)) / F.col("n_rows")).alias("good_share"))
    scored = routed.join(leaves, "leaf_path").select("sample_id", (F.col("good_share") > 0.5).cast("int").alias("prediction"), "good_share")
    return waiting.select("sample_id").join(scored, "sample_id", "left")


def wine_cutoff_choice(spark, tables_dir):
    """Which share of good wines in a leaf should count as good: every cut-off, with what it finds.

    Each sample's share comes from the outer fold whose tree has not seen it.
    """
    blocked, feats = blocked_wine(spark, tables_dir)
    plan = outer_plan(6)
    trained = [(b, [(str(o), WINE_TREE.min_leaf) for o, (train, _test) in enumerate(plan) if b in train]) for b in range(6)]
    tested = [(b, str(o)) for o, (_train, test) in enumerate(plan) for b in test]
    trees = spark.createDataFrame(trained, "block int, trees array<struct<tree_id: string, min_leaf: int>>")
    prof = TR.shared_profiles(blocked.join(F.broadcast(trees), "block"), "trees", feats, "label", "sample_id")
    nodes = TR.with_tolerance(TR.grow(prof, WINE_TREE, [0, 1]))
    rows = blocked.join(F.broadcast(spark.createDataFrame(tested, "block int, tree_id string")), "block")
    routed = TR.route(rows.select("tree_id", "label", F.array(*[F.col(c) for c in feats]).alias("x")), nodes)
    leaves = nodes.where("is_leaf").select("tree_id", F.col("path").alias("leaf_path"), (F.get("class_counts", F.lit(1)) / F.col("n_rows")).alias("share"))
    counted = routed.groupBy("tree_id", "leaf_path", "label").count().join(leaves, ["tree_id", "leaf_path"])
    return M.cutoff_table(counted, weight="count")
