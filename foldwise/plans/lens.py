"""Contact-lens jobs: coding, stand-in metrics, label statistics and entropy trees.

Exams are coded with the code map (trimmed, lower-cased), one row per exam_id.  Trees
grow on collapsed (features, label) profiles, so the work depends on the number of
distinct exams' codes, not on the number of exams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators import metrics as M
from foldwise.operators import tree as TR
from foldwise.operators.encode import code_map, encode_categories
from foldwise.operators.split import kfold_blocks, leave_one_out_folds
from foldwise.session import persist
from foldwise.sources.tables import table_path

LENS_FEATURES = ["age_group", "prescription", "astigmatic", "tear_rate"]
LENS_LABEL = "lens_type"
UNRESTRICTED = TR.TreeParams(criterion="entropy", candidates="observed", max_depth=None, min_leaf=1)
BUDGET_PARAMS = TR.TreeParams(criterion="entropy", candidates="observed", max_depth=10, min_leaf=2)
LEAF_BUDGET = 10


def _raw(spark, tables_dir):
    return spark.read.parquet(table_path(tables_dir, "lens_exams"))


def _maps(spark, tables_dir):
    return code_map(spark.read.parquet(table_path(tables_dir, "code_maps")), "lens_exams")


def encode_lens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exam row (repeats included): exam_id and the five codes."""
    df = _raw(spark, tables_dir).select("exam_id", *LENS_FEATURES, LENS_LABEL)
    return encode_categories(df, _maps(spark, tables_dir), [*LENS_FEATURES, LENS_LABEL])


def coded_lens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per exam_id with every code present: exam_id, clinic_code, exam_date, codes, ``label``."""
    df = _raw(spark, tables_dir).select("exam_id", "clinic_code", "exam_date", *LENS_FEATURES, LENS_LABEL)
    one = df.dropDuplicates(["exam_id"])
    coded = encode_categories(one, _maps(spark, tables_dir), [*LENS_FEATURES, LENS_LABEL])
    coded = coded.dropna(subset=[*LENS_FEATURES, LENS_LABEL]).withColumnRenamed(LENS_LABEL, "label")
    return persist(coded)


def _stand_in(df: DataFrame) -> DataFrame:
    """The fixed rule used to exercise the metrics: no lenses for reduced tears, else soft or hard by astigmatism."""
    return df.withColumn("prediction", F.when(F.col("tear_rate") == 0, F.lit(0)).otherwise(1 + F.col("astigmatic")))


def _per_clinic_and_all(df: DataFrame, fn) -> DataFrame:
    return fn(df, ["clinic_code"]).unionByName(fn(df.withColumn("clinic_code", F.lit("*")), ["clinic_code"]))


def encode_categories_job(spark, tables_dir):
    return encode_lens(spark, tables_dir)


def _metric_job(spark, tables_dir, metric: str, out: str):
    scored = _stand_in(coded_lens(spark, tables_dir))
    table = _per_clinic_and_all(scored, lambda d, k: M.metric_table(d, k))
    return table.select("clinic_code", "n", F.col(metric).alias(out))


def accuracy(spark, tables_dir):
    return _metric_job(spark, tables_dir, "accuracy", "accuracy")


def weighted_precision(spark, tables_dir):
    return _metric_job(spark, tables_dir, "precision", "weighted_precision")


def weighted_recall(spark, tables_dir):
    return _metric_job(spark, tables_dir, "recall", "weighted_recall")


def weighted_f1(spark, tables_dir):
    return _metric_job(spark, tables_dir, "f1", "weighted_f1")


def cohen_kappa(spark, tables_dir):
    return _metric_job(spark, tables_dir, "kappa", "kappa")


def mean_fold_score(spark, tables_dir, metrics=M.METRICS):
    """Each named metric within six hash blocks of exams, averaged over blocks without weights."""
    blocked = kfold_blocks(_stand_in(coded_lens(spark, tables_dir)), "exam_id", 6, 42)
    return M.mean_fold_score(blocked, "block", metrics)


def _entropy_of(df: DataFrame, keys) -> DataFrame:
    cls = df.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("c"))
    tot = cls.groupBy(*keys).agg(F.sum("c").alias("n"))
    j = cls.join(tot, keys)
    p = F.col("c") / F.col("n")
    return j.groupBy(*keys).agg(F.first("n").cast("bigint").alias("n"), (-F.sum(p * F.log2(p))).alias("entropy"))


def label_entropy(spark, tables_dir):
    return _per_clinic_and_all(coded_lens(spark, tables_dir), _entropy_of)


def _majority_of(df: DataFrame, keys) -> DataFrame:
    cls = df.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("c"), F.min("exam_id").alias("m"))
    best = cls.groupBy(*keys).agg(F.min(F.struct((-F.col("c")).alias("nc"), F.col("m"), F.col("label"))).alias("b"))
    return best.select(*keys, F.col("b.label").alias("label"), (-F.col("b.nc")).cast("bigint").alias("n"))


def majority_label(spark, tables_dir):
    return _per_clinic_and_all(coded_lens(spark, tables_dir), _majority_of)


def threshold_partition(spark, tables_dir, feature: int = 0, threshold: float = 0):
    coded = coded_lens(spark, tables_dir)
    v = F.col(LENS_FEATURES[feature])
    return coded.select("exam_id", v.cast("int").alias("value"), F.when(v <= F.lit(threshold), F.lit("L")).otherwise(F.lit("R")).alias("side"))


def leave_one_out_splits(spark, tables_dir):
    return leave_one_out_folds(coded_lens(spark, tables_dir), "exam_id", "label")


# ---------------------------------------------------------------- trees


def _profiles(df: DataFrame, tree_col) -> DataFrame:
    return TR.profiles(df, tree_col, LENS_FEATURES, "label", "exam_id")


def information_gain(spark, tables_dir):
    """Gain of every (feature, observed value) root split, empty sides contributing nothing."""
    prof = _profiles(coded_lens(spark, tables_dir), F.lit("root"))
    return TR.root_candidates(prof, [0, 1, 2], UNRESTRICTED).select("feature", "threshold", "n_left", "n_right", "gain")


def best_split(spark, tables_dir):
    """Chosen root split for min_leaf 1, 2 and n/2 + 1 (NULL when no candidate leaves enough rows per side)."""
    coded = coded_lens(spark, tables_dir)
    n = coded.count()
    cand = persist(TR.root_candidates(_profiles(coded, F.lit("root")), [0, 1, 2], UNRESTRICTED))
    spark_ = coded.sparkSession
    leaves = spark_.createDataFrame([(m,) for m in (1, 2, n // 2 + 1)], "min_leaf bigint")
    legal = cand.join(F.broadcast(leaves), (cand.n_left >= leaves.min_leaf) & (cand.n_right >= leaves.min_leaf))
    best = legal.groupBy("min_leaf").agg(F.min(F.struct((-F.col("gain")).alias("ng"), "feature", "threshold")).alias("b"))
    out = leaves.join(best, "min_leaf", "left")
    return out.select("min_leaf", F.col("b.feature").alias("feature"), F.col("b.threshold").alias("threshold"), (-F.col("b.ng")).alias("gain"))


def _node_output(nodes: DataFrame) -> DataFrame:
    return nodes.select(
        "path", F.col("depth").cast("int"), "is_leaf", "feature", "threshold", F.col("n_rows").cast("bigint"), F.col("impurity").alias("entropy"), "label"
    )


def lens_trees(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(coded rows, profiles, node table) for the 'unrestricted' and 'budget' trees."""
    coded = coded_lens(spark, tables_dir)
    prof = persist(_profiles(coded, F.lit("x")).drop("tree_id"))
    # Both trees grow in the same jobs, each with its own leaf size; the depth limit of
    # the budget tree is applied afterwards as an exact cut (it never changes a split).
    settings = [("unrestricted", UNRESTRICTED.min_leaf), ("budget", BUDGET_PARAMS.min_leaf)]
    grown = TR.grow(prof.withColumn("trees", TR.tree_list(settings)), UNRESTRICTED, [0, 1, 2])
    free = grown.where(F.col("tree_id") == "unrestricted")
    limited = TR.cut(grown.where(F.col("tree_id") == "budget"), max_depth=BUDGET_PARAMS.max_depth)
    limited = TR.apply_leaf_budget(limited, LEAF_BUDGET)
    return coded, prof, free.unionByName(limited)


def lens_tree_fit(spark, tables_dir):
    prof = _profiles(coded_lens(spark, tables_dir), F.lit("unrestricted"))
    return _node_output(TR.grow(prof, UNRESTRICTED, [0, 1, 2]))


def lens_tree_leaf_budget(spark, tables_dir):
    prof = _profiles(coded_lens(spark, tables_dir), F.lit("budget"))
    return _node_output(TR.apply_leaf_budget(TR.grow(prof, BUDGET_PARAMS, [0, 1, 2]), LEAF_BUDGET))


def _predict_rows(rows: DataFrame, nodes: DataFrame, trees) -> DataFrame:
    """Predict coded rows for every tree: distinct feature vectors are routed, then joined back."""
    x = F.array(*[F.col(c).cast("double") for c in LENS_FEATURES])
    rows = rows.withColumn("x", x)
    distinct_x = rows.select("x").distinct()
    per_tree = F.explode(F.array(*[F.lit(t) for t in trees])).alias("tree_id")
    routed = TR.route(distinct_x.select("x", per_tree), nodes)
    return rows.join(F.broadcast(routed.select("tree_id", "x", "prediction")), "x")


def lens_tree_training_report(spark, tables_dir):
    coded, _prof, nodes = lens_trees(spark, tables_dir)
    pred = _predict_rows(coded, nodes, ["unrestricted", "budget"])
    return pred.select(
        F.col("tree_id").alias("setting"), "exam_id", "label", "prediction", (F.col("label") == F.col("prediction")).alias("correct")
    )


def _train_accuracy(prof: DataFrame, nodes: DataFrame) -> DataFrame:
    routed = TR.route(prof, nodes)
    return routed.groupBy("tree_id").agg(
        (F.sum(F.when(F.col("label") == F.col("prediction"), F.col("w")).otherwise(F.lit(0))) / F.sum("w")).alias("train_accuracy")
    )


def lens_tree_summary(spark, tables_dir):
    _coded, prof, nodes = lens_trees(spark, tables_dir)
    both = prof.withColumn("tree_id", F.lit("unrestricted")).unionByName(prof.withColumn("tree_id", F.lit("budget")))
    summ = TR.summary(nodes).join(_train_accuracy(both, nodes), "tree_id")
    return summ.select(
        F.col("tree_id").alias("setting"), "nodes", "leaves", "internal", "depth", "leaf_depth", "features_by_level", "leaf_labels", "train_accuracy"
    )


def tree_predict(spark, tables_dir, cutoff: str = "2024-01-01"):
    """An unrestricted tree grown on exams before ``cutoff`` predicts the exams from then on."""
    coded = coded_lens(spark, tables_dir)
    early = coded.where(F.col("exam_date") < F.lit(cutoff).cast("date"))
    late = coded.where(F.col("exam_date") >= F.lit(cutoff).cast("date"))
    nodes = TR.grow(_profiles(early, F.lit("t")), UNRESTRICTED, [0, 1, 2])
    return _predict_rows(late, nodes, ["t"]).select("exam_id", "label", "prediction")


def lens_tree_per_clinic(spark, tables_dir):
    """One unrestricted tree per clinic (all grown in the same jobs) and its summary."""
    coded = coded_lens(spark, tables_dir)
    prof = persist(_profiles(coded, F.col("clinic_code")))
    nodes = TR.grow(prof, UNRESTRICTED, [0, 1, 2])
    summ = TR.summary(nodes).join(_train_accuracy(prof, nodes), "tree_id")
    sizes = prof.groupBy("tree_id").agg(F.sum("w").cast("bigint").alias("n_rows"))
    return summ.join(sizes, "tree_id").select(F.col("tree_id").alias("clinic_code"), "n_rows", "nodes", "leaves", "depth", "train_accuracy")


# ---------------------------------------------------------------- leave one out


def _loo_variants(coded: DataFrame):
    """Leave-one-out trees, one per distinct training set.

    Removing an exam changes the training set only through its profile's count and, if
    it is the profile's smallest id, the profile's smallest id.  So exams of one profile
    share one of at most two trees: the one for the profile's first exam and the one for
    any other exam.  Returns (exam -> variant map, variant training profiles).
    """
    rows = coded.select("exam_id", F.array(*[F.col(c).cast("double") for c in LENS_FEATURES]).alias("x"), "label")
    prof = rows.groupBy("x", "label").agg(F.count(F.lit(1)).alias("w"), F.min("exam_id").alias("m1"))
    second = rows.join(prof, ["x", "label"]).where(F.col("exam_id") != F.col("m1")).groupBy("x", "label").agg(F.min("exam_id").alias("m2"))
    prof = persist(prof.join(second, ["x", "label"], "left").withColumn("pid", F.dense_rank().over(Window.orderBy("x", "label"))))
    exam_variant = rows.join(F.broadcast(prof.select("x", "label", "m1", "pid")), ["x", "label"]).select(
        "exam_id", "x", "label", F.concat_ws(":", F.col("pid").cast("string"), F.when(F.col("exam_id") == F.col("m1"), F.lit("first")).otherwise(F.lit("other"))).alias("tree_id")
    )
    # Each leave-one-out tree trains on every other profile, so the training table is
    # (profiles x variants); both are bounded by the number of distinct coded profiles
    # (at most twice the product of the category counts), never by the number of exams.
    variant_ids = [r[0] for r in exam_variant.select("tree_id").distinct().collect()]
    pairs = prof.select("*", F.explode(F.array(*[F.lit(v) for v in variant_ids])).alias("tree_id"))
    pairs = pairs.withColumn("vpid", F.split("tree_id", ":")[0].cast("int")).withColumn("kind", F.split("tree_id", ":")[1])
    own = F.col("pid") == F.col("vpid")
    train = pairs.select(
        "tree_id",
        "x",
        "label",
        F.when(own, F.col("w") - 1).otherwise(F.col("w")).alias("w"),
        F.when(own & (F.col("kind") == "first"), F.col("m2")).otherwise(F.col("m1")).alias("min_id"),
    ).where(F.col("w") > 0)
    return exam_variant, persist(train), prof


def _loo_trees(spark, tables_dir):
    coded = coded_lens(spark, tables_dir)
    exam_variant, train, prof = _loo_variants(coded)
    nodes = TR.grow(train, UNRESTRICTED, [0, 1, 2])
    return coded, exam_variant, prof, nodes


def lens_tree_leave_one_out(spark, tables_dir):
    _coded, exam_variant, _prof, nodes = _loo_trees(spark, tables_dir)
    own = exam_variant.select("tree_id", "x").distinct()
    routed = TR.route(own, nodes).select("tree_id", "x", "prediction")
    out = exam_variant.join(routed, ["tree_id", "x"])
    return out.select("exam_id", "label", "prediction", (F.col("label") == F.col("prediction")).alias("correct"))


def lens_leave_one_out_model_scores(spark, tables_dir):
    """Accuracy of every leave-one-out tree over all coded exams (its own training rows included)."""
    _coded, exam_variant, prof, nodes = _loo_trees(spark, tables_dir)
    trees = [r[0] for r in exam_variant.select("tree_id").distinct().collect()]
    grid = prof.select("x", "label", "w", F.explode(F.array(*[F.lit(t) for t in trees])).alias("tree_id"))
    routed = TR.route(grid, nodes)
    per_tree = routed.groupBy("tree_id").agg(
        F.sum("w").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("w")).otherwise(F.lit(0))).cast("bigint").alias("n_correct"),
    )
    out = exam_variant.select("exam_id", "tree_id").join(per_tree, "tree_id")
    return out.select(F.col("exam_id").alias("held_out_id"), "n_rows", "n_correct", (F.col("n_correct") / F.col("n_rows")).alias("accuracy"))


def lens_tree_depth_curve(spark, tables_dir, depths=tuple(range(6))):
    """Accuracy of the entropy tree at each maximum depth, on its own training exams and on exams left out.

    A depth limit changes no split, so a limited tree answers with the label of the node a row has reached by then.
    """
    exam_variant, train, prof = _loo_variants(coded_lens(spark, tables_dir))
    whole = prof.select(F.lit("all").alias("tree_id"), "x", "label", "w", F.col("m1").alias("min_id"))
    nodes = TR.grow(train.unionByName(whole), UNRESTRICTED, [0, 1, 2])
    asked = whole.drop("min_id").unionByName(exam_variant.groupBy("tree_id", "x", "label").agg(F.count(F.lit(1)).alias("w")))
    reached = TR.route(asked.select("tree_id", "x").distinct(), nodes, trail=True)
    each = asked.join(reached, ["tree_id", "x"], "left").withColumn("max_depth", F.explode(F.array(*[F.lit(d) for d in depths])))
    answer = F.element_at("trail_label", F.least(F.col("max_depth") + 1, F.size("trail_label")))
    right = F.when(answer == F.col("label"), F.col("w")).otherwise(F.lit(0))
    own = F.col("tree_id") == "all"
    curve = each.groupBy("max_depth").agg(
        (F.sum(F.when(own, right)) / F.sum(F.when(own, F.col("w")))).alias("train_accuracy"),
        (F.sum(F.when(~own, right)) / F.sum(F.when(~own, F.col("w")))).alias("loo_accuracy"),
    )
    first = Window.orderBy(F.col("loo_accuracy").desc(), "max_depth")
    return curve.withColumn("best", F.row_number().over(first) == 1)
