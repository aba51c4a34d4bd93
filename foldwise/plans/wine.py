"""Wine jobs: ingest, cleaning, reports, profiling, feature selection and preparation.

Every job reads the raw tables from ``tables_dir`` and derives everything else with
Spark.  Fitted statistics (fences, medians, means, deviations, chosen features) are
small and are applied to rows as literals or broadcast tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.operators import clean as C
from foldwise.operators import features as FS
from foldwise.operators.quantiles import exact_quantiles
from foldwise.plans.wine_tables import (
    GOOD_WINE,
    HOLDOUT,
    SAMPLES,
    WINE_FEATURES,
    WINE_HOLDOUT_SCHEMA,
    WINE_LIMITS,
    WINE_SAMPLES_SCHEMA,
    lab_column,
    read_holdout,
    read_samples,
)
from foldwise.session import new_output_dir, persist, write_table
from foldwise.sources.tables import UNREADABLE, read_csv, read_declared, table_path

FEATURES = list(WINE_FEATURES)
SAMPLE_COLUMNS = SAMPLES.columns


# ---------------------------------------------------------------- ingest


def wine_ingest_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed wine rows plus a quarantine of rows carrying no measurement and no score.

    The read fails on a missing or mistyped column.  Both tables are written to a fresh
    output folder; the typed table is returned as read back from storage.
    """
    raw = read_declared(spark, table_path(tables_dir, "wine_samples"), WINE_SAMPLES_SCHEMA)
    typed = raw.select(
        "sample_id",
        *FEATURES,
        lab_column().alias("lab_code"),
        "measured_at",
        "loaded_at",
        "quality",
    )
    has_content = F.lit(False)
    for c in [*FEATURES, "quality"]:
        has_content = has_content | F.col(c).isNotNull()
    tagged = persist(typed.withColumn("_usable", has_content))
    out_dir = new_output_dir(spark, "wine_ingest_validate")
    quarantine = tagged.where(~F.col("_usable")).drop("_usable").withColumn(
        "reason", F.lit("no measurement and no quality")
    )
    quarantine.write.parquet(f"{out_dir}/quarantine")
    good = write_table(tagged.where(F.col("_usable")).drop("_usable"), f"{out_dir}/typed")
    tagged.unpersist()
    return good


def csv_measurements(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Wine measurements delivered as CSV files, as a typed table; every readable line gives a row.

    Lines that cannot be read go to a quarantine beside the table, with their original text.  The files are read
    once, for both.
    """
    folder = f"{new_output_dir(spark, 'wine_csv_ingest')}/lines"
    lines = read_csv(spark, csv_dir, T.StructType([WINE_SAMPLES_SCHEMA[c] for c in SAMPLE_COLUMNS]))
    lines.withColumn("readable", F.col(UNREADABLE).isNull()).write.partitionBy("readable").parquet(folder)
    stored = spark.read.schema(lines.schema.add("readable", T.BooleanType())).parquet(folder)
    return stored.where("readable").select(*SAMPLE_COLUMNS)


# ---------------------------------------------------------------- cleaning chain


def _samples(spark, tables_dir):
    return read_samples(spark, tables_dir, SAMPLE_COLUMNS)


def clean_wine(spark: SparkSession, tables_dir: str, approx: bool = False):
    """(model, stages) of the full cleaning of wine_samples."""
    return C.clean_stages(_samples(spark, tables_dir), SAMPLES, WINE_LIMITS, approx=approx)


def cleaned_wine(spark: SparkSession, tables_dir: str) -> tuple[C.CleanModel, DataFrame]:
    """The cleaned wine table with a 0/1 ``label``: sample_id, eleven features, label."""
    return C.clean_table(_samples(spark, tables_dir), SAMPLES, WINE_LIMITS, label_threshold=GOOD_WINE)


def wine_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_wine(spark, tables_dir)[1]


def duplicate_report(spark, tables_dir):
    return C.duplicate_report(_samples(spark, tables_dir), SAMPLES)


def drop_duplicates(spark, tables_dir):
    return C.drop_duplicates(_samples(spark, tables_dir), SAMPLES)


def nullify_invalid(spark, tables_dir):
    return C.nullify_invalid(_samples(spark, tables_dir), WINE_LIMITS)


def invalid_report(spark, tables_dir):
    return C.invalid_report(C.drop_duplicates(_samples(spark, tables_dir), SAMPLES), WINE_LIMITS)


def _voided(spark, tables_dir):
    return persist(C.nullify_invalid(C.drop_duplicates(_samples(spark, tables_dir), SAMPLES), WINE_LIMITS))


def iqr_fences(spark, tables_dir):
    voided = _voided(spark, tables_dir)
    return C.fit_fences(voided, FEATURES).to_df(spark)


def iqr_fences_approx(spark, tables_dir):
    voided = _voided(spark, tables_dir)
    return C.fit_fences(voided, FEATURES, approx=True, accuracy=10_000).to_df(spark)


def outlier_mask(spark, tables_dir):
    voided = _voided(spark, tables_dir)
    return C.outlier_mask(voided, C.fit_fences(voided, FEATURES), "sample_id")


def outlier_report(spark, tables_dir):
    voided = _voided(spark, tables_dir)
    return C.outlier_report(voided, C.fit_fences(voided, FEATURES))


def drop_outliers(spark, tables_dir):
    return clean_wine(spark, tables_dir)[1].no_outliers


def drop_unlabelled(spark, tables_dir):
    return clean_wine(spark, tables_dir)[1].labelled


def drop_sparse_rows(spark, tables_dir):
    return clean_wine(spark, tables_dir)[1].dense


def missing_report(spark, tables_dir):
    return C.missing_report(clean_wine(spark, tables_dir)[1].no_outliers, SAMPLES)


def impute_median(spark, tables_dir):
    """Sparse-filtered rows with gaps filled by medians; the medians are also written as a table."""
    model, stages = clean_wine(spark, tables_dir)
    rows = [(c, model.medians[c]) for c in FEATURES]
    spark.createDataFrame(rows, "feature string, median double").write.parquet(
        f"{new_output_dir(spark, 'impute_median')}/medians"
    )
    return stages.imputed


def impute_median_approx(spark, tables_dir):
    """The rows of ``impute_median`` with sketched medians; the fences that decide on rows stay exact."""
    dense = clean_wine(spark, tables_dir)[1].dense
    return C.impute(dense, C.fit_medians(dense, FEATURES, approx=True))


def drop_incomplete(spark, tables_dir):
    dense = clean_wine(spark, tables_dir)[1].dense
    return C.drop_incomplete(dense, SAMPLES.value_columns)


def _holdout_like_train(spark, tables_dir, model: C.CleanModel) -> DataFrame:
    test = read_holdout(spark, tables_dir, HOLDOUT.columns)
    spec = C.Spec("holdout_id", model.spec.features, model.spec.label)
    fitted = C.CleanModel(spec, model.limits, model.fences, model.medians, model.missing_threshold)
    return C.clean_like_train(test, fitted)


def impute_from_train(spark, tables_dir):
    model, _ = clean_wine(spark, tables_dir)
    return _holdout_like_train(spark, tables_dir, model)


def clean_train_test(spark, tables_dir):
    model, train = cleaned_wine(spark, tables_dir)
    test = C.binarize(_holdout_like_train(spark, tables_dir, model), "quality", GOOD_WINE)
    tr = train.select(F.lit("train").alias("role"), F.col("sample_id").alias("row_id"), *FEATURES, "label")
    te = test.select(F.lit("test").alias("role"), F.col("holdout_id").alias("row_id"), *FEATURES, "label")
    return tr.unionByName(te)


def binarize_label(spark, tables_dir):
    df = read_samples(spark, tables_dir, ["sample_id", "quality"])
    return C.binarize(df, "quality", GOOD_WINE)


# ---------------------------------------------------------------- profiling


def table_shape(spark, tables_dir):
    """Rows (repeats included) and stored columns of each raw table."""
    names = ["wine_samples", "wine_holdout", "lens_exams", "abalone_specimens", "car_evaluations", "mushroom_specimens", "code_maps"]
    parts = []
    for name in names:
        df = spark.read.parquet(table_path(tables_dir, name))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"), F.lit(len(df.columns)).alias("n_columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def head_tail(spark, tables_dir):
    """First and last five rows in sample_id order (top-k sorts, never a full sort)."""
    cols = ["sample_id", "lab_code", *FEATURES, "quality"]
    df = read_samples(spark, tables_dir, cols)
    head = df.orderBy(F.col("sample_id").asc()).limit(5)
    tail = df.orderBy(F.col("sample_id").desc()).limit(5)
    small = head.select(F.lit("head").alias("which_end"), *cols).unionByName(tail.select(F.lit("tail").alias("which_end"), *cols))
    w = Window.partitionBy("which_end").orderBy("sample_id")
    return small.withColumn("pos", F.row_number().over(w)).select("which_end", "pos", *cols)


def select_features(spark, tables_dir):
    """sample_id, every numeric column other than the id and the label (stored order), then quality."""
    df = read_declared(spark, table_path(tables_dir, "wine_samples"), WINE_SAMPLES_SCHEMA)
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in ("sample_id", "quality")]
    return df.select("sample_id", *numeric, "quality")


def class_distribution(spark, tables_dir):
    df = read_samples(spark, tables_dir, ["quality"])
    counts = df.groupBy("quality").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select("quality", F.col("n").cast("bigint"), (F.col("n") / total).alias("share"))


def _box(df: DataFrame, stage: str) -> DataFrame:
    qs = exact_quantiles(df, FEATURES, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(FEATURES):
        q1, med, q3 = qs[c]
        if q1 is None:
            aggs += [F.lit(None).cast("double").alias(f"wl{i}"), F.lit(None).cast("double").alias(f"wh{i}"), F.lit(0).alias(f"nb{i}")]
            continue
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        x = F.col(c)
        inside = (x >= F.lit(lo)) & (x <= F.lit(hi))
        aggs += [
            F.min(F.when(inside, x)).alias(f"wl{i}"),
            F.max(F.when(inside, x)).alias(f"wh{i}"),
            F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"nb{i}"),
        ]
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(qs[c][0]).cast("double").alias("q1"),
            F.lit(qs[c][1]).cast("double").alias("median"),
            F.lit(qs[c][2]).cast("double").alias("q3"),
            F.col(f"wl{i}").alias("whisker_low"),
            F.col(f"wh{i}").alias("whisker_high"),
            F.col(f"nb{i}").cast("bigint").alias("n_beyond"),
        )
        for i, c in enumerate(FEATURES)
    ]
    return agg.select(F.explode(F.array(*structs)).alias("s")).select(F.lit(stage).alias("stage"), "s.*")


def boxplot_stats(spark, tables_dir):
    """Box-plot figures per feature before and after the outlier filter."""
    _, stages = clean_wine(spark, tables_dir)
    after = persist(stages.no_outliers)
    return _box(stages.voided, "before").unionByName(_box(after, "after"))


def class_density_2d(spark, tables_dir, x="alcohol", y="volatile_acidity", bins=20):
    """Counts per (label, x bin, y bin) on a 20 x 20 equal-width grid over the cleaned rows."""
    cleaned = cleaned_wine(spark, tables_dir)[1]
    r = cleaned.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()

    def bucket(c, lo, hi):
        if lo is None or hi is None or hi == lo:
            return F.lit(1)
        return F.least(F.width_bucket(F.col(c), F.lit(lo), F.lit(hi), F.lit(bins)), F.lit(bins)).cast("int")

    return cleaned.groupBy("label", bucket(x, r[0], r[1]).alias("x_bin"), bucket(y, r[2], r[3]).alias("y_bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def class_slice(spark, tables_dir):
    cleaned = cleaned_wine(spark, tables_dir)[1]
    return cleaned.where(F.col("label") == 1).select("sample_id", "alcohol", "density")


# ---------------------------------------------------------------- features


def anova_scores(spark, tables_dir):
    cleaned = cleaned_wine(spark, tables_dir)[1]
    return FS.anova_scores(cleaned, FEATURES, "label").select("feature", "ss_between", "ss_within", "f_score")


def importance(cleaned: DataFrame, alpha=0.95) -> DataFrame:
    return FS.cumulative_importance(FS.anova_scores(cleaned, FEATURES, "label"), alpha)


def wine_feature_importance(spark, tables_dir):
    """ANOVA F per cleaned feature, cumulative share in score order, and the features covering 95%."""
    cleaned = cleaned_wine(spark, tables_dir)[1]
    imp = importance(cleaned)
    return imp.select("feature", "f_score", F.col("score_rank").cast("int"), "cumulative_share", "selected")


def cumulative_importance(spark, tables_dir):
    cleaned = cleaned_wine(spark, tables_dir)[1]
    imp = importance(cleaned)
    return imp.select("feature", F.col("score_rank").cast("int"), "share", "cumulative_share", F.col("k").cast("int"))


def select_top_features(spark, tables_dir):
    cleaned = cleaned_wine(spark, tables_dir)[1]
    keep = FS.selected_features(importance(cleaned))
    return cleaned.select("sample_id", *keep, "label")


def standardize(spark, tables_dir):
    """All eleven cleaned features standardised; the means and deviations are written as a table."""
    cleaned = cleaned_wine(spark, tables_dir)[1]
    scaler = FS.fit_scaler(cleaned, FEATURES)
    scaler.to_df(spark).write.parquet(f"{new_output_dir(spark, 'standardize')}/scaler")
    return FS.standardize(cleaned, scaler).select("sample_id", *FEATURES, "label")


def standardize_from_train(spark, tables_dir):
    model, cleaned = cleaned_wine(spark, tables_dir)
    scaler = FS.fit_scaler(cleaned, FEATURES)
    test = C.binarize(_holdout_like_train(spark, tables_dir, model), "quality", GOOD_WINE)
    return FS.standardize(test, scaler).select("holdout_id", *FEATURES, "label")


# ---------------------------------------------------------------- model-ready tables


@dataclass
class Prepared:
    """A model-ready wine table: ``id_col``, ``label`` and the kept, standardised features."""

    table: DataFrame
    features: list
    scaler: FS.Scaler
    clean: C.CleanModel


def prepare_wine(spark: SparkSession, tables_dir: str, alpha: float = 0.95, scale: bool = True) -> Prepared:
    model, cleaned = cleaned_wine(spark, tables_dir)
    keep = FS.selected_features(importance(cleaned, alpha))
    scaler = FS.fit_scaler(cleaned, keep)
    table = cleaned.select("sample_id", "label", *keep)
    if scale:
        table = FS.standardize(table, scaler)
    return Prepared(persist(table), keep, scaler, model)


def wine_prepare_dataset(spark, tables_dir):
    """Cleaned, reduced to the features covering 95% of the ANOVA score, standardised; written with its statistics."""
    prep = prepare_wine(spark, tables_dir)
    out = new_output_dir(spark, "wine_prepare_dataset")
    prep.scaler.to_df(spark).write.parquet(f"{out}/statistics")
    return write_table(prep.table, f"{out}/prepared")


def prepare_train_test(spark: SparkSession, tables_dir: str, alpha: float = 0.95):
    """(train, test, features): training statistics applied to the holdout, nothing fitted on it."""
    model, cleaned = cleaned_wine(spark, tables_dir)
    keep = FS.selected_features(importance(cleaned, alpha))
    scaler = FS.fit_scaler(cleaned, keep)
    train = FS.standardize(cleaned.select("sample_id", "label", *keep), scaler)
    test = read_holdout(spark, tables_dir, ["holdout_id", *keep, "quality"])
    test = C.nullify_invalid(test, {c: v for c, v in WINE_LIMITS.items() if c in keep})
    test = C.drop_unlabelled(test, "quality")
    test = C.drop_sparse_rows(test, [*keep, "quality"], model.missing_threshold)
    test = C.impute(test, {c: model.medians[c] for c in keep})
    test = C.binarize(test, "quality", GOOD_WINE)
    test = FS.standardize(test.select("holdout_id", "label", *keep), scaler)
    return train, test, keep


def wine_prepare_train_test(spark, tables_dir):
    train, test, keep = prepare_train_test(spark, tables_dir)
    out = new_output_dir(spark, "wine_prepare_train_test")
    tr = write_table(train, f"{out}/train")
    te = write_table(test, f"{out}/test")
    return tr.select(F.lit("train").alias("role"), F.col("sample_id").alias("row_id"), "label", *keep).unionByName(
        te.select(F.lit("test").alias("role"), F.col("holdout_id").alias("row_id"), "label", *keep)
    )


# ---------------------------------------------------------------- splits


def blocked_wine(spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 42) -> tuple[DataFrame, list]:
    """The prepared table with a ``block`` column (k hash blocks), persisted, and its feature names."""
    from foldwise.operators.split import kfold_blocks

    prep = prepare_wine(spark, tables_dir)
    return persist(kfold_blocks(prep.table, "sample_id", k, seed)), prep.features


def kfold_blocks(spark, tables_dir):
    blocked, _ = blocked_wine(spark, tables_dir)
    return blocked.select("sample_id", "block")


def outer_splits(spark, tables_dir):
    from foldwise.operators.split import tag_outer

    blocked, _ = blocked_wine(spark, tables_dir)
    return tag_outer(blocked.select("sample_id", "block")).select("outer_fold", "sample_id", "block", "role")


def nested_splits(spark, tables_dir):
    from foldwise.operators.split import tag_nested

    blocked, _ = blocked_wine(spark, tables_dir)
    return tag_nested(blocked.select("sample_id", "block")).select("outer_fold", "inner_fold", "sample_id", "block", "role")


def union_blocks(spark, tables_dir, blocks=(0, 2, 5)):
    from foldwise.operators.split import union_blocks as pick

    blocked, feats = blocked_wine(spark, tables_dir)
    return pick(blocked, blocks).select("sample_id", "block", "label", *feats)


def stratified_split(spark, tables_dir):
    from foldwise.operators.split import stratified_split as split

    cleaned = cleaned_wine(spark, tables_dir)[1]
    return split(cleaned.select("sample_id", "label"), "sample_id", "label", 0.15, 42).select("sample_id", "label", "role")
