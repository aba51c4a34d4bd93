"""Cleaning of a labelled table: duplicates, impossible values, outliers and gaps.

Each rule is a function from DataFrame to DataFrame.  Rules that learn something
(fences, medians) are split into a ``fit_*`` step that returns a small statistic and
an application step, so the statistic fitted on training rows can be applied to any
other table.  Row order never matters: every rule is expressed on columns and keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import null_count
from foldwise.operators.quantiles import approx_quantiles, exact_quantiles
from foldwise.session import persist


@dataclass(frozen=True)
class Spec:
    """Names of a labelled table: the row identifier, the feature columns and the label."""

    id_col: str
    features: tuple[str, ...]
    label: str

    @property
    def columns(self) -> list[str]:
        return [self.id_col, *self.features, self.label]

    @property
    def value_columns(self) -> list[str]:
        return [*self.features, self.label]


# ---------------------------------------------------------------- duplicates


def drop_duplicates(df: DataFrame, spec: Spec) -> DataFrame:
    """One row per distinct (features, label) combination, carrying its smallest id.

    Grouping treats NULL as equal to NULL.  ``min`` is combined map-side, so even a
    value combination repeated by a third of the table is reduced before the shuffle.
    """
    keys = spec.value_columns
    out = df.groupBy(*keys).agg(F.min(spec.id_col).alias(spec.id_col))
    return out.select(*spec.columns)


def duplicate_report(df: DataFrame, spec: Spec) -> DataFrame:
    """Repeated (features, label) groups and their surplus rows, over all rows and complete rows only."""
    keys = spec.value_columns
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).withColumn("complete", complete)
    rep = F.col("cnt") > 1
    return grouped.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_if(rep).cast("bigint").alias("groups"),
        F.coalesce(F.sum(F.when(rep, F.col("cnt") - 1)), F.lit(0)).cast("bigint").alias("surplus"),
        F.count_if(rep & F.col("complete")).cast("bigint").alias("complete_groups"),
        F.coalesce(F.sum(F.when(rep & F.col("complete"), F.col("cnt") - 1)), F.lit(0)).cast("bigint").alias("complete_surplus"),
    )


# ---------------------------------------------------------------- impossible values


def nullify_invalid(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Cells strictly below their column's lower limit become NULL; the row is kept."""
    present = {c: v for c, v in limits.items() if c in df.columns}
    return df.withColumns({c: F.when(F.col(c) >= F.lit(v), F.col(c)) for c, v in present.items()})


def invalid_flag(limits: Mapping[str, float]):
    cond = F.lit(False)
    for c, v in limits.items():
        cond = cond | F.coalesce(F.col(c) < F.lit(v), F.lit(False))
    return cond


def invalid_report(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Cells strictly below each limit, plus a '*' row counting rows with at least one."""
    names = list(limits)
    agg = df.agg(
        *[F.count_if(F.col(c) < F.lit(limits[c])).alias(f"i{i}") for i, c in enumerate(names)],
        F.count_if(invalid_flag(limits)).alias("any"),
    )
    parts = [
        agg.select(F.lit(c).alias("feature"), F.lit(float(limits[c])).alias("lower_limit"), F.col(f"i{i}").alias("n_invalid"))
        for i, c in enumerate(names)
    ]
    parts.append(agg.select(F.lit("*").alias("feature"), F.lit(None).cast("double").alias("lower_limit"), F.col("any").alias("n_invalid")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n_invalid", F.col("n_invalid").cast("bigint"))


# ---------------------------------------------------------------- outliers


@dataclass(frozen=True)
class Fences:
    """Per-feature quartiles and IQR fences."""

    q1: dict
    q3: dict
    factor: float

    def lower(self, c):
        q1, q3 = self.q1[c], self.q3[c]
        return None if q1 is None else q1 - self.factor * (q3 - q1)

    def upper(self, c):
        q1, q3 = self.q1[c], self.q3[c]
        return None if q1 is None else q3 + self.factor * (q3 - q1)

    @property
    def features(self):
        return list(self.q1)

    def to_df(self, spark) -> DataFrame:
        rows = []
        for c in self.features:
            q1, q3 = self.q1[c], self.q3[c]
            iqr = None if q1 is None else q3 - q1
            rows.append((c, q1, q3, iqr, self.lower(c), self.upper(c)))
        return spark.createDataFrame(rows, "feature string, q1 double, q3 double, iqr double, lower double, upper double")


def fit_fences(df: DataFrame, features: Sequence[str], factor: float = 1.5, approx: bool = False, accuracy: int | None = None) -> Fences:
    """Quartiles of each feature's non-NULL values (exact and interpolated unless ``approx``)."""
    if approx:
        qs = approx_quantiles(df, features, [0.25, 0.75], accuracy or 10_000)
    else:
        qs = exact_quantiles(df, features, [0.25, 0.75])
    return Fences({c: qs[c][0] for c in features}, {c: qs[c][1] for c in features}, factor)


def outlier_side(c: str, fences: Fences):
    lo, hi = fences.lower(c), fences.upper(c)
    if lo is None:
        return F.lit(None).cast("string")
    return F.when(F.col(c) < F.lit(lo), F.lit("low")).when(F.col(c) > F.lit(hi), F.lit("high"))


def outlier_any(fences: Fences):
    """True when any feature lies strictly outside its fences; a NULL cell never counts."""
    cond = F.lit(False)
    for c in fences.features:
        lo, hi = fences.lower(c), fences.upper(c)
        if lo is None:
            continue
        cond = cond | F.coalesce((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)), F.lit(False))
    return cond


def drop_outliers(df: DataFrame, fences: Fences) -> DataFrame:
    """One pass: rows with any outlier cell are dropped; fences are not recomputed."""
    return df.where(~outlier_any(fences))


def outlier_mask(df: DataFrame, fences: Fences, id_col: str) -> DataFrame:
    """One row per outlier cell: (id, feature, value, side)."""
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), outlier_side(c, fences).alias("side"))
            for c in fences.features
        ]
    )
    return (
        df.where(outlier_any(fences))
        .select(F.col(id_col), F.explode(cells).alias("cell"))
        .where(F.col("cell.side").isNotNull())
        .select(id_col, "cell.feature", "cell.value", "cell.side")
    )


def outlier_report(df: DataFrame, fences: Fences) -> DataFrame:
    """Outlier cells per feature, with the row counts entering and leaving the outlier filter."""
    names = fences.features
    flags = {c: F.coalesce(outlier_side(c, fences).isNotNull(), F.lit(False)) for c in names}
    agg = df.agg(
        *[F.count_if(flags[c]).alias(f"o{i}") for i, c in enumerate(names)],
        F.count(F.lit(1)).alias("before"),
        F.count_if(~outlier_any(fences)).alias("after"),
    )
    stacked = agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"o{i}").alias("n")) for i, c in enumerate(names)])).alias("s"),
        "before",
        "after",
    )
    return stacked.select(
        F.col("s.feature").alias("feature"),
        F.col("s.n").cast("bigint").alias("n_outliers"),
        F.col("before").cast("bigint").alias("rows_before"),
        F.col("after").cast("bigint").alias("rows_after"),
    )


# ---------------------------------------------------------------- gaps


def drop_unlabelled(df: DataFrame, label: str) -> DataFrame:
    return df.where(F.col(label).isNotNull())


def drop_sparse_rows(df: DataFrame, columns: Sequence[str], threshold: float = 0.15) -> DataFrame:
    """Drop rows whose share of NULL cells among ``columns`` is strictly above ``threshold``."""
    share = null_count(columns).cast("double") / F.lit(float(len(columns)))
    return df.where(share <= F.lit(threshold))


def fit_medians(df: DataFrame, features: Sequence[str], approx: bool = False, accuracy: int | None = None) -> dict:
    """Median of each feature's non-NULL values (interpolated between the middle two when even)."""
    if approx:
        qs = approx_quantiles(df, features, [0.5], accuracy or 10_000)
    else:
        qs = exact_quantiles(df, features, [0.5])
    return {c: qs[c][0] for c in features}


def impute(df: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Fill NULL cells with fixed per-column values (cells that stay NULL only when the column had no values)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in fills.items() if v is not None})


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.dropna(how="any", subset=list(columns))


def missing_report(df: DataFrame, spec: Spec, threshold: float = 0.15) -> DataFrame:
    """Rows entering the missing-value stage that are unlabelled, too sparse or imputable."""
    cols = spec.value_columns
    nulls = null_count(cols)
    feat_nulls = null_count(spec.features)
    labelled = F.col(spec.label).isNotNull()
    sparse = labelled & (nulls.cast("double") / F.lit(float(len(cols))) > F.lit(threshold))
    out = df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~labelled).alias("unlabelled"),
        F.count_if(sparse).alias("sparse"),
        F.count_if(labelled & (feat_nulls == 1)).alias("imputable"),
    )
    out = out.withColumn("rows_out", F.col("rows_in") - F.col("unlabelled") - F.col("sparse"))
    return out.select(*[F.col(c).cast("bigint") for c in ["rows_in", "unlabelled", "sparse", "imputable", "rows_out"]])


def binarize(df: DataFrame, column: str, threshold: float, out: str = "label") -> DataFrame:
    """``column >= threshold`` as 1 or 0 (inclusive, unlike MLlib's ``Binarizer``); NULL stays NULL."""
    return df.withColumn(out, (F.col(column) >= F.lit(threshold)).cast("int"))


# ---------------------------------------------------------------- the whole cleaning


@dataclass
class CleanModel:
    """Statistics fitted by :func:`fit_clean`: fences before the outlier filter, medians after the gap filters."""

    spec: Spec
    limits: dict
    fences: Fences
    medians: dict
    missing_threshold: float


@dataclass
class CleanStages:
    """Intermediate tables of one cleaning run (each a lazily evaluated DataFrame)."""

    deduplicated: DataFrame
    voided: DataFrame
    no_outliers: DataFrame
    labelled: DataFrame
    dense: DataFrame
    imputed: DataFrame


def clean_stages(
    df: DataFrame,
    spec: Spec,
    limits: Mapping[str, float],
    *,
    iqr_factor: float = 1.5,
    missing_threshold: float = 0.15,
    approx: bool = False,
) -> tuple[CleanModel, CleanStages]:
    """Deduplicate, void impossible cells, drop outliers, unlabelled and sparse rows, impute medians.

    Quartiles see the deduplicated rows with invalid cells voided; medians see only the
    rows that survive every filter.  The voided table is persisted because it feeds both
    the fences and the filters.
    """
    dedup = drop_duplicates(df.select(*spec.columns), spec)
    voided = persist(nullify_invalid(dedup, limits))
    fences = fit_fences(voided, spec.features, iqr_factor, approx=approx)
    no_out = drop_outliers(voided, fences)
    labelled = drop_unlabelled(no_out, spec.label)
    dense = drop_sparse_rows(labelled, spec.value_columns, missing_threshold)
    medians = fit_medians(dense, spec.features, approx=approx)
    imputed = impute(dense, medians)
    model = CleanModel(spec, dict(limits), fences, medians, missing_threshold)
    return model, CleanStages(dedup, voided, no_out, labelled, dense, imputed)


def clean_table(
    df: DataFrame,
    spec: Spec,
    limits: Mapping[str, float],
    *,
    label_threshold: float | None = None,
    label_out: str = "label",
    iqr_factor: float = 1.5,
    missing_threshold: float = 0.15,
    approx: bool = False,
) -> tuple[CleanModel, DataFrame]:
    """The full cleaning; with ``label_threshold`` the label is replaced by a 0/1 column ``label_out``."""
    model, stages = clean_stages(
        df, spec, limits, iqr_factor=iqr_factor, missing_threshold=missing_threshold, approx=approx
    )
    out = stages.imputed
    if label_threshold is not None:
        out = binarize(out, spec.label, label_threshold, label_out)
        out = out.select(spec.id_col, *spec.features, label_out)
    return model, persist(out)


def clean_like_train(df: DataFrame, model: CleanModel, id_col: str | None = None) -> DataFrame:
    """Apply training statistics to another table: void, drop unlabelled and sparse rows, fill with training medians.

    Nothing is fitted on ``df``: its duplicates and outliers are kept.
    """
    spec = model.spec
    idc = id_col or spec.id_col
    cols = [idc, *spec.features, spec.label]
    out = nullify_invalid(df.select(*cols), model.limits)
    out = drop_unlabelled(out, spec.label)
    out = drop_sparse_rows(out, spec.value_columns, model.missing_threshold)
    return impute(out, model.medians)
