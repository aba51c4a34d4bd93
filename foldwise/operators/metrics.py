"""Classification metrics from one grouped confusion count.

``confusion(df, keys)`` counts (keys, label, prediction) once; every metric is then a
small aggregation of those counts, so one job scores every fold and configuration.
Weighted metrics weight each true class by its support; a class that is never
predicted has precision 0 (and F1 0), as with ``zero_division=0``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("accuracy", "precision", "recall", "f1", "kappa")


def confusion(df: DataFrame, keys: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.groupBy(*keys, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def class_margins(conf: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, class): support, predicted and true positives (classes seen as label or prediction)."""
    hit = F.when(F.col("label") == F.col("prediction"), F.col("cnt")).otherwise(0)
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("label").alias("cls"), F.col("cnt").alias("support"), none.alias("predicted"), hit.cast("long").alias("tp")),
        F.struct(F.col("prediction").alias("cls"), none.alias("support"), F.col("cnt").alias("predicted"), none.alias("tp")),
    )
    counts = conf.select(*keys, F.explode(sides).alias("side")).select(*keys, "side.*")
    return counts.groupBy(*keys, "cls").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "tp")])


def metric_table(df: DataFrame, keys: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(keys, n, accuracy, precision, recall, f1, kappa) with support-weighted precision, recall and F1."""
    keys = list(keys)
    conf = confusion(df, keys, label, prediction)
    return metrics_from_confusion(conf, keys)


def metrics_from_confusion(conf: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    keys = list(keys)
    m = class_margins(conf, keys)
    sup, pred, tp = F.col("support"), F.col("predicted"), F.col("tp")
    prec_c = F.when(pred > 0, tp / pred).otherwise(F.lit(0.0))
    rec_c = F.when(sup > 0, tp / sup).otherwise(F.lit(0.0))
    f1_c = F.when(sup + pred > 0, 2 * tp / (sup + pred)).otherwise(F.lit(0.0))
    aggs = [
        F.sum(sup).alias("n"),
        F.sum(tp).alias("_tp"),
        F.sum(prec_c * sup).alias("_wp"),
        F.sum(rec_c * sup).alias("_wr"),
        F.sum(f1_c * sup).alias("_wf"),
        F.sum(sup.cast("double") * pred).alias("_pe_num"),
    ]
    g = m.groupBy(*keys).agg(*aggs) if keys else m.agg(*aggs)
    n = F.col("n").cast("double")
    pe = F.col("_pe_num") / (n * n)
    po = F.col("_tp") / n
    return g.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        po.alias("accuracy"),
        (F.col("_wp") / n).alias("precision"),
        (F.col("_wr") / n).alias("recall"),
        (F.col("_wf") / n).alias("f1"),
        F.when(pe < 1, (po - pe) / (1 - pe)).alias("kappa"),
    )


def check_metric(name: str) -> str:
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}; expected one of {', '.join(METRICS)}")
    return name


def mean_fold_score(scored: DataFrame, fold_col: str, metrics: Sequence[str] = METRICS, keys: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean over folds of each named metric; NULL fold scores are skipped."""
    for name in metrics:
        check_metric(name)
    return mean_score(metric_table(scored, [*keys, fold_col]), metrics, keys)


def mean_score(per_fold: DataFrame, metrics: Sequence[str] = METRICS, keys: Sequence[str] = ()) -> DataFrame:
    """``mean_fold_score`` of a ``metric_table`` with one row per fold."""
    stacked = per_fold.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in metrics])).alias("s"),
    ).select(*keys, "s.metric", "s.score")
    return stacked.groupBy(*keys, "metric").agg(
        F.count("score").cast("int").alias("n_folds"), F.avg("score").alias("mean_score")
    )


def cutoff_table(scored: DataFrame, weight: str) -> DataFrame:
    """What each distinct share would find as a cut-off: rows at or above it are predicted 1.

    Takes counted rows (share, label, weight).  ``best`` marks the highest F1, the higher cut-off on ties.
    Shares come from tree leaves, so they are few when they are put in order.
    """
    good = F.when(F.col("label") == 1, F.col(weight)).otherwise(F.lit(0))
    per = scored.groupBy(F.col("share").alias("cutoff")).agg(F.sum(weight).alias("n"), F.sum(good).alias("good"))
    down = Window.orderBy(F.col("cutoff").desc())
    total = F.sum("good").over(Window.partitionBy())
    per = per.select(
        "cutoff", F.row_number().over(down).alias("cutoff_rank"), F.sum("n").over(down).alias("n_predicted"), F.sum("good").over(down).alias("n_found"), total.alias("n_good")
    )
    per = per.withColumn("f1", 2 * F.col("n_found") / (F.col("n_predicted") + F.col("n_good")))
    return per.select(
        "cutoff_rank",
        "cutoff",
        "n_predicted",
        "n_found",
        (F.col("n_found") / F.col("n_predicted")).alias("precision"),
        F.try_divide("n_found", "n_good").alias("recall"),
        "f1",
        (F.row_number().over(Window.orderBy(F.col("f1").desc(), "cutoff_rank")) == 1).alias("best"),
    )
