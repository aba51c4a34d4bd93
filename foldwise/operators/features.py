"""Feature scoring, selection and standardisation.

ANOVA sums of squares come from one grouped aggregation per label class
(count, mean, population variance per feature).  The per-class table has one row per
class, so the second step is tiny; nothing wide reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def anova_scores(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """One-way ANOVA F of each feature over the label's classes.

    ``ss_within`` is the sum of per-class ``n * var_pop`` (numerically stable, no
    sum-of-squares cancellation).  A feature with ``ss_within == 0``, or a table with
    fewer than two classes, scores 0.
    """
    feats = list(features)
    per_class = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_c"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(feats)],
        *[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(feats)],
    )
    long = per_class.select(
        "n_c",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.lit(i).alias("pos"), F.col(f"m{i}").alias("m"), F.col(f"v{i}").alias("v"))
                    for i, c in enumerate(feats)
                ]
            )
        ).alias("s"),
    ).select("n_c", "s.*")
    w = Window.partitionBy("feature")
    with_mean = long.withColumn("N", F.sum("n_c").over(w)).withColumn("K", F.count(F.lit(1)).over(w)).withColumn(
        "grand", F.sum(F.col("n_c") * F.col("m")).over(w) / F.col("N")
    )
    sums = with_mean.groupBy("feature", "pos").agg(
        F.sum(F.col("n_c") * (F.col("m") - F.col("grand")) ** 2).alias("ss_between"),
        F.sum(F.col("n_c") * F.col("v")).alias("ss_within"),
        F.first("N").alias("N"),
        F.first("K").alias("K"),
    )
    f = F.when(
        (F.col("K") >= 2) & (F.col("ss_within") > 0) & (F.col("N") > F.col("K")),
        (F.col("ss_between") / (F.col("K") - 1)) / (F.col("ss_within") / (F.col("N") - F.col("K"))),
    ).otherwise(F.lit(0.0))
    return sums.select("feature", "pos", "ss_between", "ss_within", f.alias("f_score"))


def cumulative_importance(scores: DataFrame, alpha: float = 0.95) -> DataFrame:
    """Rank by score (ties by column position), accumulate shares, and mark the shortest prefix reaching ``alpha``.

    ``scores`` has one row per feature (a handful of rows), so the ordered window here
    runs over a tiny table.  k is the number of selected features; when the total is 0
    or ``alpha`` is never reached, every feature is selected.
    """
    order = Window.orderBy(F.col("f_score").desc(), F.col("pos").asc())
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(1))
    ranked = (
        scores.withColumn("score_rank", F.row_number().over(order))
        .withColumn("total", F.sum("f_score").over(whole))
        .withColumn("n_features", F.count(F.lit(1)).over(whole))
        .withColumn("share", F.when(F.col("total") > 0, F.col("f_score") / F.col("total")).otherwise(F.lit(0.0)))
        .withColumn("cumulative_share", F.when(F.col("total") > 0, F.sum("f_score").over(run) / F.col("total")).otherwise(F.lit(0.0)))
    )
    reach = F.min(F.when(F.col("cumulative_share") >= F.lit(alpha), F.col("score_rank"))).over(whole)
    ranked = ranked.withColumn(
        "k", F.when(F.col("total") > 0, F.coalesce(reach, F.col("n_features"))).otherwise(F.col("n_features"))
    )
    return ranked.withColumn("selected", F.col("score_rank") <= F.col("k"))


def selected_features(importance: DataFrame) -> list[str]:
    """Names of the selected features in their original column order (a handful of names)."""
    rows = importance.where("selected").select("feature", "pos").collect()
    return [r["feature"] for r in sorted(rows, key=lambda r: r["pos"])]


def select_features(df: DataFrame, id_col: str, features: Sequence[str], label: str) -> DataFrame:
    return df.select(id_col, *features, label)


@dataclass(frozen=True)
class Scaler:
    """Means and population standard deviations; a zero (or undefined) deviation counts as 1."""

    mean: dict
    std: dict

    def scale(self) -> dict:
        return {c: (s if s not in (None, 0.0) else 1.0) for c, s in self.std.items()}

    def to_df(self, spark) -> DataFrame:
        sc = self.scale()
        rows = [(c, self.mean[c], self.std[c], sc[c]) for c in self.mean]
        return spark.createDataFrame(rows, "feature string, mean double, std double, scale double")


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    feats = list(features)
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(feats)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(feats)]).first()
    return Scaler({c: row[f"m{i}"] for i, c in enumerate(feats)}, {c: row[f"s{i}"] for i, c in enumerate(feats)})


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """``(x - mean) / std`` with fixed statistics (MLlib's scaler would use the sample deviation)."""
    sc = scaler.scale()
    return df.withColumns({c: (F.col(c) - F.lit(scaler.mean[c] or 0.0)) / F.lit(sc[c]) for c in scaler.mean})
