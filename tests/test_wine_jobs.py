"""Profiling, preparation and choice of wine models against plain computations on the rows that they start from."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators import search as S
from foldwise.operators import tree as TR
from foldwise.plans import wine

FEATURES = wine.FEATURES


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def cleaned(spark, tables):
    return wine.wine_clean_table(spark, tables).toPandas().set_index("sample_id").sort_index()


def test_prepared_rows_are_the_selected_features_in_standard_units(spark, tables, cleaned):
    chosen = [r.feature for r in wine.wine_feature_importance(spark, tables).collect() if r.selected]
    keep = [c for c in FEATURES if c in chosen]
    top = wine.select_top_features(spark, tables)
    assert top.columns == ["sample_id", *keep, "label"] and top.count() == len(cleaned)
    got = wine.wine_prepare_dataset(spark, tables).toPandas().set_index("sample_id").sort_index()
    assert np.allclose(got[keep], (cleaned[keep] - cleaned[keep].mean()) / cleaned[keep].std(ddof=0)) and (got.label == cleaned.label).all()


def test_holdout_takes_the_training_units(spark, tables, cleaned):
    order = ["holdout_id", *FEATURES]
    filled = wine.impute_from_train(spark, tables).toPandas().sort_values(order)
    got = wine.standardize_from_train(spark, tables).toPandas().sort_values(order)
    assert np.allclose(got[FEATURES], (filled[FEATURES] - cleaned[FEATURES].mean()) / cleaned[FEATURES].std(ddof=0))
    assert (got.label.to_numpy() == (filled.quality >= 7).to_numpy()).all()


def test_density_counts_every_cleaned_row_in_its_cell(spark, tables, cleaned):
    cell = lambda x: np.minimum((20 * (x - x.min()) / (x.max() - x.min())).astype(int), 19) + 1
    want = cleaned.assign(x=cell(cleaned.alcohol), y=cell(cleaned.volatile_acidity)).groupby(["label", "x", "y"]).size().to_dict()
    assert {(r.label, r.x_bin, r.y_bin): r.n for r in wine.class_density_2d(spark, tables).collect()} == want


def test_boxes_before_outliers_go(spark, tables):
    rows = wine.C.nullify_invalid(wine.drop_duplicates(spark, tables), wine.WINE_LIMITS).toPandas()
    got = {r.feature: r for r in wine.boxplot_stats(spark, tables).where("stage = 'before'").collect()}
    for c in FEATURES:
        x = rows[c].dropna().to_numpy()
        q1, median, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        inside = (x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))
        assert np.allclose([*got[c]][2:7], [q1, median, q3, x[inside].min(), x[inside].max()]) and got[c].n_beyond == (~inside).sum()


def test_majority_scores_and_unknown_metric(spark):
    """Six blocks of ten rows with two good ones each: every fold's commonest label is 0."""
    blocked = spark.range(60).select((F.col("id") % 6).cast("int").alias("block"), (F.col("id") >= 48).cast("int").alias("label"))
    got = {r.metric: r.majority_score for r in S.majority_scores(blocked).collect()}
    assert got == pytest.approx({"accuracy": 0.8, "recall": 0.8, "precision": 0.64, "f1": 0.8 * 1.6 / 1.8, "kappa": 0})
    for call in (S.grid, S.best_by_metric):
        with pytest.raises(ValueError, match="unknown metric"):
            call(S.CartFamily(), blocked, [], **({"metric": "auc"} if call is S.grid else {"metrics": ["auc"]}))


def test_leaf_counts_are_those_of_the_rows_that_reach_it(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 30, 200) / 10
    rows = spark.createDataFrame([(i, float(v), int(v + rng.normal() > 1.5)) for i, v in enumerate(x)], "id long, x0 double, label int")
    params = TR.TreeParams(criterion="gini", candidates="midpoint", max_depth=3, majority_tie="label")
    nodes = TR.grow(TR.profiles(rows, F.lit("t"), ["x0"], "label", "id"), params, [0, 1])
    routed = TR.route(rows.select(F.lit("t").alias("tree_id"), F.array("x0").alias("x"), "label"), TR.with_tolerance(nodes))
    reached = {r.leaf_path: [r.n - r.good, r.good] for r in routed.groupBy("leaf_path").agg(F.count("*").alias("n"), F.sum("label").alias("good")).collect()}
    assert {r.path: list(r.class_counts) for r in nodes.where("is_leaf").collect()} == reached
