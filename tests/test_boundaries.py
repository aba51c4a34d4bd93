"""Small cases where the obvious Spark function gives a different answer."""

import math

import pytest
from pyspark.sql import functions as F

from foldwise.operators import clean as C
from foldwise.operators import features as FS
from foldwise.operators import metrics as M
from foldwise.operators import quantiles
from foldwise.operators.encode import bin_target
from foldwise.operators.quantiles import exact_quantiles
from foldwise.operators.split import fold_groups, hash_rank, kfold_blocks, nested_plan, outer_plan, stratified_split


def test_quantiles_interpolate_and_skip_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    q = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    assert q == pytest.approx([1.75, 3.0, 5.5])
    f = C.fit_fences(df, ["x"])
    assert f.lower("x") == pytest.approx(-3.875) and f.upper("x") == pytest.approx(11.125)


def test_quantile_sketch_miss_falls_back_to_exact(spark):
    vals = [(float(v),) for v in [5, 1, 1, 1, 9, 3, 3, 7, 2, 8, 8, 8, 6, 4, 0]]
    df = spark.createDataFrame(vals, "x double")
    import numpy as np

    expect = list(np.quantile([v[0] for v in vals], [0.1, 0.25, 0.5, 0.9]))
    assert exact_quantiles(df, ["x"], [0.1, 0.25, 0.5, 0.9], accuracy=2)["x"] == pytest.approx(expect)


def test_large_columns_rank_few_rows_for_a_quantile(spark, monkeypatch):
    """Coarse sketches, repeated inside their brackets, leave few rows to rank and the quantiles exact."""
    n, ranked = 40_000, []
    df = spark.range(n).selectExpr("double(id * 7919 % 40000) AS even", "double(greatest(id, 15000)) AS repeated")
    rank = quantiles._bracket_values
    monkeypatch.setattr(quantiles, "BRACKET_ROWS", 500)
    monkeypatch.setattr(quantiles, "_bracket_values", lambda df, columns, brackets: ranked.append(brackets) or rank(df, columns, brackets))
    found = exact_quantiles(df, ["even", "repeated"], [0.25, 0.5])
    assert found == {"even": [9999.75, 19999.5], "repeated": [15000.0, 19999.5]}
    assert len(ranked) == 1
    assert all(b["hi"] - b["lo"] < 500 for b in ranked[0] if b["feature"] == "even")


def test_all_null_column_gives_none(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    assert exact_quantiles(df, ["a", "b"], [0.5]) == {"a": [None], "b": [1.5]}


def test_null_cell_is_not_an_outlier(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 10.0), (5, None), (6, 100.0)], "id int, x double")
    f = C.fit_fences(df, ["x"])
    kept = {r["id"] for r in C.drop_outliers(df, f).collect()}
    assert 5 in kept and 6 not in kept


def test_sparse_rule_denominator(spark):
    cols12 = [f"c{i}" for i in range(12)]
    one = [1.0] * 11 + [None]
    two = [1.0] * 10 + [None, None]
    df = spark.createDataFrame([tuple(one), tuple(two)], ", ".join(f"{c} double" for c in cols12))
    assert C.drop_sparse_rows(df, cols12).count() == 1
    cols6 = cols12[:6]
    df6 = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0, 1.0, None)], ", ".join(f"{c} double" for c in cols6))
    assert C.drop_sparse_rows(df6, cols6).count() == 0


def test_population_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    assert FS.fit_scaler(df, ["x"]).std["x"] == pytest.approx(3.491060, abs=1e-6)
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    out = FS.standardize(const, FS.fit_scaler(const, ["x"])).collect()
    assert [r["x"] for r in out] == [0.0, 0.0]


def test_binarize_is_inclusive(spark):
    df = spark.createDataFrame([(7,), (6,), (None,)], "q int")
    assert [r["label"] for r in C.binarize(df, "q", 7).collect()] == [1, 0, None]


def test_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0,), (7,), (8,), (30,), (31,), (None,)], "rings int")
    names = ["1-7", "8-9", "10", "11", "12-13", "14+"]
    out = bin_target(df, "rings", [0, 7, 9, 10, 11, 13, 30], names).orderBy("rings").collect()
    assert [(r["rings"], r["class_name"]) for r in out] == [(7, "1-7"), (8, "8-9"), (30, "14+")]


def test_duplicates_null_equals_null(spark):
    spec = C.Spec("id", ("a",), "y")
    df = spark.createDataFrame([(3, None, 1), (1, None, 1), (2, 1.0, 1), (4, 1.0, None)], "id int, a double, y int")
    out = sorted((r["id"], r["a"], r["y"]) for r in C.drop_duplicates(df, spec).collect())
    assert out == [(1, None, 1), (2, 1.0, 1), (4, 1.0, None)]
    rep = C.duplicate_report(df, spec).first()
    assert (rep["groups"], rep["surplus"], rep["complete_groups"]) == (1, 1, 0)


def test_block_sizes_and_partition_independence(spark):
    df = spark.createDataFrame([(i,) for i in range(20)], "id long")
    sizes = sorted(r["count"] for r in kfold_blocks(df, "id", 6).groupBy("block").count().collect())
    assert sizes == [3, 3, 3, 3, 4, 4]
    by_block = {r["block"]: r["count"] for r in kfold_blocks(df, "id", 6).groupBy("block").count().collect()}
    assert by_block[0] == 4 and by_block[1] == 4
    a = {r["id"]: r["block"] for r in kfold_blocks(df.repartition(1), "id", 6).collect()}
    b = {r["id"]: r["block"] for r in kfold_blocks(df.repartition(7), "id", 6).collect()}
    assert a == b


def test_rank_with_many_buckets_matches_single_bucket(spark):
    df = spark.createDataFrame([(i,) for i in range(300)], "id long")
    one = {r["id"]: r["_rank"] for r in hash_rank(df, "id").collect()}
    many = {r["id"]: r["_rank"] for r in hash_rank(df, "id", rows_per_bucket=16).collect()}
    assert one == many and sorted(one.values()) == list(range(300))


def test_ranked_rows_stay_divided(spark):
    """A table of blocks feeds long steps, so its rows must not meet in a task or two."""
    blocked = kfold_blocks(spark.range(200_000), "id", 6)
    assert blocked.select(F.spark_partition_id()).distinct().count() >= 4


def test_fold_plans():
    assert [t for _tr, t in outer_plan(6, 1 / 3)] == [[4, 5], [2, 3], [0, 1]]
    assert [t for _tr, t in fold_groups([0, 1, 2, 3], 1 / 4)] == [[3], [2], [1], [0]]
    rows = nested_plan()
    assert len({(r["outer_fold"], r["inner_fold"]) for r in rows}) == 12
    with pytest.raises(ValueError):
        fold_groups(range(3), 0.1)


def test_stratified_split_quota(spark):
    rows = [(i, 0) for i in range(70)] + [(100 + i, 1) for i in range(25)] + [(200 + i, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "id long, label int")
    out = stratified_split(df, "id", "label", 0.15)
    test = {r["label"]: r["count"] for r in out.where("role = 'test'").groupBy("label").count().collect()}
    assert sum(test.values()) == 15
    # floors 10, 3, 0 with remainders .5, .75, .75: the two largest remainders get one more (larger class first)
    assert test == {0: 10, 1: 4, 2: 1}


def test_metrics_with_a_class_never_predicted(spark):
    pairs = [(0, 0)] * 5 + [(0, 1), (1, 1), (1, 1), (1, 0), (2, 0)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    m = M.metric_table(df).first()
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["precision"] == pytest.approx(0.628571, abs=1e-6)
    assert m["recall"] == pytest.approx(0.7)
    assert m["f1"] == pytest.approx(0.661538, abs=1e-6)
    assert m["kappa"] == pytest.approx(0.387755, abs=1e-6)


def test_unknown_metric_is_rejected(spark):
    df = spark.createDataFrame([(0, 0, 0)], "fold int, label int, prediction int")
    with pytest.raises(ValueError):
        M.mean_fold_score(df, "fold", ["auc"])


def test_importance_selects_prefix_and_handles_zero_total(spark):
    scores = spark.createDataFrame([("a", 0, 1.0), ("b", 1, 9.0), ("c", 2, 0.0)], "feature string, pos int, f_score double")
    imp = {r["feature"]: r for r in FS.cumulative_importance(scores, 0.9).collect()}
    assert imp["b"]["selected"] and not imp["a"]["selected"] and imp["b"]["k"] == 1
    zero = spark.createDataFrame([("a", 0, 0.0), ("b", 1, 0.0)], "feature string, pos int, f_score double")
    assert all(r["selected"] for r in FS.cumulative_importance(zero, 0.95).collect())


def test_anova_constant_feature_scores_zero(spark):
    df = spark.createDataFrame([(1.0, 0), (1.0, 1), (1.0, 1)], "x double, label int")
    assert FS.anova_scores(df, ["x"], "label").first()["f_score"] == 0.0
    assert math.isfinite(FS.anova_scores(spark.createDataFrame([(1.0, 0), (2.0, 1), (3.0, 1)], "x double, label int"), ["x"], "label").first()["f_score"])


def test_nullify_keeps_limit_values(spark):
    df = spark.createDataFrame([(0.0, 2.0), (-0.1, 1.9), (None, None)], "a double, ph double")
    out = C.nullify_invalid(df, {"a": 0.0, "ph": 2.0}).collect()
    assert [(r["a"], r["ph"]) for r in out] == [(0.0, 2.0), (None, None), (None, None)]
