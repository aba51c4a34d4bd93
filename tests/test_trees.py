"""Trees against hand-worked cases and against the rules that each node must follow."""

import itertools
import json
import os
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from foldwise.operators import search, subtree
from foldwise.operators import tree as TR

ENTROPY = TR.TreeParams(criterion="entropy", candidates="observed")


def _bits(labels):
    share = np.array(list(Counter(labels.tolist()).values())) / len(labels)
    return -sum(share * np.log2(share))


def assert_tree_follows_rules(nodes, X, y, ids, max_depth=None, min_leaf=1):
    """Send all rows down the tree; at each node rank every legal split and expect the first one to be used."""
    reached = {"": np.full(len(y), True)}
    for path in sorted(nodes, key=len):
        feature, threshold, label, n = nodes[path]
        here = reached.pop(path)
        assert n == here.sum()
        assert label == min(set(y[here]), key=lambda v: (-(y[here] == v).sum(), ids[here & (y == v)].min()))
        ranked = []
        for f, t in {(f, t) for f in range(X.shape[1]) for t in X[here, f]}:
            sides = [here & (X[:, f] <= t), here & (X[:, f] > t)]
            if min(s.sum() for s in sides) >= min_leaf:
                ranked.append((round(sum(s.sum() * _bits(y[s]) for s in sides) / n - _bits(y[here]), 12), f, t))
        if len(set(y[here])) == 1 or len(path) == max_depth or not ranked:
            assert feature is None
        else:
            assert (feature, threshold) == min(ranked)[1:]
            reached |= {path + "L": here & (X[:, feature] <= threshold), path + "R": here & (X[:, feature] > threshold)}
    assert not reached


def _grow(spark, X, y, ids, params, tree="t"):
    rows = [(int(i), *[float(v) for v in x], int(l)) for i, x, l in zip(ids, X, y)]
    cols = [f"f{j}" for j in range(X.shape[1])]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in cols) + ", label int")
    prof = TR.profiles(df, F.lit(tree), cols, "label", "id")
    return TR.grow(prof, params, sorted(set(int(v) for v in y)))


def _as_dict(nodes):
    return {r["path"]: (r["feature"], r["threshold"], r["label"], r["n_rows"]) for r in nodes.collect()}


def lenses():
    """The 24 coded contact-lens rows: full product of the features, tear rate fastest."""
    X, y = [], []
    for a, p, s, t in itertools.product(range(3), range(2), range(2), range(2)):
        X.append((a, p, s, t))
        y.append(0 if t == 0 or (a, p, s) in {(1, 1, 1), (2, 0, 0), (2, 1, 1)} else 1 + s)
    return np.array(X, dtype=float), np.array(y), np.arange(1, 25)


def test_lens_trees_match_worked_example(spark):
    X, y, ids = lenses()
    free = _grow(spark, X, y, ids, ENTROPY, "free")
    s = TR.summary(free).first()
    assert (s["nodes"], s["leaves"], s["depth"]) == (13, 7, 3)
    assert json.loads(s["features_by_level"]) == {"0": [3], "1": [2], "2": [0, 1], "3": [1, 0]}
    assert s["leaf_labels"] == [0, 1, 0, 1, 2, 2, 0]
    limited = TR.apply_leaf_budget(_grow(spark, X, y, ids, TR.TreeParams(max_depth=10, min_leaf=2), "b"), 10)
    s2 = TR.summary(limited).first()
    assert (s2["nodes"], s2["leaves"], s2["depth"]) == (9, 5, 2)
    assert s2["leaf_labels"] == [0, 1, 0, 2, 0]
    rows = spark.createDataFrame([("b", [float(v) for v in x], int(l)) for x, l in zip(X, y)], "tree_id string, x array<double>, label int")
    hits = TR.route(rows, limited).where("label = prediction").count()
    assert hits == 22


def test_xor_and_soft_budget(spark):
    X = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], dtype=float)
    y = np.array([0, 1, 1, 0])
    nodes = _grow(spark, X, y, np.arange(4), ENTROPY)
    s = TR.summary(nodes).first()
    assert (s["nodes"], s["leaves"]) == (7, 4)
    cut = TR.summary(TR.apply_leaf_budget(nodes, 1)).first()
    assert (cut["nodes"], cut["leaves"]) == (5, 3)


def test_thresholds_observed_vs_midpoint(spark):
    X = np.array([[0.0], [2.0], [10.0], [12.0]])
    y = np.array([0, 0, 1, 1])
    ent = _as_dict(_grow(spark, X, y, np.arange(4), ENTROPY))
    assert ent[""][1] == 2.0
    gini = TR.TreeParams(criterion="gini", candidates="midpoint", majority_tie="label")
    assert _as_dict(_grow(spark, X, y, np.arange(4), gini))[""][1] == 6.0


@pytest.mark.parametrize("seed,max_depth,min_leaf", [(1, None, 1), (2, 3, 2), (3, None, 3)])
def test_matches_brute_force(spark, seed, max_depth, min_leaf):
    rng = np.random.default_rng(seed)
    X = rng.integers(0, 4, size=(60, 3)).astype(float)
    y = ((X[:, 0] + rng.integers(0, 3, 60)) % 3).astype(int)
    ids = rng.permutation(1000)[:60]
    got = _as_dict(_grow(spark, X, y, ids, TR.TreeParams(max_depth=max_depth, min_leaf=min_leaf)))
    assert_tree_follows_rules(got, X, y, ids, max_depth, min_leaf)


def test_depth_and_min_split_cuts_equal_direct_growth(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(80, 2))
    y = (X[:, 0] + 0.5 * rng.normal(size=80) > 0).astype(int)
    ids = np.arange(80)
    gini = dict(criterion="gini", candidates="midpoint", majority_tie="label")
    full = _grow(spark, X, y, ids, TR.TreeParams(**gini, max_depth=6))
    direct = _grow(spark, X, y, ids, TR.TreeParams(**gini, max_depth=2, min_split=20))
    cut = TR.cut(full, max_depth=2, min_split=20)
    assert _as_dict(cut) == _as_dict(direct)


def test_per_tree_leaf_sizes_match_brute_force(spark):
    """Trees of a leaf-size grid grown together equal each tree grown alone."""
    rng = np.random.default_rng(7)
    X = rng.integers(0, 5, size=(80, 3)).astype(float)
    y = ((X[:, 1] + rng.integers(0, 2, 80)) % 3).astype(int)
    ids = rng.permutation(1000)[:80]
    rows = [(int(i), *[float(v) for v in x], int(l)) for i, x, l in zip(ids, X, y)]
    cols = ["f0", "f1", "f2"]
    df = spark.createDataFrame(rows, "id long, f0 double, f1 double, f2 double, label int")
    leaves = [1, 2, 4]
    prof = TR.shared_profiles(df, TR.tree_list([(f"leaf={leaf}", leaf) for leaf in leaves]), cols, "label", "id")
    nodes = TR.grow(prof, TR.TreeParams(max_depth=4), [0, 1, 2])
    for leaf in leaves:
        got = _as_dict(nodes.where(F.col("tree_id") == f"leaf={leaf}"))
        assert_tree_follows_rules(got, X, y, ids, 4, leaf)


@pytest.mark.parametrize("setting,value", [("BROADCAST_ROWS", 1), ("RANGE_ROWS", 9), ("TASK_VALUES", 60)])
def test_ways_for_large_tables_give_the_same_trees(spark, monkeypatch, setting, value):
    """Joined node tables and running counts over value ranges change neither a tree nor a prediction."""
    rng = np.random.default_rng(11)
    df = spark.createDataFrame([(i, float(a), float(b), int(a + b > 1)) for i, (a, b) in enumerate(rng.normal(size=(90, 2)).round(1))], "id long, a double, b double, label int")
    prof = TR.shared_profiles(df, TR.tree_list([("one", 1), ("four", 4)]), ["a", "b"], "label", "id")
    params = TR.TreeParams(criterion="gini", candidates="midpoint", max_depth=4)
    rows = df.select("id", F.array("a", "b").alias("x"), F.explode(F.array(F.lit("one"), F.lit("four"))).alias("tree_id"))

    def outcome():
        nodes = TR.grow(prof, params, [0, 1])
        return sorted(map(str, nodes.collect())), sorted(map(str, TR.route(rows, nodes, trail=True).collect()))

    usual = outcome()
    assert len(usual[1]) == 180
    monkeypatch.setattr(TR, "TASK_VALUES", 0)
    monkeypatch.setattr(TR, setting, value)
    assert outcome() == usual


def test_nodes_split_level_by_level_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(TR, "TASK_VALUES", 0)
    test_matches_brute_force(spark, 1, None, 1)
    test_per_tree_leaf_sizes_match_brute_force(spark)


def test_deep_small_trees_take_no_more_jobs_than_flat_ones(spark, monkeypatch):
    """Nodes with few rows are finished within tasks, not by jobs for every level below them."""
    cuts, cut_lineage = [], TR.cut_lineage
    monkeypatch.setattr(TR, "cut_lineage", lambda df: cuts.append(1) or cut_lineage(df))
    x = np.arange(40.0).reshape(-1, 1)
    used = []
    for max_depth in (1, 9):
        cuts.clear()
        nodes = _grow(spark, x, np.arange(40) % 2, np.arange(40), TR.TreeParams(max_depth=max_depth))
        used.append(len(cuts))
    assert nodes.agg(F.max("depth")).first()[0] == 9
    assert used[0] == used[1]


def test_predictions_counted_by_leaf_equal_those_counted_by_row(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(a), float(b), int(a + b > 6), i % 3) for i, (a, b) in enumerate(rng.integers(0, 8, size=(150, 2)))]
    df = spark.createDataFrame(rows, "sample_id long, a double, b double, label int, block int")
    family = search.CartFamily([(1, 2), (1, 20), (5, 30)], [1, 2, 5])
    asked = df, ["a", "b"], [search.FoldSpec(0, (0, 1), (2,)), search.FoldSpec(1, (0, 2), (1,))], family.configs()
    counted = sorted(map(tuple, family.confusion(*asked).select("fold_id", "config_idx", "label", "prediction", "cnt").collect()))
    by_row = family.predict(*asked).groupBy("fold_id", "config_idx", "label", "prediction").count()
    assert counted == sorted(map(tuple, by_row.collect()))


def test_value_ranges_take_a_sketch_as_fine_as_the_ranges(spark, monkeypatch):
    """Few ranges need a coarse sketch only; fine ones are slow to merge on large tables."""
    asked, sketch = [], TR.F.percentile_approx
    monkeypatch.setattr(TR, "RANGE_ROWS", 250)
    monkeypatch.setattr(TR.F, "percentile_approx", lambda x, shares, accuracy: asked.append(accuracy) or sketch(x, shares, accuracy))
    (bounds,) = TR.value_ranges(spark.range(1000).selectExpr("array(double(id)) AS x"), 1000)
    assert bounds == pytest.approx([250, 500, 750], abs=50)
    assert asked == [40]


def test_task_code_runs_without_the_package(tmp_path):
    """Workers may not have the package installed."""
    code = "import pickle, sys; best, cells = pickle.load(sys.stdin.buffer); print(best.__name__, cells.__name__)"
    shipped = cloudpickle.dumps((subtree.grow_below, TR._cells))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], input=shipped, capture_output=True, cwd=tmp_path, env=env)
    assert done.stdout.split() == [b"grow_below", b"_cells"], done.stderr.decode()
