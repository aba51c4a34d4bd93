"""kNN, logistic regression and perceptrons against brute-force or baseline checks (made-up data)."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from foldwise.operators import metrics as M
from foldwise.plans import wine_models


def _frame(spark, X, y, ids, block=None):
    rows = [(int(i), *[float(v) for v in x], int(l), int(b)) for i, x, l, b in zip(ids, X, y, block if block is not None else [0] * len(y))]
    cols = [f"f{j}" for j in range(X.shape[1])]
    return spark.createDataFrame(rows, "sample_id long, " + ", ".join(f"{c} double" for c in cols) + ", label int, block int"), cols


def test_cutoffs_by_hand(spark):
    rows = [(0.8, 1, 3), (0.8, 0, 1), (0.5, 1, 1), (0.5, 0, 3), (0.0, 0, 2)]
    table = M.cutoff_table(spark.createDataFrame(rows, "share double, label int, n long"), "n").orderBy("cutoff_rank").collect()
    assert [tuple(r)[:6] for r in table] == [(1, 0.8, 4, 3, 0.75, 0.75), (2, 0.5, 8, 4, 0.5, 1.0), (3, 0.0, 10, 4, 0.4, 1.0)]
    assert [r["best"] for r in table] == [True, False, False]
    assert table[1]["f1"] == 8 / 12
    none_good = M.cutoff_table(spark.createDataFrame([(0.3, 0, 2)], "share double, label int, n long"), "n").first()
    assert (none_good["recall"], none_good["f1"], none_good["best"]) == (None, 0.0, True)


def test_families_share_one_prepared_table(monkeypatch):
    prepared = []
    monkeypatch.setattr(wine_models, "blocked_wine", lambda *a: prepared.append(a) or ("table", ["x"]))
    monkeypatch.setattr(wine_models.S, "nested", lambda family, blocked, features: [{"chosen": True, "config": (family.name, blocked)}])
    chosen = wine_models.chosen_configs(None, "tables")
    assert {name: config for name, (_, config) in chosen.items()} == {name: (name, "table") for name in ("knn", "logistic", "cart", "mlp")}
    assert len(prepared) == 1
