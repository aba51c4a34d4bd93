"""Cases in which rows were once lost or ties went to the wrong configuration."""

import shutil

import numpy as np
import pytest

from foldwise.operators import metrics as M
from foldwise.operators import search as S
from foldwise.plans import wine


def test_approximate_medians_keep_the_same_rows(spark, data_root):
    folder = str(data_root / "sf0.001")
    ids = lambda df: sorted(r.sample_id for r in df.select("sample_id").collect())
    assert ids(wine.impute_median_approx(spark, folder)) == ids(wine.drop_sparse_rows(spark, folder))


def test_equal_configurations_go_to_the_first(spark):
    class Same:
        """Predicts the same labels for every configuration."""

        def configs(self):
            return [{"config_idx": i} for i in range(12)]

        def predict(self, blocked, features, folds, configs):
            rows = [(f.fold_id, c["config_idx"]) for f in folds for c in configs]
            plan = spark.createDataFrame(rows, "fold_id int, config_idx int")
            return blocked.join(plan.repartition(7)).selectExpr("fold_id", "config_idx", "label", "cast(sample_id % 3 = fold_id % 3 as int) prediction")

    blocked = spark.range(90).selectExpr("id sample_id", "cast(id % 6 as int) block", "cast(id % 2 as int) label")
    best = S.grid(Same(), blocked, []).where("best").collect()
    assert [r.config_idx for r in best] == [0, 0, 0]


def test_metrics_match_counts_by_hand(spark):
    pairs = [(0, 0)] * 5 + [(0, 1)] * 2 + [(1, 1)] * 3 + [(2, 0)]
    got = M.metric_table(spark.createDataFrame(pairs, "label int, prediction int")).first()
    assert got.n == 11 and got.accuracy == pytest.approx(8 / 11) and got.recall == pytest.approx(8 / 11)
    assert got.precision == pytest.approx((7 * 5 / 6 + 3 * 3 / 5) / 11)
    assert np.isfinite(got.kappa)
