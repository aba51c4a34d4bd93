"""Wine cleaning and feature jobs against their reference SQL, on the small tables."""

import pytest

from foldwise.plans import wine, wine_sql
from tests.helpers import assert_same_rows

CASES = [
    ("wine_clean_table", wine_sql.WINE_CLEAN_TABLE_SQL),
    ("wine_feature_importance", wine_sql.WINE_FEATURE_IMPORTANCE_SQL),
    ("duplicate_report", wine_sql.DUPLICATE_REPORT_SQL),
    ("drop_duplicates", wine_sql.DROP_DUPLICATES_SQL),
    ("nullify_invalid", wine_sql.NULLIFY_INVALID_SQL),
    ("invalid_report", wine_sql.INVALID_REPORT_SQL),
    ("iqr_fences", wine_sql.IQR_FENCES_SQL),
    ("outlier_mask", wine_sql.OUTLIER_MASK_SQL),
    ("drop_outliers", wine_sql.DROP_OUTLIERS_SQL),
    ("outlier_report", wine_sql.OUTLIER_REPORT_SQL),
    ("drop_unlabelled", wine_sql.DROP_UNLABELLED_SQL),
    ("drop_sparse_rows", wine_sql.DROP_SPARSE_ROWS_SQL),
    ("impute_median", wine_sql.IMPUTE_MEDIAN_SQL),
    ("drop_incomplete", wine_sql.DROP_INCOMPLETE_SQL),
    ("missing_report", wine_sql.MISSING_REPORT_SQL),
    ("impute_from_train", wine_sql.IMPUTE_FROM_TRAIN_SQL),
    ("clean_train_test", wine_sql.CLEAN_TRAIN_TEST_SQL),
    ("class_distribution", wine_sql.CLASS_DISTRIBUTION_SQL),
    ("table_shape", wine_sql.TABLE_SHAPE_SQL),
    ("head_tail", wine_sql.HEAD_TAIL_SQL),
    ("select_features", wine_sql.SELECT_FEATURES_SQL),
    ("class_slice", wine_sql.CLASS_SLICE_SQL),
    ("binarize_label", wine_sql.BINARIZE_LABEL_SQL),
    ("anova_scores", wine_sql.ANOVA_SCORES_SQL),
    ("cumulative_importance", wine_sql.CUMULATIVE_IMPORTANCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_wine_job_matches_sql(spark, duck, data_root, name, sql):
    con = duck("sf0.001")
    expected = con.execute(sql).fetchdf()
    got = getattr(wine, name)(spark, str(data_root / "sf0.001"))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", ["wine_clean_table", "wine_feature_importance", "boxplot_stats"])
def test_odd_tables_run(spark, data_root, name):
    """The copy with nulls, repeated rows and repeated keys goes through the same jobs."""
    got = getattr(wine, name)(spark, str(data_root / "odd")) if (data_root / "odd").exists() else None
    if got is not None:
        assert got.count() > 0
