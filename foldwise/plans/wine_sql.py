"""Reference SQL (DuckDB dialect) stating what the wine jobs return.

Views carry the raw table names.  The statements are assembled from the feature list
so each one spells out every column; tests run them next to the Spark jobs.
"""

from __future__ import annotations

from foldwise.plans.wine_tables import WINE_FEATURES, WINE_LIMITS

_F = list(WINE_FEATURES)


def _cols(fmt: str, sep: str = ", ") -> str:
    return sep.join(fmt.format(c=c) for c in _F)


def _void(c: str) -> str:
    if c in WINE_LIMITS:
        return f"CASE WHEN {c} < {WINE_LIMITS[c]} THEN NULL ELSE {c} END AS {c}"
    return c


_NULLS12 = " + ".join([f"({c} IS NULL)::INT" for c in _F] + ["(quality IS NULL)::INT"])

_OUTLIER = " OR ".join(
    f"coalesce(v.{c} < f.{c}_q1 - 1.5 * (f.{c}_q3 - f.{c}_q1) OR v.{c} > f.{c}_q3 + 1.5 * (f.{c}_q3 - f.{c}_q1), false)" for c in _F
)

# Stages of the cleaning, as common table expressions.
CLEANING_CTES = f"""
raw AS (
  SELECT sample_id, {_cols("CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")}, quality FROM wine_samples
),
dedup AS (
  SELECT min(sample_id) AS sample_id, {_cols("{c}")}, quality FROM raw GROUP BY {_cols("{c}")}, quality
),
voided AS (
  SELECT sample_id, {", ".join(_void(c) for c in _F)}, quality FROM dedup
),
fences AS (
  SELECT {_cols("quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3")} FROM voided
),
no_outliers AS (
  SELECT v.* FROM voided v CROSS JOIN fences f WHERE NOT ({_OUTLIER})
),
labelled AS (SELECT * FROM no_outliers WHERE quality IS NOT NULL),
dense AS (SELECT * FROM labelled WHERE ({_NULLS12}) / 12.0 <= 0.15),
medians AS (SELECT {_cols("quantile_cont({c}, 0.5) AS {c}_m")} FROM dense),
imputed AS (
  SELECT d.sample_id, {_cols("coalesce(d.{c}, m.{c}_m) AS {c}")}, d.quality FROM dense d CROSS JOIN medians m
),
cleaned AS (
  SELECT sample_id, {_cols("{c}")}, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label FROM imputed
)"""

WINE_CLEAN_TABLE_SQL = f"WITH {CLEANING_CTES} SELECT * FROM cleaned"

DUPLICATE_REPORT_SQL = f"""
WITH {CLEANING_CTES},
g AS (SELECT count(*) AS cnt, bool_and(true) AS t, ({" AND ".join(f"{c} IS NOT NULL" for c in _F)} AND quality IS NOT NULL) AS complete
      FROM raw GROUP BY {_cols("{c}")}, quality)
SELECT sum(cnt)::BIGINT AS n_rows,
       count(*) FILTER (WHERE cnt > 1)::BIGINT AS groups,
       coalesce(sum(cnt - 1) FILTER (WHERE cnt > 1), 0)::BIGINT AS surplus,
       count(*) FILTER (WHERE cnt > 1 AND complete)::BIGINT AS complete_groups,
       coalesce(sum(cnt - 1) FILTER (WHERE cnt > 1 AND complete), 0)::BIGINT AS complete_surplus
FROM g"""

DROP_DUPLICATES_SQL = f"WITH {CLEANING_CTES} SELECT * FROM dedup"

NULLIFY_INVALID_SQL = f"WITH {CLEANING_CTES} SELECT sample_id, {', '.join(_void(c) for c in _F)}, quality FROM raw"

INVALID_REPORT_SQL = (
    f"WITH {CLEANING_CTES} "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {WINE_LIMITS[c]}::DOUBLE AS lower_limit, count(*) FILTER (WHERE {c} < {WINE_LIMITS[c]})::BIGINT AS n_invalid FROM dedup"
        for c in _F
        if c in WINE_LIMITS
    )
    + " UNION ALL SELECT '*', NULL::DOUBLE, count(*) FILTER (WHERE "
    + " OR ".join(f"coalesce({c} < {WINE_LIMITS[c]}, false)" for c in _F if c in WINE_LIMITS)
    + ")::BIGINT FROM dedup"
)

IQR_FENCES_SQL = f"WITH {CLEANING_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}_q1 AS q1, {c}_q3 AS q3, {c}_q3 - {c}_q1 AS iqr, "
    f"{c}_q1 - 1.5 * ({c}_q3 - {c}_q1) AS lower, {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) AS upper FROM fences"
    for c in _F
)

OUTLIER_MASK_SQL = f"WITH {CLEANING_CTES} " + " UNION ALL ".join(
    f"SELECT v.sample_id, '{c}' AS feature, v.{c} AS value, "
    f"CASE WHEN v.{c} < f.{c}_q1 - 1.5 * (f.{c}_q3 - f.{c}_q1) THEN 'low' ELSE 'high' END AS side "
    f"FROM voided v CROSS JOIN fences f WHERE v.{c} < f.{c}_q1 - 1.5 * (f.{c}_q3 - f.{c}_q1) OR v.{c} > f.{c}_q3 + 1.5 * (f.{c}_q3 - f.{c}_q1)"
    for c in _F
)

OUTLIER_REPORT_SQL = f"""
WITH {CLEANING_CTES}, mask AS ({OUTLIER_MASK_SQL.split(CLEANING_CTES, 1)[1].strip()}),
counts AS (SELECT feature, count(*) AS n FROM mask GROUP BY feature),
feats AS (SELECT unnest([{", ".join(f"'{c}'" for c in _F)}]) AS feature)
SELECT feats.feature, coalesce(counts.n, 0)::BIGINT AS n_outliers,
       (SELECT count(*) FROM voided)::BIGINT AS rows_before, (SELECT count(*) FROM no_outliers)::BIGINT AS rows_after
FROM feats LEFT JOIN counts USING (feature)"""

DROP_OUTLIERS_SQL = f"WITH {CLEANING_CTES} SELECT * FROM no_outliers"
DROP_UNLABELLED_SQL = f"WITH {CLEANING_CTES} SELECT * FROM labelled"
DROP_SPARSE_ROWS_SQL = f"WITH {CLEANING_CTES} SELECT * FROM dense"
IMPUTE_MEDIAN_SQL = f"WITH {CLEANING_CTES} SELECT * FROM imputed"
DROP_INCOMPLETE_SQL = f"WITH {CLEANING_CTES} SELECT * FROM dense WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _F)} AND quality IS NOT NULL"

MISSING_REPORT_SQL = f"""
WITH {CLEANING_CTES}
SELECT count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE quality IS NULL)::BIGINT AS unlabelled,
       count(*) FILTER (WHERE quality IS NOT NULL AND ({_NULLS12}) / 12.0 > 0.15)::BIGINT AS sparse,
       count(*) FILTER (WHERE quality IS NOT NULL AND ({" + ".join(f"({c} IS NULL)::INT" for c in _F)}) = 1)::BIGINT AS imputable,
       (count(*) - count(*) FILTER (WHERE quality IS NULL) - count(*) FILTER (WHERE quality IS NOT NULL AND ({_NULLS12}) / 12.0 > 0.15))::BIGINT AS rows_out
FROM no_outliers"""

HOLDOUT_CTES = f"""
test_raw AS (
  SELECT holdout_id, {_cols("CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")}, quality FROM wine_holdout
),
test_voided AS (SELECT holdout_id, {", ".join(_void(c) for c in _F)}, quality FROM test_raw),
test_dense AS (
  SELECT * FROM test_voided WHERE quality IS NOT NULL AND ({_NULLS12}) / 12.0 <= 0.15
),
test_imputed AS (
  SELECT t.holdout_id, {_cols("coalesce(t.{c}, m.{c}_m) AS {c}")}, t.quality FROM test_dense t CROSS JOIN medians m
)"""

IMPUTE_FROM_TRAIN_SQL = f"WITH {CLEANING_CTES}, {HOLDOUT_CTES} SELECT * FROM test_imputed"

CLEAN_TRAIN_TEST_SQL = f"""
WITH {CLEANING_CTES}, {HOLDOUT_CTES}
SELECT 'train' AS role, sample_id AS row_id, {_cols("{c}")}, label FROM cleaned
UNION ALL
SELECT 'test', holdout_id, {_cols("{c}")}, CASE WHEN quality >= 7 THEN 1 ELSE 0 END FROM test_imputed"""

BINARIZE_LABEL_SQL = "SELECT sample_id, quality, CASE WHEN quality >= 7 THEN 1 WHEN quality < 7 THEN 0 END AS label FROM wine_samples"

SELECT_FEATURES_SQL = f"SELECT sample_id, {_cols('CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}')}, quality FROM wine_samples"

CLASS_DISTRIBUTION_SQL = """
SELECT quality, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM wine_samples) AS share
FROM wine_samples GROUP BY quality"""

CLASS_SLICE_SQL = f"WITH {CLEANING_CTES} SELECT sample_id, alcohol, density FROM cleaned WHERE label = 1"

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INT AS n_columns"
    for t in ["wine_samples", "wine_holdout", "lens_exams", "abalone_specimens", "car_evaluations", "mushroom_specimens", "code_maps"]
)

HEAD_TAIL_SQL = f"""
WITH r AS (SELECT sample_id, lab_code, {_cols("CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")}, quality FROM wine_samples),
h AS (SELECT * FROM r ORDER BY sample_id LIMIT 5),
t AS (SELECT * FROM r ORDER BY sample_id DESC LIMIT 5)
SELECT 'head' AS which_end, row_number() OVER (ORDER BY sample_id)::INT AS pos, * FROM h
UNION ALL
SELECT 'tail', row_number() OVER (ORDER BY sample_id)::INT, * FROM t"""

_ANOVA_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS pos, label, count(*) AS n_c, avg({c}) AS m, var_pop({c}) AS v FROM cleaned GROUP BY label"
    for i, c in enumerate(_F)
)

ANOVA_CTES = f"""
per_class AS ({_ANOVA_PARTS}),
tot AS (SELECT feature, sum(n_c) AS N, count(*) AS K, sum(n_c * m) / sum(n_c) AS grand FROM per_class GROUP BY feature),
ss AS (
  SELECT p.feature, min(p.pos) AS pos, sum(p.n_c * (p.m - t.grand) ^ 2) AS ss_between, sum(p.n_c * p.v) AS ss_within,
         min(t.N) AS N, min(t.K) AS K
  FROM per_class p JOIN tot t USING (feature) GROUP BY p.feature
),
scores AS (
  SELECT feature, pos, ss_between, ss_within,
         CASE WHEN K >= 2 AND ss_within > 0 AND N > K THEN (ss_between / (K - 1)) / (ss_within / (N - K)) ELSE 0.0 END AS f_score
  FROM ss
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY f_score DESC, pos) AS score_rank,
         sum(f_score) OVER () AS total,
         CASE WHEN sum(f_score) OVER () > 0 THEN f_score / sum(f_score) OVER () ELSE 0.0 END AS share,
         CASE WHEN sum(f_score) OVER () > 0
              THEN sum(f_score) OVER (ORDER BY f_score DESC, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(f_score) OVER ()
              ELSE 0.0 END AS cumulative_share
  FROM scores
),
kk AS (SELECT coalesce(min(score_rank) FILTER (WHERE cumulative_share >= 0.95 AND total > 0), count(*)) AS k FROM ranked)"""

ANOVA_SCORES_SQL = f"WITH {CLEANING_CTES}, {ANOVA_CTES} SELECT feature, ss_between, ss_within, f_score FROM scores"

WINE_FEATURE_IMPORTANCE_SQL = f"""
WITH {CLEANING_CTES}, {ANOVA_CTES}
SELECT feature, f_score, score_rank::INT AS score_rank, cumulative_share, score_rank <= kk.k AS selected
FROM ranked CROSS JOIN kk"""

CUMULATIVE_IMPORTANCE_SQL = f"""
WITH {CLEANING_CTES}, {ANOVA_CTES}
SELECT feature, score_rank::INT AS score_rank, share, cumulative_share, kk.k::INT AS k FROM ranked CROSS JOIN kk"""
