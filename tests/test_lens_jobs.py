"""Contact-lens jobs on five hand-worked exams, one of them sent twice and one with an unreadable category."""

import pytest

from foldwise.plans import lens

CODES = {
    "age_group": ["young", "pre-presbyopic", "presbyopic"],
    "prescription": ["myope", "hypermetrope"],
    "astigmatic": ["no", "yes"],
    "tear_rate": ["reduced", "normal"],
    "lens_type": ["no lenses", "soft", "hard"],
}
#: exam, clinic, then the codes of the columns above.
CODED = {1: ("CL-A", 0, 0, 0, 0, 0), 2: ("CL-A", 0, 0, 0, 1, 1), 3: ("CL-B", 0, 0, 1, 1, 2), 4: ("CL-B", 2, 0, 0, 1, 1)}
EVEN, UNEVEN = 1.0, 0.9182958340544896


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("lens")
    maps = [("lens_exams", c, v, i) for c, values in CODES.items() for i, v in enumerate(values)]
    spark.createDataFrame(maps, "table_name string, column_name string, category string, code int").write.parquet(f"{folder}/code_maps.parquet")
    text = [(exam, clinic, *[values[i] for values, i in zip(CODES.values(), codes)]) for exam, (clinic, *codes) in CODED.items()]
    text += [text[3], (5, "CL-B", "?", "myope", "no", "normal", "soft")]
    text[1] = (2, "CL-A", " Young", "MYOPE ", "no", "normal", "Soft")
    exams = spark.createDataFrame(text, "exam_id long, clinic_code string, " + ", ".join(f"{c} string" for c in CODES))
    exams.selectExpr("*", "date'2024-01-01' AS exam_date").write.parquet(f"{folder}/lens_exams.parquet")
    return str(folder)


def _rows(df, digits=9):
    return {tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_categories_become_codes(spark, tables):
    got = sorted(map(tuple, lens.encode_categories_job(spark, tables).collect()))
    want = [(exam, *codes) for exam, (_, *codes) in CODED.items()]
    assert got == [*want, want[3], (5, None, 0, 0, 1, 1)]


def test_label_statistics(spark, tables):
    assert _rows(lens.label_entropy(spark, tables)) == {("CL-A", 2, EVEN), ("CL-B", 2, EVEN), ("*", 4, 1.5)}
    assert _rows(lens.majority_label(spark, tables)) == {("CL-A", 0, 1), ("CL-B", 2, 1), ("*", 1, 2)}
    assert _rows(lens.leave_one_out_splits(spark, tables)) == {(1, 0, 3), (2, 1, 3), (3, 2, 3), (4, 1, 3)}
    assert _rows(lens.threshold_partition(spark, tables)) == {(1, 0, "L"), (2, 0, "L"), (3, 0, "L"), (4, 2, "R")}


def test_root_splits(spark, tables):
    one_apart = round(1.5 - 0.75 * UNEVEN, 9)
    third = round(1.5 - 0.75 * 1.584962500721156, 9)
    want = {(0, 0.0, 3, 1, third), (0, 2.0, 4, 0, 0.0), (1, 0.0, 4, 0, 0.0), (2, 0.0, 3, 1, one_apart), (2, 1.0, 4, 0, 0.0), (3, 0.0, 1, 3, one_apart), (3, 1.0, 4, 0, 0.0)}
    assert _rows(lens.information_gain(spark, tables)) == want
    assert _rows(lens.best_split(spark, tables)) == {(1, 2, 0.0, one_apart), (2, None, None, None), (3, None, None, None)}


def test_both_trees_on_their_own_rows(spark, tables):
    got = {(r.setting, r.exam_id): (r.label, r.prediction, r.correct) for r in lens.lens_tree_training_report(spark, tables).collect()}
    labels = {exam: codes[-1] for exam, codes in CODED.items()}
    want = {("unrestricted", e): (y, y, True) for e, y in labels.items()} | {("budget", e): (y, 1, y == 1) for e, y in labels.items()}
    assert got == want


def test_depth_curve(spark, tables):
    """Two splits tell the four exams apart; the deepest tree agrees with the leave-one-out job."""
    got = {r["max_depth"]: r for r in lens.lens_tree_depth_curve(spark, tables).collect()}
    assert [got[d]["train_accuracy"] for d in range(6)] == [0.5, 0.75, 1.0, 1.0, 1.0, 1.0]
    alone = [r["correct"] for r in lens.lens_tree_leave_one_out(spark, tables).collect()]
    assert got[5]["loo_accuracy"] == sum(alone) / 4
    assert [d for d in range(6) if got[d]["best"]] == [max(range(6), key=lambda d: (got[d]["loo_accuracy"], -d))]
