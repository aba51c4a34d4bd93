"""CSV files with unreadable lines."""

import pytest
from pyspark.sql import types as T

from foldwise.plans.wine import csv_measurements
from foldwise.plans.wine_tables import SAMPLES
from foldwise.sources.tables import UNREADABLE, SchemaMismatch, read_csv

SCHEMA = T.StructType([T.StructField("sample_id", T.LongType()), T.StructField("citric_acid", T.DoubleType()), T.StructField("quality", T.IntegerType())])


def _write(folder, *files):
    folder.mkdir()
    for i, text in enumerate(files):
        (folder / f"{i}.csv").write_text(text)
    return str(folder)


def test_unreadable_lines_keep_their_text(spark, tmp_path):
    """Deliberately damaged lines, made up for the test."""
    path = _write(
        tmp_path / "in",
        "sample_id,citric acid,quality\n1,0.1,5\n1,0.1,5\n2,,\n3,n/a,6\n4,0.30000000000000004,six\n",
        "sample_id,citric acid,quality\n5,NaN,7\n6,0.5\n7,0.5,7,8\n,,\n",
        "sample_id,citric acid,quality\n",
    )
    got = read_csv(spark, path, SCHEMA).collect()
    good = [tuple(r)[:3] for r in got if r[UNREADABLE] is None]
    assert sorted(good, key=str) == sorted([(1, 0.1, 5), (1, 0.1, 5), (2, None, None), (5, None, 7), (None, None, None)], key=str)
    assert sorted(r[UNREADABLE] for r in got if r[UNREADABLE] is not None) == ["3,n/a,6", "4,0.30000000000000004,six", "6,0.5", "7,0.5,7,8"]


def test_missing_heading_is_an_error(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="quality"):
        read_csv(spark, _write(tmp_path / "in", "sample_id,citric acid\n1,2\n"), SCHEMA)


def test_measurements_from_files(spark, tmp_path):
    names = ["pH" if c == "ph" else c if c == "sample_id" else c.replace("_", " ") for c in SAMPLES.columns]
    lines = [",".join(names), ",".join(["9", *["0.25"] * 11, "7"]), ",".join(["10", *["0.25"] * 10, "n/a", "7"])]
    got = csv_measurements(spark, _write(tmp_path / "in", "\n".join(lines)))
    assert got.columns == SAMPLES.columns and [tuple(r) for r in got.collect()] == [(9, *[0.25] * 11, 7)]
