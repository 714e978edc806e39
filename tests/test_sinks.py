"""Writers: exact CSV round trip, whole-table replacement, quarantine splits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from salesframe.sources import csv_io
from salesframe.sources.csv_io import read_csv, write_csv
from tests.conftest import data_dir


def test_csv_round_trip_is_exact(spark, workdir):
    lines = spark.read.parquet(f"{data_dir('odd')}/order_lines.parquet")
    back = read_csv(spark, write_csv(lines, workdir, "order_lines"), lines.schema)
    assert back.schema == lines.schema
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_csv_round_trip_keeps_awkward_text(spark, workdir):
    # Made-up values: commas, quotes, edge spaces, non-ASCII letters, empty text and NULL.
    rows = [("a,b", ' "q" ', "Größe", "", None, 1.0 / 3, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
            (None, "x\ny", "  ", "é", "z", -0.0, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f double, t timestamp")
    back = read_csv(spark, write_csv(df, workdir, "awkward"), df.schema, multi_line=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_files_hold_a_bounded_number_of_rows(spark, workdir, monkeypatch):
    monkeypatch.setattr(csv_io, "FILE_ROWS", 10)
    df = spark.range(0, 25, 1, 1)
    back = read_csv(spark, write_csv(df, workdir, "t"), df.schema, multi_line=True)
    assert sorted(r.id for r in back.collect()) == list(range(25))
    assert len(back.inputFiles()) == 3


def test_export_replaces_earlier_export(spark, workdir):
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    write_csv(df, workdir, "t")
    write_csv(df.limit(2), workdir, "t")
    assert read_csv(spark, f"{workdir}/t", df.schema).count() == 2


def test_latest_rows_keep_null_keys_and_versions(spark):
    from salesframe.operators.quality import latest_rows

    rows = [(1, 1, "old", None), (1, 3, None, "new"), (1, 3, None, "new"), (1, None, "undated", "x"), (2, None, "undated", "x"),
            (None, 1, "old", "x"), (None, 2, "new", None), (3, 1, None, None)]
    found = latest_rows(spark.createDataFrame(rows, "row_id long, loaded_at int, a string, b string"))
    assert found.columns == ["row_id", "loaded_at", "a", "b"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 3, None, "new"), (2, None, None, None), (None, 2, "new", None), (3, 1, None, None)], key=str)
    assert latest_rows(spark.createDataFrame([], "loaded_at int, row_id long")).collect() == []
