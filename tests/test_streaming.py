"""Streaming jobs: several deliveries, restarts, and replayed batches end in the batch results."""

import os

from pyspark.sql import functions as F

from salesframe.operators.quality import latest_rows
from salesframe.operators.returns import return_flags_by_order
from salesframe.operators.sales import monthly_revenue
from salesframe.operators.staging import ORDER_SCHEMA, typed_scan
from salesframe.streaming import jobs
from salesframe.streaming.batches import store_batch
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def _deliveries(df, folder, parts):
    """Write ``df`` as ``parts`` separate files (deliveries) under ``folder``."""
    df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition(parts, "_part") \
        .drop("_part").write.mode("overwrite").parquet(folder)


def _stream(spark, folder, schema, files_per_batch=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _split_inbox(spark, df, workdir, parts):
    """Deliveries as files; the first half land before the first run, the rest before the restart."""
    staged = f"{workdir}/staged"
    _deliveries(df, staged, parts)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    inbox = f"{workdir}/inbox"
    os.makedirs(inbox)
    half = len(files) // 2
    for f in files[:half]:
        os.link(f"{staged}/{f}", f"{inbox}/{f}")
    return inbox, files[half:], staged


def _land_rest(inbox, rest, staged):
    for f in rest:
        os.link(f"{staged}/{f}", f"{inbox}/{f}")


def test_upsert_with_restart(spark, workdir):
    lines = spark.read.parquet(f"{data_dir('odd')}/order_lines.parquet")
    inbox, rest, staged = _split_inbox(spark, lines, workdir, 6)
    target, progress = f"{workdir}/current", f"{workdir}/progress"
    jobs.upsert_order_lines(_stream(spark, inbox, lines.schema), target, progress).awaitTermination()
    _land_rest(inbox, rest, staged)
    jobs.upsert_order_lines(_stream(spark, inbox, lines.schema), target, progress).awaitTermination()
    got = jobs.current_order_lines(spark, target, lines.schema)
    expected = latest_rows(lines)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_replayed_batch_replaces_only_itself(spark, workdir):
    marks = spark.read.parquet(f"{data_dir('odd')}/return_marks.parquet")
    target = f"{workdir}/t"
    for batch in (0, 1, 1):
        store_batch(return_flags_by_order(marks).drop("returned"), target, batch)
    assert_same_rows(jobs.return_flags_so_far(spark, target).collect(), return_flags_by_order(marks.unionAll(marks)).collect())


def test_monthly_revenue_stream_with_restart(spark, workdir):
    lines = spark.read.parquet(f"{data_dir('odd')}/order_lines.parquet")
    inbox, rest, staged = _split_inbox(spark, lines, workdir, 4)
    target, progress = f"{workdir}/monthly", f"{workdir}/progress"
    jobs.keep_monthly_revenue(_stream(spark, inbox, lines.schema), target, progress).awaitTermination()
    _land_rest(inbox, rest, staged)
    jobs.keep_monthly_revenue(_stream(spark, inbox, lines.schema), target, progress).awaitTermination()
    got = jobs.monthly_revenue_so_far(spark, target)
    assert_same_rows(got.collect(), monthly_revenue(lines).collect())


def test_return_flags_stream_with_restart(spark, workdir):
    marks = spark.read.parquet(f"{data_dir('odd')}/return_marks.parquet")
    inbox, rest, staged = _split_inbox(spark, marks, workdir, 4)
    target, progress = f"{workdir}/flags", f"{workdir}/progress"
    jobs.keep_return_flags(_stream(spark, inbox, marks.schema), target, progress).awaitTermination()
    _land_rest(inbox, rest, staged)
    jobs.keep_return_flags(_stream(spark, inbox, marks.schema), target, progress).awaitTermination()
    assert_same_rows(jobs.return_flags_so_far(spark, target).collect(), return_flags_by_order(marks).collect())


def test_landing_stream_loads_each_file_once(spark, workdir):
    staged_lines = spark.read.parquet(f"{data_dir('sf0.1')}/staged_csv_lines.parquet")
    inbox = f"{workdir}/inbox"
    # one landed file per delivery: each file's lines travel together
    staged_lines.repartition(4, "file_name").write.parquet(inbox)
    target, progress = f"{workdir}/landed", f"{workdir}/progress"
    jobs.load_landed_orders(_stream(spark, inbox, staged_lines.schema), target, progress).awaitTermination()
    jobs.load_landed_orders(_stream(spark, inbox, staged_lines.schema), target, progress).awaitTermination()
    got = jobs.landed_orders(spark, target)
    expected, bad = typed_scan(staged_lines, "orders.csv", ORDER_SCHEMA)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    failed = spark.read.parquet(f"{target}/failed_files").select("file_name").distinct().collect()
    assert {r.file_name for r in failed} == {r.file_name for r in bad.select("file_name").distinct().collect()}
