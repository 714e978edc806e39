"""Streaming jobs run over a folder of store tables until every available file is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.session import fresh_dir
from salesframe.sources.tables import table_stream
from salesframe.streaming import jobs


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_order_lines_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stream the order lines into a current-lines table keyed by row id; returns that table."""
    target = target or fresh_dir(spark, "order_lines_stream")
    stream = table_stream(spark, tables_dir, "order_lines")
    _run(jobs.upsert_order_lines(stream, f"{target}/table", f"{target}/_progress"))
    return jobs.current_order_lines(spark, f"{target}/table", stream.schema)


def stream_monthly_revenue(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stream the order lines into a monthly revenue table; returns that table."""
    target = target or fresh_dir(spark, "monthly_revenue_stream")
    _run(jobs.keep_monthly_revenue(table_stream(spark, tables_dir, "order_lines"), f"{target}/table",
                                   f"{target}/_progress"))
    return jobs.monthly_revenue_so_far(spark, f"{target}/table")


def stream_return_flags(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stream the return records into a per-order flag table; returns that table."""
    target = target or fresh_dir(spark, "return_flags_stream")
    _run(jobs.keep_return_flags(table_stream(spark, tables_dir, "return_marks"), f"{target}/table",
                                f"{target}/_progress"))
    return jobs.return_flags_so_far(spark, f"{target}/table")


def landing_folder_stream_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stream landed CSV lines into the typed order table; returns that table."""
    target = target or fresh_dir(spark, "landing_stream")
    _run(jobs.load_landed_orders(table_stream(spark, tables_dir, "staged_csv_lines"), target,
                                 f"{target}/_progress"))
    return jobs.landed_orders(spark, target)


