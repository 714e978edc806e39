"""Streaming jobs: order line upserts, monthly revenue, return flags and landing-folder loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesframe.functions.measures import year_month
from salesframe.operators.quality import latest_rows
from salesframe.operators.returns import return_flags_by_order
from salesframe.operators.staging import ORDER_SCHEMA, typed_scan
from salesframe.functions.valuetypes import SPARK_TYPES
from salesframe.streaming.batches import BATCH, read_or_empty, store_batch


def _start(frame: DataFrame, sink, checkpoint: str, trigger: dict | None, output_mode: str = "append") -> StreamingQuery:
    writer = frame.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def upsert_order_lines(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each delivery of order lines; :func:`current_order_lines` reads the latest version of each."""
    return _start(stream, lambda batch, number: store_batch(batch, target, number), checkpoint, trigger)


def current_order_lines(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The latest load of every order line stored by :func:`upsert_order_lines`, whatever order they arrived in."""
    return latest_rows(read_or_empty(spark, target, schema).select(*schema.names), "row_id", "loaded_at")


def keep_monthly_revenue(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each batch's line counts and sales per order month; late rows simply add to their month."""
    def store(batch: DataFrame, number: int) -> None:
        store_batch(batch.groupBy(year_month("order_date").alias("month")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("revenue"), F.count("sales").alias("priced_lines"),
        ), target, number)

    return _start(stream, store, checkpoint, trigger)


def monthly_revenue_so_far(spark: SparkSession, target: str) -> DataFrame:
    """Line count, revenue and mean line value per order month over all batches stored so far."""
    parts = read_or_empty(spark, target, "month string, lines bigint, revenue double, priced_lines bigint")
    return parts.groupBy("month").agg(
        F.sum("lines").alias("order_count"), F.sum("revenue").alias("monthly_revenue"),
        F.try_divide(F.sum("revenue"), F.sum("priced_lines")).alias("avg_order_value"),
    )


def keep_return_flags(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each batch's return records per order; records logged long after the order still count."""
    def store(batch: DataFrame, number: int) -> None:
        store_batch(return_flags_by_order(batch).drop("returned"), target, number)

    return _start(stream, store, checkpoint, trigger)


def return_flags_so_far(spark: SparkSession, target: str) -> DataFrame:
    """Record counts, return flag and first and last record times per order over all batches stored so far."""
    parts = read_or_empty(spark, target, "order_id string, return_rows bigint, true_rows bigint, "
                                         "first_logged_at timestamp, last_logged_at timestamp")
    return parts.groupBy("order_id").agg(
        F.sum("return_rows").alias("return_rows"), F.sum("true_rows").alias("true_rows"),
        (F.sum("true_rows") > 0).alias("returned"),
        F.min("first_logged_at").alias("first_logged_at"), F.max("last_logged_at").alias("last_logged_at"),
    )


def load_landed_orders(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Type every landed orders.csv file once into ``target/orders``; failed files go to ``target/failed_files``.

    Each micro-batch replaces only its own ``batch_id`` partition, so a
    replayed batch rewrites the same rows instead of adding them again.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            typed, bad = typed_scan(batch, "orders.csv", ORDER_SCHEMA)
            tag = F.lit(batch_id).cast("long").alias(BATCH)
            (typed.select("*", tag).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(f"{target}/orders"))
            failed = bad.groupBy("file_name").agg(
                F.min_by(F.struct("line_no", "column_name", "raw_value"), F.col("line_no")).alias("_first"),
                F.count(F.lit(1)).alias("bad_lines"),
            ).select(
                "file_name", "bad_lines",
                F.format_string("line %d: %s cannot load %s", "_first.line_no", "_first.column_name",
                                "_first.raw_value").alias("reason"),
                tag,
            )
            (failed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(f"{target}/failed_files"))
        finally:
            batch.unpersist()

    return _start(stream, load, checkpoint, trigger)


LANDED_ORDER_DDL = ", ".join(
    ["file_name string", "line_no bigint", *[f"{name} {SPARK_TYPES[kind]}" for name, kind in ORDER_SCHEMA],
     f"{BATCH} bigint"]
)


def landed_orders(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the landed order table, each file from the first batch that carried it."""
    table = read_or_empty(spark, f"{target}/orders", StructType.fromDDL(LANDED_ORDER_DDL))
    first = table.groupBy("file_name").agg(F.min(BATCH).alias(BATCH))
    columns = ["file_name", "line_no", *[name for name, _ in ORDER_SCHEMA]]
    return table.join(first, ["file_name", BATCH], "left_semi").select(*columns)
