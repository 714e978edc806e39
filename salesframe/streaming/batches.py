"""Tables that streams append to, one folder per micro-batch.

A batch is written once, to its own folder, so it costs what it carries however large the
table is. A batch replayed after a failure replaces only that folder. What the batches say
together (the latest row, the sum of counts) is worked out when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.sources.files import read_if_exists

BATCH = "batch_id"


def store_batch(rows: DataFrame, target: str, batch_id: int) -> None:
    """Write the rows of one batch; a replay of the batch replaces them."""
    rows.write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a written table, or no rows (same schema) when nothing has been written yet."""
    found = read_if_exists(spark, path)
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
