"""Parquet tables of a store export folder.

A folder holds one parquet file (or folder of parts) per table:
``order_lines``, ``return_marks``, ``people_sheet``, ``type_overrides`` and
``staged_csv_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINE_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "segment",
    "country", "city", "state", "postal_code", "region", "product_id", "category",
    "sub_category", "product_name", "sales", "quantity", "discount", "profit", "loaded_at",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The order sheet as loaded: one row per order line per load."""
    return read_table(spark, folder, "order_lines")


def return_marks(spark: SparkSession, folder: str) -> DataFrame:
    """The returns sheet: one row per return record, flag as text."""
    return read_table(spark, folder, "return_marks")


def people_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The manager sheet loaded with generic column names."""
    return read_table(spark, folder, "people_sheet")


def type_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Per-table column type overrides (table_name, column_name, type_name)."""
    return read_table(spark, folder, "type_overrides")


def staged_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text of CSV landing folders: one row per physical line."""
    return read_table(spark, folder, "staged_csv_lines")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream of its parquet files (new files are picked up as they land)."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
