"""Loads a plain folder of CSV files, or of folders of CSV part files, into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.staging import CSV_SUFFIX
from salesframe.plans.staging import load_staged_tables


def _matches(spark: SparkSession, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def csv_folder_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Lines of a folder of CSV tables as staged lines: file ``csv_dir/<table>.csv``.

    A table is either a top-level ``<table>.csv`` file (case-sensitive
    suffix) or a folder ``<table>/`` of part files as written by
    :func:`salesframe.sources.csv_io.write_csv`.

    The folders are read line by line with the splittable text source, so no
    file is ever held whole. Each part file starts with the header: it is the
    line with the smallest row id in the block that starts the file. The
    table keeps that header once as line 1; data lines get distinct numbers
    above 1.
    """
    folder = csv_dir.rstrip("/")
    patterns = [p for p in (f"{folder}/*{CSV_SUFFIX}", f"{folder}/*/*{CSV_SUFFIX}") if _matches(spark, p)]
    if not patterns:
        raise FileNotFoundError(f"no CSV files in {csv_dir}")
    raw = spark.read.text(patterns).select(
        F.col("_metadata.file_path").alias("_part"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    # A top-level file is its own table; a part file belongs to its folder's table.
    top_level = F.regexp_extract("_part", r"^(.*)/[^/]+$", 1).endswith(folder.split(":", 1)[-1])
    table = F.when(top_level, F.regexp_extract("_part", r"([^/]+)\.csv$", 1)).otherwise(
        F.regexp_extract("_part", r"([^/]+)/[^/]+$", 1))
    file_name = F.concat(F.lit(folder + "/"), table, F.lit(CSV_SUFFIX)).alias("file_name")
    first = raw.where(F.col("_start") == 0).groupBy("_part").agg(F.min("_id").alias("_first"))
    lines = raw.join(first, "_part", "left")
    is_header = F.coalesce(F.col("_id") == F.col("_first"), F.lit(False))
    header = lines.where(is_header).groupBy(file_name).agg(F.min("line").alias("line")).select(
        "file_name", F.lit(1).cast("bigint").alias("line_no"), "line"
    )
    data = lines.where(~is_header).select(file_name, (F.col("_id") + 2).alias("line_no"), "line")
    return header.unionByName(data)


def load_csv_folder(spark: SparkSession, csv_dir: str, target: str, overrides: DataFrame) -> DataFrame:
    """Load every CSV table of a folder into typed tables under ``target``; returns the load report."""
    return load_staged_tables(spark, csv_folder_lines(spark, csv_dir), overrides, target)
