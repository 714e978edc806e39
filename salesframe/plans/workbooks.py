"""Workbook jobs over a store folder's ``workbooks`` table: scans, typed loads, CSV export and the whole ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesframe.functions.csvtext import normalize_name
from salesframe.functions.valuetypes import DATE, FLOAT64, INTEGER, STRING, cast_text, parses_as
from salesframe.operators import workbooks as ops
from salesframe.session import fresh_dir
from salesframe.sources.csv_io import csv_path, read_csv, write_csv
from salesframe.sources.files import write_parquet
from salesframe.sources.tables import read_table, type_overrides
from salesframe.sources.workbooks import sheet_rows


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sheet rows, decoded once and kept in the shared folder."""
    path = fresh_dir(spark, "sheet_rows")
    write_parquet(sheet_rows(read_table(spark, tables_dir, "workbooks")), path)
    return spark.read.parquet(path)


def workbook_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every filled cell of every sheet, and one row for each sheet or workbook that can't be read."""
    rows = sheet_rows(read_table(spark, tables_dir, "workbooks"))
    cells = rows.select("file_name", "sheet_name", "sheet_row", F.posexplode_outer("cells").alias("col", "value"), "error")
    return cells.where("value IS NOT NULL OR error IS NOT NULL").select(
        "file_name", "sheet_name", "sheet_row", (F.col("col") + 1).alias("sheet_column"), "value", "error")


def sheet_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All data rows by table (normalised sheet name) as maps from column to text; sheets without data are listed without a map."""
    rows = _rows(spark, tables_dir)
    width = F.size("names")
    cells = F.map_from_arrays("names", F.transform(F.sequence(F.lit(1), width), lambda i: F.try_element_at("cells", i)))
    data = ops.named_rows(rows).select("table_name", "file_name", "sheet_name", "sheet_row", cells.alias("cells"))
    empty = ops.failures(rows, ops.bad_cells(ops.named_rows(rows))).where("reason = 'empty'").select(
        normalize_name(F.col("sheet_name")).alias("table_name"), "file_name", "sheet_name",
        F.lit(None).cast("int").alias("sheet_row"), F.lit(None).cast("map<string,string>").alias("cells"))
    return data.unionAll(empty)


def workbook_orders_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The orders sheets of all workbooks in one typed table, written to ``target`` in place of an earlier one."""
    target = target or fresh_dir(spark, "workbook_orders")
    named = ops.named_rows(ops.whole_sheets(_rows(spark, tables_dir)))
    write_parquet(ops.typed_orders(named, ops.bad_cells(named)), target)
    return spark.read.parquet(target)


def workbook_load_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why workbooks and sheets can't be loaded: unreadable, empty, or a value that doesn't fit."""
    rows = _rows(spark, tables_dir)
    return ops.failures(rows, ops.bad_cells(ops.named_rows(rows)))


def export_tables(named: DataFrame, csv_dir: str) -> dict[str, list[str]]:
    """Write the data rows as one CSV folder per table name; returns each table's columns.

    Rows keep the workbook and row they come from. Sheets of one name form one table with the
    columns of all of them; only table and column names reach the driver.
    """
    found = named.select("table_name", F.posexplode("names").alias("at", "name")).groupBy("table_name", "name") \
        .agg(F.min("at").alias("at")).orderBy("table_name", "at", "name").collect()
    tables: dict[str, list[str]] = {}
    for r in found:
        tables.setdefault(r.table_name, []).append(r["name"])
    for table, names in tables.items():
        write_csv(named.where(F.col("table_name") == table).select(
            F.col("file_name").alias("_file"), F.col("sheet_row").alias("_row"), *[ops.cell(n).alias(n) for n in names]), csv_dir, table)
    return tables


def workbook_csv_export(spark: SparkSession, tables_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Export all sheets with data as CSV and list them with the table they went to and their number of rows."""
    named = ops.named_rows(ops.whole_sheets(_rows(spark, tables_dir)))
    export_tables(named, csv_dir or fresh_dir(spark, "workbook_csv"))
    return named.groupBy("file_name", "sheet_name", "table_name").agg(F.count("*").alias("data_rows"))


def load_exported(spark: SparkSession, path: str, table: str, names: list[str], overrides: dict[str, str], target: str) -> DataFrame:
    """Load one exported CSV table into a typed one; workbooks with a value that doesn't fit are left out and reported.

    A column's type is its override, or else the first of INTEGER, FLOAT64 and DATE that all its values have.
    """
    text = read_csv(spark, path, StructType([StructField(n, StringType()) for n in ("_file", "_row", *names)]), multi_line=True)
    kinds = (INTEGER, FLOAT64, DATE)
    fits = text.select(*[F.bool_and(parses_as(F.col(f"`{n}`"), k)).alias(f"{i}_{k}") for i, n in enumerate(names) for k in kinds]).first()
    types = {n: overrides.get(n) or next((k for k in kinds if fits[f"{i}_{k}"]), STRING) for i, n in enumerate(names)}
    bad = F.array_compact(F.array(*[
        F.when(F.col(f"`{n}`").isNotNull() & ~F.coalesce(parses_as(F.col(f"`{n}`"), t), F.lit(False)), F.lit(f"{n} is not {t}"))
        for n, t in types.items()]))
    report = text.withColumn("_bad", bad).groupBy(F.col("_file").alias("file_name")).agg(
        F.count("*").alias("rows"), F.min(F.when(F.size("_bad") > 0, F.col("_bad")[0])).alias("error"))
    path = fresh_dir(spark, "load_report")
    write_parquet(report, path)
    report = spark.read.parquet(path)
    typed = text.join(report.where("error IS NOT NULL").select(F.col("file_name").alias("_file")), "_file", "left_anti")
    write_parquet(typed.select("_file", F.col("_row").cast("int").alias("_row"), *[cast_text(F.col(f"`{n}`"), t).alias(n) for n, t in types.items()]),
                  f"{target}/{table}")
    return report.select("file_name", F.lit(table).alias("table_name"), F.when(F.col("error").isNull(), "loaded").otherwise("failed").alias("status"),
                         F.when(F.col("error").isNull(), F.col("rows")).alias("rows_loaded"), "error")


def workbook_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Turn workbooks into CSV tables and those into typed tables; reports every workbook and table with the reason of a failure."""
    target = target or fresh_dir(spark, "workbook_tables")
    rows = _rows(spark, tables_dir)
    named = ops.named_rows(ops.whole_sheets(rows))
    csv_dir = fresh_dir(spark, "workbook_csv")
    overrides: dict[str, dict[str, str]] = {}
    for r in type_overrides(spark, tables_dir).collect():  # a small configuration table
        overrides.setdefault(r.table_name, {})[r.column_name] = r.type_name
    report = ops.failures(rows, ops.bad_cells(named)).where("reason <> 'bad_value'").select(
        "file_name", F.when(F.col("sheet_name").isNotNull(), normalize_name(F.col("sheet_name"))).alias("table_name"), F.lit("failed").alias("status"),
        F.lit(None).cast("bigint").alias("rows_loaded"), F.col("reason").alias("error"))
    for table, names in export_tables(named, csv_dir).items():
        report = report.unionAll(load_exported(spark, csv_path(csv_dir, table), table, names, overrides.get(table, {}), target))
    return report
