"""Jobs over staged CSV landing folders: discovery, schemas, typed scans and the batch load."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesframe.functions.valuetypes import FLOAT64, INTEGER, SPARK_TYPES, STRING, cast_text
from salesframe.operators import staging as ops
from salesframe.session import fresh_dir
from salesframe.sources.files import read_if_exists, write_parquet
from salesframe.sources.tables import staged_csv_lines, type_overrides

log = logging.getLogger("salesframe")

# Partition column naming the delivery folder in loaded table data, and the line's number in
# its file. Normalised header names never start with '_', so no file's column can clash.
FOLDER_COLUMN = "_folder"
LINE_COLUMN = "_line_no"


class MissingCsvError(ValueError):
    """A landing folder holds no '.csv' file."""


def check_folders(lines: DataFrame) -> None:
    """Raise when any landing folder holds no '.csv' file."""
    missing = [r.folder for r in ops.folders_without_csv(lines).collect()]
    if missing:
        raise MissingCsvError(f"no .csv file in landing folder(s): {', '.join(missing)}")


def csv_discover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV files a load would pick up per landing folder, and their table names."""
    lines = staged_csv_lines(spark, tables_dir)
    check_folders(lines)
    return ops.discover_tables(lines)


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct header text of the staged files with its safe column name."""
    return ops.normalized_names(staged_csv_lines(spark, tables_dir))


def dedupe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique normalised column names per staged CSV file and header position."""
    return ops.file_columns(staged_csv_lines(spark, tables_dir))


def schema_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred column types of every staged CSV file, from all its data lines."""
    return ops.infer_schema(staged_csv_lines(spark, tables_dir))


def schema_with_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load schema of each staged CSV file: inferred types replaced by configured overrides."""
    return ops.schema_with_overrides(staged_csv_lines(spark, tables_dir), type_overrides(spark, tables_dir))


def override_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the override table against the staged files; warns about every row that is not ok."""
    result = ops.validate_overrides(type_overrides(spark, tables_dir), staged_csv_lines(spark, tables_dir))
    for row in result.where(F.col("status") != "ok").collect():
        log.warning("type override %s.%s %s: %s", row.table_name, row.column_name, row.type_name, row.status)
    return result


def csv_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged orders.csv read into typed order rows; files with unparseable values load nothing."""
    typed, _ = ops.typed_scan(staged_csv_lines(spark, tables_dir), "orders.csv", ops.ORDER_SCHEMA)
    return typed


def csv_bad_rows(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Lines of staged orders.csv files with an unparseable value, written to a quarantine table."""
    quarantine = quarantine or fresh_dir(spark, "orders_csv_quarantine")
    _, bad = ops.typed_scan(staged_csv_lines(spark, tables_dir), "orders.csv", ops.ORDER_SCHEMA)
    write_parquet(bad, quarantine)
    return spark.read.parquet(quarantine)


def staged_returns_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged returns.csv read into typed return rows with a boolean flag."""
    typed, _ = ops.typed_scan(staged_csv_lines(spark, tables_dir), "returns.csv", ops.RETURN_SCHEMA)
    return typed.select("file_name", "line_no", "returned", "order_id")


def load_staged_tables(spark: SparkSession, lines: DataFrame, overrides: DataFrame, target: str) -> DataFrame:
    """Load every CSV file of every landing folder into typed tables under ``target``.

    Table ``t`` is stored at ``target/t``, partitioned by ``_folder``; each
    loaded file replaces its own folder's partition (dynamic partition
    overwrite), so a rerun replaces rather than appends and a file that fails
    leaves the folder's earlier data in place. :func:`loaded_table` reads it.
    Every table is written once, with the columns of all its files; a column
    whose type differs between files is stored as FLOAT64 if all are numbers,
    else as STRING. If that changes the columns of a stored table, the folders
    that stay are rewritten with the new ones in the same write, so a table
    always has one schema and can be read. A file without data lines leaves one empty row under its
    header's line number, which replaces the folder's earlier data too. A table
    whose write fails is reported as failed and the others still load.
    Returns the load report, stored at ``target/_load_report``.
    """
    schema_path = f"{target}/_load_schema"
    write_parquet(ops.load_schema(lines, overrides), schema_path)
    schema = spark.read.parquet(schema_path)
    files = schema.groupBy("file_name", "table_name").agg(
        F.bool_and("loads").alias("ok"),
        F.transform(F.sort_array(F.collect_list(F.struct("position", "column_name"))), lambda c: c["column_name"]).alias("names"),
    ).where("ok")
    columns = schema.join(files.select("file_name"), "file_name").groupBy("table_name", "column_name").agg(
        F.min("position").alias("position"), F.collect_set("final_type").alias("types"),
    ).orderBy("table_name", "position", "column_name").collect()  # one row for each stored column
    tables: dict[str, dict[str, str]] = {}
    for c in columns:
        numbers = set(c.types) <= {INTEGER, FLOAT64}
        tables.setdefault(c.table_name, {})[c.column_name] = c.types[0] if len(c.types) == 1 else FLOAT64 if numbers else STRING
    headers = lines.where("line_no = 1").select("file_name", "line_no", F.array().cast("array<string>").alias("fields"))
    filled = lines.where("line_no > 1").select("file_name").distinct()
    data = ops.data_fields(lines).unionByName(headers.join(filled, "file_name", "left_anti")).join(files, "file_name")
    failed = {}
    for table, types in tables.items():
        new = data.where(F.col("table_name") == table)
        earlier = _stored_rows(spark, f"{target}/{table}")
        kinds = {name: SPARK_TYPES[kind] for name, kind in types.items()}
        merged = kinds if earlier is None else _merged_types(kinds, earlier)
        rows = new.select(
            ops.folder_of().alias(FOLDER_COLUMN), F.col("line_no").cast("long").alias(LINE_COLUMN),
            *[(cast_text(_named_field(name), types[name]) if name in types and kinds[name] == kind
               else _named_field(name).cast(kind)).alias(name) for name, kind in merged.items()])
        if earlier is not None and merged != _column_types(earlier):
            rows = rows.unionByName(earlier.join(new.select(ops.folder_of().alias(FOLDER_COLUMN)).distinct(), FOLDER_COLUMN, "left_anti").select(
                FOLDER_COLUMN, LINE_COLUMN, *[(F.col(name) if name in earlier.columns else F.lit(None)).cast(kind).alias(name) for name, kind in merged.items()]))
        try:
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(FOLDER_COLUMN).parquet(f"{target}/{table}"))
        except Exception as err:
            log.warning("table %s failed to load: %s", table, err)
            failed[table] = str(err)
    report_path = f"{target}/_load_report"
    report = ops.load_report(lines, overrides, schema)
    lost = F.col("table_name").isin(*failed) if failed else F.lit(False)
    write_parquet(report.withColumns({
        "status": F.when(lost, F.lit("failed")).otherwise(F.col("status")),
        "rows_loaded": F.when(~lost, F.col("rows_loaded")),
    }), report_path)
    return spark.read.parquet(report_path)


def _column_types(stored: DataFrame) -> dict[str, str]:
    return {name: kind for name, kind in stored.dtypes if name not in (FOLDER_COLUMN, LINE_COLUMN)}


def _merged_types(new: dict[str, str], stored: DataFrame) -> dict[str, str]:
    """Column types that hold both the stored table's values and new ones."""
    merged = _column_types(stored)
    for name, kind in new.items():
        before = merged.get(name, kind)
        merged[name] = kind if before == kind else "double" if {before, kind} == {"bigint", "double"} else "string"
    return merged


def _stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table with its folder names as text; None if there is none."""
    found = read_if_exists(spark, path)
    if found is None:
        return None
    text = StructType([StructField(f.name, StringType()) if f.name == FOLDER_COLUMN else f for f in found.schema])
    return spark.read.schema(text).parquet(path)


def _named_field(name: str) -> Column:
    """The line's field under the header ``name``; NULL if its file has none."""
    at = F.array_position("names", F.lit(name)).cast("int")
    return F.when(at > 0, F.try_element_at("fields", F.when(at > 0, at).otherwise(1)))


def loaded_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The data rows of a table that :func:`load_staged_tables` stored."""
    rows = _stored_rows(spark, f"{target}/{table}")
    if rows is None:
        raise LookupError(f"no table {table} is stored in {target}")
    return rows.where(F.col(LINE_COLUMN) > 1).drop(LINE_COLUMN)


def csv_batch_load(spark: SparkSession, tables_dir: str, target: str | None = None, runs: int = 1) -> DataFrame:
    """Load all landing folders into typed tables and report which tables loaded."""
    target = target or fresh_dir(spark, "staged_tables")
    lines, overrides = staged_csv_lines(spark, tables_dir), type_overrides(spark, tables_dir)
    report = None
    for _ in range(runs):
        report = load_staged_tables(spark, lines, overrides, target)
    return report


CSV_DISCOVER_SQL = r"""
SELECT regexp_extract(file_name, '^(.*/)', 1) AS folder,
       regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.csv$', '') AS table_name,
       file_name, CAST(count(*) FILTER (WHERE line_no > 1) AS BIGINT) AS data_rows
FROM staged_csv_lines
WHERE regexp_extract(file_name, '([^/]*)$', 1) LIKE '%.csv'
GROUP BY file_name"""
