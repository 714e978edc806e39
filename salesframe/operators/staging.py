"""Staged CSV landing folders: discovery, header names, type inference and typed scans.

Input is the raw text of landed files, one row per physical line
(``file_name``, ``line_no``, ``line``), with line 1 the header. A file's
folder is its name up to and including the last '/', its base name the
rest; each folder is one delivery. Files whose base name ends in '.csv'
(case-sensitive) load into the table named by the base name without it.

Everything here is a Spark expression over those rows: splitting, name
cleaning, de-duplication and type tests run in the JVM on the executors.
Per-column facts are gathered by one partial aggregation over the cells,
so a file of any size reduces to one row per column before a shuffle, and
the per-file header layout is the only thing joined back to the lines
(adaptive execution broadcasts it once its real size is known).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.csvtext import dedupe_names, normalize_name, null_if_empty, split_csv_fields
from salesframe.functions.valuetypes import (
    BOOLEAN, DATE, FLOAT64, INTEGER, KNOWN_TYPES, STRING, TIMESTAMP, cast_text, is_date_text, is_decimal_text,
    is_flag_text, is_integer_text, is_timestamp_text, is_true_false_text, parses_as,
)

CSV_SUFFIX = ".csv"

# The standard order sheet: column name and load type, in sheet order. The
# types are those of the default per-table overrides for orders.
ORDER_SCHEMA: tuple[tuple[str, str], ...] = (
    ("row_id", INTEGER), ("order_id", STRING), ("order_date", DATE), ("ship_date", DATE),
    ("ship_mode", STRING), ("customer_id", STRING), ("segment", STRING), ("country_region", STRING),
    ("city", STRING), ("state", STRING), ("postal_code", STRING), ("region", STRING),
    ("product_id", STRING), ("category", STRING), ("sub_category", STRING), ("product_name", STRING),
    ("sales", FLOAT64), ("quantity", INTEGER), ("discount", FLOAT64), ("profit", FLOAT64),
)

# The standard returns sheet.
RETURN_SCHEMA: tuple[tuple[str, str], ...] = (("returned", BOOLEAN), ("order_id", STRING))


def folder_of(file_name: Column | str = "file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"^(.*/)", 1)


def base_name_of(file_name: Column | str = "file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"([^/]*)$", 1)


def is_csv(file_name: Column | str = "file_name") -> Column:
    return base_name_of(file_name).endswith(CSV_SUFFIX)


def table_name_of(file_name: Column | str = "file_name") -> Column:
    return F.regexp_replace(base_name_of(file_name), r"\.csv$", "")


# ------------------------------------------------------------------ files

def staged_files(lines: DataFrame) -> DataFrame:
    """Every landed file: file_name, folder, base_name, data_rows (lines after the header)."""
    return lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("data_rows")).select(
        folder_of().alias("folder"), base_name_of().alias("base_name"), "file_name", "data_rows"
    )


def discover_tables(lines: DataFrame) -> DataFrame:
    """The CSV files a load picks up, per folder: folder, table_name, file_name, data_rows."""
    return staged_files(lines).where(F.col("base_name").endswith(CSV_SUFFIX)).select(
        "folder", table_name_of().alias("table_name"), "file_name", "data_rows"
    )


def folders_without_csv(lines: DataFrame) -> DataFrame:
    """Folders holding no '.csv' file (a load of such a folder is an error)."""
    return (
        staged_files(lines)
        .groupBy("folder")
        .agg(F.bool_or(F.col("base_name").endswith(CSV_SUFFIX)).alias("_has_csv"))
        .where(~F.col("_has_csv"))
        .select("folder")
    )


# ---------------------------------------------------------------- headers

def header_cells(lines: DataFrame) -> DataFrame:
    """Fields of line 1 of every file: file_name, position (1-based), raw_name."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", F.posexplode(split_csv_fields("line")).alias("_pos", "raw_name")
    ).select("file_name", (F.col("_pos") + 1).cast("int").alias("position"), "raw_name")


def normalized_names(lines: DataFrame) -> DataFrame:
    """Each distinct raw header text across all files with its normalised column name."""
    return header_cells(lines).select("raw_name").distinct().select(
        "raw_name", normalize_name("raw_name").alias("column_name")
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Per CSV file: raw header texts and unique normalised column names, as arrays."""
    fields = split_csv_fields("line")
    return lines.where((F.col("line_no") == 1) & is_csv()).select(
        "file_name",
        fields.alias("raw_names"),
        dedupe_names(F.transform(fields, normalize_name)).alias("column_names"),
    )


def file_columns(lines: DataFrame) -> DataFrame:
    """One row per CSV file and header position: file_name, position, raw_name, column_name."""
    return file_headers(lines).select(
        "file_name", F.posexplode(F.arrays_zip("raw_names", "column_names")).alias("_pos", "_col")
    ).select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_col.raw_names").alias("raw_name"),
        F.col("_col.column_names").alias("column_name"),
    )


# ------------------------------------------------------------------ types

def data_fields(lines: DataFrame, csv_only: bool = True) -> DataFrame:
    """Data lines (after the header) split into fields, empty fields as NULL."""
    data = lines.where(F.col("line_no") > 1)
    if csv_only:
        data = data.where(is_csv())
    return data.select("file_name", "line_no", null_if_empty(split_csv_fields("line")).alias("fields"))


def column_stats(lines: DataFrame) -> DataFrame:
    """Per CSV file and field position: how many values, and whether all pass each type test.

    One partial + final aggregation over the exploded cells; NULL fields
    are skipped, so an all-NULL column has ``values = 0`` and NULL tests.
    """
    cells = data_fields(lines).select("file_name", F.posexplode("fields").alias("_pos", "v")).where(
        F.col("v").isNotNull()
    )
    v = F.col("v")
    return cells.groupBy("file_name", (F.col("_pos") + 1).cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("values"),
        F.bool_and(is_integer_text(v)).alias("all_integer"),
        F.bool_and(is_decimal_text(v)).alias("all_decimal"),
        F.bool_and(is_true_false_text(v)).alias("all_true_false"),
        F.bool_and(is_flag_text(v)).alias("all_flag"),
        F.bool_and(is_date_text(v)).alias("all_date"),
        F.bool_and(is_timestamp_text(v)).alias("all_timestamp"),
    )


def _inferred(stats_prefix: str = "") -> Column:
    def s(name: str) -> Column:
        return F.coalesce(F.col(stats_prefix + name), F.lit(False))

    return (
        F.when(F.coalesce(F.col(stats_prefix + "values"), F.lit(0)) == 0, F.lit(STRING))
        .when(s("all_integer"), F.lit(INTEGER))
        .when(s("all_decimal"), F.lit(FLOAT64))
        .when(s("all_true_false"), F.lit(BOOLEAN))
        .otherwise(F.lit(STRING))
    )


def _column_facts(lines: DataFrame) -> DataFrame:
    return file_columns(lines).join(column_stats(lines), ["file_name", "position"], "left")


def infer_schema(lines: DataFrame) -> DataFrame:
    """Inferred type of every column of every CSV file, from all its data lines.

    INTEGER when every value is a sign and digits in 64-bit range, else
    FLOAT64 when every value is a decimal number, else BOOLEAN when every
    value is true or false in any case, else STRING. Dates are never
    inferred, and a column without values is STRING.
    """
    return _column_facts(lines).select(
        "file_name", "position", "column_name", _inferred().alias("inferred_type")
    )


def _override_map(overrides: DataFrame) -> DataFrame:
    return overrides.select("table_name", "column_name", "type_name").dropDuplicates(["table_name", "column_name"])


def schema_with_overrides(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """Load schema per CSV file: the inferred type unless the file's table has an override.

    Overrides match on (table name, column name) exactly; an override for a
    column the file lacks adds nothing.
    """
    facts = _column_facts(lines).withColumn("table_name", table_name_of())
    joined = facts.join(_override_map(overrides), ["table_name", "column_name"], "left")
    return joined.select(
        "file_name", "position", "column_name",
        F.coalesce(F.col("type_name"), _inferred()).alias("final_type"),
        F.col("type_name").isNotNull().alias("overridden"),
    )


def validate_overrides(overrides: DataFrame, lines: DataFrame) -> DataFrame:
    """Status of every override row: 'unknown_type', 'unknown_column' or 'ok'."""
    present = file_columns(lines).select(table_name_of().alias("table_name"), "column_name").distinct().withColumn(
        "_present", F.lit(True)
    )
    return overrides.join(present, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "type_name",
        F.when(~F.col("type_name").isin(*KNOWN_TYPES), F.lit("unknown_type"))
        .when(F.col("_present").isNull(), F.lit("unknown_column"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )


def _loads_as(type_col: Column) -> Column:
    """Whether a column's gathered facts let it load under its final type."""
    def ok(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(True))

    return (
        F.when(type_col == STRING, F.lit(True))
        .when(type_col == INTEGER, ok("all_integer"))
        .when(type_col == FLOAT64, ok("all_decimal"))
        .when(type_col == BOOLEAN, ok("all_flag"))
        .when(type_col == DATE, ok("all_date"))
        .when(type_col == TIMESTAMP, ok("all_timestamp"))
        .otherwise(F.lit(False))
    )


def load_schema(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per CSV file and column: name, final type, and whether every value loads as it."""
    facts = _column_facts(lines).withColumn("table_name", table_name_of())
    joined = facts.join(_override_map(overrides), ["table_name", "column_name"], "left")
    final_type = F.coalesce(F.col("type_name"), _inferred())
    return joined.select(
        "file_name", "table_name", "position", "column_name", final_type.alias("final_type"),
        _loads_as(final_type).alias("loads"),
    )


def load_report(lines: DataFrame, overrides: DataFrame, schema: DataFrame | None = None) -> DataFrame:
    """Per folder and table: 'loaded' with its data-line count, or 'failed' with NULL.

    ``schema`` may pass an already computed :func:`load_schema` result.
    """
    schema = schema if schema is not None else load_schema(lines, overrides)
    file_ok = schema.groupBy("file_name").agg(F.bool_and("loads").alias("_ok"))
    return discover_tables(lines).join(file_ok, "file_name", "left").select(
        "folder", "table_name",
        F.when(F.coalesce(F.col("_ok"), F.lit(True)), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        F.when(F.coalesce(F.col("_ok"), F.lit(True)), F.col("data_rows")).cast("bigint").alias("rows_loaded"),
    )


# ----------------------------------------------------- fixed-schema scans

def _layout(lines: DataFrame, base_name: str, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Per file with the given base name: the 1-based position of each schema column (0 if absent)."""
    headers = file_headers(lines).where(base_name_of() == F.lit(base_name))
    return headers.select(
        "file_name",
        *[F.array_position("column_names", F.lit(name)).cast("int").alias(f"_p_{name}") for name, _ in schema],
    )


def _field(name: str) -> Column:
    p = F.col(f"_p_{name}")
    return F.when(p > 0, F.try_element_at("fields", p))


def _checked_lines(lines: DataFrame, base_name: str, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Data lines of matching files with their values per schema column and first failure."""
    data = data_fields(lines).where(base_name_of() == F.lit(base_name))
    joined = data.join(_layout(lines, base_name, schema), "file_name")
    failures = [
        F.when(
            _field(name).isNotNull() & ~parses_as(_field(name), type_name),
            F.struct(F.col(f"_p_{name}").alias("position"), F.lit(name).alias("column_name"),
                     _field(name).alias("raw_value")),
        )
        for name, type_name in schema if type_name != STRING
    ]
    first_failure = F.array_min(F.filter(F.array(*failures), lambda x: x.isNotNull())) if failures else F.lit(None)
    return joined.select(
        "file_name", "line_no",
        *[_field(name).alias(f"_v_{name}") for name, _ in schema],
        first_failure.alias("_failure"),
    )


def typed_scan(lines: DataFrame, base_name: str,
               schema: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Typed rows and bad rows of every file named ``base_name``.

    Returns ``(typed, bad)``. ``typed`` has file_name, line_no and one column
    per schema entry (NULL when the file lacks it), for files whose every
    value parses; ``bad`` has file_name, line_no, column_name and raw_value of
    the first failing column (in header order) of each failing line. A file
    has bad rows exactly when it contributes no typed rows.
    """
    checked = _checked_lines(lines, base_name, schema)
    bad = checked.where(F.col("_failure").isNotNull()).select(
        "file_name", "line_no", F.col("_failure.column_name").alias("column_name"),
        F.col("_failure.raw_value").alias("raw_value"),
    )
    bad_files = bad.select("file_name").distinct()
    typed = checked.join(bad_files, "file_name", "left_anti").select(
        "file_name", "line_no",
        *[cast_text(F.col(f"_v_{name}"), type_name).alias(name) for name, type_name in schema],
    )
    return typed, bad
