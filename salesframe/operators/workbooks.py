"""Sheet rows to tables: the first row names the columns, later rows are data.

Input is the table of :func:`salesframe.sources.workbooks.sheet_rows`. Rows stay whole, so
naming their cells takes one join with the small table of headers and no regrouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.csvtext import dedupe_names, normalize_name
from salesframe.functions.valuetypes import BOOLEAN, DATE, FLOAT64, INTEGER, STRING, cast_text, parses_as

SHEET = ["file_name", "sheet_index"]
ORDER_TYPES = {
    "row_id": INTEGER, "order_id": STRING, "order_date": DATE, "ship_date": DATE, "ship_mode": STRING,
    "customer_id": STRING, "segment": STRING, "country_region": STRING, "city": STRING, "state": STRING,
    "postal_code": STRING, "region": STRING, "product_id": STRING, "category": STRING, "sub_category": STRING,
    "product_name": STRING, "sales": FLOAT64, "quantity": INTEGER, "discount": FLOAT64, "profit": FLOAT64,
}
#: Column types of the sheets that have fixed ones, by normalised sheet name.
SHEET_TYPES = {"orders": ORDER_TYPES, "returns": {"returned": BOOLEAN}}


def named_rows(rows: DataFrame) -> DataFrame:
    """Data rows with their sheet's normalised name (``table_name``) and column names (``names``)."""
    headers = rows.where("sheet_row = 1").select(*SHEET, dedupe_names(F.transform(
        "cells", lambda c: normalize_name(F.coalesce(c, F.lit(""))))).alias("names"))
    return rows.where("sheet_row > 1").join(headers, SHEET).withColumn("table_name", normalize_name(F.col("sheet_name")))


def cell(name: str) -> Column:
    """The row's cell in the column ``name``; NULL if the sheet has no such column."""
    at = F.array_position("names", F.lit(name)).cast("int")
    return F.when(at > 0, F.try_element_at("cells", F.when(at > 0, at).otherwise(1)))


def _number(v: Column, type_name: str) -> Column:
    """Whole numbers as workbooks may store them (12.0, 1.2E1) in the form that loads as INTEGER."""
    if type_name != INTEGER:
        return v
    value = F.when(parses_as(v, FLOAT64), v.try_cast("decimal(38,9)"))
    return F.when(value == F.floor(value), value.cast("decimal(38,0)").cast("string")).otherwise(v)


def bad_cells(named: DataFrame) -> DataFrame:
    """(file_name, sheet_index, column_name, bad_values) of sheets with values that don't fit: their number, and the first such column."""
    checks = [
        F.when((F.col("table_name") == table) & cell(name).isNotNull() & ~F.coalesce(parses_as(_number(cell(name), kind), kind), F.lit(False)),
               F.struct(F.array_position("names", F.lit(name)).alias("at"), F.lit(name).alias("name")))
        for table, types in SHEET_TYPES.items() for name, kind in types.items() if kind != STRING
    ]
    return named.select(*SHEET, F.explode(F.array_compact(F.array(*checks))).alias("bad")).groupBy(*SHEET).agg(
        F.min("bad")["name"].alias("column_name"), F.count("*").alias("bad_values"))


def whole_sheets(rows: DataFrame) -> DataFrame:
    """The rows without those of damaged sheets, of which only the part before the damage could be read."""
    return rows.join(rows.where("error IS NOT NULL AND sheet_index IS NOT NULL").select(*SHEET).distinct(), SHEET, "left_anti")


def typed_orders(named: DataFrame, bad: DataFrame) -> DataFrame:
    """The typed rows of all orders sheets without a bad value."""
    return named.where("table_name = 'orders'").join(bad, SHEET, "left_anti").select(
        "file_name", "sheet_row", *[cast_text(_number(cell(n), t), t).alias(n) for n, t in ORDER_TYPES.items()])


def failures(rows: DataFrame, bad: DataFrame) -> DataFrame:
    """One row for every workbook and sheet that can't be loaded, with the reason."""
    none = F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("bigint").alias("bad_values")
    unreadable = rows.where("error IS NOT NULL").select("file_name", "sheet_name", F.lit("unreadable").alias("reason"), *none)
    sheets = rows.where("sheet_index IS NOT NULL").groupBy(*SHEET, "sheet_name").agg(
        F.max("sheet_row").alias("last"), F.max("error").alias("error"))
    empty = sheets.where("error IS NULL AND coalesce(last, 1) = 1").select("file_name", "sheet_name", F.lit("empty").alias("reason"), *none)
    wrong = sheets.where("error IS NULL").join(bad, SHEET).select(
        "file_name", "sheet_name", F.lit("bad_value").alias("reason"), "column_name", "bad_values")
    return unreadable.unionAll(empty).unionAll(wrong)
