"""Jobs that build shared tables from a folder of store tables: clean facts, risks and all summary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators import facts, managers, returns, risk, sales
from salesframe.plans.quality import DEFAULT_DATABASE, warehouse_location
from salesframe.session import fresh_dir
from salesframe.sources.catalog import replace_table
from salesframe.sources.files import write_parquet
from salesframe.sources.tables import order_lines, people_sheet, return_marks


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that it is worked out once."""
    path = fresh_dir(df.sparkSession, label)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def dimension_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored spelling of the report dimensions with its canonical spelling."""
    return facts.dimension_spellings(order_lines(spark, tables_dir))


def clean_order_facts(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE,
                      table: str = "order_facts") -> DataFrame:
    """Build the shared order facts table, replacing the last one, and return it."""
    lines = order_lines(spark, tables_dir)
    clean = facts.clean_order_facts(
        lines, managers.repair_people_header(people_sheet(spark, tables_dir)), return_marks(spark, tables_dir),
        stored(facts.dimension_spellings(lines), "spellings"))
    replace_table(spark, clean, database, table, warehouse_location(spark, database))
    return spark.table(f"{database}.{table}")


def month_end_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's sales at its close and now, after late deliveries and corrections."""
    return facts.month_end_restatement(order_lines(spark, tables_dir))


def customer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of all sales and profit the largest customers hold."""
    lines = order_lines(spark, tables_dir)
    return risk.customer_concentration(stored(risk.customer_totals(lines), "customer_totals"), lines)


def product_return_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose orders are returned more, or less, often than chance explains."""
    return risk.product_return_risk(order_lines(spark, tables_dir), return_marks(spark, tables_dir))


def summary_reports(lines: DataFrame, marks: DataFrame, people: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every summary report by name, with its key columns."""
    return {
        "monthly_revenue": (sales.monthly_revenue(lines), ["month"]),
        "sales_by_region": (sales.sales_by(lines, "region"), ["region"]),
        "sales_by_segment": (sales.sales_by(lines, "segment", ascending=True), ["segment"]),
        "cost_totals": (sales.cost_totals(lines), []),
        "cost_averages": (sales.cost_averages(lines), []),
        "ship_mode_costs": (sales.average_costs_by(lines, "ship_mode"), ["ship_mode"]),
        "manager_performance": (managers.manager_performance(lines, people), ["regional_manager", "region"]),
        "manager_category_sales": (managers.manager_category_sales(lines, people), ["regional_manager", "category"]),
        "orphan_orders": (managers.orphan_orders(lines, people), ["order_region"]),
        "returns_by_ship_mode": (returns.return_sales_by(lines, marks, "ship_mode"), ["ship_mode"]),
        "returns_by_segment": (returns.return_values_by(lines, marks, "segment"), ["segment"]),
        "returns_by_category": (returns.return_profit_by(lines, marks, "category"), ["category"]),
        "return_profit_impact": (returns.return_impact_by(lines, marks, "category"), ["category"]),
    }


def figures(report: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """One row per row and figure of a report: its name, up to two key values, metric and value."""
    groups = [F.col(k) for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    values = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in report.columns if c not in keys]
    return report.select(F.lit(name).alias("report"), groups[0].alias("group_1"), groups[1].alias("group_2"),
                         F.inline(F.array(*values)))


def report_refresh(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store every summary report as a table under its name and return all their figures in one long table.

    The input files are listed once, so all reports describe the same state of the store.
    """
    people = managers.repair_people_header(people_sheet(spark, tables_dir))
    result = None
    for name, (report, keys) in summary_reports(order_lines(spark, tables_dir), return_marks(spark, tables_dir), people).items():
        replace_table(spark, report, database, name, warehouse_location(spark, database))
        part = figures(spark.table(f"{database}.{name}"), name, keys)
        result = part if result is None else result.unionByName(part)
    return result
