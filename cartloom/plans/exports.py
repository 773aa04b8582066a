"""CSV exports of dimensions, aggregates and chart data for analysts and BI tools."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.labels import first_match
from cartloom.model.star import Model
from cartloom.operators.counting import row_counts
from cartloom.operators.joins import union_by_name
from cartloom.plans.analyses import run_analysis
from cartloom.reports.charts import CHARTS
from cartloom.session import run_concurrently
from cartloom.storage import files
from cartloom.storage.tables import write_csv

EXPORTS = (
    "dim_product",
    "dim_customer",
    "dim_time",
    "kpi_by_department",
    "kpi_by_aisle",
    "kpi_top_products",
    "kpi_by_dow",
    "kpi_by_hour",
    "reorder_by_department",
    "reorder_top_products",
    "customer_segment_summary",
    "assortment_long_tail",
    "assortment_cross_selling",
)

Tables = Mapping[str, DataFrame]


def write_exports(model: Model, out_dir: str, names: Sequence[str] = EXPORTS) -> Tables:
    """Overwrite one CSV dataset per named analysis, and return the datasets read back from storage."""
    model.keep_summaries()

    def write_export(name: str) -> DataFrame:
        return write_csv(
            run_analysis(model, name), files.join(out_dir, name), model.scope
        )

    with model.bounded_tasks():
        return run_concurrently(model.spark, write_export, names)


def build_manifest(exports: Tables) -> DataFrame:
    """Return each export's name, the row count of its files, and its header."""
    name_col = F.col("table_name")
    header = first_match(
        (name_col == export_name, ",".join(df.columns))
        for export_name, df in exports.items()
    )
    return row_counts(exports).select(
        name_col.alias("export_name"), "row_count", header.alias("header")
    )


def write_chart_data(
    model: Model, out_dir: str, reports: Tables | None = None
) -> Tables:
    """Overwrite and read back one CSV dataset per chart, reusing any precomputed ``reports``."""
    model.keep_summaries()

    def write_chart(name: str) -> DataFrame:
        chart = CHARTS[name]
        report = (
            reports[chart.report]
            if chart.report in (reports or {})
            else run_analysis(model, chart.report)
        )
        return write_csv(
            chart.series(report, model.scope), files.join(out_dir, name), model.scope
        )

    with model.bounded_tasks():
        return run_concurrently(model.spark, write_chart, CHARTS)


def combine_chart_series(charts: Tables) -> DataFrame:
    """Union the data series of all charts into one DataFrame."""
    return union_by_name(
        series.select(F.lit(chart).alias("chart"), "position", "label", "value")
        for chart, series in charts.items()
    )


def write_fact_export(model: Model, out_dir: str) -> DataFrame:
    """Overwrite the CSV export of the full fact table, and return it read back from storage."""
    with model.bounded_tasks():
        return write_csv(
            model.fact_to_write(), files.join(out_dir, "fact_order_lines"), model.scope
        )


def compute_product_control_totals(fact: DataFrame) -> DataFrame:
    """Return product attributes and per-product control totals for reconciling a copy of the fact table.

    Two grouping sets let the copy be parsed once, with only IDs shuffled for the order count.
    """
    product_cols = ["product_id", "product_name", "aisle", "department"]
    metric_cols = ["items", "orders", "reordered_sum", "items_without_gap"]
    return (
        fact.groupingSets(
            [product_cols, ["product_id", "order_id"]], *product_cols, "order_id"
        )
        .agg(
            F.count("*").alias("items"),
            (1 - F.grouping("order_id")).alias("orders"),
            F.sum("reordered").alias("reordered_sum"),
            F.count_if(F.isnull("days_since_prior_order")).alias("items_without_gap"),
        )
        .groupBy(*product_cols, (F.col("orders") == 0).alias("named"))
        .agg(*(F.sum(metric).alias(metric) for metric in metric_cols))
        .withColumn("orders", F.sum("orders").over(Window.partitionBy("product_id")))
        .where("named")
        .drop("named")
    )
