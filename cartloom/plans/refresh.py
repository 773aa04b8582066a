"""Warehouse refresh: tolerant load, star schema, reporting views and non-blocking quality checks.

The output folder has three layers: ``raw`` with the staging tables, ``analytics`` with the model, and
``reporting`` with row counts and check results. Every table and view has a ``folder`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.ratios import sum_or_zero
from cartloom.model.star import Model
from cartloom.operators.counting import row_counts
from cartloom.operators.joins import union_by_name
from cartloom.plans.views import publish_views
from cartloom.quality.checks import violation_counts
from cartloom.session import run_concurrently
from cartloom.sources.loading import load_tolerant
from cartloom.storage import files
from cartloom.storage.tables import write_table

# Map each summary column to the table (row count) or check (violation count) it reports on.
SUMMARY_SIZES = {
    "fact_rows": "fact_order_lines",
    "product_rows": "dim_product",
    "customer_rows": "dim_customer",
    "time_rows": "dim_time",
}
SUMMARY_CHECKS = {
    "orders_grain_unique": "orders_grain_unique",
    "no_orphan_products": "fact_lines_no_orphan_products",
    "reordered_binary": "reordered_binary",
    "hour_range": "order_hour_range",
    "dow_range": "order_dow_range",
    "products_no_orphan_aisle": "products_no_orphan_aisle",
}


def refresh_folders(
    lines: DataFrame, out_dir: str, database: str | None = None
) -> DataFrame:
    """Refresh each export folder in the landed ``lines`` and return its row counts and violation counts.

    The model's tables and the views are published in ``database``; see :func:`publish_views`.
    """
    load_result = load_tolerant(lines, files.join(out_dir, "raw"))
    model = Model(load_result.staging).store(files.join(out_dir, "analytics"))
    publish_views(model, files.join(out_dir, "analytics"), database)

    reports = {
        "staging_counts": load_result.report,
        "model_counts": row_counts(model.tables, model.scope),
        "checks": violation_counts(model, SUMMARY_CHECKS.values()),
    }
    reporting_dir = files.join(out_dir, "reporting")
    saved = run_concurrently(
        model.spark,
        lambda name: write_table(reports[name], reporting_dir, name),
        reports,
    )
    load_report, model_counts, check_counts = saved.values()

    # The load report lists every folder, including those from which nothing could be loaded.
    metrics = [
        df.toDF("folder", "figure", "amount") for df in (model_counts, check_counts)
    ]
    aggs = [
        sum_or_zero(F.when(F.col("figure") == metric, F.col("amount"))).alias(column)
        for column, metric in (SUMMARY_SIZES | SUMMARY_CHECKS).items()
    ]
    return (
        union_by_name([*metrics, load_report.select("folder")], fill_missing=True)
        .groupBy("folder")
        .agg(*aggs)
    )
