"""The full business report, from the data summary to retention, written as one table per section."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.ratios import percent, sum_or_zero
from cartloom.model.star import Model
from cartloom.operators.ranking import descending_then
from cartloom.plans.analyses import run_analysis
from cartloom.reports.assortment import SHORT_BAND_LABELS
from cartloom.reports.segments import DASHBOARD_LABELS
from cartloom.session import run_concurrently
from cartloom.storage.tables import write_table

# The analyses that follow the data summary, with their parameter overrides.
SECTIONS = {
    "quality_gate": {},
    "kpi_global": {},
    "kpi_by_department": {},
    "orders_per_hour": {},
    "orders_per_weekday": {},
    "assortment_long_tail": {"labels": SHORT_BAND_LABELS},
    "reorder_must_have_products": {},
    "customer_segment_summary": {"labels": DASHBOARD_LABELS},
    "assortment_cross_selling": {"limit": 10},
    "customer_cohort_retention": {},
}


def write_report(model: Model, out_dir: str) -> DataFrame:
    """Write every section as a table, even if checks fail, and return the headline metrics in one row."""
    model.keep_summaries()

    def write_section(name: str) -> DataFrame:
        section = (
            run_analysis(model, name, **SECTIONS[name])
            if name in SECTIONS
            else _build_data_summary(model)
        )
        return write_table(section, out_dir, name)

    with model.bounded_tasks():
        return _build_headline_metrics(
            run_concurrently(model.spark, write_section, ["data_summary", *SECTIONS])
        )


def _build_data_summary(model: Model) -> DataFrame:
    order_counts = model.staging.orders.agg(
        F.count_distinct("order_id").alias("nb_orders"),
        F.count_distinct("user_id").alias("nb_customers"),
    )
    return order_counts.withColumns(
        {
            "nb_products": model.staging.products.agg(F.count("*")).scalar(),
            "nb_lines": model.baskets.agg(sum_or_zero("items")).scalar(),
        }
    )


def _build_headline_metrics(sections: Mapping[str, DataFrame]) -> DataFrame:
    def aggregate_section(section: str, agg_expr: Column) -> Column:
        return sections[section].agg(agg_expr).scalar()

    def get_top_value(
        section: str, metric: str, key: str, output_column: str
    ) -> Column:
        ranked = (
            sections[section]
            .where(F.isnotnull(key))
            .orderBy(*descending_then(metric, key))
        )
        return ranked.limit(1).select(output_column).scalar()

    top_decile = F.when(F.col("segment") == SHORT_BAND_LABELS[0], F.col("pct_orders"))
    repeat_users = sum_or_zero(F.when(F.col("commande_n") == 1, F.col("nb_users")))
    return sections["data_summary"].withColumns(
        {
            "checks_passed": aggregate_section(
                "quality_gate", F.count_if(F.col("violations") == 0)
            ).cast("int"),
            "top_department": get_top_value(
                "kpi_by_department", "items_sold", "department", "department"
            ),
            "peak_hour": get_top_value(
                "orders_per_hour", "orders", "order_hour_of_day", "order_hour_of_day"
            ),
            "peak_day": get_top_value(
                "orders_per_weekday", "orders", "order_dow", "day_name"
            ),
            "top_decile_pct": aggregate_section(
                "assortment_long_tail", F.max(top_decile)
            ),
            "second_order_pct": percent(
                aggregate_section("customer_cohort_retention", repeat_users),
                "nb_customers",
            ),
        }
    )
