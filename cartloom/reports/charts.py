"""Ordered, labelled data series for the report charts. Rendering is left to any plotting tool."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.labels import DAY_NAMES
from cartloom.functions.ratios import ratio
from cartloom.model.star import Model
from cartloom.operators.ranking import descending_then
from cartloom.reports import kpis, reorder
from cartloom.reports.assortment import BAND_LABELS

TOP_DEPARTMENTS = 12
LOYALTY_THRESHOLD_PCT = 60


@dataclass(frozen=True)
class Chart:
    """Spec for converting a small named report to a series. All fields except ``report`` and ``limit`` are SQL."""

    report: str
    order: str
    label: str
    value: str
    limit: int | None = None
    panels: Sequence[str] = ()

    def series(self, report: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Return ``position``, ``label``, ``value``, the ``mean_value`` reference line and any side panel values."""
        partition_clause = f"PARTITION BY {', '.join(scope)}" if scope else ""
        points = report.selectExpr(
            *scope,
            f"row_number() OVER ({partition_clause} ORDER BY {self.order}) AS position",
            f"string({self.label}) AS label",
            f"double({self.value}) AS value",
            *self.panels,
        )
        visible_points = (
            points.where(F.col("position") <= self.limit) if self.limit else points
        )
        return visible_points.withColumn(
            "mean_value", F.avg("value").over(Window.partitionBy(*scope))
        )


def _label_order_sql(column: str, labels: Iterable[str]) -> str:
    return f"array_position(array({', '.join(map(repr, labels))}), {column})"


CHARTS = {
    "departments": Chart(
        "chart_department_loyalty",
        order="volume_rank",
        label="department",
        value="items_k",
        limit=TOP_DEPARTMENTS,
        panels=["reorder_rate_pct", "mean_top12_pct", "above_top12_mean"],
    ),
    "hours": Chart(
        "kpi_by_hour",
        order="order_hour_of_day",
        label="order_hour_of_day",
        value="orders / 1000",
    ),
    "days": Chart(
        "kpi_by_dow",
        order=_label_order_sql("day_name", [*DAY_NAMES[1:], DAY_NAMES[0]])
        + ", order_dow",
        label="day_name",
        value="orders / 1000",
    ),
    "baskets": Chart(
        "kpi_basket_distribution",
        order="basket_size",
        label="basket_size",
        value="pct_orders",
        limit=20,
    ),
    "reorder": Chart(
        "reorder_by_department",
        order="reorder_rate_pct NULLS LAST, department NULLS LAST",
        label="department",
        value="reorder_rate_pct",
        panels=[f"reorder_rate_pct >= {LOYALTY_THRESHOLD_PCT} AS at_least_60"],
    ),
    "long_tail": Chart(
        "assortment_long_tail",
        order=_label_order_sql("segment", BAND_LABELS),
        label="segment",
        value="pct_orders",
    ),
    "segments": Chart(
        "customer_segment_summary",
        order="nb_clients DESC, segment",
        label="segment",
        value="nb_clients",
        panels=["avg_orders", "avg_reorder_rate_pct"],
    ),
    "retention": Chart(
        "customer_cohort_retention",
        order="commande_n",
        label="commande_n",
        value="retention_pct",
    ),
    "pairs": Chart(
        "assortment_cross_selling",
        order="co_orders DESC, dept_a, dept_b",
        label="dept_a || ' + ' || dept_b",
        value="pct_baskets",
        limit=10,
    ),
}


def department_loyalty(model: Model) -> DataFrame:
    """Flag departments to highlight in the loyalty charts: reorder rate above the mean, or at least 60%."""
    scope_window = Window.partitionBy(*model.scope)
    volume_window = scope_window.orderBy(*descending_then("items", "department"))
    rates = model.department_sales().select(
        "*",
        F.row_number().over(volume_window).alias("volume_rank"),
        kpis.reorder_rate_pct(),
    )
    # Compare rates as integer tenths so floating-point error cannot push a rate equal to the mean above it.
    all_tenths = F.round(F.col("reorder_rate_pct") * 10).cast("bigint")
    top_tenths = F.when(F.col("volume_rank") <= TOP_DEPARTMENTS, all_tenths)

    def compute_mean_pct(tenths: Column) -> Column:
        return ratio(
            F.sum(tenths).over(scope_window), F.count(tenths).over(scope_window) * 10
        )

    def is_above_mean(tenths: Column) -> Column:
        return tenths * F.count(tenths).over(scope_window) > F.sum(tenths).over(
            scope_window
        )

    return rates.select(
        *model.keys("department", "volume_rank"),
        (F.col("items") / 1000).alias("items_k"),
        "reorder_rate_pct",
        compute_mean_pct(all_tenths).alias("mean_all_pct"),
        compute_mean_pct(top_tenths).alias("mean_top12_pct"),
        is_above_mean(all_tenths).alias("above_mean"),
        is_above_mean(top_tenths).alias("above_top12_mean"),
        (reorder.reorders_per_item_pct() >= LOYALTY_THRESHOLD_PCT).alias("at_least_60"),
    )
