"""Repeat purchase reports. The data has no prices, so the reorder rate is a proxy for satisfaction and value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.labels import first_match, label_position
from cartloom.functions.ratios import rounded_percent
from cartloom.model.star import Model
from cartloom.operators.ranking import descending_then, top_n_with_rank
from cartloom.reports.kpis import share_pct
from cartloom.reports.products import PRODUCT_NAME_COLUMNS, compute_top_product_metrics

# Band labels mapped to inclusive upper bounds; the last band is unbounded.
ORDER_COUNT_BANDS = {
    "1 commande": 1,
    "2-5 commandes": 5,
    "6-10 commandes": 10,
    "10+ commandes": None,
}
INTERVAL_BANDS = {
    "0-3 jours": 3,
    "4-7 jours": 7,
    "8-14 jours": 14,
    "15-21 jours": 21,
    "22-30 jours": 30,
    "30+ jours": None,
}
LABEL_LENGTH = 35


def reorders_per_item_pct() -> Column:
    """Return reorders as a percentage of all lines in a group. Null flags count as not reordered."""
    return rounded_percent("flag_sum", "items", 1)


def by_department(model: Model) -> DataFrame:
    """Return the share of each department's items that are repeat purchases."""
    return (
        model.department_sales()
        .select(
            *model.keys("department", "items"),
            reorders_per_item_pct().alias("reorder_rate_pct"),
            rounded_percent(F.nullifzero("reorders"), "items", 1).alias(
                "loyal_items_pct"
            ),
        )
        .orderBy(*model.scope, *descending_then("reorder_rate_pct", "department"))
    )


def top_products(
    model: Model,
    limit: int = 20,
    min_items: int = 50,
    names: Sequence[str] = PRODUCT_NAME_COLUMNS,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Return the products with the highest reorder rate, requiring ``min_items`` sales so the rate is meaningful.

    For ``figures``, see :func:`compute_top_product_metrics`.
    """
    reorder_rate = reorders_per_item_pct().alias("reorder_rate_pct")

    def rank_by_reorder_rate(totals: DataFrame) -> DataFrame:
        eligible_products = totals.where(F.col("items") >= min_items).select(
            "*", reorder_rate
        )
        return top_n_with_rank(
            eligible_products,
            limit,
            descending_then("reorder_rate_pct", *names),
            model.scope,
        )

    return compute_top_product_metrics(
        model, names, rank_by_reorder_rate, figures
    ).select(
        *model.keys(*names),
        F.col("items").alias("nb_appearances"),
        F.col("flag_sum").alias("nb_reorders"),
        reorder_rate,
        "unique_buyers",
    )


def must_have_products(model: Model, limit: int = 15, min_items: int = 50) -> DataFrame:
    """Return the top products to keep in stock, ranked by reorder rate across aisles, with truncated chart labels."""
    name_cols = ("product_name", "department")
    top_reordered = top_products(model, limit, min_items, name_cols)
    keys = model.keys(*name_cols)
    label = F.substring("product_name", 1, LABEL_LENGTH).alias("label")
    return top_reordered.select(*keys, label, *top_reordered.columns[len(keys) :])


def new_vs_loyal_customers(model: Model) -> DataFrame:
    """Return mean basket size, reorder rate and order interval by order count band, weighting customers equally."""
    return (
        model.customers.groupBy(
            *model.scope,
            _assign_band("total_orders", ORDER_COUNT_BANDS).alias("segment"),
        )
        .agg(F.count("*").alias("nb_users"), *customer_profile_aggs())
        .orderBy(*model.scope, label_position("segment", ORDER_COUNT_BANDS))
    )


def customer_profile_aggs() -> list[Column]:
    """Return the aggregate expressions that profile a group of dim_customer rows."""
    return [
        F.round(F.avg("avg_basket_size"), 1).alias("avg_basket"),
        F.round(F.avg("reorder_rate") * 100, 1).alias("avg_reorder_rate_pct"),
        F.round(F.avg("avg_days_between_orders"), 1).alias("avg_days_between_orders"),
    ]


def interval_distribution(model: Model) -> DataFrame:
    """Count orders by band of days since the previous order, including orders with no lines."""
    bucket = _assign_band("days_since_prior_order", INTERVAL_BANDS).alias(
        "interval_bucket"
    )
    return (
        model.staging.orders.where("days_since_prior_order IS NOT NULL")
        .groupBy(*model.scope, bucket)
        .agg(F.count_distinct("order_id").alias("nb_orders"))
        .withColumn("pct", share_pct(model, "nb_orders", 1))
        .orderBy(*model.scope, label_position("interval_bucket", INTERVAL_BANDS))
    )


def _assign_band(column: str, bands: Mapping[str, int | None]) -> Column:
    *bounded_bands, (default_label, _) = bands.items()
    return first_match(
        ((F.col(column) <= upper_bound, label) for label, upper_bound in bounded_bands),
        default_label,
    )
