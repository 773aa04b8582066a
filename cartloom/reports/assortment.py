"""Assortment reports: product performance, long-tail analysis and assortment depth by department."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.labels import label_position
from cartloom.functions.ratios import percent, rounded_percent, rounded_ratio
from cartloom.model.star import Model
from cartloom.operators.ranking import descending_then
from cartloom.reports.kpis import reorder_rate_pct
from cartloom.reports.products import (
    PRODUCT_NAME_COLUMNS,
    compute_product_metrics,
    orders_per_product,
)

# Upper bound of each rank band as a percentage of all sold products, and two alternative sets of labels.
BAND_ENDS = (10, 30, 50, 100)
BAND_LABELS = (
    "Top 10% produits",
    "Top 10-30% produits",
    "Top 30-50% produits",
    "Longue traîne (50%+)",
)
SHORT_BAND_LABELS = ("Top 10% produits", "10-30%", "30-50%", "Longue traine (50%+)")


def product_performance(
    model: Model, min_orders: int = 20, figures: DataFrame | None = None
) -> DataFrame:
    """Compute reach and loyalty per product with at least ``min_orders``; penetration is its share of all buyers.

    ``figures`` is an optional precomputed result of :func:`compute_product_metrics`.
    """
    return (
        (compute_product_metrics(model) if figures is None else figures)
        .where(F.col("orders") >= min_orders)
        .select(
            *model.keys(*PRODUCT_NAME_COLUMNS, "unique_buyers"),
            F.col("orders").alias("total_orders"),
            F.col("items").alias("total_items"),
            reorder_rate_pct(),
            rounded_percent("unique_buyers", "all_buyers", 2).alias("penetration_pct"),
            rounded_ratio("orders", "unique_buyers", 2).alias("orders_per_buyer"),
        )
        .orderBy(*model.scope, *descending_then("unique_buyers", *PRODUCT_NAME_COLUMNS))
    )


def long_tail(model: Model, labels: Sequence[str] = BAND_LABELS) -> DataFrame:
    """Compute the share of orders per product rank band: top 10%, 10-30%, 30-50% and the rest.

    To avoid ranking individual products, each tier with the same order count is split across the bands it overlaps.
    """
    bands = [
        F.struct(
            F.lit(label).alias("segment"),
            F.lit(start).alias("from_pct"),
            F.lit(end).alias("to_pct"),
        )
        for label, start, end in zip(
            labels, [0, *BAND_ENDS[:-1]], BAND_ENDS, strict=True
        )
    ]
    overlap = F.expr(
        "least(ahead + products, all_products * to_pct DIV 100)"
        " - greatest(ahead, all_products * from_pct DIV 100)"
    )
    return (
        _build_order_count_tiers(model, orders_per_product(model))
        .select("*", F.inline(F.array(*bands)))
        .withColumn("inside", overlap)
        .where("inside > 0")
        .groupBy(*model.keys("segment", "all_orders"))
        .agg(
            F.sum("inside").alias("nb_products"),
            F.sum(F.col("inside") * F.col("orders")).alias("total_orders"),
        )
        .withColumn("pct_orders", rounded_percent("total_orders", "all_orders", 1))
        .drop("all_orders")
        .orderBy(*model.scope, label_position("segment", labels))
    )


def pareto_curve(model: Model) -> DataFrame:
    """Rank every sold product by order count and compute the cumulative share of orders."""
    products = orders_per_product(model)
    tier_key = model.keys("orders")
    rank_in_tier = F.row_number().over(
        Window.partitionBy(*tier_key).orderBy("product_id")
    )
    cumulative_orders = F.col("orders_ahead") + F.col("place") * F.col("orders")
    return (
        products.withColumn("place", rank_in_tier)
        .join(model.lookup(_build_order_count_tiers(model, products)), tier_key)
        .select(
            *model.keys("product_id", "orders"),
            (F.col("ahead") + F.col("place")).alias("rk"),
            cumulative_orders.alias("cum_orders"),
            percent(cumulative_orders, "all_orders").alias("cum_orders_pct"),
        )
    )


def department_depth(model: Model) -> DataFrame:
    """Compare catalogue size to sales for each department with sales; few items per product indicate saturation."""
    department_key = model.keys("department")
    catalog = model.products.groupBy(*department_key).agg(
        F.count_distinct("product_id").alias("nb_products"),
        F.count_distinct("aisle_id").alias("nb_aisles"),
    )
    sales = model.department_sales().withColumnRenamed("items", "total_items")
    return (
        sales.join(model.lookup(catalog), department_key)
        .select(
            *department_key,
            "nb_products",
            "nb_aisles",
            rounded_ratio("nb_products", "nb_aisles", 1).alias("products_per_aisle"),
            "total_items",
            rounded_ratio("total_items", "nb_products", 1).alias("items_per_product"),
        )
        .orderBy(*model.scope, *descending_then("total_items", "department"))
    )


def _build_order_count_tiers(model: Model, product_orders: DataFrame) -> DataFrame:
    """Return one row per order count, with its product count and the product and order totals of higher tiers."""
    scope_window = Window.partitionBy(*model.scope)
    preceding_window = scope_window.orderBy(F.desc("orders")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tier_orders = F.col("products") * F.col("orders")
    return (
        product_orders.groupBy(*model.keys("orders"))
        .agg(F.count("*").alias("products"))
        .withColumns(
            {
                "ahead": F.zeroifnull(F.sum("products").over(preceding_window)),
                "orders_ahead": F.zeroifnull(F.sum(tier_orders).over(preceding_window)),
                "all_products": F.sum("products").over(scope_window),
                "all_orders": F.sum(tier_orders).over(scope_window),
            }
        )
    )
