"""Demand analysis: orders by hour and weekday, basket trends by order number, and delisting candidates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.labels import SHORT_DAY_NAMES, day_name
from cartloom.functions.ratios import percent, ratio
from cartloom.model.star import Model, in_bounded_tasks
from cartloom.model.totals import rollup_totals
from cartloom.operators.sequences import with_running_totals
from cartloom.reports.products import orders_per_product
from cartloom.storage.scratch import materialize

DAYS_PER_WEEK = 7
HOURS_PER_DAY = 24


def orders_per_hour(model: Model) -> DataFrame:
    """Count orders by hour of day, including those with a null weekday."""
    return _aggregate_orders_by(model, "order_hour_of_day").drop("items")


def orders_per_weekday(model: Model) -> DataFrame:
    """Count orders by weekday, including those with a null hour."""
    weekday_totals = _aggregate_orders_by(model, "order_dow")
    return weekday_totals.select(
        "order_dow", day_name(SHORT_DAY_NAMES).alias("day_name"), "orders"
    )


def week_peaks(model: Model) -> DataFrame:
    """Return demand for each of the 168 hours of the week, with its share of daily orders and weekly rank."""
    hour_keys = ["order_dow", "order_hour_of_day"]
    hour_spine = model.spark.range(
        DAYS_PER_WEEK * HOURS_PER_DAY, numPartitions=1
    ).select(
        (F.col("id") / HOURS_PER_DAY).cast("int").alias("order_dow"),
        (F.col("id") % HOURS_PER_DAY).cast("int").alias("order_hour_of_day"),
    )
    day_total = F.sum("orders").over(Window.partitionBy("order_dow"))
    return (
        hour_spine.join(_aggregate_orders_by(model, *hour_keys), hour_keys, "left")
        .fillna(0, ["orders", "items"])
        .withColumn("peak_rank", F.rank().over(Window.orderBy(F.desc("orders"))))
        .withColumn("share_of_day_pct", percent("orders", day_total))
        .select(*hour_keys, "orders", "items", "share_of_day_pct", "peak_rank")
    )


def by_order_number(model: Model) -> DataFrame:
    """Compute average basket size, reorder rate and cumulative reorder rate per order number.

    A shared account can have as many order numbers as there are customers, so the running totals are computed
    in blocks.
    """
    order_number_totals = model.baskets.groupBy("order_number").agg(
        F.count_distinct("user_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        *rollup_totals(),
    )
    materialized_totals = materialize(
        order_number_totals.fillna(0, ["flag_sum"]), "order-numbers"
    )
    running_total_cols = {
        "flag_sum_so_far": "flag_sum",
        "flag_count_so_far": "flag_count",
    }
    return with_running_totals(
        materialized_totals, [], "order_number", running_total_cols
    ).select(
        "order_number",
        "customers",
        "orders",
        "items",
        ratio("items", "orders").alias("avg_basket_size"),
        percent("flag_sum", "flag_count").alias("reorder_rate_pct"),
        percent(*running_total_cols).alias("cum_reorder_rate_pct"),
    )


@in_bounded_tasks
def delisting_candidates(model: Model, min_orders: int = 20) -> DataFrame:
    """Return catalog products below ``min_orders``, including unsold ones, with their aisle's mean order count."""
    low_volume_products = materialize(
        model.products.join(
            model.lookup(orders_per_product(model)), "product_id", "left"
        )
        .fillna(0, ["orders"])
        .withColumn(
            "aisle_mean_orders", F.avg("orders").over(Window.partitionBy("aisle_id"))
        )
        .where(F.col("orders") < min_orders),
        "weak-products",
    )
    # Count buyers only for low-volume products, which account for very few order lines.
    buyer_counts = (
        model.sales.join(
            model.lookup(low_volume_products.select("product_id")),
            "product_id",
            "left_semi",
        )
        .where("user_id IS NOT NULL")
        .groupBy("product_id", "user_id")
        .agg((F.min("order_id") != F.max("order_id")).alias("came_back"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("unique_buyers"),
            F.count_if("came_back").alias("repeat_buyers"),
        )
    )
    product_cols = ["product_id", "product_name", "aisle", "department"]
    count_cols = ["orders", "unique_buyers", "repeat_buyers"]
    candidates = low_volume_products.join(
        model.lookup(buyer_counts), "product_id", "left"
    ).fillna(0, count_cols)
    return candidates.select(*product_cols, *count_cols, "aisle_mean_orders")


def _aggregate_orders_by(model: Model, *group_cols: str) -> DataFrame:
    return model.baskets.groupBy(*group_cols).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("items").alias("items")
    )
