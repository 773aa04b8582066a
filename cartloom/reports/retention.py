"""Retention curves. Orders have no dates, so time is measured in orders since a customer's first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.labels import cohort
from cartloom.functions.ratios import rounded_percent
from cartloom.model.star import Model
from cartloom.operators.ranking import top_n_with_rank


def curve(model: Model, horizon: int = 10) -> DataFrame:
    """Return the retention rate at each of the ``horizon`` orders after a customer's first."""
    return _compute_retention(model, horizon, by=[])


def curve_by_cohort(model: Model, horizon: int = 10) -> DataFrame:
    """Return retention curves for customers observed from their first order and those whose history starts later."""
    return _compute_retention(model, horizon, by=["cohort"])


def _compute_retention(model: Model, horizon: int, by: Sequence[str]) -> DataFrame:
    customer_keys = model.keys("user_id")
    group_keys = model.keys(*by)
    customer_orders = (
        model.staging.orders.select(*customer_keys, "order_number").dropna().distinct()
    )
    # Only a customer's first horizon + 1 order numbers can fall within the horizon, regardless of history length.
    earliest_orders = top_n_with_rank(
        customer_orders, horizon + 1, [F.asc("order_number")], customer_keys
    )
    first_order_number = F.first("order_number").over(
        Window.partitionBy(*customer_keys).orderBy("order_number")
    )
    order_offset = F.col("order_number").cast("bigint") - F.col("first_number")
    cohort_size = F.max("nb_users").over(Window.partitionBy(*group_keys))
    return (
        earliest_orders.withColumn("first_number", first_order_number)
        .where(order_offset <= horizon)
        .withColumns(
            {
                "cohort": cohort(F.col("first_number")),
                "commande_n": order_offset.cast("int"),
            }
        )
        .groupBy(*group_keys, "commande_n")
        .agg(F.count("*").alias("nb_users"))
        .withColumn("retention_pct", rounded_percent("nb_users", cohort_size, 1))
        .orderBy(*group_keys, "commande_n")
    )
