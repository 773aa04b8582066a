"""Loyalty metrics: reorder rate by cart position, trial conversion and first-basket retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.ratios import percent, ratio
from cartloom.model.star import Model, in_bounded_tasks
from cartloom.model.totals import line_totals


@in_bounded_tasks
def by_cart_position(model: Model) -> DataFrame:
    """Compute the reorder rate per cart position, showing where customers shift from repeat to new products."""
    return (
        model.fact.where("add_to_cart_order > 0")
        .groupBy("add_to_cart_order")
        .agg(*line_totals())
        .select(
            "add_to_cart_order",
            "items",
            percent("flag_sum", "flag_count").alias("reorder_rate_pct"),
        )
    )


@in_bounded_tasks
def trial_conversion(model: Model, min_triers: int = 20) -> DataFrame:
    """Compute each product's share of repeat buyers among customers who tried it and placed a later order.

    Unlike the reorder rate, this needs no reorder flag and counts every customer once, so a few heavy buyers
    cannot inflate the result.
    """
    last_visits = model.baskets.groupBy("user_id").agg(
        F.max("order_number").alias("last_visit")
    )
    trial_counts = (
        model.fact.groupBy("user_id", "product_id")
        .agg(
            F.min("order_number").alias("first_bought"),
            F.max("order_number").alias("last_bought"),
        )
        .join(last_visits, "user_id")
        .where("first_bought < last_visit")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("triers"),
            F.expr("count_if(last_bought > first_bought)").alias("adopters"),
        )
        .where(F.col("triers") >= min_triers)
    )
    conversion_pct = percent("adopters", "triers").alias("conversion_pct")
    enriched = trial_counts.join(model.lookup(model.products), "product_id")
    return enriched.select(
        "product_id", "product_name", "department", "triers", "adopters", conversion_pct
    )


def first_basket_retention(model: Model, milestone: int = 5) -> DataFrame:
    """Compute the share of customers who reach order number ``milestone``, per department in their first order.

    A ``lift`` above 1 means that retention is higher than for new customers overall.
    """
    department_sets = model.department_sets
    orders = model.staging.orders
    first_orders = model.orders.join(model.basket_sets(department_sets)).where(
        "order_number = 1"
    )
    retention_flags = orders.groupBy("user_id").agg(
        (F.max("order_number") >= milestone).alias("stayed")
    )
    first_baskets = department_sets.merge(first_orders, ["user_id"]).join(
        retention_flags, "user_id"
    )
    overall_pct = F.max(F.when(F.isnull("department"), F.col("retention_pct"))).over(
        Window.partitionBy()
    )
    return (
        department_sets.explode(first_baskets, and_null=True)
        .groupBy("department")
        .agg(
            F.count("*").alias("new_customers"), F.count_if("stayed").alias("retained")
        )
        .withColumn("retention_pct", percent("retained", "new_customers"))
        .withColumn("lift", ratio("retention_pct", overall_pct))
        .where("department IS NOT NULL")
    )
