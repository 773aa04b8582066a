"""Product repurchase intervals in days, on a timeline reconstructed from the gaps between orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.ratios import ratio
from cartloom.model.star import Model, in_bounded_tasks
from cartloom.operators.joins import union_by_name
from cartloom.operators.ranking import values_at_ranks
from cartloom.operators.sequences import BLOCK_LENGTH, with_running_totals
from cartloom.storage.scratch import materialize


@in_bounded_tasks
def repurchase_cycle(model: Model, block_length: int = BLOCK_LENGTH) -> DataFrame:
    """Compute each product's repeat buyers and the count, mean and exact median of its repurchase intervals.

    Order histories are partitioned into blocks of order numbers to avoid skew. A shared account that buys the
    same product in millions of orders is still distributed across the cluster.
    """
    timeline = with_running_totals(
        _visits(model), ["user_id"], "order_number", {"day": "gap"}, block_length
    )
    purchases = timeline.withColumn("product_id", F.explode("products"))
    histogram = materialize(
        _intervals_within_blocks(purchases)
        .unionByName(_intervals_across_blocks(purchases))
        .groupBy("product_id", F.col("days").alias("value"))
        .agg(
            F.count("days").alias("weight"), F.count_if("counts_buyer").alias("buyers")
        ),
        "intervals",
    )
    totals = histogram.groupBy("product_id").agg(
        F.sum("buyers").alias("repeat_buyers"),
        F.sum("weight").alias("intervals"),
        ratio(F.sum(F.col("value") * F.col("weight")), F.sum("weight")).alias(
            "mean_days"
        ),
    )
    middle_values = values_at_ranks(
        histogram.where("weight > 0").drop("buyers"),
        ["product_id"],
        lambda total: [F.shiftright(total + 1, 1), F.shiftright(total + 2, 1)],
        model.lookup,
    )
    medians = middle_values.groupBy("product_id").agg(
        F.avg("value").alias("median_days")
    )
    return totals.join(model.lookup(medians), "product_id")


def _visits(model: Model) -> DataFrame:
    """Return the ``gap`` and distinct ``products`` per customer and order number, including orders with no lines."""
    visit_keys = ["user_id", "order_number"]
    events = [
        model.staging.orders.select(*visit_keys, "days_since_prior_order"),
        model.fact.select(*visit_keys, "product_id"),
    ]
    visits = (
        union_by_name(events, fill_missing=True)
        .where("user_id IS NOT NULL")
        .groupBy(*visit_keys)
        .agg(
            F.greatest(F.max("days_since_prior_order"), F.lit(0.0)).alias("gap"),
            F.collect_set("product_id").alias("products"),
        )
    )
    return materialize(visits, "visits")


def _intervals_within_blocks(purchases: DataFrame) -> DataFrame:
    """Compute the repurchase intervals within each block.

    A customer with a single block is counted as a repeat buyer on their first interval for the product.
    """
    purchase_window = Window.partitionBy("user_id", "block", "product_id").orderBy(
        "order_number"
    )
    is_first_interval = F.lag("day", 2).over(purchase_window).isNull()
    return purchases.select(
        "product_id",
        (F.col("day") - F.lag("day").over(purchase_window)).alias("days"),
        (is_first_interval & ~F.col("spans_blocks")).alias("counts_buyer"),
    ).where("days IS NOT NULL")


def _intervals_across_blocks(purchases: DataFrame) -> DataFrame:
    """Compute cross-block intervals for multi-block histories, flagging each repeat buyer once per product."""
    block_window = Window.partitionBy("user_id", "product_id").orderBy("block")
    prev_purchase_day = F.lag("last_day").over(block_window)
    has_repurchase = F.lead("block").over(block_window).isNotNull() | F.col("repeats")
    return (
        purchases.where("spans_blocks")
        .groupBy("user_id", "product_id", "block")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            (F.count("*") > 1).alias("repeats"),
        )
        .select(
            "product_id",
            (F.col("first_day") - prev_purchase_day).alias("days"),
            (prev_purchase_day.isNull() & has_repurchase).alias("counts_buyer"),
        )
    )
