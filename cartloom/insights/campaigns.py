"""Customer segment analyses for marketing: department mix, segment migration and reactivation targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.ratios import percent, ratio
from cartloom.model.star import Model, in_bounded_tasks
from cartloom.operators.joins import join_null_safe, union_by_name
from cartloom.operators.ranking import top_n_with_rank
from cartloom.operators.skew import mask_partitioning
from cartloom.reports.segments import LIST_LABELS, segmented_customers, with_segments
from cartloom.storage.scratch import materialize


@in_bounded_tasks
def segment_department_mix(model: Model) -> DataFrame:
    """Compute each department's share of a segment's items.

    An ``affinity`` above 1 means the department's share in the segment exceeds its overall share.
    """
    item_counts = model.fact.groupBy("user_id", "department").agg(
        F.count("*").alias("items")
    )
    segments = segmented_customers(model).select("user_id", "segment")

    def sum_items(*partition_cols: str):
        return F.sum("items").over(Window.partitionBy(*partition_cols))

    return (
        join_null_safe(item_counts, segments, ["user_id"])
        .groupBy("segment", "department")
        .agg(F.sum("items").alias("items"), F.count("user_id").alias("buyers"))
        .withColumn("all_items", sum_items())
        .withColumn("share_pct", percent("items", sum_items("segment")))
        .withColumn(
            "affinity",
            ratio("share_pct", percent(sum_items("department"), "all_items")),
        )
        .drop("all_items")
    )


def segment_migration(model: Model) -> DataFrame:
    """Count customers per segment transition, comparing their prior orders with their full order history."""
    stages = {
        "segment_before": Model(model.staging.only_lines("prior")),
        "segment_after": model,
    }
    customer_cols = [
        "user_id",
        "total_orders",
        "reorder_rate",
        "avg_days_between_orders",
    ]
    customers = union_by_name(
        source.customers.select(F.lit(stage).alias("stage"), *customer_cols)
        for stage, source in stages.items()
    )
    origin_window = Window.partitionBy("segment_before")
    return (
        with_segments(
            materialize(customers, "customer-stages"),
            LIST_LABELS,
            ["stage"],
            F.broadcast,
        )
        .groupBy("user_id")
        .agg(
            *(
                F.max(F.when(F.col("stage") == stage, F.col("segment"))).alias(stage)
                for stage in stages
            )
        )
        .groupBy(*stages)
        .agg(F.count("*").alias("nb_clients"))
        .withColumn(
            "pct_of_before",
            percent("nb_clients", F.sum("nb_clients").over(origin_window)),
        )
    )


@in_bounded_tasks
def reactivation_targets(model: Model, favourites: int = 3) -> DataFrame:
    """Return each at-risk customer's top products, ranked by order frequency and then recency."""
    segments = materialize(
        segmented_customers(model).select("user_id", "segment"), "segments"
    )
    purchase_stats = (
        model.fact.join(
            segments.where(F.col("segment") == LIST_LABELS.at_risk),
            "user_id",
            "left_semi",
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.count_distinct(mask_partitioning("order_id")).alias("orders"),
            F.max("order_number").alias("last_order_number"),
        )
    )
    order_by = [F.desc("orders"), F.desc("last_order_number"), F.asc("product_id")]
    return (
        top_n_with_rank(purchase_stats, favourites, order_by, ["user_id"])
        .join(model.lookup(model.products), "product_id")
        .select(
            "user_id", "rk", "product_id", "product_name", "orders", "last_order_number"
        )
    )
