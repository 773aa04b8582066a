"""Approximate, sketch-based metrics that are cheap enough to refresh often."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.labels import first_match, time_slot
from cartloom.model.star import Model, in_bounded_tasks

# 2**13 registers give distinct counts a standard error of about 1.2%.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

CATALOG_LEVELS = {
    "product": "product_id",
    "aisle": "aisle_id",
    "department": "department_id",
}
CUSTOMER_METRICS = ("total_orders", "reorder_rate", "avg_days_between_orders")


@in_bounded_tasks
def buyer_reach(model: Model) -> DataFrame:
    """Estimate distinct buyers and orders per product, aisle and department, and overall.

    HyperLogLog sketches are built once per product from the order lines, then merged for the higher levels.
    """
    id_cols = list(CATALOG_LEVELS.values())
    sketch_cols = {"buyers": "user_id", "orders": "order_id"}
    product_sketches = model.fact.groupBy(*id_cols).agg(
        F.count("*").alias("items"),
        *(
            F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
            for name, column in sketch_cols.items()
        ),
    )
    estimates = {
        f"{name}_estimate": F.hll_sketch_estimate(F.hll_union_agg(name))
        for name in sketch_cols
    }
    level = first_match(
        ((F.isnotnull(column), name) for name, column in CATALOG_LEVELS.items()), "all"
    )
    return (
        product_sketches.groupingSets([*([column] for column in id_cols), []], *id_cols)
        .agg(
            F.sum("items").alias("items"),
            *(value.alias(name) for name, value in estimates.items()),
        )
        .where("items > 0")
        .select(
            level.alias("level"),
            F.coalesce(*id_cols).alias("entity_id"),
            "items",
            *estimates,
        )
    )


def customer_quartiles(model: Model) -> DataFrame:
    """Estimate quartiles of order count, reorder rate and order interval, to score customers without ranking."""
    percentiles = (25, 50, 75)
    summaries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("n"),
            _approx_quantiles(F.col(metric).cast("double"), percentiles),
        )
        for metric in CUSTOMER_METRICS
    ]
    metric_quantiles = model.customers.agg(F.array(*summaries).alias("metrics")).select(
        F.inline("metrics")
    )
    return _explode_percentiles(metric_quantiles, ["metric"], percentiles, "cut_value")


def basket_quantiles(
    model: Model, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate basket size percentiles per weekday and time slot, for planning picking capacity."""
    slot_keys = ["order_dow", "time_slot"]
    slot_quantiles = (
        model.baskets.groupBy("order_id", "order_dow", time_slot().alias("time_slot"))
        .agg(F.sum("items").alias("size"))
        .groupBy(*slot_keys)
        .agg(F.count("*").alias("n"), _approx_quantiles(F.col("size"), percentiles))
    )
    return _explode_percentiles(slot_quantiles, slot_keys, percentiles, "basket_size")


def _approx_quantiles(column: Column, percentiles: Sequence[int]) -> Column:
    fractions = [percentile / 100 for percentile in percentiles]
    return F.percentile_approx(column, fractions, QUANTILE_ACCURACY).alias("quantiles")


def _explode_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int], output_col: str
) -> DataFrame:
    exploded = df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
    )
    return exploded.select(
        *keys, "percentile", "n", F.get("quantiles", "index").alias(output_col)
    )
