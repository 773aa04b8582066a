"""Customer dimension, built from order-level aggregates rather than individual order lines.

Averages are weighted by line count. They are stored as sums until the final step, so a customer can be updated
incrementally from a batch of new lines without rereading the old ones.

Analyses count each fact row once. The published dimension is defined on the fact table joined to orders a second
time, so a line whose order has k rows fans out to k * k rows. The two agree whenever the data quality checks pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.ratios import ratio
from cartloom.functions.sets import SetEncoding
from cartloom.operators.skew import KeyedTable

# The columns of customer_sums that are additive across batches.
ADDITIVE_SUMS = {
    "total_orders": "bigint",
    "total_items": "bigint",
    "basket_sum": "double",
    "day_sum": "double",
    "day_count": "bigint",
    "flag_sum": "bigint",
    "flag_count": "bigint",
}
REJOINED_PREFIX = "rejoined_"


def customer_sums(
    order_totals: DataFrame,
    orders: KeyedTable,
    department_encoding: SetEncoding,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``order_totals`` into partial sums per customer.

    The ``earlier_items`` column is an order's line count from previous batches. An order with such lines is not
    counted again, and the basket size of those lines is adjusted to include the new ones.
    """
    duplicate_orders = (
        orders.rows.groupBy(*orders.keys)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )
    items = F.col("items")
    earlier_items = F.col("earlier_items")
    days = F.col("days_since_prior_order")
    copies = F.coalesce("copies", F.lit(1))
    measures = {
        "total_items": items,
        # Each line in a basket of size b contributes b, so growing a basket from a to a + b adds b * (b + 2a).
        "basket_sum": items.cast("double") * (items + 2 * earlier_items) * copies,
        "day_sum": days * items,
        "day_count": F.when(days.isNotNull(), items),
        "flag_sum": F.col("flag_sum"),
        "flag_count": F.col("flag_count"),
    }
    rejoined_measures = {name: measure * copies for name, measure in measures.items()}
    rejoined_measures["basket_sum"] *= copies
    # Only the few duplicated orders need a distinct count; a plain count is enough for the rest.
    unique_order_count = F.expr("count_if(earlier_items = 0 AND copies IS NULL)")
    duplicate_order_count = F.expr(
        "count(DISTINCT CASE WHEN earlier_items = 0 AND copies > 1 THEN order_id END)"
    )
    return department_encoding.merge(
        orders.join(order_totals.join(duplicate_orders, orders.keys, "left")),
        [*scope, "user_id"],
        (unique_order_count + duplicate_order_count).alias("total_orders"),
        F.max("order_number").alias("max_order_number"),
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
        *(
            F.sum(measure).alias(REJOINED_PREFIX + name)
            for name, measure in rejoined_measures.items()
        ),
    )


def customer_columns(prefix: str = "") -> list[Column | str]:
    """Derive the customer measures from the sums. Pass ``REJOINED_PREFIX`` for the published dimension."""
    return [
        "user_id",
        "total_orders",
        F.col(f"{prefix}total_items").alias("total_items"),
        ratio(f"{prefix}basket_sum", f"{prefix}total_items").alias("avg_basket_size"),
        "max_order_number",
        ratio(f"{prefix}day_sum", f"{prefix}day_count").alias(
            "avg_days_between_orders"
        ),
        ratio(f"{prefix}flag_sum", f"{prefix}flag_count").alias("reorder_rate"),
        "distinct_departments",
    ]
