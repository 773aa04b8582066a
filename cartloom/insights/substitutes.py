"""Product substitutes inferred from customer switching, as replacements for stock-outs and delistings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.model.star import Model, in_bounded_tasks
from cartloom.operators.ranking import top_n_with_rank
from cartloom.operators.sequences import with_running_totals
from cartloom.storage.scratch import materialize


@in_bounded_tasks
def product_substitutes(model: Model, limit: int = 3) -> DataFrame:
    """Return each product's top same-aisle substitutes, ranked by distinct switching customers, then switch count.

    A visit is a (customer, order number) pair. A switch from A to B is a visit with A but not B, whose next visit
    has B but not A. Visits are numbered in blocks and then self-joined to the next visit, which avoids sorting a
    shared account's entire history in one task.
    """
    grouped_lines = model.fact.where("user_id IS NOT NULL").groupBy(
        "user_id", "order_number"
    )
    visits = materialize(
        grouped_lines.agg(
            F.collect_set("product_id").alias("products"), F.lit(1).alias("one")
        ),
        "visits",
    )
    visit_keys = ["user_id", "nth"]
    numbered_visits = with_running_totals(
        visits, ["user_id"], "order_number", {"nth": "one"}
    ).select(*visit_keys, "products")
    next_visits = numbered_visits.selectExpr(
        "user_id", "nth - 1 AS nth", "products AS next_products"
    )
    visit_pairs = materialize(
        numbered_visits.join(next_visits, visit_keys), "visit-pairs"
    )
    product_aisles = model.products.select("product_id", "aisle_id").distinct()

    def explode_difference(left_col: str, right_col: str, output_col: str) -> DataFrame:
        difference = visit_pairs.select(
            *visit_keys,
            F.explode(F.array_except(left_col, right_col)).alias(output_col)
        )
        return difference.join(
            model.lookup(product_aisles.toDF(output_col, "aisle_id")), output_col
        )

    switch_counts = (
        explode_difference("products", "next_products", "product_id")
        .join(
            explode_difference("next_products", "products", "substitute_id"),
            [*visit_keys, "aisle_id"],
        )
        .groupBy("product_id", "substitute_id")
        .agg(
            F.count_distinct("user_id").alias("switchers"),
            F.count("*").alias("switches"),
        )
    )
    top_substitutes = top_n_with_rank(
        switch_counts,
        limit,
        [F.desc("switchers"), F.desc("switches"), F.asc("substitute_id")],
        ["product_id"],
    )
    return top_substitutes.select(
        "product_id", "substitute_id", "rk", "switchers", "switches"
    )
