"""Department co-occurrence reports, used to guide store layout and joint promotions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.ratios import rounded_percent
from cartloom.functions.sets import SetEncoding
from cartloom.model.star import Model
from cartloom.operators.pairs import count_pairs, with_marginal_counts
from cartloom.operators.ranking import descending_then, top_n
from cartloom.operators.sizes import repartition_across_cores
from cartloom.reports.kpis import share_pct


def count_co_occurrences(model: Model, sets: SetEncoding) -> DataFrame:
    """Return the triangular :func:`count_pairs` matrix for a product attribute, expanding identical baskets once."""
    basket_counts = (
        model.basket_sets(sets)
        .groupBy(*model.keys(*sets.columns))
        .agg(F.count("*").alias("baskets"))
    )
    return count_pairs(
        repartition_across_cores(basket_counts).withColumn("members", sets.members()),
        model.scope,
    )


def top_pairs(model: Model, limit: int = 15, min_orders: int = 100) -> DataFrame:
    """Return the most frequent department pairs with their percentage of all baskets."""
    pairs = _find_frequent_pairs(model, min_orders)
    return _get_top_pairs(
        model,
        pairs,
        rounded_percent("co_orders", "all_baskets", 2).alias("pct_baskets"),
        limit,
    )


def pair_shares(model: Model, limit: int = 20, min_orders: int = 1000) -> DataFrame:
    """Return the top department pairs with their share of all frequent pairs, including those beyond ``limit``."""
    pairs = _find_frequent_pairs(model, min_orders)
    return _get_top_pairs(
        model, pairs, share_pct(model, "co_orders", 2).alias("pct_paniers"), limit
    )


def _find_frequent_pairs(model: Model, min_orders: int) -> DataFrame:
    pairs = with_marginal_counts(
        count_co_occurrences(model, model.department_sets), model.scope
    )
    return pairs.where(F.col("co_orders") >= min_orders).withColumnsRenamed(
        {"item_a": "dept_a", "item_b": "dept_b"}
    )


def _get_top_pairs(
    model: Model, pairs: DataFrame, share_col: Column, limit: int
) -> DataFrame:
    sort_order = descending_then("co_orders", "dept_a", "dept_b")
    shares = pairs.select(*model.keys("dept_a", "dept_b", "co_orders"), share_col)
    return top_n(shares, limit, sort_order, model.scope).orderBy(
        *model.scope, *sort_order
    )
