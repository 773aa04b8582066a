"""Market basket analysis of aisles, products and the product co-purchase graph."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.ratios import ratio
from cartloom.functions.sets import set_encoding
from cartloom.model.star import Model, in_bounded_tasks
from cartloom.operators.graph import connected_components, pagerank
from cartloom.operators.itemsets import frequent_itemsets
from cartloom.operators.pairs import (
    symmetrize_pairs,
    frequent_pairs,
    with_marginal_counts,
)
from cartloom.operators.ranking import top_n_with_rank
from cartloom.reports.cross_selling import count_co_occurrences
from cartloom.storage.scratch import materialize


def aisle_affinity(model: Model, min_orders: int = 100) -> DataFrame:
    """Compute support, confidence and lift for aisle pairs.

    A lift above 1 means the aisles co-occur more often than expected by chance.
    """
    pairs = with_marginal_counts(
        count_co_occurrences(model, set_encoding(model.staging.aisles, "aisle_id"))
    )
    return pairs.where(F.col("co_orders") >= min_orders).select(
        F.col("item_a").alias("aisle_a"),
        F.col("item_b").alias("aisle_b"),
        "co_orders",
        "orders_a",
        "orders_b",
        ratio("co_orders", "all_baskets").alias("support"),
        ratio("co_orders", "orders_a").alias("confidence_a_to_b"),
        ratio("co_orders", "orders_b").alias("confidence_b_to_a"),
        _lift(F.col("all_baskets")),
    )


def frequent_aisle_sets(
    model: Model, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find all itemsets of two or more aisles that occur in at least ``min_support`` of the baskets."""
    itemsets = (
        _frequent_aisle_itemsets(model, min_support)
        .withColumn("set_size", F.size("members"))
        .where("set_size > 1")
    )
    return itemsets.select(
        _format_ids("members").alias("aisle_ids"), "set_size", "orders", "support"
    )


def aisle_rules(
    model: Model,
    min_support: Fraction = Fraction(1, 100),
    min_confidence: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Mine association rules between aisles for checkout recommendations."""
    itemsets = materialize(_frequent_aisle_itemsets(model, min_support), "aisle-sets")
    antecedents = itemsets.selectExpr("members AS premise", "orders AS premise_orders")
    base_rates = itemsets.where("size(members) = 1").selectExpr(
        "members[0] AS then_aisle_id", "support AS base_rate"
    )
    confidence = ratio("orders", "premise_orders")
    return (
        itemsets.withColumn("then_aisle_id", F.explode("members"))
        .withColumn("premise", F.array_remove("members", F.col("then_aisle_id")))
        .join(antecedents, "premise")
        .where(
            F.col("orders") * min_confidence.denominator
            >= F.col("premise_orders") * min_confidence.numerator
        )
        .join(base_rates, "then_aisle_id")
        .select(
            _format_ids("premise").alias("if_aisle_ids"),
            "then_aisle_id",
            "orders",
            "support",
            confidence.alias("confidence"),
            ratio(confidence, "base_rate").alias("lift"),
        )
    )


@in_bounded_tasks
def bought_together(model: Model, partners: int = 5, min_orders: int = 20) -> DataFrame:
    """Return each product's top co-purchased products by lift, among pairs in at least ``min_orders`` baskets."""
    baskets = _product_baskets(model)
    pairs = symmetrize_pairs(frequent_pairs(baskets, min_orders))
    # For a given product, lift is proportional to this ratio. 24 decimal places distinguish any two unequal ratios.
    lift_sort_key = F.col("co_orders").cast("decimal(14,0)") / F.col("orders_b").cast(
        "decimal(23,0)"
    )
    order_by = [lift_sort_key.desc(), F.desc("co_orders"), F.asc("item_b")]
    return top_n_with_rank(pairs, partners, order_by, ["item_a"]).select(
        F.col("item_a").alias("product_id"),
        F.col("item_b").alias("partner_id"),
        "rk",
        "co_orders",
        ratio("co_orders", "orders_a").alias("confidence"),
        _lift(F.lit(baskets.count())),
    )


@in_bounded_tasks
def frequent_product_pairs(
    model: Model, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find the product pairs that occur in at least ``min_support`` of the baskets.

    Few products meet the support threshold, so baskets are pruned to those products first. Exact pair counts
    then cost no more than an approximate sketch, so ``co_orders_estimate`` is exact.
    """
    basket_count = model.baskets.select("order_id").distinct().count()
    min_count = max(math.ceil(basket_count * min_support), 1)
    frequent_products = model.lines_per_product().where(F.col("count") >= min_count)
    candidates = materialize(
        model.products.join(frequent_products, "product_id", "left_semi"),
        "common-products",
    )
    return frequent_pairs(
        _product_baskets(model.only_products(candidates)), min_count
    ).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("co_orders").alias("co_orders_estimate"),
        F.lit(basket_count).cast("bigint").alias("baskets"),
    )


@in_bounded_tasks
def product_bundles(
    model: Model, min_orders: int = 5, min_share: Fraction = Fraction(15, 100)
) -> DataFrame:
    """Group products into bundles using the connected components of the co-purchase graph.

    An edge requires the pair to occur in at least ``min_share`` of each product's baskets.
    """
    edges = materialize(
        frequent_pairs(_product_baskets(model), min_orders, min_share), "strong-links"
    )
    endpoints = edges.select(F.explode(F.array("item_a", "item_b")).alias("node"))
    degrees = endpoints.groupBy("node").agg(F.count("*").alias("links"))
    return (
        connected_components(edges)
        .join(degrees, "node")
        .selectExpr(
            "node AS product_id",
            "component AS bundle_id",
            "component_size AS bundle_size",
            "links",
        )
    )


@in_bounded_tasks
def product_centrality(
    model: Model, min_orders: int = 5, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over the product co-purchase graph. The highest scores identify anchor products."""
    edges = frequent_pairs(_product_baskets(model), min_orders)
    return pagerank(edges, "co_orders", iterations).withColumnRenamed(
        "node", "product_id"
    )


def _frequent_aisle_itemsets(model: Model, min_support: Fraction) -> DataFrame:
    encoding = set_encoding(model.staging.aisles, "aisle_id")
    baskets = materialize(model.basket_sets(encoding), "aisle-baskets")
    return frequent_itemsets(
        baskets.select("order_id", encoding.members().alias("members")), min_support
    )


def _format_ids(ids_col: str) -> Column:
    return F.array_join(F.col(ids_col).cast("array<string>"), ",")


def _product_baskets(model: Model) -> DataFrame:
    """Materialize the distinct products of each order. Deduplication bounds basket size by the catalogue size."""
    return materialize(
        model.basket_sets(model.product_sets).toDF("order_id", "members"),
        "product-baskets",
    )


def _lift(basket_count: Column) -> Column:
    product_of_marginals = F.col("orders_a").cast("double") * F.col("orders_b")
    return ratio(
        F.col("co_orders").cast("double") * basket_count, product_of_marginals
    ).alias("lift")
