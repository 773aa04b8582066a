"""Product metrics. Reports identify a product by its name columns, so IDs with the same names count as one product."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.model.star import Model, StoredModel
from cartloom.model.totals import LINE_TOTALS, line_totals, rollup_totals
from cartloom.operators.joins import join_null_safe, union_by_name, with_totals
from cartloom.operators.skew import mask_partitioning
from cartloom.storage.scratch import materialize

PRODUCT_NAME_COLUMNS = ("product_name", "department", "aisle")
# Numeric key that replaces the name columns in shuffles. The variant distinguishes names with the same minimum ID.
_SURROGATE_KEY_COLUMNS = ("first_id", "variant")


def orders_per_product(model: Model) -> DataFrame:
    """Count distinct ``orders`` per sold ``product_id``. A basket's product set is bounded by the catalog size."""
    order_products = model.product_sets.explode(model.basket_sets(model.product_sets))
    order_counts = order_products.groupBy(*model.keys("product_id")).agg(
        F.count("*").alias("orders")
    )
    return (
        order_counts
        if model.is_summarised
        else model.compute(order_counts, "orders-per-product")
    )


def compute_top_product_metrics(
    model: Model,
    names: Sequence[str],
    rank_fn: Callable[[DataFrame], DataFrame],
    figures: DataFrame | None = None,
) -> DataFrame:
    """Return line totals, order counts and unique buyers for the products selected by ``rank_fn``, sorted by rank.

    ``rank_fn`` selects the top products by line totals and adds the rank column ``rk``. Line totals can be
    partially aggregated before the shuffle but distinct counts cannot, so those are computed for the top
    products only. Pass the output of :func:`compute_product_metrics` as ``figures`` to reuse its counts;
    it is only used when ``names`` matches ``PRODUCT_NAME_COLUMNS``.
    """
    if figures is not None and set(names) == set(PRODUCT_NAME_COLUMNS):
        return rank_fn(figures).orderBy(*model.keys("rk"))
    ranked = rank_fn(
        model.product_sales.groupBy(*model.keys(*names)).agg(*rollup_totals())
    )
    top_products = model.compute(ranked, "best-products")
    listings = join_null_safe(
        model.products,
        model.lookup(top_products.drop(*LINE_TOTALS)),
        model.keys(*names),
    )
    purchases_by_rank = model.purchases_of(listings).groupBy(*model.keys("rk"))
    distinct_counts = purchases_by_rank.agg(
        F.count_distinct(mask_partitioning("order_id")).alias("orders"),
        F.count_distinct("user_id").alias("unique_buyers"),
    )
    distinct_counts = model.compute(distinct_counts, "best-products-reach")
    return distinct_counts.join(model.lookup(top_products), model.keys("rk")).orderBy(
        *model.keys("rk")
    )


def compute_product_metrics(model: Model) -> DataFrame:
    """Compute line totals, ``orders`` and ``unique_buyers`` per sold product, plus the overall ``all_buyers`` count.

    One line per order and product is flagged, reusing the join's partitioning. Order counts are then additive,
    so only buyers need a distinct count. An order with rows for several customers is attributed to the first
    by ``user_id``.
    """
    key_lookup = _build_surrogate_key_lookup(model)
    product_keys = model.keys(*_SURROGATE_KEY_COLUMNS)
    if isinstance(model, StoredModel):
        return _compute_stored_model_metrics(model, key_lookup)
    row_number = F.row_number().over(
        Window.partitionBy("order_id", *product_keys).orderBy("user_id")
    )
    user_product_totals = model.compute(
        _build_fact_with_surrogate_keys(model, key_lookup)
        .withColumn("counts", row_number == 1)
        .groupBy(*product_keys, "user_id")
        .agg(*line_totals(), F.count_if("counts").alias("orders")),
        "habits",
    )
    count_aggs = [
        F.sum("orders").alias("orders"),
        F.count("user_id").alias("unique_buyers"),
    ]
    total_buyers = user_product_totals.groupBy(*model.scope).agg(
        F.count_distinct("user_id").alias("all_buyers")
    )
    metrics = user_product_totals.groupBy(*product_keys).agg(
        *rollup_totals(), *count_aggs
    )
    return model.compute(
        with_totals(metrics, total_buyers, model.scope), "product-figures"
    ).join(key_lookup, product_keys)


def count_product_items_and_orders(model: Model, *group_by: Column) -> DataFrame:
    """Count ``items`` and ``orders`` per sold product, additionally grouped by the given fact table columns."""
    key_lookup = _build_surrogate_key_lookup(model)
    product_keys = model.keys(*_SURROGATE_KEY_COLUMNS)
    count_aggs = [
        F.count("*").alias("items"),
        F.count_distinct("order_id").alias("orders"),
    ]
    metrics = (
        _build_fact_with_surrogate_keys(model, key_lookup)
        .groupBy(*product_keys, *group_by)
        .agg(*count_aggs)
    )
    return model.compute(metrics, "product-orders").join(key_lookup, product_keys)


def _compute_stored_model_metrics(
    model: StoredModel, key_lookup: DataFrame
) -> DataFrame:
    """Compute product metrics for a stored model.

    Each distinct count shuffles only its ID columns. Only buyers per product needs more than the summary tables.
    """
    product_keys = model.keys(*_SURROGATE_KEY_COLUMNS)
    listings = _with_surrogate_keys(model, model.products, key_lookup)
    partial_metrics = [
        _with_surrogate_keys(model, model.product_sales, key_lookup).select(
            *product_keys, *LINE_TOTALS
        ),
        _count_orders_per_name(model, listings),
        model.purchases_of(listings)
        .groupBy(*product_keys)
        .agg(F.count_distinct("user_id").alias("unique_buyers")),
    ]
    count_aggs = (F.sum(column).alias(column) for column in ("orders", "unique_buyers"))
    metrics = (
        union_by_name(partial_metrics, fill_missing=True)
        .groupBy(*product_keys)
        .agg(*rollup_totals(), *count_aggs)
    )
    total_buyers = model.baskets.groupBy(*model.scope).agg(
        F.count_distinct("user_id").alias("all_buyers")
    )
    return model.compute(
        with_totals(metrics, total_buyers, model.scope), "product-figures"
    ).join(key_lookup, product_keys)


def _count_orders_per_name(model: Model, listings: DataFrame) -> DataFrame:
    """Count orders per product name. IDs are unique within a basket, so only IDs sharing a name need deduplication."""
    product_keys = model.keys(*_SURROGATE_KEY_COLUMNS)
    join_keys = model.keys("product_id")
    id_mapping = listings.select(*product_keys, "product_id").distinct()
    id_mapping = id_mapping.withColumn(
        "shared", F.count("*").over(Window.partitionBy(*product_keys)) > 1
    )
    order_products = model.product_sets.explode(model.basket_sets(model.product_sets))
    order_count = F.count("*").alias("orders")
    unique_name_counts = (
        order_products.groupBy(*join_keys)
        .agg(order_count)
        .join(model.lookup(id_mapping.where("NOT shared")), join_keys)
    )
    shared_name_orders = (
        order_products.join(model.lookup(id_mapping.where("shared")), join_keys)
        .groupBy(*model.keys("order_id", "variant"))
        .agg(F.collect_set("first_id").alias("held"))
        .withColumn("first_id", F.explode("held"))
    )
    return union_by_name(
        [
            unique_name_counts.select(*product_keys, "orders"),
            shared_name_orders.groupBy(*product_keys).agg(order_count),
        ]
    )


def _build_surrogate_key_lookup(model: Model) -> DataFrame:
    variant = F.row_number().over(
        Window.partitionBy(*model.keys("first_id")).orderBy(*PRODUCT_NAME_COLUMNS)
    )
    first_ids = model.products.groupBy(*model.keys(*PRODUCT_NAME_COLUMNS)).agg(
        F.min("product_id").alias("first_id")
    )
    return model.lookup(
        materialize(first_ids.withColumn("variant", variant), "product-numbers")
    )


def _with_surrogate_keys(
    model: Model, df: DataFrame, key_lookup: DataFrame
) -> DataFrame:
    return join_null_safe(df, key_lookup, model.keys(*PRODUCT_NAME_COLUMNS))


def _build_fact_with_surrogate_keys(model: Model, key_lookup: DataFrame) -> DataFrame:
    return model.fact_of(
        _with_surrogate_keys(model, model.products, key_lookup), by_order=True
    )
