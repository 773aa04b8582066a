"""Operational KPIs: sales volume overall, by product category, and by weekday and hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.labels import day_name, time_slot
from cartloom.functions.ratios import ratio, rounded_percent, rounded_ratio, sum_or_zero
from cartloom.functions.sets import SetEncoding
from cartloom.model.star import Model
from cartloom.model.totals import LINE_TOTALS, line_totals, rollup_totals
from cartloom.operators.joins import union_by_name
from cartloom.operators.ranking import descending_then, top_n_with_rank
from cartloom.reports.products import PRODUCT_NAME_COLUMNS, compute_top_product_metrics


def reorder_rate_pct() -> Column:
    """Return the mean reorder flag as a percentage, computed from a group's line totals. Null flags are ignored."""
    return rounded_percent("flag_sum", "flag_count", 1).alias("reorder_rate_pct")


def share_pct(model: Model, count_col: str, digits: int) -> Column:
    """Return a count as a percentage of its column total. Use only on results already aggregated to a few rows."""
    return rounded_percent(
        count_col, F.sum(count_col).over(Window.partitionBy(*model.scope)), digits
    )


def overview(model: Model) -> DataFrame:
    """Return the headline KPIs. The mean order interval is weighted by order lines, like the reorder rate."""
    items = F.col("items")
    days = F.col("days_since_prior_order")
    totals = model.baskets.groupBy(*model.scope).agg(
        F.count_distinct("user_id").alias("total_users"),
        F.count_distinct("order_id").alias("total_orders"),
        sum_or_zero(items).alias("total_lines"),
        F.sum("flag_sum").alias("flag_sum"),
        F.sum("flag_count").alias("flag_count"),
        ratio(F.sum(days * items), F.sum(F.when(days.isNotNull(), items))).alias(
            "days"
        ),
    )
    return totals.select(
        *model.keys("total_users", "total_orders", "total_lines"),
        rounded_ratio("total_lines", "total_orders", 1).alias("avg_basket_size"),
        reorder_rate_pct().alias("global_reorder_rate_pct"),
        F.round("days", 1).alias("avg_days_between_orders"),
    )


def by_department(model: Model) -> DataFrame:
    """Return sales volume, share of all items, reorder rate and sales per product for each department."""
    return (
        _aggregate_catalog_sales(model, model.department_sets)
        .select(
            *model.keys("department", "orders", "items_sold"),
            share_pct(model, "items_sold", 2).alias("share_of_items_pct"),
            reorder_rate_pct(),
            "distinct_products",
            rounded_ratio("items_sold", "distinct_products", 1).alias(
                "items_per_product"
            ),
        )
        .orderBy(*model.scope, *descending_then("items_sold", "department"))
    )


def by_aisle(model: Model) -> DataFrame:
    """Return sales volume, reorder rate and distinct products sold for each department and aisle."""
    return (
        _aggregate_catalog_sales(model, model.shelf_sets)
        .select(
            *model.keys("shelf.*", "orders", "items_sold"),
            reorder_rate_pct(),
            "distinct_products",
        )
        .orderBy(*model.scope, *descending_then("items_sold", "department", "aisle"))
    )


def top_products(
    model: Model, limit: int = 30, figures: DataFrame | None = None
) -> DataFrame:
    """Return the best-selling products with their order count, reorder rate and unique buyers.

    For ``figures``, see :func:`compute_top_product_metrics`.
    """
    sort_order = descending_then("items", *PRODUCT_NAME_COLUMNS)
    top_metrics = compute_top_product_metrics(
        model,
        PRODUCT_NAME_COLUMNS,
        lambda totals: top_n_with_rank(totals, limit, sort_order, model.scope),
        figures,
    )
    return top_metrics.select(
        *model.keys(*PRODUCT_NAME_COLUMNS, "orders"),
        F.col("items").alias("items_sold"),
        reorder_rate_pct(),
        "unique_buyers",
    )


def by_weekday(model: Model) -> DataFrame:
    """Return order count, item count and average basket size for each weekday."""
    return _aggregate_demand_by(model, "order_dow", day_name().alias("day_name"))


def by_hour(model: Model) -> DataFrame:
    """Return order count, item count and average basket size for each hour of the day."""
    return _aggregate_demand_by(
        model, "order_hour_of_day", time_slot().alias("time_slot")
    )


def basket_distribution(model: Model) -> DataFrame:
    """Count orders by basket size. The result is small: there are fewer than sqrt(2 * total lines) distinct sizes."""
    return (
        model.baskets.groupBy(*model.keys("order_id"))
        .agg(F.sum("items").alias("basket_size"))
        .groupBy(*model.keys("basket_size"))
        .agg(F.count("*").alias("nb_orders"))
        .withColumn("pct_orders", share_pct(model, "nb_orders", 2))
        .orderBy(*model.keys("basket_size"))
    )


def _aggregate_catalog_sales(model: Model, category_sets: SetEncoding) -> DataFrame:
    """Aggregate line totals, product counts and order counts per category, avoiding a distinct count over lines."""
    if model.is_summarised:
        products = model.product_sales.withColumn(
            category_sets.name, category_sets.member
        )
        category_rows = union_by_name(
            [products, category_sets.explode(model.basket_sets(category_sets))],
            fill_missing=True,
        )
    else:
        category_rows = category_sets.explode(
            _aggregate_products_and_orders(model, category_sets)
        )
    count_aggs = [
        F.count("order_id").alias("orders"),
        F.count_distinct("product_id").alias("distinct_products"),
    ]
    sales = category_rows.groupBy(*model.keys(category_sets.name)).agg(
        *rollup_totals(), *count_aggs
    )
    sales = sales.withColumnRenamed("items", "items_sold")
    return sales if model.is_summarised else model.compute(sales, "section-sales")


def _aggregate_products_and_orders(
    model: Model, category_sets: SetEncoding
) -> DataFrame:
    """Compute line totals per product and category, and the category set per order, in one fact table scan."""
    # A product ID listed in two categories gets one row per category.
    listing_cols = [f"listing_{column}" for column in category_sets.columns]
    encoded_fact = model.fact_with(*category_sets.encode()).withColumns(
        dict(zip(listing_cols, map(F.col, category_sets.columns)))
    )
    product_keys = model.keys("product_id", *listing_cols)
    order_keys = model.keys("order_id")
    aggregated = encoded_fact.groupingSets(
        [product_keys, order_keys], *product_keys, "order_id"
    ).agg(*line_totals(), *category_sets.collect())
    return aggregated.withColumns(
        {column: F.when(F.isnull("order_id"), F.col(column)) for column in LINE_TOTALS}
    )


def _aggregate_demand_by(model: Model, time_col: str, label: Column) -> DataFrame:
    """Aggregate demand by ``time_col``. The time dimension only covers orders with both a weekday and an hour."""
    return (
        model.baskets.where("order_dow IS NOT NULL AND order_hour_of_day IS NOT NULL")
        .groupBy(*model.keys(time_col))
        .agg(
            label,
            F.count_distinct("order_id").alias("orders"),
            F.sum("items").alias("items"),
        )
        .withColumn("avg_basket_size", rounded_ratio("items", "orders", 1))
        .orderBy(*model.keys(time_col))
    )
