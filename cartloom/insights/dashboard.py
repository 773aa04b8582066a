"""Filtered dashboard measures, plus pre-aggregated rankings and matrices so BI tools need not scan the fact table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.labels import DAY_NAMES, day_name, in_time_slots, time_slot
from cartloom.functions.ratios import percent, ratio, rounded_percent
from cartloom.model.star import Model, in_bounded_tasks
from cartloom.model.totals import line_totals
from cartloom.operators.joins import with_totals
from cartloom.operators.pairs import symmetrize_pairs
from cartloom.operators.ranking import descending_then, top_n_with_rank
from cartloom.reports.cross_selling import count_co_occurrences
from cartloom.reports.products import count_product_items_and_orders
from cartloom.reports.segments import segmented_customers
from cartloom.storage.scratch import materialize


@dataclass(frozen=True)
class Filters:
    """Dashboard slicer values; None disables a filter. ``total_orders`` is an inclusive range per customer."""

    departments: Sequence[str] | None = None
    time_slots: Sequence[str] | None = None
    total_orders: tuple[int, int] | None = None


def repurchase_rate(
    reorders: Column | str = "reorders", flag_count: Column | str = "flag_count"
) -> Column:
    """Return the reorder rate, or null if nothing was reordered so that dashboards show a blank instead of zero."""
    return ratio(F.nullifzero(reorders), flag_count)


@in_bounded_tasks
def measures(
    model: Model, group_by: Sequence[str] = (), filters: Filters = Filters()
) -> DataFrame:
    """Compute all ten measures, grouped by any fact columns, ``day_name`` or ``time_slot``.

    Two measures use unfiltered data: ``part_commandes`` divides by all orders, and
    ``nb_produits_par_rayon`` counts all sold products in the aisle, or overall if not grouped by aisle.
    """
    order_count = F.col("nb_commandes")
    buyer_count = F.col("nb_clients_actifs")
    filtered_fact = filter_fact(model.keep("baskets"), filters)
    group_metrics = filtered_fact.groupBy(*group_by).agg(
        *line_totals(),
        F.count_distinct("order_id").alias("nb_commandes"),
        F.count_distinct("user_id").alias("nb_clients_actifs"),
        F.count_distinct("product_id").alias("nb_produits_actifs"),
        F.count_distinct("user_id", "order_id").alias("customer_orders"),
    )
    aisle_keys = ["aisle"] if "aisle" in group_by else []
    selected_aisles = model.lookup(
        _filter_products(model, filters).select("aisle").distinct()
    )
    products = (
        model.products.join(selected_aisles, aisle_keys, "left_semi")
        if aisle_keys
        else model.products
    )
    product_counts = (
        model.fact_of(products)
        .groupBy(*aisle_keys)
        .agg(F.count_distinct("product_id").alias("aisle_range"))
    )
    all_orders = model.baskets.agg(F.count_distinct("order_id").alias("all_orders"))
    rate_pct = rounded_percent(F.nullifzero("reorders"), "flag_count", 1)
    return with_totals(
        with_totals(group_metrics, product_counts, aisle_keys), all_orders
    ).select(
        *group_by,
        order_count,
        F.col("items").alias("nb_articles"),
        ratio("items", order_count).alias("taille_panier"),
        buyer_count,
        repurchase_rate().alias("taux_reachat"),
        F.concat(rate_pct.cast("decimal(4,1)").cast("string"), F.lit("%")).alias(
            "taux_reachat_fmt"
        ),
        "nb_produits_actifs",
        F.col("aisle_range").alias("nb_produits_par_rayon"),
        ratio(order_count, "all_orders").alias("part_commandes"),
        ratio("customer_orders", buyer_count).alias("commandes_par_client"),
    )


def top_products_by_slot(model: Model, limit: int = 20) -> DataFrame:
    """Return the best-selling products for each department and time slot."""
    product_sales = count_product_items_and_orders(
        model, time_slot().alias("time_slot")
    )
    group_keys = ["department", "time_slot"]
    return top_n_with_rank(
        product_sales,
        limit,
        descending_then("items", "product_name", "aisle"),
        group_keys,
    ).select(
        *group_keys,
        "rk",
        "product_name",
        "aisle",
        F.col("items").alias("nb_articles"),
        F.col("orders").alias("nb_commandes"),
    )


@in_bounded_tasks
def department_day_matrix(model: Model) -> DataFrame:
    """Pivot the reorder rate into one row per department, with a column per weekday and an overall column."""

    def rate_where(condition: Column) -> Column:
        return repurchase_rate(
            *(
                F.sum(F.when(condition, F.col(name)))
                for name in ("reorders", "flag_count")
            )
        )

    weekday_rates = [
        rate_where(F.col("order_dow") == dow).alias(name.lower())
        for dow, name in enumerate(DAY_NAMES)
    ]
    weekday_totals = model.fact.groupBy("department", "order_dow").agg(*line_totals())
    return weekday_totals.groupBy("department").agg(
        *weekday_rates, rate_where(F.lit(True)).alias("all_days")
    )


def customer_scatter(model: Model, band_pct: int = 5) -> DataFrame:
    """Count customers by segment, order count and reorder rate band, for a scatter plot that works at any scale."""
    # Floor with integer arithmetic so that floating-point error cannot push a rate such as 0.29 into the band below.
    dividend = 100 * F.col("flag_sum")
    divisor = band_pct * F.nullifzero("flag_count")
    band_index = F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)
    band = (band_index * band_pct).alias("reorder_rate_from_pct")
    return (
        segmented_customers(model)
        .groupBy("segment", "total_orders", band)
        .agg(F.count("*").alias("nb_clients"))
    )


def co_purchase_matrix(model: Model) -> DataFrame:
    """Build the department co-occurrence matrix, zeros included. The diagonal is each department's basket count."""
    pairs = symmetrize_pairs(
        count_co_occurrences(model, model.department_sets).dropna()
    )
    co_orders = F.zeroifnull(F.try_element_at("shared", "column_department"))
    return (
        pairs.groupBy(F.col("item_a").alias("row_department"))
        .agg(
            F.map_from_entries(F.collect_set(F.struct("item_b", "co_orders"))).alias(
                "shared"
            )
        )
        .withColumn(
            "departments", F.collect_list("row_department").over(Window.partitionBy())
        )
        .withColumn("column_department", F.explode("departments"))
        .select(
            "row_department",
            "column_department",
            co_orders.alias("co_orders"),
            percent(co_orders, F.try_element_at("shared", "row_department")).alias(
                "pct_of_row"
            ),
        )
    )


def filter_fact(model: Model, filters: Filters) -> DataFrame:
    """Apply the filters to the fact table and add the ``day_name`` and ``time_slot`` columns."""
    fact = (
        model.fact
        if filters.departments is None
        else model.fact_of(_filter_products(model, filters))
    )
    if filters.time_slots is not None:
        fact = fact.where(in_time_slots(filters.time_slots))
    if filters.total_orders is not None:
        customers = model.baskets.groupBy("user_id").agg(
            F.count_distinct("order_id").alias("total_orders")
        )
        matching_customers = customers.where(
            F.col("total_orders").between(*filters.total_orders)
        ).select("user_id")
        # Materialize first: AQE can split a shared account's skewed partition when joining a table, not an aggregate.
        fact = fact.join(
            materialize(matching_customers, "engaged"), "user_id", "left_semi"
        )
    return fact.withColumns({"day_name": day_name(), "time_slot": time_slot()})


def _filter_products(model: Model, filters: Filters) -> DataFrame:
    if filters.departments is None:
        return model.products
    return model.products.where(F.col("department").isin(list(filters.departments)))
