"""Entry points that each compute one analysis from the staging tables in ``data_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartloom.insights import (
    affinity,
    campaigns,
    cube,
    cycles,
    dashboard,
    demand,
    estimates,
    loyalty,
    pages,
    substitutes,
)
from cartloom.model.star import Model
from cartloom.storage.scratch import new_scratch_path

# Default dashboard view: fresh food bought in the morning by established customers.
FRESH_MORNINGS = dashboard.Filters(
    departments=("greengrocery", "creamery"),
    time_slots=("Matin",),
    total_orders=(6, 50),
)
# Evening shift view: perishables bought in the afternoon or evening by returning customers.
LATE_PERISHABLES = dashboard.Filters(
    departments=("greengrocery", "creamery", "freezer", "bread oven"),
    time_slots=("Apres-midi", "Soir"),
    total_orders=(2, 100),
)


def bi_measures_filtered(
    spark: SparkSession,
    data_dir: str,
    group_by: Sequence[str] = ("aisle",),
    filters: dashboard.Filters = FRESH_MORNINGS,
) -> DataFrame:
    """Compute the ten dashboard measures per group, filtered by department, time slot and engagement."""
    return dashboard.measures(Model.read(spark, data_dir), group_by, filters)


def bi_dashboard_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    filters: dashboard.Filters = LATE_PERISHABLES,
) -> DataFrame:
    """Write one table per dashboard visual for the given filters and return their union."""
    visual_tables = pages.write_visuals(
        Model.read(spark, data_dir),
        filters,
        out_dir or new_scratch_path(spark, "dashboard"),
    )
    return pages.union_visuals(visual_tables)


def bi_measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's KPI cards for every combination of department, day and time slot, with exact totals."""
    return cube.measures_cube(Model.read(spark, data_dir))


def bi_top_products_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products for each department and time slot."""
    return dashboard.top_products_by_slot(Model.read(spark, data_dir))


def bi_department_day_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder rate by department and weekday."""
    return dashboard.department_day_matrix(Model.read(spark, data_dir))


def bi_co_purchase_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets in which each pair of departments co-occurs."""
    return dashboard.co_purchase_matrix(Model.read(spark, data_dir))


def bi_customer_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by segment, order count and reorder rate bucket, for the dashboard's scatter plot."""
    return dashboard.customer_scatter(Model.read(spark, data_dir))


def orders_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by hour of day, including those with a null weekday."""
    return demand.orders_per_hour(Model.read(spark, data_dir))


def orders_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by weekday, including those with a null hour, and add short day names."""
    return demand.orders_per_weekday(Model.read(spark, data_dir))


def kpi_week_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the week by demand, for staffing and restocking."""
    return demand.week_peaks(Model.read(spark, data_dir))


def reorder_by_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average basket size and reorder rates per order number."""
    return demand.by_order_number(Model.read(spark, data_dir))


def assortment_delisting_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog products with fewer than 20 orders, with their aisle's mean order count."""
    return demand.delisting_candidates(Model.read(spark, data_dir))


def product_repurchase_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median repurchase interval in days for each product."""
    return cycles.repurchase_cycle(Model.read(spark, data_dir))


def reorder_by_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder rate per cart position, to place recommendations where reordering drops off."""
    return loyalty.by_cart_position(Model.read(spark, data_dir))


def product_trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each product's first-time buyers who repurchase it, to select products for free samples."""
    return loyalty.trial_conversion(Model.read(spark, data_dir))


def first_basket_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention to the fifth order by department in the customer's first order, for welcome offers."""
    return loyalty.first_basket_retention(Model.read(spark, data_dir))


def segment_department_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's department mix with the overall average."""
    return campaigns.segment_department_mix(Model.read(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer transitions between segments once their latest orders are included."""
    return campaigns.segment_migration(Model.read(spark, data_dir))


def reactivation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at-risk customers with their top three products, for a win-back campaign."""
    return campaigns.reactivation_targets(Model.read(spark, data_dir))


def aisle_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for aisle pairs, for shelf placement."""
    return affinity.aisle_affinity(Model.read(spark, data_dir))


def frequent_aisle_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all aisle itemsets that occur in at least 1% of baskets."""
    return affinity.frequent_aisle_sets(Model.read(spark, data_dir))


def aisle_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that predict another aisle from those in a basket, for checkout reminders."""
    return affinity.aisle_rules(Model.read(spark, data_dir))


def bought_together_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the strongest co-purchase affinity to each product."""
    return affinity.bought_together(Model.read(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that occur in at least 0.5% of baskets, as candidates for joint promotions."""
    return affinity.frequent_product_pairs(Model.read(spark, data_dir))


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top three same-aisle substitutes by number of customers who switched."""
    return substitutes.product_substitutes(Model.read(spark, data_dir))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of products connected by strong co-purchase edges, as candidates for bundles."""
    return affinity.product_bundles(Model.read(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return affinity.product_centrality(Model.read(spark, data_dir))


def approx_buyer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders per product, aisle and department, and overall."""
    return estimates.buyer_reach(Model.read(spark, data_dir))


def approx_customer_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of customers' order count, reorder rate and order interval."""
    return estimates.customer_quartiles(Model.read(spark, data_dir))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of basket size per weekday and time slot."""
    return estimates.basket_quantiles(Model.read(spark, data_dir))
