"""Entry points that compute one report from the staging tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.model.star import Model
from cartloom.reports import (
    assortment,
    charts,
    cross_selling,
    kpis,
    reorder,
    retention,
    segments,
)


def kpi_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with customer, order and line counts, basket size, reorder rate and days between orders."""
    return kpis.overview(Model.read(spark, data_dir))


def kpi_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales volume, share of items, reorder rate and sales per product for each department."""
    return kpis.by_department(Model.read(spark, data_dir))


def kpi_by_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, item count, reorder rate and distinct products sold for each department and aisle."""
    return kpis.by_aisle(Model.read(spark, data_dir))


def kpi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 best-selling products with their order count, reorder rate and unique buyers."""
    return kpis.top_products(Model.read(spark, data_dir))


def kpi_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, item count and average basket size for each weekday."""
    return kpis.by_weekday(Model.read(spark, data_dir))


def kpi_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, item count and average basket size for each hour of the day."""
    return kpis.by_hour(Model.read(spark, data_dir))


def kpi_basket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of orders for each basket size."""
    return kpis.basket_distribution(Model.read(spark, data_dir))


def reorder_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments sorted by reorder rate."""
    return reorder.by_department(Model.read(spark, data_dir))


def reorder_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 products with the highest reorder rate among those bought at least 50 times."""
    return reorder.top_products(Model.read(spark, data_dir))


def reorder_must_have_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products to keep in stock, aggregated across aisles and ranked by reorder rate."""
    return reorder.must_have_products(Model.read(spark, data_dir))


def reorder_new_vs_loyal_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the purchase metrics of one-time, occasional and loyal customers."""
    return reorder.new_vs_loyal_customers(Model.read(spark, data_dir))


def reorder_interval_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by band of days since the customer's previous order."""
    return reorder.interval_distribution(Model.read(spark, data_dir))


def assortment_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers, penetration, reorder rate and orders per buyer for each product with at least 20 orders."""
    return assortment.product_performance(Model.read(spark, data_dir))


def assortment_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concentration of orders in the top 10%, 30% and 50% of products."""
    return assortment.long_tail(Model.read(spark, data_dir))


def assortment_pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sold products ranked by order count, with the cumulative share of orders."""
    return assortment.pareto_curve(Model.read(spark, data_dir))


def assortment_by_department_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's assortment depth with its sales."""
    return assortment.department_depth(Model.read(spark, data_dir))


def assortment_cross_selling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 department pairs that co-occur in the most baskets."""
    return cross_selling.top_pairs(Model.read(spark, data_dir))


def cross_selling_pair_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 department pairs with their share of all frequent pairs."""
    return cross_selling.pair_shares(Model.read(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's quartile scores and segment."""
    return segments.customer_segments(Model.read(spark, data_dir))


def customer_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and profile of each customer segment."""
    return segments.segment_summary(Model.read(spark, data_dir))


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers with purchases and their average reorder rate."""
    return segments.customer_rollup(Model.read(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate at each of the ten orders after a customer's first."""
    return retention.curve(Model.read(spark, data_dir))


def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention curves for new customers and for those whose history starts after their first order."""
    return retention.curve_by_cohort(Model.read(spark, data_dir))


def chart_department_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments whose reorder rate is above average or at least 60%."""
    return charts.department_loyalty(Model.read(spark, data_dir))
