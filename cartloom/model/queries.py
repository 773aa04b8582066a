"""Entry points for the star schema. Writes go to shared scratch space unless ``out_dir`` is given."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.model.clustering import cluster_summary, write_clustered_fact
from cartloom.model.star import Model
from cartloom.storage.scratch import new_scratch_path


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with their aisle and department names."""
    return Model.read(spark, data_dir).products


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekdays and hours at which orders were placed, with day names and time slots."""
    return Model.read(spark, data_dir).times


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its order and product attributes."""
    return Model.read(spark, data_dir).fact


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, basket size, order interval, reorder rate and distinct department count."""
    return Model.read(spark, data_dir).customer_dimension


def write_fact_clustered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table partitioned by department and weekday for pruning, and return a per-partition summary."""
    clustered_fact = write_clustered_fact(
        Model.read(spark, data_dir), out_dir or new_scratch_path(spark, "clustered")
    )
    return cluster_summary(clustered_fact)
