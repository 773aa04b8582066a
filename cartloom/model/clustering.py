"""Fact table layout for dashboards that filter on a single department and weekday."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.model.star import FACT_COLUMNS, Model
from cartloom.storage.tables import write_table

CLUSTER_KEYS = ("department_id", "order_dow")


def write_clustered_fact(model: Model, out_dir: str) -> DataFrame:
    """Overwrite the fact table, partitioned by department and weekday so that a filtered read scans one partition.

    Rebalancing keeps the file count per partition low while splitting a skewed partition across tasks as needed.
    The name columns are joined after that shuffle.
    """
    product_keys = ["product_id", "department_id"]
    clustered = (
        model.sales.join(
            model.lookup(model.products.select(*product_keys).distinct()), "product_id"
        )
        .hint("rebalance", *CLUSTER_KEYS)
        .join(model.lookup(model.products), product_keys)
    )
    return write_table(
        clustered.select(*FACT_COLUMNS), out_dir, "fact_order_lines", CLUSTER_KEYS
    )


def cluster_summary(fact: DataFrame) -> DataFrame:
    """Count the items, distinct orders and distinct products per department and weekday."""
    return fact.groupBy(*CLUSTER_KEYS).agg(
        F.count("*").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product_id").alias("products"),
    )
