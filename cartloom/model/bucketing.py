"""Staging tables in the session catalog, bucketed so that order lines join to orders without a shuffle.

Bucketing costs one shuffle up front and removes the largest shuffle from every later report. It suits data that is
queried often and is not skewed on ``order_id``: each bucket is read by a single task and cannot be split.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.model.star import Model
from cartloom.operators.skew import KeyedTable
from cartloom.session import run_concurrently
from cartloom.sources.schemas import CATALOG_DATASETS, LINE_DATASETS, ORDERS, Dataset
from cartloom.sources.staging import Staging

# Prior and train lines share a table because a union of two tables would lose their bucketing.
LINES_TABLE = "stg_order_lines"


def save_bucketed(staging: Staging, database: str, buckets: int) -> Model:
    """Overwrite the tables of one dataset in an existing ``database`` and return a model backed by them."""
    if staging.scope:
        raise ValueError("Bucket one export folder at a time.")
    tables = {
        dataset.table: staging[dataset] for dataset in (ORDERS, *CATALOG_DATASETS)
    } | {LINES_TABLE: staging.lines}

    def save_table(name: str) -> None:
        writer = tables[name].write
        if "order_id" in tables[name].columns:
            # Repartition by the bucket key so that each task writes one sorted file.
            repartitioned = tables[name].repartition(buckets, "order_id")
            writer = repartitioned.write.bucketBy(buckets, "order_id").sortBy(
                "order_id"
            )
        writer.saveAsTable(f"{database}.{name}", format="parquet", mode="overwrite")

    spark = staging.orders.sparkSession
    run_concurrently(spark, save_table, tables)
    return open_bucketed(spark, database)


def open_bucketed(spark: SparkSession, database: str) -> Model:
    """Return a model backed by the tables that :func:`save_bucketed` wrote."""
    lines = spark.table(f"{database}.{LINES_TABLE}")
    eval_sets = {dataset: eval_set for eval_set, dataset in LINE_DATASETS.items()}

    def open_table(dataset: Dataset) -> DataFrame:
        if dataset in eval_sets:
            return lines.where(F.col("eval_set") == eval_sets[dataset]).drop("eval_set")
        return spark.table(f"{database}.{dataset.table}")

    model = Model(Staging(open_table), {"lines": lines})
    model.orders = KeyedTable(model.orders.rows, model.orders.keys, split=False)
    return model
