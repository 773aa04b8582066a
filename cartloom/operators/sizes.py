"""Size checks on stored tables, used to guard every broadcast of data that can grow."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.session import temporary_defaults, temporary_limits

# Broadcast thresholds: size on disk and row count.
MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 1_000_000

# Spark sizes tasks by compressed bytes. An order line takes about 3 bytes in a file and 10 in a shuffle, but
# hundreds in a task's sorts and hash tables, so Spark's defaults would need gigabytes of memory per task.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
STORED_BYTES_PER_PARTITION = 4 << 20
MAX_PARTITIONS = 20_000
# An estimate this large means that Spark does not know the size.
UNKNOWN_BYTES = 1 << 50


def estimate_size_bytes(*tables: DataFrame) -> int:
    """Estimate the tables' total file size from plan statistics. An unknown size yields a very large value."""
    return sum(
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        for table in tables
    )


def broadcast_if_small(rows: DataFrame, size_proxy: DataFrame) -> DataFrame:
    """Broadcast ``rows`` if ``size_proxy``, a stored table at least as large, is small. Otherwise Spark shuffles."""
    return (
        F.broadcast(rows)
        if estimate_size_bytes(size_proxy) <= MAX_BROADCAST_BYTES
        else rows
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def bounded_tasks(table: DataFrame) -> Iterator[None]:
    """Temporarily cap task sizes, so that the task count scales with the size of the stored input ``table``.

    Adaptive query execution (AQE) still coalesces small shuffle partitions and splits skewed join keys, which
    it would not do after ``repartition(n)``. Smaller task sizes configured on the session are preserved,
    as is its initial partition count. Larger sizes are lowered until the context exits.
    """
    spark = table.sparkSession
    size_bytes = estimate_size_bytes(table)
    num_partitions = (
        min(size_bytes // STORED_BYTES_PER_PARTITION, MAX_PARTITIONS)
        if size_bytes < UNKNOWN_BYTES
        else 0
    )
    partition_conf = {
        INITIAL_PARTITIONS_KEY: str(max(num_partitions, get_shuffle_partitions(spark)))
    }
    with temporary_limits(spark, TASK_SIZES), temporary_defaults(spark, partition_conf):
        yield


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame that AQE would otherwise coalesce into one task."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns)
