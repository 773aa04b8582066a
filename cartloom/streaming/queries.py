"""Entry points that run a streaming job over all available files and return its stored result.

Given the ``out_dir`` of an earlier run, a job resumes from its checkpoint and processes only new files. Without
``out_dir``, it starts a new run in shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from cartloom.storage.scratch import new_scratch_path
from cartloom.streaming.baskets import CrossSelling, DepartmentKpis
from cartloom.streaming.ingest import (
    FactAppender,
    LandedFileLoader,
    LandedWarehouse,
    LateOrderMatcher,
)
from cartloom.streaming.live import CustomerUpserts, QualityMonitor


def stream_load_landed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load order and line files as they land, with hourly counts of loaded and rejected records."""
    return LandedFileLoader(
        spark, data_dir, out_dir or new_scratch_path(spark, "landed-files")
    ).catch_up()


def stream_match_late_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join incoming lines to orders that landed within a day of them, and flag unmatched lines."""
    return LateOrderMatcher(
        spark, data_dir, out_dir or new_scratch_path(spark, "late-orders")
    ).catch_up()


def stream_fact_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich incoming lines and append them to the fact table."""
    return FactAppender(
        spark, data_dir, out_dir or new_scratch_path(spark, "live-fact")
    ).catch_up()


def stream_department_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update volume and reorder metrics per department and time slot."""
    return DepartmentKpis(
        spark, data_dir, out_dir or new_scratch_path(spark, "live-kpis")
    ).catch_up()


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's order count and latest order, handling out-of-order arrivals."""
    return CustomerUpserts(
        spark, data_dir, out_dir or new_scratch_path(spark, "live-customers")
    ).catch_up()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count row-level quality check violations in incoming orders and lines."""
    return QualityMonitor(
        spark, data_dir, out_dir or new_scratch_path(spark, "live-checks")
    ).catch_up()


def stream_cross_selling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the basket count for each department pair."""
    return CrossSelling(
        spark, data_dir, out_dir or new_scratch_path(spark, "live-pairs")
    ).catch_up()


def stream_landed_to_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load landing files through staging into the fact table, then build each folder's department report from it."""
    return LandedWarehouse(
        spark, data_dir, out_dir or new_scratch_path(spark, "live-warehouse")
    ).catch_up()
