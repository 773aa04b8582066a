"""Streaming order aggregations backed by Spark's state store, so a micro-batch's cost scales with its input.

Structured Streaming does not support exact distinct counts. These jobs instead add a marker row for the first
occurrence of each key and count the markers in the aggregation.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartloom.functions.labels import check_status, cohort
from cartloom.operators.joins import union_by_name
from cartloom.operators.skew import deduplicate_stream
from cartloom.quality.checks import LINE_CHECKS, ORDER_CHECKS, UNIQUE_ORDERS_CHECK
from cartloom.sources.schemas import ORDERS, PRIOR_LINES, TRAIN_LINES, Dataset
from cartloom.storage.batches import UpsertTable
from cartloom.storage.tables import create_local_relation
from cartloom.streaming.job import StreamJob, create_upsert_sink


class CustomerUpserts(StreamJob):
    """Upsert each customer's order count and latest order. A late-arriving older order never replaces a newer one."""

    @cached_property
    def _table(self) -> UpsertTable:
        ddl = (
            "user_id bigint, total_orders bigint, first_order_number int, last_order_number int,"
            " last_order_id bigint, last_gap_days double, cohort string"
        )
        return UpsertTable(self.spark, self.path("customers"), ddl, ["user_id"])

    def writer(self) -> DataStreamWriter:
        orders_df = self.arriving_dataset(ORDERS).where("user_id IS NOT NULL")
        order_struct = F.struct(
            F.col("order_number").alias("last_order_number"),
            F.col("order_id").alias("last_order_id"),
            F.col("days_since_prior_order").alias("last_gap_days"),
        )
        customers_df = (
            _with_markers(
                orders_df.select("user_id", "order_id", order_struct.alias("placed")),
                ["user_id", "order_id"],
            )
            .groupBy("user_id")
            .agg(
                F.count_if("marker").alias("total_orders"),
                F.min("placed.last_order_number").alias("first_order_number"),
                F.max("placed").alias("latest"),
            )
            .select("user_id", "total_orders", "first_order_number", "latest.*")
            .withColumn("cohort", cohort(F.col("first_order_number")))
        )
        return create_upsert_sink(customers_df, self._table)

    def result(self) -> DataFrame:
        return self._table.read()


class QualityMonitor(StreamJob):
    """Run row-level quality checks on orders and lines upstream of the model. Violations never stop the stream."""

    _ROW_CHECKS: Mapping[Dataset, Mapping[str, str]] = {
        ORDERS: ORDER_CHECKS,
        PRIOR_LINES: LINE_CHECKS,
        TRAIN_LINES: LINE_CHECKS,
    }

    @cached_property
    def _table(self) -> UpsertTable:
        ddl = (
            "table_name string, check_name string, rows_seen bigint, violations bigint"
        )
        return UpsertTable(
            self.spark, self.path("checks"), ddl, ["table_name", "check_name"]
        )

    def writer(self) -> DataStreamWriter:
        row_count = F.count_if(~F.col("marker"))
        marker_count = F.count_if("marker")
        counts_df = (
            union_by_name(map(self._findings, self._ROW_CHECKS), fill_missing=True)
            .groupBy("table_name")
            .agg(
                row_count.alias("rows_seen"),
                (row_count - marker_count).alias(UNIQUE_ORDERS_CHECK),
                *(
                    F.count_if(check).alias(check)
                    for check in ORDER_CHECKS | LINE_CHECKS
                ),
            )
            .unpivot(["table_name", "rows_seen"], None, "check_name", "violations")
        )
        return create_upsert_sink(
            counts_df.join(self._monitored(), ["table_name", "check_name"]), self._table
        )

    def result(self) -> DataFrame:
        counts_df = (
            self._monitored()
            .join(self._table.read(), ["table_name", "check_name"], "left")
            .fillna(0)
        )
        return counts_df.withColumn("statut", check_status(F.col("violations")))

    def _monitored(self) -> DataFrame:
        checks = [
            (dataset.table, check)
            for dataset, row_checks in self._ROW_CHECKS.items()
            for check in row_checks
        ]
        checks.append((ORDERS.table, UNIQUE_ORDERS_CHECK))
        return create_local_relation(
            self.spark, checks, "table_name string, check_name string"
        )

    def _findings(self, dataset: Dataset) -> DataFrame:
        violation_flags = [
            F.expr(condition).alias(check)
            for check, condition in self._ROW_CHECKS[dataset].items()
        ]
        df = self.arriving_dataset(dataset).select("order_id", *violation_flags)
        df = (
            _with_markers(df, ["order_id"])
            if dataset == ORDERS
            else df.withColumn("marker", F.lit(False))
        )
        return df.withColumn("table_name", F.lit(dataset.table))


def _with_markers(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    markers_df = deduplicate_stream(df.select(*key_cols)).withColumn(
        "marker", F.lit(True)
    )
    return union_by_name(
        [df.withColumn("marker", F.lit(False)), markers_df], fill_missing=True
    )
