"""Streaming jobs that compute exact basket counts, even when an order's lines span multiple micro-batches.

Spark's state store tracks when each department was seen for each order. Lines are pre-aggregated by order before
they reach the store, which emits only the orders updated in a micro-batch. Their increments are added to the
stored totals, so the cost of a batch scales with its size, no matter how late its lines arrive.
"""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartloom.functions.labels import time_slot
from cartloom.model.star import Model
from cartloom.model.totals import LINE_TOTALS, line_totals
from cartloom.operators.joins import union_by_name
from cartloom.operators.pairs import count_pairs
from cartloom.operators.skew import KeyedTable
from cartloom.reports.kpis import reorder_rate_pct
from cartloom.storage.batches import UpsertTable
from cartloom.storage.scratch import materialize, scratch_scope
from cartloom.streaming.job import StreamJob


class BasketStream(StreamJob):
    """Base class for jobs that add each micro-batch's :meth:`increments` to a totals table with schema ``DDL``."""

    DDL: str
    KEYS: tuple[str, ...]

    @abstractmethod
    def increments(self, changes_df: DataFrame, orders: KeyedTable) -> DataFrame:
        """Compute increments to the totals from a :meth:`condensed` batch of :meth:`changes` and its orders."""

    def changes(self, lines_df: DataFrame) -> DataFrame:
        """Return a stream of updated baskets with their previous (``earlier``) and new (``gained``) departments."""

        def get_departments(is_new: bool) -> Column:
            occurrences = F.filter(
                "sightings",
                lambda occurrence: (occurrence.now == F.col("now")) == is_new,
            )
            return F.sort_array(F.array_distinct(occurrences.department))

        # In a streaming query, current_timestamp() is the micro-batch start time and is unchanged on replay.
        return (
            lines_df.withColumn("now", F.current_timestamp())
            .groupBy("order_id")
            .agg(F.collect_set(F.struct("department", "now")).alias("sightings"))
            .withColumn("now", F.current_timestamp())
            .withColumn("earlier", get_departments(is_new=False))
            .select(
                "order_id",
                "earlier",
                F.array_except(get_departments(is_new=True), "earlier").alias("gained"),
            )
        )

    def condensed(self, changes_df: DataFrame) -> DataFrame:
        """Reduce a batch of changes to the rows that are materialized for the order lookup."""
        return changes_df.where("size(gained) > 0")

    @cached_property
    def totals(self) -> UpsertTable:
        return UpsertTable(self.spark, self.path("totals"), self.DDL, self.KEYS)

    def writer(self) -> DataStreamWriter:
        lines_df = Model(self.arriving_staging()).listed_lines("department")
        return (
            self.changes(lines_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._update)
        )

    @scratch_scope()
    def _update(self, changes_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(self.condensed(changes_df), "basket-changes")
        self.totals.add(
            self.increments(materialized_df, self.model_of(materialized_df).orders),
            batch_id,
        )


class DepartmentKpis(BasketStream):
    """Maintains items sold, exact order counts and reorder rate per department and time slot."""

    DDL = "department string, time_slot string, items bigint, orders bigint, flag_sum bigint, flag_count bigint"
    KEYS = ("department", "time_slot")

    def changes(self, lines_df: DataFrame) -> DataFrame:
        """Return the order lines plus one marker row for each department that is new to an order."""
        markers_df = (
            super()
            .changes(lines_df)
            .selectExpr("order_id", "explode(gained) AS department", "true AS marker")
        )
        return union_by_name(
            [lines_df.select("order_id", "department", "reordered"), markers_df],
            fill_missing=True,
        )

    def condensed(self, changes_df: DataFrame) -> DataFrame:
        totals_df = changes_df.groupBy("order_id", "department").agg(
            *line_totals(), F.count("marker").alias("orders")
        )
        return totals_df.withColumn("items", F.col("items") - F.col("orders"))

    def increments(self, changes_df: DataFrame, orders: KeyedTable) -> DataFrame:
        slots_df = orders.rows.groupBy("order_id", time_slot().alias("time_slot")).agg(
            F.count("*").alias("copies")
        )
        weighted_totals = {
            column: F.col(column) * F.col("copies") for column in LINE_TOTALS
        }
        return changes_df.join(slots_df, "order_id").withColumns(weighted_totals)

    def result(self) -> DataFrame:
        return self.totals.read().select(
            *self.KEYS, F.col("items").alias("items_sold"), "orders", reorder_rate_pct()
        )


class CrossSelling(BasketStream):
    """Counts baskets per department pair. An updated basket adds its current pairs and retracts its previous ones."""

    DDL = "dept_a string, dept_b string, co_orders bigint"
    KEYS = ("dept_a", "dept_b")

    def increments(self, changes_df: DataFrame, orders: KeyedTable) -> DataFrame:
        def build_delta(departments: Column, sign: int) -> Column:
            return F.struct(
                F.sort_array(departments).alias("members"),
                (sign * F.col("count")).alias("baskets"),
            )

        deltas = F.array(
            build_delta(F.concat("earlier", "gained"), 1),
            build_delta(F.col("earlier"), -1),
        )
        basket_deltas_df = (
            orders.known(changes_df)
            .groupBy("earlier", "gained")
            .count()
            .select(F.inline(deltas))
        )
        return (
            count_pairs(basket_deltas_df)
            .where("item_a < item_b")
            .toDF(*self.KEYS, "co_orders")
        )

    def result(self) -> DataFrame:
        return self.totals.read()
