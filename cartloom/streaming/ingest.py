"""Streaming ingestion jobs: load landed files, join lines to late-arriving orders, and append to the fact table."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartloom.model.growing import IncrementalModel
from cartloom.model.star import Model
from cartloom.operators.joins import union_by_name
from cartloom.reports import kpis
from cartloom.session import run_concurrently
from cartloom.sources.landing import (
    CATALOG_LANDING_TABLE,
    LANDED_DDL,
    ORDER_LANDING_TABLE,
    read_landing,
)
from cartloom.sources.records import (
    TOLERANT,
    is_record,
    get_rejected_records,
    parse_fields,
    parse_valid_records,
)
from cartloom.sources.schemas import LINE_DATASETS, ORDER_DATASETS, ORDERS, Dataset
from cartloom.sources.staging import BY_FOLDER
from cartloom.storage.batches import AppendTable
from cartloom.storage.scratch import cached
from cartloom.storage.tables import get_schema_ddl, table_path
from cartloom.streaming.job import StreamJob

MATCH_WINDOW = "INTERVAL 24 HOURS"


class LandedFileLoader(StreamJob):
    """Appends valid order and order line records to staging tables, quarantines invalid ones, and counts both."""

    def staged(self, dataset: Dataset) -> AppendTable:
        path = table_path(self.out_dir, dataset.table)
        return AppendTable(self.spark, path, f"folder string, {dataset.ddl}", BY_FOLDER)

    @cached_property
    def quarantine(self) -> AppendTable:
        ddl = "file_path string, line_no int, folder string, dataset string, reason string, line string"
        return AppendTable(self.spark, self.path("quarantine"), ddl)

    @cached_property
    def _ledger(self) -> AppendTable:
        """Record counts per file, so that a file spanning multiple batches is counted only once."""
        ddl = (
            "folder string, dataset string, landed_at timestamp_ntz, file_path string,"
            " records bigint, rows_loaded bigint"
        )
        return AppendTable(self.spark, self.path("ledger"), ddl)

    def writer(self) -> DataStreamWriter:
        return self.arriving(ORDER_LANDING_TABLE, LANDED_DDL).writeStream.foreachBatch(
            self._load
        )

    def result(self) -> DataFrame:
        """Return counts of files, loaded rows and rejected rows per folder, dataset and landing hour."""
        # date_trunc would convert through the session time zone and shift timestamps that fall in a DST gap.
        hour = F.expr(
            "make_timestamp_ntz(year(landed_at), month(landed_at), day(landed_at), hour(landed_at), 0, 0)"
        )
        return (
            self._ledger.read()
            .groupBy("folder", "dataset", hour.alias("landed_hour"))
            .agg(
                F.count_distinct("file_path").alias("files"),
                F.sum("rows_loaded").alias("rows_loaded"),
                (F.sum("records") - F.sum("rows_loaded")).alias("rows_rejected"),
            )
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn("good", is_record() & TOLERANT.accepts(ORDER_DATASETS))
        ) as flagged_df:
            outputs = {
                self._ledger: flagged_df.groupBy(
                    "folder", "dataset", "landed_at", "file_path"
                ).agg(
                    F.count_if(is_record()).alias("records"),
                    F.count_if("good").alias("rows_loaded"),
                ),
                self.quarantine: get_rejected_records(
                    flagged_df.where("NOT good"), ORDER_DATASETS
                ),
            }
            for dataset in ORDER_DATASETS:
                valid_df = flagged_df.where(
                    F.col("good") & (F.col("dataset") == dataset.name)
                )
                outputs[self.staged(dataset)] = parse_fields(
                    valid_df, dataset, TOLERANT, ["folder"]
                )
            run_concurrently(
                batch_df.sparkSession,
                lambda table: table.append(outputs[table], batch_id),
                outputs,
            )


class LateOrderMatcher(StreamJob):
    """Joins each order line to the order records that landed within 24 hours of it, whichever is read first.

    A stream-stream outer join requires a watermark and would drop late data. Instead, both sides are
    stored, and each batch looks back only at records that landed within 24 hours of its own.
    """

    @cached_property
    def _orders(self) -> AppendTable:
        ddl = (
            "folder string, order_id bigint, order_landed_at timestamp_ntz,"
            " order_file string, order_line_no int, user_id bigint"
        )
        return AppendTable(self.spark, self.path("orders"), ddl)

    @cached_property
    def _lines(self) -> AppendTable:
        ddl = (
            "folder string, order_id bigint, landed_at timestamp_ntz,"
            " file_path string, line_no int, product_id bigint"
        )
        return AppendTable(self.spark, self.path("lines"), ddl)

    @cached_property
    def _matches(self) -> AppendTable:
        """Join results, including unmatched lines. A late match (``belated``) supersedes the unmatched row."""
        ddl = (
            "file_path string, line_no int, order_file string, order_line_no int,"
            " order_id bigint, product_id bigint, user_id bigint, belated boolean"
        )
        return AppendTable(self.spark, self.path("matches"), ddl)

    def writer(self) -> DataStreamWriter:
        return self.arriving(ORDER_LANDING_TABLE, LANDED_DDL).writeStream.foreachBatch(
            self._match
        )

    def result(self) -> DataFrame:
        """Return order lines left-joined to their order records, with nulls if none landed in the match window."""
        matches_df = self._matches.read()
        line_keys = ["file_path", "line_no"]
        unmatched_df = matches_df.where("order_file IS NULL").join(
            matches_df.where("belated"), line_keys, "left_anti"
        )
        return (
            matches_df.where("order_file IS NOT NULL")
            .unionByName(unmatched_df)
            .drop("belated")
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        lineage_columns = ["folder", "landed_at", "file_path", "line_no"]
        order_renames = {
            "landed_at": "order_landed_at",
            "file_path": "order_file",
            "line_no": "order_line_no",
        }
        parsed = {
            self._orders: parse_valid_records(
                batch_df, [ORDERS], TOLERANT, lineage_columns
            ).withColumnsRenamed(order_renames),
            self._lines: parse_valid_records(
                batch_df, list(LINE_DATASETS.values()), TOLERANT, lineage_columns
            ),
        }
        orders_df, lines_df = run_concurrently(
            self.spark, lambda table: table.append(parsed[table], batch_id), parsed
        ).values()
        previous_orders_df = self._orders.read(before=batch_id)
        previous_lines_df = self._lines.read(before=batch_id)
        if batch_id > 0:
            previous_orders_df = previous_orders_df.where(
                _match_window_filter("order_landed_at", lines_df, "landed_at")
            )
            previous_lines_df = previous_lines_df.where(
                _match_window_filter("landed_at", orders_df, "order_landed_at")
            )
        # Use an inner and an anti join: in an outer join, Spark cannot split partitions skewed by duplicate orders.
        candidates_df = orders_df.unionByName(previous_orders_df)
        matched_df = _join_lines_to_orders(lines_df, candidates_df, "inner")
        unmatched_df = _join_lines_to_orders(
            lines_df,
            candidates_df.select("folder", "order_id", "order_landed_at").distinct(),
            "left_anti",
        )
        late_matches_df = _join_lines_to_orders(
            previous_lines_df, orders_df, "inner"
        ).withColumn("belated", F.lit(True))
        self._matches.append(
            union_by_name(
                [matched_df, unmatched_df, late_matches_df], fill_missing=True
            ),
            batch_id,
        )


class FactAppender(StreamJob):
    """Enriches incoming order lines and appends them exactly once to the fact table read by ``StoredModel.open``."""

    @cached_property
    def _fact(self) -> AppendTable:
        fact_df = Model.read(self.spark, self.data_dir).fact
        return AppendTable(
            self.spark,
            table_path(self.out_dir, "fact_order_lines"),
            get_schema_ddl(fact_df),
        )

    def writer(self) -> DataStreamWriter:
        return self.arriving_staging().lines.writeStream.foreachBatch(self._append)

    def result(self) -> DataFrame:
        return self._fact.read()

    def _append(self, lines_df: DataFrame, batch_id: int) -> None:
        self._fact.append(self.model_of(lines_df).fact_to_write(), batch_id)


class LandedWarehouse(StreamJob):
    """Loads landed order files through staging into the fact table, joining lines to orders with no lateness limit."""

    @cached_property
    def _tables(self) -> IncrementalModel:
        return IncrementalModel(
            self.spark,
            self.out_dir,
            read_landing(self.spark, self.data_dir, CATALOG_LANDING_TABLE),
        )

    def writer(self) -> DataStreamWriter:
        landing_df = self.arriving(ORDER_LANDING_TABLE, LANDED_DDL).withColumn(
            "landed_date", F.col("landed_at").cast("date")
        )
        return landing_df.writeStream.foreachBatch(self._tables.add)

    def result(self) -> DataFrame:
        """Compute department KPIs per export folder from the streaming output tables."""
        return kpis.by_department(self._tables.model())


def _join_lines_to_orders(
    lines_df: DataFrame, orders_df: DataFrame, how: str
) -> DataFrame:
    candidates_df = orders_df.withColumnsRenamed(
        {"folder": "order_folder", "order_id": "known_order_id"}
    )
    join_condition = F.expr(
        "folder = order_folder AND order_id = known_order_id"
        f" AND order_landed_at >= landed_at - {MATCH_WINDOW} AND order_landed_at <= landed_at + {MATCH_WINDOW}"
    )
    return lines_df.join(candidates_df, join_condition, how)


def _match_window_filter(
    column: str, batch_df: DataFrame, batch_time_column: str
) -> Column:
    """Build a time range filter with literal bounds, so Parquet statistics can be used to skip old files."""
    bounds = batch_df.selectExpr(
        f"string(min({batch_time_column}) - {MATCH_WINDOW})",
        f"string(max({batch_time_column}) + {MATCH_WINDOW})",
    ).first()
    return F.col(column).between(
        *(F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    )
