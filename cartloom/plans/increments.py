"""Daily incremental load: ingest files that have landed since the last run, skipping duplicate deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartloom.functions.ratios import sum_or_zero
from cartloom.model.growing import PROGRESS_METRICS, IncrementalModel
from cartloom.operators.joins import union_by_name
from cartloom.operators.sizes import broadcast_if_small
from cartloom.quality.deliveries import landed_files, with_original_file
from cartloom.sources.landing import (
    CATALOG_LANDING_TABLE,
    LANDED_DDL,
    ORDER_LANDING_TABLE,
    read_landing,
)
from cartloom.storage import files
from cartloom.storage.batches import AppendTable
from cartloom.storage.intake import FileLedger, list_files, read_files
from cartloom.storage.scratch import materialize, scratch_scope
from cartloom.storage.tables import table_path

_FILE_HISTORY_DDL = (
    "folder string, dataset string, file_path string, landed_at timestamp_ntz, records bigint,"
    " fingerprint array<bigint>, original_file string"
)
_LOADED_PREDICATE = "file_path = original_file"


class DailyWarehouse:
    """An :class:`IncrementalModel` in ``out_dir``, with a ``file_history`` table of loaded and skipped files."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._model = IncrementalModel(
            spark, out_dir, read_landing(spark, data_dir, CATALOG_LANDING_TABLE)
        )
        self._history = AppendTable(
            spark, table_path(out_dir, "file_history"), _FILE_HISTORY_DDL
        )
        self._exhausted = FileLedger(spark, files.join(out_dir, "landing-files"))

    @scratch_scope()
    def catch_up(self, until: date | None = None) -> None:
        """Ingest new files, optionally only those that landed on or before ``until``.

        Rows keep their landing date, so one batch can cover multiple days and still be reported per day.
        Each batch is recorded in the history first; if it is interrupted after that, the next run completes it.
        """
        current_files = list_files(self._spark, self._data_dir, [ORDER_LANDING_TABLE])
        processed_files = self._exhausted.latest()
        lines = read_files(
            self._spark,
            current_files - processed_files,
            ORDER_LANDING_TABLE,
            LANDED_DDL,
        )
        self._complete_batches(lines)

        history = self._history.read()
        new_files = landed_files(lines).join(history, "file_path", "left_anti")
        new_files = materialize(
            (
                new_files
                if until is None
                else new_files.where(F.col("landed_at").cast("date") <= until)
            ),
            "new-files",
        )
        if not (new_files.isEmpty() and self._model.new_products().isEmpty()):
            ranked = with_original_file(
                union_by_name(
                    [history, new_files.withColumn("is_new", F.lit(True))],
                    fill_missing=True,
                ),
                "is_new",
            )
            self._history.append(
                ranked.where("is_new"), max(self._history.batches(), default=-1) + 1
            )
            self._complete_batches(lines)
        if until is None and current_files != processed_files:
            self._exhausted.record(current_files, self._exhausted.next_batch())

    def days(self) -> DataFrame:
        """Return file counts, row counts and end-of-day running totals per folder and landing date."""
        group_cols = ["folder", "landed_date"]
        is_loaded = F.expr(_LOADED_PREDICATE)
        history = self._history.read().withColumn(
            "landed_date", F.col("landed_at").cast("date")
        )
        running_window = Window.partitionBy("folder").orderBy("landed_date")
        return (
            union_by_name([history, self._model.progress()], fill_missing=True)
            .groupBy(*group_cols)
            .agg(
                F.count_if(is_loaded).alias("files_loaded"),
                F.count_if(~is_loaded).alias("files_skipped"),
                sum_or_zero(F.when(is_loaded, F.col("records"))).alias("records"),
                *(sum_or_zero(metric).alias(metric) for metric in PROGRESS_METRICS),
            )
            .select(
                *group_cols,
                "files_loaded",
                "files_skipped",
                "rows_loaded",
                (F.col("records") - F.col("rows_loaded")).alias("rows_rejected"),
                *(
                    F.sum(metric).over(running_window).alias(metric)
                    for metric in ("lines_waiting", "fact_rows")
                ),
            )
        )

    def _complete_batches(self, lines: DataFrame) -> None:
        for batch_id in sorted(
            set(self._history.batches()) - set(self._model.batches())
        ):
            batch_files = self._history.read_batches([batch_id])
            files_to_load = batch_files.where(_LOADED_PREDICATE).selectExpr(
                "file_path", "date(landed_at) AS landed_date"
            )
            self._model.add(
                lines.join(broadcast_if_small(files_to_load, batch_files), "file_path"),
                batch_id,
            )
