"""Shared streaming job components: file sources, checkpoints, state store config and an exactly-once upsert sink."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartloom.model.star import Model
from cartloom.session import temporary_defaults
from cartloom.sources.schemas import LINE_DATASETS, ORDERS, Dataset
from cartloom.sources.staging import Staging, require_single_data_set
from cartloom.storage import files
from cartloom.storage.batches import UpsertTable
from cartloom.storage.tables import table_path
from cartloom.streaming.orders import OrderIndex

# Exact results with unbounded lateness require state that grows with the number of orders, so state is
# stored in RocksDB rather than on the heap. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that stream new Parquet files from ``data_dir`` and incrementally update ``out_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        files_per_batch: int = 1000,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir
        self.files_per_batch = files_per_batch

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def follow(self, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files at the given trigger interval."""
        return self._start(self.writer().trigger(processingTime=every))

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run, stop, and return the result."""
        query = self._start(self.writer().trigger(availableNow=True))
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def arriving(self, table: str, ddl: str) -> DataFrame:
        """Read a table in ``data_dir`` as a streaming DataFrame."""
        reader = self.spark.readStream.schema(ddl).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # The file source requires a directory or a glob, so wrap single-file tables in braces to form a glob.
        path_pattern = (
            f"{{{table}}}"
            if files.is_file(self.spark, table_path(self.data_dir, table))
            else table
        )
        return reader.parquet(table_path(self.data_dir, path_pattern))

    def arriving_dataset(self, dataset: Dataset) -> DataFrame:
        return require_single_data_set(
            self.arriving(dataset.table, dataset.ddl),
            table_path(self.data_dir, dataset.table),
        )

    def arriving_staging(self) -> Staging:
        """Return the staging tables with both line tables as streams; orders and the catalogue are static."""
        line_streams = {
            dataset: self.arriving_dataset(dataset)
            for dataset in LINE_DATASETS.values()
        }
        return Staging.read(self.spark, self.data_dir).replacing(line_streams)

    def model_of(self, lines_df: DataFrame) -> Model:
        """Build the model for one micro-batch of stored order lines, with orders pruned to candidate matches."""
        orders_df = OrderIndex(
            self.spark, self.data_dir, self.path("order-index")
        ).near(lines_df)
        return Model(
            Staging.read(lines_df.sparkSession, self.data_dir).replacing(
                {ORDERS: orders_df}
            ),
            {"lines": lines_df},
        )

    def path(self, name: str) -> str:
        return files.join(self.out_dir, name)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A query copies the session config at startup, so the defaults only need to apply until then.
        with temporary_defaults(self.spark, STATE_SETTINGS):
            return writer.option("checkpointLocation", self.path("checkpoint")).start()


def create_upsert_sink(updates_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Create a sink that upserts each micro-batch's updated aggregates exactly once."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches():
            # A replayed batch must still be executed so that Spark rebuilds its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, batch_id)

    return updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
