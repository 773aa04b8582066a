"""An indexed copy of the staged orders for looking up a micro-batch's orders without a full table scan."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators.ranges import covering_ranges, within
from cartloom.sources.schemas import ORDERS
from cartloom.storage import files
from cartloom.storage.batches import AppendTable
from cartloom.storage.intake import FileLedger, list_files, read_files
from cartloom.storage.tables import create_local_relation


class OrderIndex:
    """Data-skipping index that reads each ``stg_orders`` file once and stores its rows sorted by ``order_id``."""

    def __init__(self, spark: SparkSession, data_dir: str, path: str):
        self._spark = spark
        self._data_dir = data_dir
        self._orders = AppendTable(spark, files.join(path, "sorted"), ORDERS.ddl)
        self._extents = AppendTable(
            spark,
            files.join(path, "extents"),
            "file string, lowest bigint, highest bigint",
        )
        self._ledger = FileLedger(spark, files.join(path, "files"))

    def near(self, lines_df: DataFrame) -> DataFrame:
        """Return all order rows matching the given stored lines. Range pruning may include a few other orders."""
        file_stats = self._extents.read_batches(self._catch_up()).collect()
        id_ranges = covering_ranges(lines_df, "order_id")
        paths = [
            files.escape_glob(unquote(stats.file))
            for stats in file_stats
            if any(
                stats.lowest <= high and low <= stats.highest for low, high in id_ranges
            )
        ]
        if not paths:
            return create_local_relation(lines_df.sparkSession, [], ORDERS.ddl)
        return (
            lines_df.sparkSession.read.schema(ORDERS.ddl)
            .parquet(*paths)
            .where(within("order_id", id_ranges))
        )

    def _catch_up(self) -> list[int]:
        """Index new order files, rebuilding if an indexed file changed or was removed. Return the active batch IDs."""
        source_files = list_files(self._spark, self._data_dir, [ORDERS.table])
        indexed_files, batch_ids = self._ledger.as_of(self._extents.batches())
        if indexed_files - source_files:
            indexed_files, batch_ids = set(), []
        if source_files - indexed_files:
            batch_ids.append(self._ledger.next_batch())
            self._ledger.record(source_files, batch_ids[-1], since=batch_ids[0])
            new_orders_df = read_files(
                self._spark, source_files - indexed_files, ORDERS.table, ORDERS.ddl
            ).where("order_id IS NOT NULL")
            # The secondary sort key mitigates skew by letting a heavily duplicated order_id span several tasks.
            stored_df = self._orders.append(
                new_orders_df.orderBy("order_id", F.monotonically_increasing_id()),
                batch_ids[-1],
            )
            min_max_aggs = [
                F.min("order_id").alias("lowest"),
                F.max("order_id").alias("highest"),
            ]
            self._extents.append(
                stored_df.groupBy(F.input_file_name().alias("file")).agg(*min_max_aggs),
                batch_ids[-1],
            )
        return batch_ids
