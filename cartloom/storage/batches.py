"""Incremental Parquet tables with idempotent writes keyed by batch ID.

Each batch is written to its own directory and is committed once Spark writes the ``_SUCCESS`` marker. Partial
writes are therefore invisible to readers, and rerunning the batch completes it. Committed data is never deleted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartloom.operators.joins import join_null_safe, union_by_name
from cartloom.storage import files
from cartloom.storage.tables import create_local_relation


@dataclass(frozen=True)
class AppendTable:
    """An append-only table containing the rows of all committed batches."""

    spark: SparkSession
    path: str
    ddl: str
    partition_by: tuple[str, ...] = ()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.find(self.spark, self.path, "batch=*/_SUCCESS")
        batch_ids = (
            int(marker.rsplit("/", 2)[1].removeprefix("batch=")) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not files.find(self.spark, self._folder(batch_id), "_SUCCESS"):
            columns = StructType.fromDDL(self.ddl).names
            writer = df.select(*columns).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(
                self._folder(batch_id),
                mode="overwrite",
                partitionBy=list(self.partition_by),
            )
        return self.read_batches([batch_id]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        ddl = f"{self.ddl}, batch bigint"
        if not batch_ids:
            return create_local_relation(self.spark, [], ddl)
        df = (
            self.spark.read.schema(ddl)
            .option("basePath", self.path)
            .parquet(*map(self._folder, batch_ids))
        )
        return df.select(*StructType.fromDDL(ddl).names)

    def _folder(self, batch_id: int) -> str:
        return files.join(self.path, f"batch={batch_id}")


class UpsertTable:
    """A merge-on-read table that returns the latest row for each key.

    Each batch writes only its changed rows as a delta. After ``max_changes`` deltas, the next batch compacts
    the table into a full snapshot, which bounds the read cost. Older directories can then be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        self.keys = list(keys)
        self.max_changes = max_changes
        self._snapshots = AppendTable(spark, files.join(path, "snapshots"), ddl)
        self._changes = AppendTable(spark, files.join(path, "changes"), ddl)

    def batches(self) -> list[int]:
        return sorted(self._snapshots.batches() + self._changes.batches())

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key. Batch IDs must be increasing."""
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} is older than batch {committed_ids[-1]} of the table."
            )
        snapshot_ids, delta_ids = self._parts()
        if not snapshot_ids:
            self._snapshots.append(df, batch_id)
        elif len(delta_ids) < self.max_changes:
            self._changes.append(df, batch_id)
        else:
            stored_dfs = [
                self._snapshots.read_batches(snapshot_ids),
                self._changes.read_batches(delta_ids),
            ]
            self._snapshots.append(
                self._newest(
                    union_by_name(
                        [*stored_dfs, df.withColumn("batch", F.lit(batch_id))]
                    )
                ),
                batch_id,
            )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Replace the table contents with ``df`` as of this batch."""
        self._snapshots.append(df, batch_id)

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Sum ``increments_df`` into the non-key columns. Keys may repeat. Intended for low-cardinality keys."""
        stored_df = self.read(before=batch_id)
        sums = [
            F.sum(column).alias(column)
            for column in stored_df.columns
            if column not in self.keys
        ]
        self.upsert(
            increments_df.select(*stored_df.columns)
            .union(stored_df)
            .groupBy(*self.keys)
            .agg(*sums),
            batch_id,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        snapshot_ids, delta_ids = self._parts(before)
        snapshot_df = self._snapshots.read_batches(snapshot_ids).drop("batch")
        if not delta_ids:
            return snapshot_df
        delta_df = self._changes.read_batches(delta_ids)
        unchanged_df = join_null_safe(
            snapshot_df, delta_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            self._newest(delta_df) if len(delta_ids) > 1 else delta_df.drop("batch")
        )

    def _parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the deltas written after it."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches(before)
            if batch_id > snapshot_ids[0]
        ]

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        return (
            versions_df.withColumn("age", version_rank)
            .where("age = 1")
            .drop("age", "batch")
        )
