"""Track processed input files so that a job's next run reads only new ones."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators.joins import union_by_name
from cartloom.storage import files
from cartloom.storage.batches import AppendTable
from cartloom.storage.tables import create_local_relation, table_path


class InputFile(NamedTuple):
    """An input file's identity. Includes size and modification time, so an overwritten file counts as new."""

    table: str
    path: str
    size: int
    modified: int


def list_files(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> set[InputFile]:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    columns = ["path", "length", F.unix_millis("modificationTime").alias("modified")]
    listings = (
        reader.load(table_path(data_dir, name)).select(
            F.lit(name).alias("table"), *columns
        )
        for name in tables
    )
    return {InputFile(*row) for row in union_by_name(listings).collect()}


def read_files(
    spark: SparkSession, input_files: Iterable[InputFile], table: str, ddl: str
) -> DataFrame:
    """Read the input files that belong to ``table``."""
    paths = sorted(
        files.escape_glob(file.path) for file in input_files if file.table == table
    )
    return (
        spark.read.schema(ddl).parquet(*paths)
        if paths
        else create_local_relation(spark, [], ddl)
    )


class FileLedger:
    """Tracks, per batch, all input files behind a job's output and the first batch of that output (``since``).

    If a job stops after recording a batch but before committing it, the next run skips that batch ID.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entries = AppendTable(
            spark,
            path,
            "table string, path string, size long, modified long, since long",
        )

    def next_batch(self) -> int:
        return max(self._entries.batches(), default=-1) + 1

    def record(
        self, input_files: Iterable[InputFile], batch_id: int, since: int = 0
    ) -> None:
        df = create_local_relation(
            self._entries.spark,
            [(*file, since) for file in input_files],
            self._entries.ddl,
        )
        self._entries.append(df.coalesce(1), batch_id)

    def latest(self) -> set[InputFile]:
        return self.as_of(self._entries.batches())[0]

    def as_of(self, committed_ids: Sequence[int]) -> tuple[set[InputFile], list[int]]:
        """Return the files processed as of the last of ``committed_ids``, and the batch IDs holding their rows."""
        entries = self._entries.read_batches(committed_ids[-1:]).collect()
        since = min(
            (entry.since for entry in entries), default=max(committed_ids, default=0)
        )
        return {InputFile(*entry[:4]) for entry in entries}, [
            batch_id for batch_id in committed_ids if batch_id >= since
        ]
