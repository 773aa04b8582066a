"""Joins and deduplication for data with heavily skewed keys.

Adaptive query execution (AQE) splits skewed join keys automatically, but only if both sides come directly from
a shuffle and the next operator does not rely on the join's partitioning. These helpers ensure both conditions.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.operators.arrow import register_module_by_value
from cartloom.session import temporary_defaults
from cartloom.storage.scratch import materialize

register_module_by_value(__name__)


def mask_partitioning(key: str) -> Column:
    """Wrap an integer key in a no-op expression so that Spark no longer treats the rows as partitioned by it."""
    return F.shiftleft(key, 0).alias(key)


def materialize_with_skew_join(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a result whose aggregation relies on the partitioning of the preceding join.

    Skew join optimization is forced on. This adds a shuffle only if a key is actually skewed.
    """
    with temporary_defaults(
        rows.sparkSession, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    ):
        return materialize(rows, label)


class KeyedTable:
    """A table with potentially skewed join keys, to be joined with per-key totals.

    The last column in ``keys`` must be an integer. If ``split`` is false, joins preserve their input partitioning.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], split: bool = True):
        self.rows = rows
        self.keys = list(keys)
        self._split = split

    def join(self, totals: DataFrame) -> DataFrame:
        """Inner join ``totals`` with this table on the join keys."""
        if not self._split:
            return totals.join(self.rows, self.keys)
        masked_key = {self.keys[-1]: mask_partitioning(self.keys[-1])}
        return (
            totals.withColumns(masked_key)
            .join(self.rows, self.keys)
            .withColumns(masked_key)
        )

    def known(self, totals: DataFrame) -> DataFrame:
        """Return the rows of ``totals`` whose key exists in this table (left semi join)."""
        return totals.join(
            self.rows.select(*self.keys).distinct(), self.keys, "left_semi"
        )


def deduplicate_stream(keys: DataFrame) -> DataFrame:
    """Deduplicate a stream, first per Arrow batch because Spark does no partial aggregation before the state store."""
    return keys.mapInArrow(_distinct_per_batch, keys.schema).dropDuplicates()


def _distinct_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
