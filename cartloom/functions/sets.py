"""Set aggregation for departments or aisles that preserves whole-stage code generation.

``collect_set`` keeps one object per group and falls back to sort-based aggregation after a few groups. When
the values are known and have low cardinality, a set fits in a few 64-bit words, which ``bit_or`` merges in a
plain hash aggregate and which are cheap to shuffle. :func:`set_encoding` chooses between the two encodings.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from cartloom.operators.joins import join_null_safe

WORD_BITS = 64
MAX_BIT_MEMBERS = 512


class SetEncoding(ABC):
    """Base class for encoding sets of ``member`` values in ``columns``.

    ``member`` defaults to the column ``name``. Null is treated as a regular member.
    """

    columns: list[str]

    def __init__(self, name: str, member: Column | None = None):
        self.name = name
        self.member = F.col(name) if member is None else member

    @abstractmethod
    def encode(self) -> list[Column]:
        """Encode each row's member as input for :meth:`collect`."""

    @abstractmethod
    def collect(self) -> list[Column]:
        """Return expressions that aggregate encoded members into a set. Equal sets have equal encodings."""

    @abstractmethod
    def merge(
        self, rows: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Group by ``keys``, union the sets and compute any extra ``aggregates``. Input sets must be non-empty."""

    @abstractmethod
    def size(self) -> Column:
        """Return the number of members."""

    @abstractmethod
    def members(self) -> Column:
        """Return the set as an array sorted in ascending order."""

    @abstractmethod
    def explode(self, rows: DataFrame, and_null: bool = False) -> DataFrame:
        """Explode each set into one row per member in column ``name``, plus a null member if ``and_null`` is set."""


class ArraySets(SetEncoding):
    """Array encoding for members that have high cardinality or are not known in advance."""

    def __init__(self, name: str, member: Column | None = None):
        super().__init__(name, member)
        self._set = f"{name}_set"
        self.columns = [self._set]

    def encode(self) -> list[Column]:
        return [self.member.alias(self._set)]

    def collect(self) -> list[Column]:
        values = F.collect_set(self._set)
        with_null = F.when(
            F.bool_or(F.isnull(self._set)), F.concat(values, F.lit([None]))
        ).otherwise(values)
        return [F.sort_array(with_null).alias(self._set)]

    def merge(
        self, rows: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        # Collect members rather than whole sets to bound each aggregation buffer by the number of distinct values.
        merged = (
            rows.withColumn(self._set, F.explode(self._set))
            .groupBy(*keys)
            .agg(*self.collect())
        )
        return (
            join_null_safe(rows.groupBy(*keys).agg(*aggregates), merged, keys)
            if aggregates
            else merged
        )

    def size(self) -> Column:
        return F.size(self._set).cast("bigint")

    def members(self) -> Column:
        return F.col(self._set)

    def explode(self, rows: DataFrame, and_null: bool = False) -> DataFrame:
        return rows.withColumn(
            self.name,
            F.explode(F.concat(self._set, F.lit([None])) if and_null else self._set),
        )


class BitSets(SetEncoding):
    """Bitset encoding in which bit ``i`` of word ``w`` represents ``values[64 * w + i]``.

    ``values`` must be sorted in ascending order, nulls first.
    """

    def __init__(
        self, name: str, member: Column | None, values: Sequence, value_type: DataType
    ):
        super().__init__(name, member)
        self.values = list(values)
        self.value_type = value_type
        self._starts = range(0, len(values), WORD_BITS)
        self.columns = [f"{name}_bits_{start}" for start in self._starts]

    def encode(self) -> list[Column]:
        index = F.zeroifnull(
            F.array_position(self._literal(self.values), self.member) - 1
        ).cast("int")
        bitmask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), index % WORD_BITS
        )
        return [
            F.when(index.between(start, start + WORD_BITS - 1), bitmask)
            .otherwise(0)
            .alias(word)
            for start, word in zip(self._starts, self.columns, strict=True)
        ]

    def collect(self) -> list[Column]:
        return [F.bit_or(word).alias(word) for word in self.columns]

    def merge(
        self, rows: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        return rows.groupBy(*keys).agg(*aggregates, *self.collect())

    def size(self) -> Column:
        return sum(F.bit_count(word).cast("bigint") for word in self.columns)

    def members(self) -> Column:
        def decode_word(start: int, word: str) -> Column:
            values = self._literal(self.values[start : start + WORD_BITS])
            return F.filter(values, lambda _, bit: F.getbit(word, bit) == 1)

        return F.concat(*map(decode_word, self._starts, self.columns))

    def explode(self, rows: DataFrame, and_null: bool = False) -> DataFrame:
        # The bit in the extra word maps to an out-of-bounds index, so the lookup returns null.
        words = F.array(*self.columns, *([F.lit(1)] if and_null else []))
        return (
            rows.select("*", F.posexplode(words).alias("word_number", "word"))
            .withColumn(
                "bit",
                F.explode(
                    F.expr(f"sequence(0, {min(len(self.values), WORD_BITS) - 1})")
                ),
            )
            .where("getbit(word, bit) = 1")
            .withColumn(
                self.name,
                F.get(
                    self._literal(self.values),
                    F.expr(f"word_number * {WORD_BITS} + bit"),
                ),
            )
            .drop("word_number", "word", "bit")
        )

    def _literal(self, values: Sequence) -> Column:
        json_values = [
            value.asDict() if isinstance(value, Row) else value for value in values
        ]
        return F.from_json(F.lit(json.dumps(json_values)), ArrayType(self.value_type))


def set_encoding(
    dimension: DataFrame, name: str, member: Column | None = None
) -> SetEncoding:
    """Choose the bitset encoding if the member has low cardinality in ``dimension``, else the array encoding."""
    values = dimension.select(name if member is None else member)
    rows = values.take(MAX_BIT_MEMBERS + 1)
    if len(rows) > MAX_BIT_MEMBERS:
        rows = values.distinct().take(MAX_BIT_MEMBERS + 1)
    distinct_values = {row[0] for row in rows}
    if not 0 < len(distinct_values) <= MAX_BIT_MEMBERS:
        return ArraySets(name, member)
    return BitSets(
        name,
        member,
        sorted(distinct_values, key=_nulls_first_key),
        values.schema[0].dataType,
    )


def _nulls_first_key(value) -> list[tuple]:
    return [
        (field is not None, field)
        for field in (value if isinstance(value, Row) else [value])
    ]
