"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartloom.operators.sizes import get_shuffle_partitions
from cartloom.session import temporary_defaults
from cartloom.storage.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Executors retain the off-heap buffers of their largest Arrow batches, so use small batches for full texts.
TEXT_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with U+FFFD replacing invalid UTF-8, which Spark allows but Arrow and Python reject."""
    return F.make_valid_utf8(text_or_empty())


def replace_chars(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of ``characters``. For a few characters, one byte search each is faster than a regex."""
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character), F.lit(replacement)),
        characters,
        text,
    )


def whitespace_to_spaces(text: Column) -> Column:
    return replace_chars(text, "\t\n\v\f\r", " ")


def words(text: Column) -> Column:
    """Split ``text`` into the words that ``WORD`` would match."""
    return F.array_remove(F.split(whitespace_to_spaces(text), " "), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash of ``cols``, wide enough that collisions are negligible at any realistic row count."""
    return F.struct(
        F.xxhash64(F.lit(1), *cols).alias("high"),
        F.xxhash64(F.lit(2), *cols).alias("low"),
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *output_cols: str) -> DataFrame:
    """Select the fields of the ``row`` struct followed by ``output_cols``, which replace fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *output_cols
    )


def materialize_with_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Materialize a plan that passes full texts to Python, using small Arrow batches in both the JVM and Python."""
    with temporary_defaults(df.sparkSession, TEXT_BATCH_CONF):
        return materialize(df, label)


def limit_text_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size session-wide for plans that run later, unless it is already set explicitly."""
    for key, value in TEXT_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    weight: Column,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, the cumulative ``weight`` of the group's preceding rows, ordered by the 64-bit hash ``draw``.

    Each group is bucketed evenly by the leading hash bits, so no task sorts a whole group. The result does not
    depend on the number of buckets. ``group_cols`` must not contain nulls. ``df`` is read twice.
    """
    bits = (2 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucketed = df.withColumn("draw_range", F.shiftright("draw", 64 - bits))
    keys = [*group_cols, "draw_range"]
    bucket_offset = F.sum("held").over(
        Window.partitionBy(*group_cols).orderBy("draw_range")
    ) - F.col("held")
    offsets = (
        bucketed.groupBy(*keys)
        .agg(F.sum(weight).alias("held"))
        .select(*keys, bucket_offset.alias("position"))
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("draw", *tie_breakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = F.col("position") + F.sum(weight).over(running_window) - weight
    return (
        bucketed.join(offsets, keys).withColumn("position", position).drop("draw_range")
    )
