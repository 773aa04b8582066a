"""Running totals over groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LENGTH = 1024


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    totals: Mapping[str, str],
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Add running totals that include the current row; ``totals`` maps each output column to its source column.

    ``position_col`` must be an integer that is unique within each group, and ``rows`` must contain no nulls.
    Positions are summed in blocks, so the group-wide window processes only one row per block. The result also
    includes each row's ``block`` and a ``spans_blocks`` flag, which is true if its group has multiple blocks.
    """
    block_keys = [*group_cols, "block"]
    rows_with_block = rows.withColumn(
        "block", F.floor(F.col(position_col) / block_length)
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        rows_with_block.groupBy(*block_keys)
        .agg(*(F.sum(source).alias(name) for name, source in totals.items()))
        .select(
            *block_keys,
            (F.count("*").over(group_window) > 1).alias("spans_blocks"),
            *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        )
        .where("spans_blocks")
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows_with_block.join(block_offsets, block_keys, "left").withColumns(
        {
            "spans_blocks": F.col("spans_blocks").isNotNull(),
            **{
                name: F.zeroifnull(name) + F.sum(source).over(running_window)
                for name, source in totals.items()
            },
        }
    )
