"""Range predicates over a batch's ids that enable data skipping with Parquet min/max statistics."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 4096


def covering_ranges(
    df: DataFrame, column: str, max_ranges: int = 32
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` inclusive ranges covering an integer column's values, split at the largest gaps.

    An outlier far from the recent ids gets its own range, which avoids scanning everything in between.
    """
    min_max_aggs = [F.min(column), F.max(column)]
    min_value, max_value = df.agg(*min_max_aggs).first()
    if min_value is None:
        return []
    block_id = F.shiftright(column, ((max_value - min_value) // BLOCKS).bit_length())
    blocks = sorted(
        row[1:]
        for row in df.where(F.isnotnull(column))
        .groupBy(block_id)
        .agg(*min_max_aggs)
        .collect()
    )
    indices_by_gap = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1][1] - blocks[i][0]
    )
    split_points = [0, *sorted(indices_by_gap[: max_ranges - 1]), len(blocks)]
    return [
        (blocks[start][0], blocks[end - 1][1])
        for start, end in zip(split_points, split_points[1:])
    ]


def within(column: str, ranges: list[tuple[int, int]]) -> Column:
    return reduce(
        or_, (F.col(column).between(*bounds) for bounds in ranges), F.lit(False)
    )
