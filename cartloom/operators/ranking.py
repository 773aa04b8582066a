"""Top-N, exact order statistics and quantile scores, computed without sorting a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.operators.joins import with_totals

Hint = Callable[[DataFrame], DataFrame]


def _no_hint(rows: DataFrame) -> DataFrame:
    return rows


def descending_then(measure: str, *tie_breakers: str) -> list[Column]:
    """Return a top-N sort order: ``measure`` descending, then ``tie_breakers`` ascending, nulls last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)]


def top_n_with_rank(
    rows: DataFrame, n: int, order_by: Sequence[Column], group_cols: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``rk``.

    Spark also applies the rank limit before the shuffle, so a skewed group shuffles only ``n`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("rk", row_number).where(F.col("rk") <= n)


def top_n(
    rows: DataFrame, n: int, order_by: Sequence[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group."""
    return (
        top_n_with_rank(rows, n, order_by, group_cols).drop("rk")
        if group_cols
        else rows.orderBy(*order_by).limit(n)
    )


def values_at_ranks(
    rows: DataFrame,
    group_cols: Sequence[str],
    ranks_fn: Callable[[Column], Sequence[Column]],
    broadcast_hint: Hint = _no_hint,
) -> DataFrame:
    """Return the exact values at the given ranks of each group, ranked in ascending order.

    ``rows`` has the group columns, a non-null ``value`` and its frequency, ``weight``.
    ``ranks_fn`` maps a group's total weight to a list of 1-based target ranks. The result has one row per
    group and rank, with ``pick`` (the rank's index in that list) and ``value``.

    The first pass range-partitions the rows and sums their weights to locate the range containing each rank.
    The second pass sorts only those ranges. The result does not depend on the partition boundaries.
    ``broadcast_hint`` is applied to DataFrames with only a few rows per group.
    """
    group_window = Window.partitionBy(*group_cols)
    target_ranges = (
        rows.repartitionByRange(*group_cols, "value")
        .groupBy(*group_cols, F.spark_partition_id().alias("range"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("held"),
        )
        .withColumn(
            "below", F.sum("held").over(group_window.orderBy("range")) - F.col("held")
        )
        .withColumn("total", F.sum("held").over(group_window))
        .select(
            "*", F.posexplode(F.array(*ranks_fn(F.col("total")))).alias("pick", "rank")
        )
        .withColumn("rank", F.col("rank") - F.col("below"))
        .where(F.col("rank").between(1, F.col("held")))
        .select(*group_cols, "pick", "rank", "low", "high")
    )
    running_window = (
        Window.partitionBy(*group_cols, "pick")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.join(broadcast_hint(target_ranges), list(group_cols))
        .where("value >= low AND value <= high")
        .withColumn("reached", F.sum("weight").over(running_window))
        .where("reached - weight < rank AND rank <= reached")
        .select(*group_cols, "pick", "value")
    )


def with_ntiles(
    rows: DataFrame,
    num_tiles: int,
    measures: Mapping[str, Column],
    id_col: str,
    group_cols: Sequence[str] = (),
    broadcast_hint: Hint = _no_hint,
) -> DataFrame:
    """Add a column per measure equivalent to ``ntile(num_tiles)`` ordered by the measure and ``id_col``, nulls last.

    Only the upper bound of each tile is looked up; every row is then scored against those bounds.
    ``rows`` is scanned several times, so it should be materialized.
    """
    keyed = rows.withColumn(
        "keys",
        F.array(*(_sort_key(measure, F.col(id_col)) for measure in measures.values())),
    )
    values = keyed.select(
        *group_cols,
        F.posexplode("keys").alias("measure", "value"),
        F.lit(1).alias("weight"),
    )

    def get_boundary_ranks(total: Column) -> list[Column]:
        tile_size = F.call_function("div", total, F.lit(num_tiles))
        remainder = total % num_tiles
        return [
            tile_size * tile + F.least(remainder, F.lit(tile))
            for tile in range(1, num_tiles)
        ]

    def build_score_expr(measure_idx: int) -> Column:
        bound_indices = range(
            measure_idx * (num_tiles - 1), (measure_idx + 1) * (num_tiles - 1)
        )
        return F.expr(
            " + ".join(
                ["1", *(f"int(keys[{measure_idx}] > ends[{i}])" for i in bound_indices)]
            )
        )

    bounds = (
        values_at_ranks(
            values, [*group_cols, "measure"], get_boundary_ranks, broadcast_hint
        )
        .groupBy(*group_cols)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(measure, pick, value))).value AS ends"
            )
        )
    )
    scores = {
        name: build_score_expr(measure_idx) for measure_idx, name in enumerate(measures)
    }
    return (
        with_totals(keyed, broadcast_hint(bounds) if group_cols else bounds, group_cols)
        .withColumns(scores)
        .drop("keys", "ends")
    )


def _sort_key(measure: Column, id_col: Column) -> Column:
    return F.struct(
        # Adding zero normalizes -0.0 to 0.0.
        F.coalesce(measure + 0.0, F.lit(float("inf"))).alias("measure"),
        id_col.isNull().alias("anonymous"),
        id_col.alias("identity"),
    )
