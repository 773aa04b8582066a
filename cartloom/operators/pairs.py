"""Exact co-occurrence counts for item pairs in baskets, with bounded work per row."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.ratios import sum_or_zero
from cartloom.operators.sizes import broadcast_if_small, repartition_across_cores
from cartloom.storage.scratch import materialize

# No row is exploded into more than TILE * TILE pairs; larger baskets are split into tiles first.
TILE = 64
# Each outlier basket is counted through one bit of a 64-bit mask instead of being exploded into pairs.
MAX_OUTLIER_BASKETS = 63


def count_pairs(
    itemset_counts: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the upper-triangular co-occurrence matrix for a small vocabulary, such as departments or aisles.

    ``itemset_counts`` has one row per distinct set, with ascending ``members`` and its number of ``baskets``.
    The result has ``item_a <= item_b`` and ``co_orders``. Its diagonal counts single items, and one row of
    nulls counts all baskets. The work per row is bounded by the vocabulary size regardless of basket size, and
    partial aggregation combines the few possible pairs within each task, so only counts are shuffled.
    """
    return (
        itemset_counts.select(
            *group_columns, "baskets", F.array_compact("members").alias("members")
        )
        .select(
            "*",
            F.posexplode(F.concat("members", F.lit([None]))).alias("place", "item_a"),
        )
        .withColumn(
            "item_b",
            F.explode_outer(F.expr("slice(members, place + 1, size(members))")),
        )
        .groupBy(*group_columns, "item_a", "item_b")
        .agg(F.sum("baskets").alias("co_orders"))
    )


def with_marginal_counts(
    pair_counts: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the off-diagonal pairs with the ``all_baskets`` total and the marginals ``orders_a`` and ``orders_b``."""
    # The maximum of a row or column is its diagonal entry, and the overall maximum is the total basket count.
    window_keys = {"all_baskets": [], "orders_a": ["item_a"], "orders_b": ["item_b"]}
    marginals = {
        name: F.max("co_orders").over(Window.partitionBy(*group_columns, *keys))
        for name, keys in window_keys.items()
    }
    return pair_counts.withColumns(marginals).where("item_a < item_b")


def frequent_pairs(
    baskets: DataFrame,
    min_count: int,
    min_confidence: Fraction = Fraction(0),
    tile: int = TILE,
) -> DataFrame:
    """Return the pairs that co-occur in at least ``min_count`` baskets and meet ``min_confidence`` in both directions.

    ``baskets`` is a materialized table of ``order_id`` and ascending ``members``. The result has
    ``item_a < item_b``, their ``co_orders``, and each item's basket count as ``orders_a`` and ``orders_b``.

    Pairs are partially aggregated within each task as they are generated. Three exact pruning rules apply:

    * infrequent items are dropped;
    * two items whose frequencies differ too much to meet ``min_confidence`` are not paired;
    * the ``min_count - 1`` largest baskets are not exploded into pairs. A frequent pair must also occur in
      another basket, and its count among these outliers is computed from one bitmask per item.
    """
    outlier_ids = F.lit(
        _largest_baskets(baskets, min(min_count - 1, MAX_OUTLIER_BASKETS), tile)
    ).cast("array<bigint>")
    flagged_baskets = baskets.withColumn(
        "place", F.array_position(outlier_ids, F.col("order_id")).cast("int")
    )
    outlier_bit = F.when(F.col("place") > 0, F.expr("shiftleft(1L, place - 1)"))
    items = materialize(
        flagged_baskets.select(
            outlier_bit.alias("mark"), F.explode("members").alias("item")
        )
        .groupBy("item")
        .agg(F.count("*").alias("orders"), sum_or_zero("mark").alias("aside"))
        .where(F.col("orders") >= min_count),
        "frequent-items",
    )
    lookup = broadcast_if_small(items, items)
    lookup_a, lookup_b = (
        lookup.toDF(*(f"{column}_{side}" for column in items.columns)) for side in "ab"
    )

    def meets_min_confidence(count):
        return (
            count * min_confidence.denominator
            >= F.greatest("orders_a", "orders_b") * min_confidence.numerator
        )

    pair_counts = (
        _split_into_tiles(flagged_baskets.where("place = 0").select("members"), tile)
        .select("right", F.explode("left").alias("item_a"))
        .join(lookup_a, "item_a")
        .select("item_a", "orders_a", F.explode("right").alias("item_b"))
        .where("item_a < item_b")
        .join(lookup_b, "item_b")
        .where(meets_min_confidence(F.least("orders_a", "orders_b")))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("expanded"))
    )
    co_orders = F.col("expanded") + F.bit_count(
        F.col("aside_a").bitwiseAND(F.col("aside_b"))
    )
    return (
        pair_counts.join(lookup_a, "item_a")
        .join(lookup_b, "item_b")
        .select(
            "item_a", "item_b", co_orders.alias("co_orders"), "orders_a", "orders_b"
        )
        .where(
            (F.col("co_orders") >= min_count) & meets_min_confidence(F.col("co_orders"))
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions: unchanged, and with its ``_a`` and ``_b`` columns swapped."""
    opposite_suffix = {"_a": "_b", "_b": "_a"}
    swapped = [
        F.col(
            name[:-2] + opposite_suffix[name[-2:]]
            if name[-2:] in opposite_suffix
            else name
        ).alias(name)
        for name in pairs.columns
    ]
    return pairs.select(F.inline(F.array(F.struct(*pairs.columns), F.struct(*swapped))))


def _largest_baskets(baskets: DataFrame, n: int, tile: int) -> list[int]:
    large_baskets = baskets.select("order_id", F.size("members").alias("size")).where(
        F.col("size") > tile
    )
    return (
        [
            row.order_id
            for row in large_baskets.orderBy(F.desc("size"), "order_id").take(n)
        ]
        if n > 0
        else []
    )


def _split_into_tiles(baskets: DataFrame, tile: int) -> DataFrame:
    """Split each basket's pair matrix into tiles of ``left`` by ``right`` items.

    A small basket forms a single tile and is not shuffled. A large basket is split into row blocks that are
    repartitioned across the cluster, so that no single task processes the whole basket.
    """
    size = F.size("members")
    small_basket_tiles = baskets.where(size <= tile).selectExpr(
        "members AS left", "members AS right"
    )
    tile_starts = F.explode(F.sequence(F.lit(1), size, F.lit(tile)))
    row_blocks = (
        baskets.where(size > tile)
        .withColumn("start", tile_starts)
        .select(F.slice("members", F.col("start"), size).alias("members"))
    )
    large_basket_tiles = (
        repartition_across_cores(row_blocks)
        .withColumn("start", tile_starts)
        .select(
            F.slice("members", 1, tile).alias("left"),
            F.slice("members", F.col("start"), tile).alias("right"),
        )
    )
    return small_basket_tiles.unionByName(large_basket_tiles)
