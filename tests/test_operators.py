"""Test distributed operators against brute-force results, using small tiles and blocks to cover every code path."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartloom.operators import graph, sizes
from cartloom.operators.itemsets import frequent_itemsets
from cartloom.operators.joins import join_null_safe
from cartloom.operators.pairs import count_pairs, frequent_pairs, with_marginal_counts
from cartloom.operators.ranking import values_at_ranks, with_ntiles
from cartloom.operators.sequences import with_running_totals
from cartloom.storage.scratch import materialize
from cartloom.storage.tables import create_local_relation
from tests.support.comparing import assert_same_rows


@pytest.fixture(scope="module")
def table(spark):
    """Return a factory for materialized DataFrames, with AQE coalescing off so small partitions stay separate."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return lambda rows, ddl: materialize(
        create_local_relation(session, rows, ddl).repartition(5), "test"
    )


def random_baskets(num_baskets: int, num_items: int) -> list[list[int]]:
    rng = random.Random(3)
    sizes = [rng.choice([1, 2, 3, 5, 8, 30]) for _ in range(num_baskets)]
    return [
        sorted(
            {int(rng.expovariate(4 / num_items)) % num_items - 2 for _ in range(size)}
        )
        for size in sizes
    ]


def subset_counts(baskets: list[list[int]], size: int) -> Counter:
    return Counter(
        subset for basket in baskets for subset in combinations(basket, size)
    )


@pytest.mark.parametrize("count", [1, 3, 6, 403])
def test_ntiles_match_builtin_ntile_with_ties_and_nulls(table, count):
    rng = random.Random(count)
    values = [None, -0.0, 0.0, 1.0, 1.0, 1.0, 2.5]
    rows = [
        (group, row_id, rng.choice(values))
        for group in "ab"
        for row_id in [None, *range(-2, count - 3)]
    ]
    df = table(rows, "group string, who bigint, value double")
    window = Window.partitionBy("group").orderBy(
        F.asc_nulls_last("value"), F.asc_nulls_last("who")
    )
    actual_df = with_ntiles(df, 4, {"tile": F.col("value")}, "who", ["group"])
    assert_same_rows(
        actual_df.select("group", "who", "tile"),
        df.select("group", "who", F.ntile(4).over(window)),
    )


def test_weighted_order_statistics(table):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaaabc"), float(rng.randrange(60)), rng.randint(1, 9))
        for _ in range(500)
    ]
    actual_df = values_at_ranks(
        table(rows, "group string, value double, weight bigint"),
        ["group"],
        lambda total: [F.lit(1), F.shiftright(total, 1), total],
    )
    expected = []
    for group in "abc":
        ordered = sorted(
            value for key, value, weight in rows if key == group for _ in range(weight)
        )
        expected += [
            (group, 0, ordered[0]),
            (group, 1, ordered[len(ordered) // 2 - 1]),
            (group, 2, ordered[-1]),
        ]
    assert_same_rows(actual_df, expected)


def test_running_totals_carry_across_blocks(table):
    positions_by_key = {
        "long": [-(2**31), *range(-9, 200, 3), 2**31 - 1],
        "short": [1, 2],
    }
    rows = [
        (key, position, position % 7)
        for key, positions in positions_by_key.items()
        for position in positions
    ]
    actual_df = with_running_totals(
        table(rows, "key string, at int, amount bigint"),
        ["key"],
        "at",
        {"sum": "amount"},
        8,
    )
    expected = [
        (key, position, total)
        for key, positions in positions_by_key.items()
        for position, total in zip(
            positions, accumulate(pos % 7 for pos in positions), strict=True
        )
    ]
    assert_same_rows(actual_df.select("key", "at", "sum"), expected)


def test_pair_counts_with_marginal_counts(table):
    baskets = random_baskets(200, 9)
    weighted_baskets = [
        ([None, *members], count)
        for members, count in Counter(map(tuple, baskets)).items()
    ]
    pairs_df = count_pairs(
        table(
            [*weighted_baskets, ([None], 4), ([], 1)],
            "members array<bigint>, baskets bigint",
        )
    )
    item_counts = subset_counts(baskets, 1)
    expected = [
        (a, b, n, 205, item_counts[a,], item_counts[b,])
        for (a, b), n in subset_counts(baskets, 2).items()
    ]
    assert_same_rows(with_marginal_counts(pairs_df), expected)


@pytest.mark.parametrize(
    ("min_count", "min_share"),
    [(1, Fraction(0)), (5, Fraction(1, 4)), (70, Fraction(0))],
)
def test_frequent_pairs_are_exact_with_tiling_and_oversized_baskets(
    table, min_count, min_share
):
    baskets = [*random_baskets(600, 40), list(range(-2, 60))]
    item_counts = subset_counts(baskets, 1)
    expected = [
        (a, b, pair_count, item_counts[a,], item_counts[b,])
        for (a, b), pair_count in subset_counts(baskets, 2).items()
        if pair_count
        >= max(min_count, min_share * item_counts[a,], min_share * item_counts[b,])
    ]
    baskets_df = table(
        list(enumerate(baskets)), "order_id bigint, members array<bigint>"
    )
    assert expected
    assert_same_rows(frequent_pairs(baskets_df, min_count, min_share, tile=4), expected)


@pytest.mark.parametrize("chunk_baskets", [2, 80, 10**6])
def test_frequent_itemsets_are_independent_of_chunk_size(table, chunk_baskets):
    baskets = random_baskets(300, 10)
    baskets_df = table(
        list(enumerate(baskets)), "order_id bigint, members array<bigint>"
    )
    expected = [
        (list(subset), count, count / 300)
        for size in range(1, 11)
        for subset, count in subset_counts(baskets, size).items()
        if count >= 21
    ]
    assert max(len(members) for members, _, _ in expected) > 4
    assert_same_rows(
        frequent_itemsets(baskets_df, Fraction(7, 100), chunk_baskets), expected
    )


def test_connected_components_handle_long_chains_and_large_star_graphs(table):
    chain = random.Random(2).sample(range(-400, 400), 800)
    star = [2**62, *range(1000, 1300)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        (5000, 5001),
    ]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, star, [5000, 5001])
        for node in nodes
    ]
    assert_same_rows(
        graph.connected_components(table(edges, "item_a bigint, item_b bigint"), 250),
        expected,
    )


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_pagerank_matches_power_iteration(table, monkeypatch, max_broadcast_nodes):
    monkeypatch.setattr(graph, "MAX_BROADCAST_ROWS", max_broadcast_nodes)
    edges = [
        (a, b, weight)
        for (a, b), weight in subset_counts(random_baskets(12, 30), 2).items()
    ]
    directed_edges = [*edges, *((b, a, weight) for a, b, weight in edges)]
    weighted_degree = Counter()
    for source, _, weight in directed_edges:
        weighted_degree[source] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(7):
        previous_scores = scores
        scores = dict.fromkeys(weighted_degree, 0.15 / len(weighted_degree))
        for source, target, weight in directed_edges:
            scores[target] += (
                0.85 * previous_scores[source] * weight / weighted_degree[source]
            )
    actual_df = graph.pagerank(
        table(edges, "item_a bigint, item_b bigint, shared bigint"),
        "shared",
        iterations=7,
    )
    assert_same_rows(actual_df.select("node", "score"), scores.items())


def test_null_safe_join_matches_null_keys(table):
    left = table([(None, "l"), (1, "l")], "key int, a string")
    right = table([(None, "r")], "key int, b string")
    assert_same_rows(
        join_null_safe(left, right, ["key"], "left"), [(None, "l", "r"), (1, "l", None)]
    )


def test_broadcast_hint_is_skipped_above_size_limit(table, monkeypatch):
    df = table([(1,)], "n int")
    assert sizes.broadcast_if_small(df, df) is not df
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 10)
    assert sizes.broadcast_if_small(df, df) is df
