"""Two-pass frequent itemset mining with the Partition algorithm (Savasere, Omiecinski and Navathe, 1995).

Baskets are hash-partitioned into chunks of bounded size. A globally frequent itemset is frequent in at least one
chunk, so mining each chunk yields all candidates, and a second pass counts each in the chunks that did not report it.
Within a chunk, each item is a bit vector over the baskets, and an itemset's count is the popcount of their AND.
Candidates and counts stay in DataFrames throughout.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators.arrow import register_module_by_value
from cartloom.operators.sizes import get_shuffle_partitions
from cartloom.storage.scratch import materialize

register_module_by_value(__name__)

_COUNTS_SCHEMA = "chunk int, members array<bigint>, orders bigint"


def frequent_itemsets(
    baskets: DataFrame, min_support: Fraction, chunk_size: int = 100_000
) -> DataFrame:
    """Return every itemset that meets ``min_support``, as sorted ``members`` with its ``orders`` and ``support``.

    ``baskets`` is a materialized table of ``order_id`` and an integer array ``members``.
    """
    num_baskets = baskets.count()
    num_chunks = num_baskets // chunk_size + 1
    num_partitions = min(num_chunks, get_shuffle_partitions(baskets.sparkSession))

    def group_by_chunk(df: DataFrame, chunk_id):
        return (
            df.select("members", chunk_id.alias("chunk"))
            .repartitionById(num_partitions, "chunk")
            .groupBy("chunk")
        )

    def mine_chunk(chunk: pa.Table) -> pa.Table:
        min_count = max(math.ceil(len(chunk) * min_support), 1)
        items, counts = np.unique(
            pc.list_flatten(chunk["members"]).to_numpy(), return_counts=True
        )
        items = items[counts >= min_count]
        return _counts_table(
            chunk,
            list(_extend_itemsets([], items, _bit_vectors(chunk, items), min_count)),
        )

    def count_candidates(chunk: pa.Table, candidates: pa.Table) -> pa.Table:
        items = np.unique(pc.list_flatten(candidates["members"]).to_numpy())
        vectors = _bit_vectors(chunk, items)
        itemsets = candidates["members"].to_pylist() if len(chunk) else []
        intersections = (
            np.bitwise_and.reduce(vectors[np.searchsorted(items, members)])
            for members in itemsets
        )
        return _counts_table(
            chunk,
            list(
                zip(itemsets, (np.bitwise_count(bits).sum() for bits in intersections))
            ),
        )

    chunked_baskets = group_by_chunk(
        baskets, F.pmod(F.hash("order_id"), F.lit(num_chunks))
    )
    local_counts = materialize(
        chunked_baskets.applyInArrow(mine_chunk, _COUNTS_SCHEMA), "itemsets"
    )
    counted_chunks = local_counts.groupBy("members").agg(
        F.collect_list("chunk").alias("chunks")
    )
    missing_chunk_id = F.explode(
        F.array_except(F.sequence(F.lit(0), F.lit(num_chunks - 1)), "chunks")
    )
    return (
        local_counts.union(
            chunked_baskets.cogroup(
                group_by_chunk(counted_chunks, missing_chunk_id)
            ).applyInArrow(count_candidates, _COUNTS_SCHEMA)
        )
        .groupBy("members")
        .agg(F.sum("orders").alias("orders"))
        .where(F.col("orders") >= math.ceil(num_baskets * min_support))
        .withColumn("support", F.try_divide("orders", F.lit(num_baskets)))
    )


def _bit_vectors(baskets: pa.Table, items: np.ndarray) -> np.ndarray:
    """Build a bit vector for each item, with one bit per basket. ``items`` must be sorted ascending."""
    members = baskets["members"].combine_chunks()
    item_ids = members.flatten().to_numpy()
    basket_indices = pc.list_parent_indices(members).to_numpy().astype(np.uint64)
    item_mask = np.isin(item_ids, items)
    word, bit = np.divmod(basket_indices[item_mask], np.uint64(64))
    vectors = np.zeros((len(items), len(baskets) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        vectors,
        (np.searchsorted(items, item_ids[item_mask]), word),
        np.uint64(1) << bit,
    )
    return vectors


def _extend_itemsets(
    prefix: list[int], items: np.ndarray, vectors: np.ndarray, min_count: int
) -> Iterator[tuple[list, int]]:
    """Yield each frequent itemset that extends ``prefix`` with ``items``, along with its count.

    For each item, ``vectors`` marks the baskets that contain both the prefix and that item.
    """
    counts = np.bitwise_count(vectors).sum(axis=1)
    is_frequent = counts >= min_count
    items = items[is_frequent]
    vectors = vectors[is_frequent]
    for i, count in enumerate(counts[is_frequent]):
        members = [*prefix, int(items[i])]
        yield members, count
        yield from _extend_itemsets(
            members, items[i + 1 :], vectors[i + 1 :] & vectors[i], min_count
        )


def _counts_table(chunk: pa.Table, itemset_counts: list[tuple[list, int]]) -> pa.Table:
    return pa.table(
        {
            "chunk": chunk["chunk"].take(np.zeros(len(itemset_counts), np.int64)),
            "members": pa.array(
                [members for members, _ in itemset_counts], pa.list_(pa.int64())
            ),
            "orders": pa.array([int(count) for _, count in itemset_counts], pa.int64()),
        }
    )
