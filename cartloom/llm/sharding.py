"""Corpus sharding by vector bin packing, balancing bytes, tokens and rows together.

Identical texts form a group that is assigned to a single shard. Groups are placed largest first, each in the shard
that maximizes the dot product of its load and the shard's residual capacity (Panigrahy et al., 2011). The few heavy
groups are placed first, on the driver. The rest are hash-partitioned into batches ("lots"), which are packed in
parallel, each into its share of the remaining capacity.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.llm.frames import (
    fingerprint,
    pack_row,
    unpack_row,
    text_or_empty,
    with_position,
    word_count,
)
from cartloom.storage.scratch import materialize
from cartloom.storage.tables import write_table

LOAD_METRICS = ("bytes", "tokens", "rows")
# A heavy group must exceed this fraction of some load metric, so there are at most 3 / MIN_HEAVY_SHARE of them.
MIN_HEAVY_SHARE = 1 / 20_000
PARTS_PER_SHARD = 8


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    count_tokens: Callable[[Column], Column] = word_count,
    lot_rows: int = 20_000,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text`` plus 1), ``shard`` and ``slot`` (a contiguous index within the shard).

    Shards are nearly equal in size; tokens and rows are as balanced as the groups allow. A group is split only if
    it is larger than a shard. Null text is treated as empty, a null ``doc_id`` is a valid id, and duplicate rows get
    adjacent slots. Slots follow hash order, which randomizes each shard. ``count_tokens`` defaults to a word count;
    pass ``Encoder.count``, for example, to use a tokenizer. Texts go through one shuffle; all other steps operate on
    fingerprints.
    """
    text = text_or_empty()
    size = (F.octet_length(text) + 1).cast("bigint")
    key_cols = [
        fingerprint(text).alias("group"),
        F.xxhash64("doc_id", text).alias("draw"),
    ]
    load_cols = [
        size.alias("bytes"),
        count_tokens(text).alias("tokens"),
        F.lit(1).alias("rows"),
    ]
    row_loads = materialize(docs.select(*key_cols, *load_cols), "loads")
    load_sums = [F.sum(metric).alias(metric) for metric in LOAD_METRICS]
    totals = np.array([load or 1 for load in row_loads.agg(*load_sums).first()], float)

    row_loads = _split_oversized_groups(row_loads, totals[0] / shards)
    groups = materialize(row_loads.groupBy("group", "part").agg(*load_sums), "groups")
    assignments = _assign_groups_to_shards(
        groups, totals, shards, lots=int(totals[2] // lot_rows) + 1
    )
    row_counts = row_loads.groupBy("group", "part", "draw").agg(
        F.count("*").alias("rows")
    )
    assigned = materialize(row_counts.join(assignments, ["group", "part"]), "placed")
    first_slots = with_position(assigned, ["shard"], F.col("rows"), ["group"]).select(
        "*", "group.*"
    )

    # Flat numeric keys let Spark reuse the join's partitioning for the window, avoiding another shuffle.
    join_keys = ["high", "low", "draw"]
    duplicate_index = (
        F.row_number().over(Window.partitionBy(*join_keys).orderBy("draw")) - 1
    )
    joined = (
        docs.select(pack_row(), *key_cols, size.alias("size"))
        .select("*", "group.*")
        .join(first_slots, join_keys)
    )
    return unpack_row(
        joined.withColumn("slot", F.col("position") + duplicate_index),
        "size",
        "shard",
        "slot",
    )


def write_shards(
    sharded_docs: DataFrame, output_dir: str, name: str = "shards"
) -> DataFrame:
    """Write a table partitioned by shard. Each shard's files, sorted by name, contain consecutive slots."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(sorted_docs, output_dir, name, ["shard"])


def place(loads: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack items greedily, returning each item's bin and the residual capacity.

    The first dimension determines which bins are eligible; the others only contribute to the score.
    """
    residual = capacity.copy()
    bins = np.zeros(len(loads), np.int32)
    for item in np.argsort(-loads.sum(axis=1), kind="stable"):
        load = loads[item]
        fits = residual[:, 0] >= min(load[0], residual[:, 0].max())
        bins[item] = np.where(fits, residual @ load, -np.inf).argmax()
        residual[bins[item]] -= load
    return bins, residual


def _split_oversized_groups(row_loads: DataFrame, shard_bytes: float) -> DataFrame:
    """Salt each group larger than a shard to split it into parts. There are fewer such groups than shards."""
    sizes = row_loads.groupBy("group").agg(
        (F.sum("bytes") / shard_bytes).alias("shards")
    )
    oversized = materialize(sizes.where("shards > 1"), "oversized")
    salt = F.pmod(
        "draw", F.coalesce(F.ceil(F.col("shards") * PARTS_PER_SHARD), F.lit(1))
    )
    return (
        row_loads.join(F.broadcast(oversized), "group", "left")
        .withColumn("part", salt)
        .drop("shards")
    )


def _assign_groups_to_shards(
    groups: DataFrame, totals: np.ndarray, shards: int, lots: int
) -> DataFrame:
    max_share = F.greatest(
        *(F.col(metric) / total for metric, total in zip(LOAD_METRICS, totals.tolist()))
    )
    is_heavy = max_share > max(1 / (PARTS_PER_SHARD * shards * lots), MIN_HEAVY_SHARE)
    heavy_groups = _sort_groups(groups.where(is_heavy).toArrow())
    bins, residual = place(
        _load_fractions(heavy_groups, totals),
        np.full((shards, len(LOAD_METRICS)), 1 / shards),
    )
    capacity_shares = np.maximum(residual, 1e-12)
    capacity_shares /= capacity_shares.sum(axis=0)

    def assign_batch(batch: pa.Table) -> pa.Table:
        batch = _sort_groups(batch)
        loads = _load_fractions(batch, totals)
        # Permute the shards for each batch so that small imbalances cancel out across batches.
        order = np.random.default_rng(
            abs(batch["group"][0]["high"].as_py())
        ).permutation(shards)
        return _build_assignment_table(
            batch, order[place(loads, capacity_shares[order] * loads.sum(axis=0))[0]]
        )

    schema = groups.select("group", "part").schema.add("shard", "integer")
    light_groups = groups.where(~is_heavy).withColumn(
        "lot", F.pmod(F.hash("group", "part"), F.lit(lots))
    )
    assignments = (
        light_groups.repartitionById(lots, "lot")
        .groupBy("lot")
        .applyInArrow(assign_batch, schema)
    )
    return assignments.union(
        groups.sparkSession.createDataFrame(
            _build_assignment_table(heavy_groups, bins), schema
        )
    )


def _sort_groups(groups: pa.Table) -> pa.Table:
    keys = groups.flatten()
    return groups.take(
        np.lexsort(
            [keys[name].to_numpy() for name in ("part", "group.low", "group.high")]
        )
    )


def _load_fractions(groups: pa.Table, totals: np.ndarray) -> np.ndarray:
    return (
        np.stack([groups[metric].to_numpy() for metric in LOAD_METRICS], axis=1)
        / totals
    )


def _build_assignment_table(groups: pa.Table, bins: np.ndarray) -> pa.Table:
    return groups.select(["group", "part"]).append_column(
        "shard", pa.array(bins, pa.int32())
    )
