"""Shared similarity-join utilities: pairwise comparison within groups of any size, and component labelling.

Identical rows are first deduplicated into one *item* with a ``key``, the smallest ``id`` and a count of ``copies``.
Ids may not be unique, so items are ordered and partitioned by ``rank``, one half of the key. An item is a member
of one group and may probe several. Matching pairs stay local to the task that finds them, which emits only each
item's link count and one edge that preserves connectivity.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm import arrays
from cartloom.operators.graph import connected_components, label_components
from cartloom.operators.sizes import broadcast_if_small, get_shuffle_partitions
from cartloom.storage.scratch import materialize

# Maximum number of matrix cells processed in one comparison step.
MAX_CELLS = 1 << 21
PROBE_FACTOR = 8
# A tile's cost is members times probes, however small each row's load is.
MAX_TILE_MEMBERS = 4096


class TileIndex(Protocol):
    """An index over a tile's members. Each probe requires ``width`` cells of working memory."""

    width: int

    def links(self, probes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of matching members and probes. Each pair must be reported once across all tiles."""


def link_groups(
    members: DataFrame,
    probes: DataFrame,
    load: Column,
    tile_load: int,
    make_index: Callable[[pa.RecordBatch], TileIndex],
) -> DataFrame:
    """Match probes to members within each ``group`` and materialize ``id``, ``rank``, ``root`` and ``links``.

    Large groups are split into a grid of tiles to bound the work per task. Members are hashed into bands whose
    ``load`` totals about ``tile_load``, probes into wider bands, and each member/probe band pair forms one tile.
    A task buffers one tile's members and streams its probes. A grid with no members or no probes has no tiles.
    """
    rows = members.withColumn("probing", F.lit(False)).unionByName(
        probes.withColumn("probing", F.lit(True))
    )
    load = F.greatest(load, F.lit(tile_load / MAX_TILE_MEMBERS))
    sides = {
        "member_band": (~F.col("probing"), tile_load),
        "probe_band": (F.col("probing"), PROBE_FACTOR * tile_load),
    }
    band_counts = [
        F.ceil(F.sum(F.when(on_side, load)) / limit).alias(name)
        for name, (on_side, limit) in sides.items()
    ]
    grid_sizes = rows.groupBy("group").agg(*band_counts).fillna(0, list(sides))
    large_groups = materialize(
        grid_sizes.where("member_band > 1 OR probe_band > 1"), "large-groups"
    )
    rows = rows.join(
        broadcast_if_small(large_groups, large_groups), "group", "left"
    ).where("NOT member_band * probe_band <=> 0")
    for name, (on_side, _) in sides.items():
        n_bands = F.coalesce(name, F.lit(1))
        hashed_band = F.array(F.pmod(F.xxhash64("rank"), n_bands))
        all_bands = F.sequence(F.lit(0), n_bands - 1)
        rows = rows.withColumn(
            name, F.explode(F.when(on_side, hashed_band).otherwise(all_bands))
        )
    link_summaries = (
        rows.withColumn("tile", F.xxhash64("group", *sides))
        .drop("group", *sides)
        .repartition(get_shuffle_partitions(rows.sparkSession), "tile")
        .sortWithinPartitions("tile", "probing")
        .mapInArrow(
            partial(_link_tiles, make_index=make_index),
            "id bigint, rank bigint, root bigint, links bigint",
        )
    )
    return materialize(link_summaries, "links")


def with_components(
    df: DataFrame, items: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to rows with an ``id`` and an item ``key`` (null if there is no item).

    Links are counted per item but components are computed over ids, so items with the same id share a component.
    """
    edges = link_summaries.where("id != root").selectExpr(
        "id AS item_a", "root AS item_b"
    )
    components = connected_components(edges).selectExpr("node AS id", "component")
    degrees = link_summaries.groupBy("rank").agg(F.sum("links").alias("links"))
    item_components = (
        items.join(degrees, "rank", "left")
        .join(components, "id", "left")
        .selectExpr(
            "key",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, id) AS component_id",
        )
    )
    singletons = df.where("key IS NULL").selectExpr(
        "*", "0L AS n_links", "id AS component_id"
    )
    return df.join(item_components, "key").unionByName(singletons).drop("key")


def _link_tiles(
    batches: Iterable[pa.RecordBatch], make_index: Callable[[pa.RecordBatch], TileIndex]
) -> Iterator[pa.RecordBatch]:
    current_tile = None
    member_batches = []
    index = None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        is_probe = batch["probing"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(arrays.run_offsets(tiles, is_probe)):
            if tiles[start] != current_tile:
                current_tile = tiles[start]
                member_batches = []
                index = None
            if not is_probe[start]:
                member_batches.append(batch[start:end])
            elif member_batches:
                if index is None:
                    members = pa.concat_batches(member_batches)
                    index = make_index(members)
                chunk_size = max(MAX_CELLS // index.width, 1)
                for chunk_start in range(start, end, chunk_size):
                    probes = batch[chunk_start : min(chunk_start + chunk_size, end)]
                    member_indices, probe_indices = index.links(probes)
                    if len(member_indices):
                        yield _summarise_links(
                            members,
                            probes,
                            member_indices,
                            probe_indices + len(members),
                        )


def _summarise_links(
    members: pa.RecordBatch, probes: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    ids, ranks, copies = (
        np.concatenate([members[name].to_numpy(), probes[name].to_numpy()])
        for name in ("id", "rank", "copies")
    )
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    linked_indices = np.flatnonzero(link_counts)
    roots = label_components(len(ids), left, right)
    return pa.record_batch(
        {"id": ids, "rank": ranks, "root": ids[roots], "links": link_counts}
    ).take(linked_indices)
