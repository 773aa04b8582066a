"""Exact cosine similarity join of embeddings using pivot-based partitioning.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each vector's *home* cell is the Voronoi
cell of its nearest pivot. If two matching vectors are in different cells, the triangle inequality implies that their
distances to the boundary between the two pivots sum to at most the radius. One of them is therefore within half the
radius of the boundary and is replicated to the other cell. Each cell can then be joined independently.

Vectors with the same label and dimension form a *space*. Each space has its own pivots, since a label often covers
a narrow region that pivots from other labels would not partition. Near-duplicates that no pivot can separate
form the core of their cell (see ``cores``), which is only probed by vectors outside it.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm import arrays
from cartloom.llm.cores import core_id_for_group, find_cores
from cartloom.llm.frames import fingerprint
from cartloom.llm.linking import MAX_CELLS, link_groups, with_components
from cartloom.operators.sizes import broadcast_if_small
from cartloom.storage.scratch import materialize
from cartloom.storage.tables import create_local_relation

# Tolerance so that rounding errors never exclude a vector from a cell it belongs in.
EPSILON = 1e-7
# Pivots are serialized with every task, so only the largest spaces are partitioned, within a shared 32 MB budget.
MAX_DIVIDED_SPACES = 4096
MAX_PIVOT_NUMBERS = 1 << 22


def near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    max_pivots: int = 2048,
    tile_numbers: int = 1 << 18,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (smallest ID in the connected component) and ``kept`` per row.

    Two rows are linked if they share a ``label`` and the double-precision cosine similarity of their ``embedding``
    is at least ``min_cosine``. Vectors of different dimensions are never linked. A row has no links if its ID,
    label or vector is null, or if its vector is zero or has a null or non-finite element. Repeated rows count as
    ordinary duplicates and are all returned. Links are between IDs, so different vectors with the same ID merge
    their components. Other columns are ignored.

    ``max_pivots`` (per label) and ``tile_numbers`` (a cell's vector elements per task) do not affect the result.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.expr("vec_id IS NOT NULL AND label IS NOT NULL")
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.when(is_valid, fingerprint("label", vector)).alias("key"),
        F.xxhash64("label", F.size(vector)).alias("space"),
        vector.alias("vector"),
    )
    grouped = rows.where("key IS NOT NULL").groupBy("key", "space", "vector")
    items = grouped.agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    ).withColumn("rank", F.col("key.high"))
    items = materialize(items, "vectors")

    radius = math.sqrt(max(2 - 2 * min_cosine, 0))
    assigned = items.withColumn(
        "cells", _cell_assignment(choose_pivots(items, max_pivots, radius), radius)
    )
    assigned = materialize(
        assigned.select("space", "id", "rank", "copies", "vector", "cells.*"), "cells"
    )

    load, cell = F.size("vector"), F.col("cell")
    assigned = assigned.withColumn("cell", F.xxhash64("space", "home"))
    assigned, cores, core_links = find_cores(
        assigned, cell, cell, load, CosineBall(min_cosine)
    )

    members = assigned.withColumn("group", F.coalesce("core", cell))
    probes = assigned.withColumn("group", F.explode("visits")).withColumn(
        "group", F.xxhash64("space", "group")
    )
    core_probes = probes.withColumn("group", core_id_for_group(F.col("group"))).where(
        "NOT group <=> core"
    )
    core_probes = core_probes.join(
        broadcast_if_small(cores.selectExpr("core AS group"), cores),
        "group",
        "left_semi",
    )
    join_sides = (
        side.drop("space", "cell", "core")
        for side in (members, probes.unionByName(core_probes))
    )
    links = link_groups(
        *join_sides, load, tile_numbers, partial(CellIndex, min_cosine=min_cosine)
    )
    components = with_components(
        rows.select("id", "key"), items, links.union(core_links)
    )
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


@dataclass(frozen=True)
class CosineBall:
    """The vectors within half the threshold angle of a centre. By the triangle inequality, all pairs are linked."""

    min_cosine: float
    columns = ("vector",)

    def fit(self, sample: pa.RecordBatch) -> tuple[bytes, list[int]]:
        points = _normalize_vectors(sample["vector"])
        adjacency = points @ points.T >= self.min_cosine
        centre = points[adjacency[adjacency.sum(axis=1).argmax()]].sum(axis=0)
        return (centre / max(np.linalg.norm(centre), EPSILON)).tobytes(), [
            sample["cell"][0].as_py()
        ]

    def holds(self, items: pa.RecordBatch, centre: bytes) -> np.ndarray:
        half_angle_cosine = math.sqrt(max(1 + self.min_cosine, 0) / 2)
        return (
            _normalize_vectors(items["vector"]) @ np.frombuffer(centre)
            >= half_angle_cosine + EPSILON
        )


class CellIndex:
    """An index of vectors with the same home cell, compared against every vector that probes that cell."""

    def __init__(self, members: pa.RecordBatch, min_cosine: float):
        self.width = len(members)
        self._min_cosine = min_cosine
        self._vectors = _normalize_vectors(members["vector"])
        self._ranks = members["rank"].to_numpy()
        self._cell = members["home"][0].as_py()
        member_idx = pc.list_parent_indices(members["visits"]).to_numpy()
        self._visits = member_idx << 32 | members["visits"].flatten().to_numpy()

    def links(self, probes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        member_idx, probe_idx = np.nonzero(
            self._vectors @ _normalize_vectors(probes["vector"]).T >= self._min_cosine
        )
        home = probes["home"].to_numpy()[probe_idx]
        # Vectors that probe each other's cells match twice. Emit the pair only from the lower-numbered cell.
        is_duplicate = (home < self._cell) & np.isin(
            member_idx << 32 | home, self._visits
        )
        emit = np.where(
            home == self._cell,
            probes["rank"].to_numpy()[probe_idx] > self._ranks[member_idx],
            ~is_duplicate,
        )
        return member_idx[emit], probe_idx[emit]


def choose_pivots(
    items: DataFrame, max_pivots: int, radius: float
) -> dict[int, np.ndarray]:
    """Choose pivots for each ``space`` from a hash-based sample of about two vectors per pivot.

    A space without pivots is a single cell, which is joined in tiles like any other large cell.
    """
    sizes = items.groupBy("space", F.size("vector").alias("length")).agg(
        F.count("*").alias("vectors")
    )
    largest = (
        sizes.orderBy(F.desc("vectors"), "space").limit(MAX_DIVIDED_SPACES).collect()
    )
    # More cells mean fewer comparisons but more replicas; a multiple of the square root balances the two.
    requested = {
        space: min(math.ceil(math.sqrt(n_vectors) / 4), max_pivots)
        for space, _, n_vectors in largest
    }
    n_elements = max(
        sum(requested[space] * dim for space, dim, _ in largest), MAX_PIVOT_NUMBERS
    )
    allocated = {
        space: count * MAX_PIVOT_NUMBERS // n_elements
        for space, count in requested.items()
    }
    rates = [
        (space, 2 * allocated[space] / n_vectors)
        for space, _, n_vectors in largest
        if allocated[space] > 1
    ]
    sample = (
        items.join(
            F.broadcast(
                create_local_relation(
                    items.sparkSession, rates, "space bigint, rate double"
                )
            ),
            "space",
        )
        .withColumn(
            "draw", F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 53)) / (1 << 53)
        )
        .where("draw < rate")
        .select("space", "draw", "vector")
        .toArrow()
        .sort_by([("space", "ascending"), ("draw", "ascending")])
    )
    spaces = sample["space"].to_pylist()
    vectors = sample["vector"].combine_chunks()
    return {
        spaces[start]: _select_separated_pivots(
            _normalize_vectors(vectors[start:end]), allocated[spaces[start]], radius
        )
        for start, end in pairwise(arrays.run_offsets(np.array(spaces)))
    }


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest pivot and a mask of pivots whose boundary with it is within half the radius."""
    sq_norms = (pivots**2).sum(axis=1)
    sq_dists = sq_norms - 2 * points @ pivots.T
    home = sq_dists.argmin(axis=1)
    pivot_dists = np.sqrt(
        np.maximum(sq_norms[home, None] + sq_norms - 2 * pivots[home] @ pivots.T, 0)
    )
    return (
        home,
        sq_dists - sq_dists.min(axis=1, keepdims=True)
        <= radius * pivot_dists + EPSILON,
    )


def _select_separated_pivots(
    points: np.ndarray, count: int, radius: float
) -> np.ndarray:
    """Select the first ``count`` points more than ``radius`` apart; closer pivots would only add replication.

    The pivots are then made equidistant from the centroid, as the most central one would otherwise get most vectors.
    """
    selected = []
    eligible = np.ones(len(points), bool)
    while len(selected) < count and eligible.any():
        selected.append(eligible.argmax())
        eligible &= points @ points[selected[-1]] < 1 - radius**2 / 2 - EPSILON
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points[selected] - centre, axis=1, keepdims=True)
    return centre + (points[selected] - centre) * distances.mean() / np.maximum(
        distances, EPSILON
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    points = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _cell_assignment(pivots: Mapping[int, np.ndarray], radius: float) -> Column:
    """Compute each vector's ``home`` and cells to probe (``visits``, including home). Unpartitioned spaces use cell 0."""

    @F.arrow_udf("home bigint, visits array<bigint>")
    def compute_cells(vectors: pa.Array, spaces: pa.Array) -> pa.Array:
        spaces = spaces.to_numpy()
        has_pivots = np.isin(spaces, np.array(list(pivots), np.int64))
        home_cells = np.zeros(len(vectors), np.int64)
        probes = [np.flatnonzero(~has_pivots) << 32]
        for space in np.unique(spaces[has_pivots]).tolist():
            space_rows = np.flatnonzero(spaces == space)
            for rows in np.array_split(
                space_rows, math.ceil(len(space_rows) * len(pivots[space]) / MAX_CELLS)
            ):
                home_cells[rows], probe_mask = assign_cells(
                    _normalize_vectors(vectors.take(rows)), pivots[space], radius
                )
                point_idx, cell_idx = np.nonzero(probe_mask)
                probes.append(rows[point_idx] << 32 | cell_idx)
        probes = np.sort(np.concatenate(probes))
        probe_cells = pa.ListArray.from_arrays(
            arrays.run_offsets(probes >> 32), probes & 0xFFFFFFFF
        )
        return pa.record_batch(
            {"home": home_cells, "visits": probe_cells}
        ).to_struct_array()

    return compute_cells("vector", "space")
