"""Connected components and PageRank over an undirected graph given as ``item_a``, ``item_b`` edges."""

import random
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators.arrow import register_module_by_value
from cartloom.operators.pairs import symmetrize_pairs
from cartloom.operators.sizes import MAX_BROADCAST_ROWS, get_shuffle_partitions
from cartloom.operators.skew import KeyedTable
from cartloom.storage.scratch import cached, materialize

register_module_by_value(__name__)

ITERATIONS_PER_CHECKPOINT = 5
MIN_EDGES_PER_TASK = 50_000


def connected_components(
    edges: DataFrame, edges_per_partition: int = 500_000
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node id in it) and the ``component_size``.

    Edges are repartitioned so that each task holds at most about ``edges_per_partition``. Each task finds its
    local components, and the graph is contracted to their roots, repeating until no edges remain. Roots are
    chosen at random in each iteration, so even a long path spread over all partitions shrinks by a
    constant factor each time. ``edges`` should be materialized.
    """
    edges = edges.select("item_a", "item_b")
    rng = random.Random(0)
    root_mappings = []
    while (num_edges := edges.count()) or not root_mappings:
        find_roots = partial(_local_roots, multiplier=rng.getrandbits(64) | 1)
        partitioned_edges = edges.repartition(num_edges // edges_per_partition + 1)
        candidates = partitioned_edges.mapInArrow(
            find_roots, "node bigint, root bigint, priority bigint"
        )
        roots = materialize(
            candidates.groupBy("node").agg(F.min_by("root", "priority").alias("root")),
            "roots",
        )
        root_mappings.append(roots)
        contracted_edges = (
            edges.join(roots.toDF("item_a", "root_a"), "item_a")
            .join(roots.toDF("item_b", "root_b"), "item_b")
            .where("root_a != root_b")
            .selectExpr(
                "least(root_a, root_b) AS item_a", "greatest(root_a, root_b) AS item_b"
            )
        )
        edges = materialize(contracted_edges.distinct(), "remaining-edges")

    labels = root_mappings.pop()
    while root_mappings:
        propagated = root_mappings.pop().join(
            labels.toDF("root", "final"), "root", "left"
        )
        labels = materialize(
            propagated.select("node", F.coalesce("final", "root").alias("root")),
            "labels",
        )
    components = labels.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return (
        KeyedTable(labels, ["root"])
        .join(components)
        .select("node", "component", "component_size")
    )


def pagerank(
    edges: DataFrame, weight: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its degree (``links``), weighted degree (``strength``) and weighted PageRank ``score``.

    Links stay partitioned by target node. If there are few enough nodes, scores are broadcast and an
    iteration needs no shuffle; otherwise Spark falls back to a shuffle join.
    """
    stored_edges = materialize(edges.select("item_a", "item_b", weight), "edges")
    # Spark does not coalesce the partitions of cached data, so use fewer partitions for a small graph.
    num_partitions = min(
        stored_edges.count() // MIN_EDGES_PER_TASK + 1,
        get_shuffle_partitions(stored_edges.sparkSession),
    )
    with cached(
        symmetrize_pairs(stored_edges)
        .toDF("source", "node", "weight")
        .repartition(num_partitions, "node")
    ) as links:
        nodes = links.groupBy("node").agg(
            F.count("*").alias("links"), F.sum("weight").alias("strength")
        )
        num_nodes = nodes.count()
        maybe_broadcast = (
            F.broadcast if num_nodes <= MAX_BROADCAST_ROWS else lambda df: df
        )
        scores = nodes.withColumn("score", F.lit(1 / max(num_nodes, 1)))
        new_score = (1 - damping) / max(num_nodes, 1) + damping * F.sum(
            F.col("weight") * F.col("offer")
        )
        node_aggs = [
            F.count("*").alias("links"),
            F.sum("weight").alias("strength"),
            new_score.alias("score"),
        ]
        for iteration in range(1, iterations + 1):
            contributions = scores.selectExpr(
                "node AS source", "score / strength AS offer"
            )
            scores = (
                links.join(maybe_broadcast(contributions), "source")
                .groupBy("node")
                .agg(*node_aggs)
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
        return scores


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component, given ``src``-``dst`` edges."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent


def _local_roots(
    batches: Iterable[pa.RecordBatch], multiplier: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the node with the lowest priority value in its local component."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    # Multiplying by an odd number permutes 64-bit ids, which gives each node a unique priority.
    ids = np.concatenate(endpoints, axis=1).ravel()
    hashed_ids = (ids.view(np.uint64) * np.uint64(multiplier)).view(np.int64)
    priorities, first_indices, inverse_indices = np.unique(
        hashed_ids, return_index=True, return_inverse=True
    )
    nodes, (src, dst) = ids[first_indices], inverse_indices.reshape(2, -1)
    parent = label_components(len(nodes), src, dst)
    yield pa.record_batch(
        {"node": nodes, "root": nodes[parent], "priority": priorities[parent]}
    )
