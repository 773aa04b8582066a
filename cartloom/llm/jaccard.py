"""Exact Jaccard similarity self-join of word n-gram sets, using prefix trees.

Each set is a list of weighted tokens in a global order, rarest first (see ``shingles``). Sets are grouped into
families by minimum token signature, which similar sets tend to share, and each family is indexed in tries. A set
probes only the families that contain one of its prefix tokens; prefix filtering rules out matches elsewhere.
Probes traverse a trie as a batch: the overlap with a shared path is computed once, and a probe is pruned from a
subtree as soon as the remaining tokens cannot reach the threshold. Sets so close to a common template that all
pairs are guaranteed to match (see ``cores``) form a separate family, which is probed only by non-members.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm import arrays
from cartloom.llm.cores import find_cores
from cartloom.llm.frames import (
    fingerprint,
    materialize_with_small_batches,
    pack_row,
    unpack_row,
)
from cartloom.llm.linking import link_groups, with_components
from cartloom.llm.shingles import TOKEN, token_sets
from cartloom.operators.ranking import top_n
from cartloom.operators.sizes import broadcast_if_small
from cartloom.storage.scratch import materialize

_TOKEN_BYTES = f"S{TOKEN.itemsize}"


def near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5, tile_tokens: int = 1 << 17
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``n_links`` per row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's shingle set is its distinct
    ``width``-word n-grams, or its whole text if that is shorter. Two documents are linked if their Jaccard
    similarity is at least ``percent`` percent. Shingles are compared by 64-bit hash.

    Rows with no words, null text or a null id have no links. Duplicate input rows are treated like any other
    copies and are all returned. Links connect ids, so different texts with the same id merge their components.
    Other columns are ignored. ``tile_tokens`` controls the trie size and does not affect the result.
    """
    if not 0 < percent <= 100:
        raise ValueError("The threshold must be between 1 and 100 percent.")
    size = F.col("n_shingles")
    n_shared = F.col("n_shared")
    is_candidate = (
        F.col("doc_id").isNotNull() & (size > 0) & (100 * n_shared >= percent * size)
    )
    # Sets with the same size and tokens have the same matches. Merge them only if they also match each other.
    discriminator = F.when(
        ~_meets_threshold(n_shared, size, size, percent), F.col("doc_id")
    )
    key = F.when(is_candidate, fingerprint("tokens", size, discriminator))
    sets = token_sets(docs, width).select(
        F.col("doc_id").alias("id"),
        size,
        key.alias("key"),
        F.when(is_candidate, F.col("tokens")).alias("tokens"),
    )
    sets = materialize_with_small_batches(sets, "token-sets")

    grouped = sets.where("key IS NOT NULL").groupBy("key", "n_shingles", "tokens")
    items = grouped.agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    ).withColumn("rank", F.col("key.high"))
    items = materialize(
        items.select("*", _prefix_routing_keys(percent).alias("route")).select(
            *items.columns, "route.*"
        ),
        "sets",
    )
    token_count = F.octet_length("tokens") / TOKEN.itemsize
    # Tokens specific to a near-duplicate are rare and sort first, so its last prefix token comes from its template.
    items, _, core_links = find_cores(
        items,
        F.col("family"),
        F.element_at("leading", -1),
        token_count,
        JaccardBall(percent),
    )
    items = items.withColumn("family", F.coalesce("core", "family"))

    payload_cols = ["group", "id", "rank", "copies", "n_shingles", "tokens"]
    members = (
        items.where("n_indexed > 0")
        .withColumnRenamed("family", "group")
        .select(*payload_cols)
    )
    probes = items.join(
        materialize(_find_candidate_groups(items, percent), "probes"), "key"
    ).select(*payload_cols)
    group_links = link_groups(
        members, probes, token_count, tile_tokens, partial(PrefixTree, percent=percent)
    )
    components = with_components(
        sets.drop("tokens"), items, group_links.union(core_links)
    )
    return components.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep one row per component, choosing the smallest ``doc_id``. Rows with a null id are always kept."""
    components = materialize(near_duplicates(docs, percent, width), "classes")
    by_id = components.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id"))
    id_stats = by_id.agg(
        F.count("*").alias("copies"),
        F.bool_and(F.expr("doc_id = component_id")).alias("stays"),
    )
    duplicate_ids = materialize(id_stats.where("copies > 1 OR NOT stays"), "duplicates")
    rows = docs.select(pack_row(), F.col("doc_id").alias("id"))
    unique_rows = rows.join(
        broadcast_if_small(duplicate_ids, duplicate_ids), "id", "left_anti"
    )
    tied_rows = rows.join(
        broadcast_if_small(duplicate_ids.where("stays"), duplicate_ids),
        "id",
        "left_semi",
    )
    return unpack_row(
        unique_rows.union(top_n(tied_rows, 1, [F.to_json("row")], ["id"]))
    )


@dataclass(frozen=True)
class JaccardBall:
    """A neighbourhood around a centre set in which every pair of sets meets the Jaccard threshold.

    The intersection of two sets is at least the centre minus the tokens either is missing, and their union is at
    most the centre plus the tokens either adds. Each set may use half of the slack allowed by the threshold.
    """

    percent: int
    columns = ("n_shingles", "tokens")

    def fit(self, sample: pa.RecordBatch) -> tuple[bytes, list[int]]:
        tokens, counts = np.unique(
            arrays.unpack_binary(sample["tokens"], _TOKEN_BYTES)[0], return_counts=True
        )
        centre = tokens[3 * counts > len(sample)]
        return (
            centre.tobytes(),
            centre.view(TOKEN)["signature"].astype(np.int64).tolist(),
        )

    def holds(self, items: pa.RecordBatch, centre: bytes) -> np.ndarray:
        tokens, offsets = arrays.unpack_binary(items["tokens"], _TOKEN_BYTES)
        centre = np.frombuffer(centre, _TOKEN_BYTES)
        in_centre = np.searchsorted(centre, tokens, "right") > np.searchsorted(
            centre, tokens
        )
        overlap = arrays.segment_sums(
            tokens.view(TOKEN)["weight"].astype(np.int64) * in_centre, offsets
        )
        centre_size = int(centre.view(TOKEN)["weight"].sum())
        n_missing = centre_size - overlap
        n_extra = items["n_shingles"].to_numpy() - overlap
        return 100 * (centre_size - 2 * n_missing) >= self.percent * (
            centre_size + 2 * n_extra
        )


@dataclass
class _Node:
    """A trie node covering sets ``[first, end)`` in path order. ``edge`` holds its compressed token sequence."""

    first: int
    end: int
    edge: np.ndarray
    next_token: int
    longest_rest: int
    smallest_set: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie of weighted sets. A probe matches only members that precede it by size, then rank."""

    def __init__(self, members: pa.RecordBatch, percent: int):
        tokens, offsets = arrays.unpack_binary(members["tokens"], _TOKEN_BYTES)
        self._alphabet, token_ids = np.unique(tokens, return_inverse=True)
        self._weights = self._alphabet.view(TOKEN)["weight"].astype(np.int32)
        paths = np.split(token_ids, offsets[1:-1])
        self._order = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        self._sizes, self._ranks = (
            members[name].to_numpy()[self._order] for name in ("n_shingles", "rank")
        )
        self._percent = percent
        self._root = self._grow([paths[i] for i in self._order])
        self.width = max(len(self._alphabet), len(members))

    def links(self, probes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        member_indices = []
        matches = [np.empty(0, np.int64)]
        for member_idx, probe_indices in self._walk(probes):
            member_indices.append(member_idx)
            matches.append(probe_indices)
        return np.repeat(
            np.array(member_indices, np.int64), list(map(len, matches[1:]))
        ), np.concatenate(matches)

    def _walk(self, probes: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        sizes = probes["n_shingles"].to_numpy()
        ranks = probes["rank"].to_numpy()
        gains = self._gains(probes)
        suffix_sums = np.cumsum(gains[::-1], axis=0, dtype=np.int32)[::-1]
        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + gains[node.edge[:, None], active].sum(axis=0)
            max_overlap = overlap + np.minimum(
                suffix_sums[node.next_token, active], node.longest_rest
            )
            size = sizes[active]
            can_match = _meets_threshold(
                max_overlap, size, node.smallest_set, self._percent
            ) & (size >= node.smallest_set)
            active, overlap = active[can_match], overlap[can_match]
            if not len(active):
                continue
            stack += [(child, active, overlap) for child in node.children]
            if not node.children:
                follows_member = (sizes[active] > node.smallest_set) | (
                    ranks[active] > self._ranks[node.first]
                )
                yield self._order[node.first], active[follows_member]

    def _gains(self, probes: pa.RecordBatch) -> np.ndarray:
        """Return a token-by-probe matrix of overlap contributions, with a trailing row of zeros."""
        tokens, offsets = arrays.unpack_binary(probes["tokens"], _TOKEN_BYTES)
        token_ids = np.searchsorted(self._alphabet, tokens).clip(
            max=len(self._alphabet) - 1
        )
        in_trie = self._alphabet[token_ids] == tokens
        gains = np.zeros((len(self._alphabet) + 1, len(probes)), np.int32)
        gains[token_ids[in_trie], arrays.parent_indices(offsets)[in_trie]] = (
            self._weights[token_ids[in_trie]]
        )
        return gains

    def _grow(self, paths: list[np.ndarray]) -> _Node:
        """Build the trie from sorted paths, branching where adjacent paths have the shortest common prefix."""
        lcp_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)]
        )
        path_weights = np.array([self._weights[path].sum() for path in paths])
        roots: list[_Node] = []
        stack = [(roots, 0, len(paths), 0)]
        while stack:
            siblings, first, end, parent_depth = stack.pop()
            path, node_lcps = paths[first], lcp_lengths[first : end - 1]
            depth = node_lcps.min() if len(node_lcps) else len(path)
            max_remaining = (
                path_weights[first:end].max() - self._weights[path[:depth]].sum()
            )
            next_token = path[depth - 1] + 1 if depth else 0
            node = _Node(
                first,
                end,
                path[parent_depth:depth],
                next_token,
                max_remaining,
                self._sizes[first:end].min(),
            )
            siblings.append(node)
            if len(node_lcps):
                split_points = [
                    first,
                    *(first + 1 + np.flatnonzero(node_lcps == depth)),
                    end,
                ]
                stack += [
                    (node.children, start, stop, depth)
                    for start, stop in pairwise(split_points)
                ]
        return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _meets_threshold(overlap, size, other_size, percent: int):
    """Check whether an overlap and two set sizes meet the Jaccard threshold. Accepts scalars, arrays or columns."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def _prefix_routing_keys(percent: int) -> Column:
    """Compute a set's family and prefix tokens (``leading``). Any matching set contains one of these tokens.

    A match of equal or greater size must contain one of the first ``n_indexed``. If ``n_indexed`` is 0, all of
    the set's matches are smaller, so it finds them by probing and does not need to be indexed in a trie.
    """

    @F.arrow_udf("family bigint, leading array<bigint>, n_indexed bigint")
    def compute_routing_keys(sets: pa.Array, n_shingles: pa.Array) -> pa.Array:
        tokens, offsets = arrays.unpack_binary(sets, TOKEN)
        signatures = tokens["signature"].astype(np.int64)
        set_indices = arrays.parent_indices(offsets)
        cum_weights = arrays.lengths_to_offsets(tokens["weight"])
        remaining = cum_weights[offsets[1:]][set_indices] - cum_weights[:-1]
        size = n_shingles.to_numpy()[set_indices]
        prefix_indices = np.flatnonzero(100 * remaining >= percent * size)
        fields = {
            "family": np.minimum.reduceat(signatures, offsets[:-1]),
            "leading": pa.ListArray.from_arrays(
                np.searchsorted(prefix_indices, offsets), signatures[prefix_indices]
            ),
            "n_indexed": arrays.segment_sums(
                _meets_threshold(remaining, size, size, percent).astype(np.int64),
                offsets,
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return compute_routing_keys("tokens", "n_shingles")


def _find_candidate_groups(items: DataFrame, percent: int) -> DataFrame:
    """Pair each set's ``key`` with every ``group`` that indexes one of its prefix tokens and passes the size filter."""
    indexed_tokens = items.withColumn(
        "token", F.explode(F.slice("leading", 1, F.col("n_indexed").cast("int")))
    )
    inverted_index = indexed_tokens.groupBy(
        "token", F.col("family").alias("group")
    ).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.min("rank").alias("lowest"),
    )
    return (
        items.select(
            "key", "rank", "core", "n_shingles", F.explode("leading").alias("token")
        )
        .join(inverted_index, "token")
        .where("NOT group <=> core")
        .where("smallest < n_shingles OR smallest = n_shingles AND lowest < rank")
        .where(100 * F.col("largest") >= percent * F.col("n_shingles"))
        .select("key", "group")
        .distinct()
    )
