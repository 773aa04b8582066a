"""Temperature-based sampling of data sources.

A source's weight is its share of all tokens raised to an exponent, then normalised. Exponent 1 keeps the natural
distribution and 0 makes it uniform; bisection finds the exponent that meets a target entropy without oversampling
any source too heavily. Weights are then converted to token quotas. Each source is hash-partitioned into blocks,
which are reshuffled every epoch and read until the quota is reached.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.llm.frames import (
    pack_row,
    unpack_row,
    text_or_empty,
    with_position,
    word_count,
)
from cartloom.operators.sizes import broadcast_if_small
from cartloom.storage.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """The chosen ``exponent`` and its ``entropy`` in bits. An n-token source's quota is ``scale * n ** exponent``."""

    exponent: float
    entropy: float
    scale: float


def solve_mixture(
    size_histogram: Mapping[int, int], evenness: float, max_epochs: float, budget: float
) -> Mixture:
    """Solve for the mixture parameters, given a histogram of positive per-source token counts.

    ``evenness`` interpolates the target entropy between the natural distribution (0) and a uniform one (1). If
    sampling ``budget`` times the corpus size would repeat a source more than ``max_epochs`` times, the exponent
    is increased until that limit is met.
    """
    if not (0 <= evenness <= 1 and 0 < budget <= max_epochs):
        raise ValueError(
            "Evenness must lie between 0 and 1, and the budget above 0 and within max_epochs."
        )
    sizes, counts = np.array(sorted(size_histogram.items()) or [(1, 1)], float).T
    proportions = sizes / (sizes @ counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return proportions**exponent / (proportions**exponent @ counts)

    def compute_entropy(exponent: float) -> float:
        return float(
            -(compute_weights(exponent) * np.log2(compute_weights(exponent))) @ counts
        )

    target_entropy = compute_entropy(1) + evenness * (
        compute_entropy(0) - compute_entropy(1)
    )
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        too_uniform = (
            compute_entropy(mid) > target_entropy
            or budget * (compute_weights(mid) / proportions).max() > max_epochs
        )
        low, high = (mid, high) if too_uniform else (low, mid)
    return Mixture(
        high,
        compute_entropy(high),
        float(budget * (sizes @ counts) / (sizes**high @ counts)),
    )


def max_token_budget(
    size_histogram: Mapping[int, int], evenness: float, max_epochs: float
) -> float:
    """Return the budget at which the smallest (most repeated) source reaches ``max_epochs`` at the target weights."""
    mixture = solve_mixture(size_histogram, evenness, math.inf, 1)
    min_size = min(size_histogram, default=1)
    return max_epochs * min_size / (mixture.scale * min_size**mixture.exponent)


def mix(
    docs: DataFrame,
    evenness: float = 0.8,
    max_epochs: float = 4.0,
    budget: float = 1.0,
    count_tokens: Callable[[Column], Column] = word_count,
    block_tokens: int = 1 << 15,
    seed: int = 0,
    min_budget: float | None = None,
) -> DataFrame:
    """Resample the corpus to ``budget`` times its token count, returning a row each time a document is sampled.

    Adds ``n_tokens``, the source's ``weight`` and token ``quota``, the zero-based ``epoch``, and ``position``, the
    number of preceding tokens from that source. Sorting by ``position / quota`` interleaves the sources evenly.
    Each source is within half a document of its quota. The result is deterministic for a given input and ``seed``.

    If ``min_budget`` is set, the budget is reduced, down to that minimum, to keep the target weights within
    ``max_epochs``. The weights are adjusted only if that is not enough.

    A null ``source`` is treated as a separate source. Null and empty texts have zero tokens and are sampled in
    the usual order, but sources with no tokens have no weight and are dropped. Duplicate rows and null ids get no
    special handling. ``count_tokens`` defaults to a word count; pass e.g. ``Encoder.count`` to override it.
    """
    rows = docs.select(
        pack_row(),
        F.to_json(F.array("source")).alias("stream"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
        count_tokens(text_or_empty()).alias("n_tokens"),
    )
    token_counts = materialize(rows.drop("row"), "token-counts")
    sources = materialize(
        token_counts.groupBy("stream")
        .agg(F.sum("n_tokens").alias("supply"))
        .where("supply > 0"),
        "sources",
    )
    # Safe to collect: distinct sizes sum to at most the total token count, so there are fewer than sqrt(2 * total).
    histogram = dict(sources.groupBy("supply").count().collect())
    if min_budget is not None:
        budget = min(
            budget, max(min_budget, max_token_budget(histogram, evenness, max_epochs))
        )
    mixture = solve_mixture(histogram, evenness, max_epochs, budget)
    target_tokens = mixture.scale * F.pow("supply", F.lit(mixture.exponent))
    total_tokens = budget * max(
        sum(size * count for size, count in histogram.items()), 1
    )
    quotas = sources.withColumns(
        {
            "weight": target_tokens / total_tokens,
            "quota": F.round(target_tokens).cast("bigint"),
        }
    )

    block_id = F.pmod("lot", F.lit(math.ceil(max(histogram, default=1) / block_tokens)))
    blocks = token_counts.groupBy("stream", block_id.alias("block")).agg(
        F.sum("n_tokens").alias("held")
    )
    schedule = _schedule_blocks(
        blocks.join(broadcast_if_small(quotas, sources), "stream"), seed
    )

    block_window = (
        Window.partitionBy("stream", "block")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled = (
        rows.withColumn("block", block_id)
        .withColumn(
            "into_block", F.sum("n_tokens").over(block_window) - F.col("n_tokens")
        )
        .join(schedule, ["stream", "block"])
        .withColumn("position", F.col("position") + F.col("into_block"))
        .where("2 * position + n_tokens <= 2 * quota")
    )
    return unpack_row(sampled, "n_tokens", "weight", "quota", "epoch", "position")


def _schedule_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Return one row per scheduled block and ``epoch``, with the block's starting ``position``."""
    last_epoch = F.greatest(
        F.ceil(F.col("quota") / F.col("supply")) - 1, F.lit(0)
    ).cast("int")
    block_epochs = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    permuted = block_epochs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "stream", "epoch", "block")
    )
    return (
        with_position(permuted, ["stream", "epoch"], F.col("held"), ["block"])
        .withColumn("position", F.expr("epoch * supply + position"))
        .where("position <= quota")
        .select("stream", "block", "weight", "quota", "epoch", "position")
    )
