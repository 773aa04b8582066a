"""Link large groups of near-duplicates without pairwise comparison.

Items close enough to the same centre are all linked to each other and form a *core*. Link counts within a core
follow from its size, so the join only has to compare its members with outside items. Small variations of a template
that make up a third of a corpus therefore take linear rather than quadratic time. Centres are fitted on samples,
but every item is checked against its centre, so a poor centre affects performance and never the result.
"""

from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartloom.llm import arrays
from cartloom.operators.sizes import broadcast_if_small
from cartloom.storage.scratch import materialize

# Below this group size, pairwise comparison is faster than fitting a centre.
MIN_CROWD = 256
# Approximate caps on a sample's item count and load, and the minimum fraction of it that must fall in the core.
SAMPLE_ITEMS = 64
SAMPLE_LOAD = 1 << 20
MIN_SHARE = 0.25

_CENTRES_SCHEMA = pa.schema(
    {
        "core": pa.int64(),
        "crowd_size": pa.int64(),
        "centre": pa.binary(),
        "clues": pa.list_(pa.int64()),
    }
)


class Ball(Protocol):
    """A region around a centre in which every pair of items is linked. ``columns`` lists the columns it reads."""

    columns: tuple[str, ...]

    def fit(self, sample: pa.RecordBatch) -> tuple[bytes, list[int]]:
        """Fit a centre to the sample and return it with the blocking keys that match candidate items to it."""

    def holds(self, items: pa.RecordBatch, centre: bytes) -> np.ndarray:
        """Return a boolean mask of the items inside the region."""


class Cores(NamedTuple):
    """The ``items`` with a nullable ``core`` column, the materialized ``cores``, and in-core links (``findings``)."""

    items: DataFrame
    cores: DataFrame
    findings: DataFrame


def core_id_for_group(group_key: Column) -> Column:
    """Return the ID used for a group's core, if it has one."""
    return F.xxhash64(group_key, F.lit("core"))


def find_cores(
    items: DataFrame, group_key: Column, blocking_key: Column, load: Column, ball: Ball
) -> Cores:
    """Fit a centre to each large group of the materialized ``items`` and check candidates found by ``blocking_key``.

    A key shared by several centres maps to the largest group. ``findings`` has the output schema of ``link_groups``.
    """
    centres = _fit_centres(
        items.withColumn("core", core_id_for_group(group_key)), load, ball
    )
    if centres is None:
        items = items.withColumn("core", F.lit(None).cast("bigint"))
        empty_df = items.limit(0)
        return Cores(
            items,
            empty_df.select("core"),
            empty_df.selectExpr("id", "rank", "id AS root", "0L AS links"),
        )

    centres_by_key = centres.withColumn("clue", F.explode("clues")).groupBy("clue")
    lookup = materialize(
        centres_by_key.agg(
            F.max_by("core", F.struct("crowd_size", "core")).alias("core")
        ),
        "clues",
    )
    lookup = broadcast_if_small(lookup, lookup)
    keyed = items.withColumn("clue", blocking_key)
    candidates = keyed.join(lookup, "clue").join(
        broadcast_if_small(centres.select("core", "centre"), centres), "core"
    )
    checked = materialize(
        candidates.select(
            *items.columns, F.when(_is_in_core(ball), F.col("core")).alias("core")
        ),
        "crowds",
    )

    members = checked.where("core IS NOT NULL")
    cores = materialize(
        members.groupBy("core").agg(
            F.min("id").alias("root"), F.sum("copies").alias("rows")
        ),
        "cores",
    )
    linked = members.join(broadcast_if_small(cores, cores), "core")
    core_links = materialize(
        linked.selectExpr("id", "rank", "root", "rows - copies AS links"), "core-links"
    )
    unmatched = keyed.join(lookup, "clue", "left_anti").drop("clue")
    return Cores(
        unmatched.unionByName(checked, allowMissingColumns=True), cores, core_links
    )


def _fit_centres(items: DataFrame, load: Column, ball: Ball) -> DataFrame | None:
    """Materialize one row per ``core`` that covers enough of its sample. Return None if no core qualifies."""
    group_sizes = items.groupBy("core").agg(
        F.count("*").alias("crowd_size"), F.sum(load).alias("crowd_load")
    )
    large_groups = materialize(
        group_sizes.where(F.col("crowd_size") >= MIN_CROWD), "crowded-groups"
    )
    if large_groups.isEmpty():
        return None

    def fit_centre(sample: pa.Table) -> pa.Table:
        batch = pa.concat_batches(sample.sort_by("rank").to_batches())
        centre, blocking_keys = ball.fit(batch)
        row = batch.select(["core", "crowd_size"]).to_pylist()[0] | {
            "centre": centre,
            "clues": blocking_keys,
        }
        return pa.Table.from_pylist(
            [row] if ball.holds(batch, centre).mean() >= MIN_SHARE else [],
            _CENTRES_SCHEMA,
        )

    sample_rate = F.least(
        SAMPLE_ITEMS / F.col("crowd_size"), SAMPLE_LOAD / F.col("crowd_load")
    )
    samples = items.join(broadcast_if_small(large_groups, large_groups), "core").where(
        F.pmod("rank", F.lit(2**53)) < sample_rate * 2**53
    )
    centres = materialize(
        samples.groupBy("core").applyInArrow(
            fit_centre, from_arrow_schema(_CENTRES_SCHEMA)
        ),
        "centres",
    )
    return None if centres.isEmpty() else centres


def _is_in_core(ball: Ball) -> Column:
    @F.arrow_udf("boolean")
    def in_core(items: pa.Array, core_ids: pa.Array, centres: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(items)
        core_ids = core_ids.to_numpy()
        order = np.argsort(core_ids)
        is_member = np.zeros(len(batch), bool)
        for start, end in pairwise(arrays.run_offsets(core_ids[order])):
            indices = order[start:end]
            is_member[indices] = ball.holds(
                batch.take(indices), centres[indices[0]].as_py()
            )
        return pa.array(is_member)

    return in_core(F.struct(*ball.columns), "core", "centre")
