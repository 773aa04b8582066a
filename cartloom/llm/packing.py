"""Pack documents into training sequences by solving a cutting-stock problem.

Documents are tokenized once and split into pieces no longer than one sequence. Only the histogram of piece lengths
is collected to the driver. The packing patterns planned from it become a small lookup table of rank ranges, which
maps each piece to a position using its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartloom.llm import arrays
from cartloom.llm.cutting import plan_patterns
from cartloom.llm.frames import (
    materialize_with_small_batches,
    unpack_row,
    valid_utf8_text,
    with_position,
)
from cartloom.llm.tokens import BATCH_BYTES, Encoder
from cartloom.storage.tables import create_local_relation

_SLOTS_SCHEMA = "length bigint, first_rank bigint, pieces bigint, origin bigint, per_stride bigint, stride bigint"


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.02,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per piece with the ``keep`` columns, ``start``, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``. ``ids`` is a binary column of token ids encoded as ``encoder.dtype``.

    Each document is its tokenized ``text`` followed by ``end_id``, so null and empty texts yield only ``end_id``.
    All rows are packed, including duplicates, and empty input produces empty output. Sequences are
    numbered from 0 and filled contiguously from offset 0.

    Documents are split every ``capacity`` tokens. Pieces with no planned pattern within ``max_padding``, such as
    many pieces of one length that packs poorly, are concatenated and split again at sequence boundaries.
    """
    source = docs.select(F.struct(*keep).alias("row"), valid_utf8_text().alias("text"))
    piece_schema = StructType.fromDDL(
        "start bigint, length bigint, ids binary, doc_tokens bigint"
    )
    split_docs = partial(
        _split_documents, encoder=encoder, capacity=capacity, end_id=end_id
    )
    pieces = materialize_with_small_batches(
        source.mapInArrow(
            split_docs, StructType([source.schema["row"], *piece_schema])
        ),
        "pieces",
    )

    # Safe to collect: there are at most ``capacity`` distinct lengths, and two patterns per length.
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_local_relation(
        docs.sparkSession,
        list(_allocate_slots(histogram, capacity, max_padding)),
        _SLOTS_SCHEMA,
    )
    ranked = with_position(
        pieces.withColumn("draw", F.xxhash64("row", "start")),
        ["length"],
        F.lit(1),
        ["ids"],
    )
    assigned = (
        ranked.join(F.broadcast(slots), "length")
        .withColumn("nth", F.col("position") - F.col("first_rank"))
        .where("nth >= 0 AND nth < pieces")
        .withColumn(
            "place",
            F.expr("origin + nth div per_stride * stride + nth % per_stride * length"),
        )
    )
    split_pieces = _split_at_sequence_boundaries(
        assigned, capacity, encoder.dtype.itemsize
    )
    return unpack_row(split_pieces, *piece_schema.names, "sequence_id", "offset")


def assemble_sequences(
    pieces: DataFrame, encoder: Encoder, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces by ``sequence_id`` into padded ``ids``, with the piece ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        ids,
        capacity * encoder.dtype.itemsize,
        F.lit(np.array(pad_id, encoder.dtype).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _split_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["text"], BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"][chunk])
            doc_tokens = np.diff(offsets) + 1
            piece_offsets = arrays.lengths_to_offsets(-(-doc_tokens // capacity))
            doc_indices = arrays.parent_indices(piece_offsets)
            starts = (
                np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            ) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "row": batch["row"][chunk].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids": arrays.pack_binary(
                        np.insert(ids, offsets[1:], end_id),
                        arrays.lengths_to_offsets(lengths),
                    ),
                    "doc_tokens": doc_tokens[doc_indices],
                }
            )


def _allocate_slots(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> Iterator[tuple]:
    """Yield slot rows that map each rank range to a global token offset across all sequences."""
    allocated, base_offset = Counter(), 0
    for pattern, n_sequences in plan_patterns(histogram, capacity):
        if (
            sum(length * count for length, count in pattern.items())
            < (1 - max_padding) * capacity
        ):
            continue
        offset = 0
        for length, count in pattern.items():
            yield length, allocated[
                length
            ], n_sequences * count, base_offset + offset, count, capacity
            allocated[length] += n_sequences * count
            offset += length * count
        base_offset += n_sequences * capacity
    for length, n_pieces in sorted((Counter(histogram) - allocated).items()):
        yield length, allocated[length], n_pieces, base_offset, 1, length
        base_offset += n_pieces * length


def _split_at_sequence_boundaries(
    pieces: DataFrame, capacity: int, bytes_per_id: int
) -> DataFrame:
    remaining = capacity - F.col("place") % capacity
    length = F.col("length")
    split_offset = F.col("skipped")
    split_length = F.when(split_offset == 0, F.least(length, remaining)).otherwise(
        length - split_offset
    )
    starts = F.when(length > remaining, F.array(F.lit(0), remaining)).otherwise(
        F.array(F.lit(0))
    )
    return pieces.withColumn("skipped", F.explode(starts)).withColumns(
        {
            "start": F.col("start") + split_offset,
            "length": split_length,
            "ids": F.substring(
                "ids",
                (split_offset * bytes_per_id + 1).cast("int"),
                (split_length * bytes_per_id).cast("int"),
            ),
            "sequence_id": F.expr(f"(place + skipped) div {capacity}"),
            "offset": (F.col("place") + split_offset) % capacity,
        }
    )
