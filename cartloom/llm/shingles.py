"""Compact shingle (word n-gram) sets that preserve all overlaps between documents.

A shingle unique to one document cannot contribute to an overlap, so it is only counted. Shingles that occur in
exactly the same documents are interchangeable, so they are merged into one *token*, weighted by their count. A set
is stored as its size and its tokens, rarest first. For example, two copies of a book have one token each.

Texts are read in blocks and never shuffled. A block sends each distinct shingle once to its hash bucket, with the
id of its *posting list*: the block's rows that contain it. A passage that occurs in a third of all documents
therefore costs one entry per block. Buckets respond only for shared shingles, and each block's sets are assembled
from the responses.

In the intermediate schemas, ``circles`` holds posting list ids, ``holders`` holds per-block document frequencies,
and ``roster`` holds the block's metadata.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartloom.llm import arrays
from cartloom.llm.frames import text_or_empty
from cartloom.operators.sizes import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
TEXT_BYTES_PER_BUCKET = 12 << 20

# Big-endian, so that bytewise comparison of tokens matches the global sort order.
TOKEN = np.dtype([("frequency", ">u4"), ("signature", ">u8"), ("weight", ">u4")])

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_BLOCK_METADATA_TYPE = pa.struct(
    dict.fromkeys(["doc_ids", "sizes", "members", "circle_sizes"], pa.list_(pa.int64()))
)
_COMMON_FIELDS = {
    "block": pa.int64(),
    "roster": _BLOCK_METADATA_TYPE,
    "circles": pa.binary(),
}
_REQUEST_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        **_COMMON_FIELDS,
        "shingles": pa.binary(),
        "holders": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {**_COMMON_FIELDS, "signatures": pa.binary(), "frequencies": pa.binary()}
)
_SHINGLE_SETS_SCHEMA = (
    "doc_id bigint, n_shingles bigint, n_shared bigint, tokens binary"
)


def token_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``n_shared`` and ``tokens`` (shared shingles as packed ``TOKEN`` records)."""
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // TEXT_BYTES_PER_BUCKET
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    emit_requests = partial(
        _emit_frequency_requests, width=width, buckets=max(buckets, n_partitions)
    )
    return (
        # Sort so that a retried task splits its partition into the same blocks.
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(emit_requests, from_arrow_schema(_REQUEST_SCHEMA))
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_document_frequencies, from_arrow_schema(_RESPONSE_SCHEMA))
        .groupBy("block")
        .applyInArrow(_assemble_shingle_sets, _SHINGLE_SETS_SCHEMA)
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``width``-word shingle, and each text's offsets into the hashes.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    data, offsets = arrays.unpack_binary(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    starts, ends = arrays.find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)
    text_starts = word_offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded_hashes = np.zeros(len(starts) + (width - 1) * len(texts), np.uint64)
    padded_hashes[arrays.concat_ranges(text_starts, n_words)] = _word_hashes(
        data, starts, ends
    )
    windows = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for i in range(width):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += padded_hashes[i : i + len(windows)]
    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return arrays.splitmix64(
        windows[arrays.concat_ranges(text_starts, n_windows)]
    ), arrays.lengths_to_offsets(n_windows)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words in 8-byte chunks, mixing each chunk with the number of bytes remaining in the word."""
    n_chunks = (ends - starts + 7) // 8
    offsets = arrays.lengths_to_offsets(n_chunks)
    chunk_starts = 8 * np.arange(offsets[-1]) + np.repeat(
        starts - 8 * offsets[:-1], n_chunks
    )
    remaining = np.repeat(ends, n_chunks) - chunk_starts
    chunks = (
        arrays.sliding_windows(data, "<u8")[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return arrays.segment_sums(
        arrays.splitmix64(arrays.splitmix64(chunks) + remaining.astype(np.uint64)),
        offsets,
    )


def _emit_frequency_requests(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["text"], BLOCK_BYTES):
            yield from _build_block_requests(
                batch[chunk], next(block_ids), width, buckets
            )


def _build_block_requests(
    docs: pa.RecordBatch, block: int, width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a metadata row with the block's documents and posting lists, then one row of shingles per bucket."""
    hashes, offsets = shingle_hashes(docs["text"], width)
    shingles, inverse = np.unique(hashes, return_inverse=True)
    pairs = np.sort(inverse << 32 | arrays.parent_indices(offsets))
    pairs = pairs[arrays.run_offsets(pairs)[:-1]]
    rows = pairs & 0xFFFFFFFF
    row_offsets = arrays.run_offsets(pairs >> 32)
    all_rows = np.arange(len(docs))
    doc_counts = np.diff(row_offsets)

    # Single-row posting lists use the row index as their id. Longer ones are deduplicated by a sum of row hashes.
    posting_ids = rows[row_offsets[:-1]]
    shared = np.flatnonzero(doc_counts > 1)
    posting_hashes = arrays.segment_sums(
        arrays.splitmix64(all_rows)[rows], row_offsets
    )[shared]
    _, first_idx, inverse = np.unique(
        posting_hashes, return_index=True, return_inverse=True
    )
    posting_ids[shared], first_idx = len(docs) + inverse, shared[first_idx]
    metadata = {
        "doc_ids": docs["doc_id"].to_pylist(),
        "sizes": np.bincount(rows, minlength=len(docs)),
        "members": np.concatenate(
            [
                all_rows,
                rows[
                    arrays.concat_ranges(row_offsets[first_idx], doc_counts[first_idx])
                ],
            ]
        ),
        "circle_sizes": np.concatenate([np.ones_like(all_rows), doc_counts[first_idx]]),
    }
    metadata_bucket = int(arrays.splitmix64(np.array([block]))[0]) % buckets
    yield pa.RecordBatch.from_pylist(
        [{"bucket": metadata_bucket, "block": block, "roster": metadata}],
        _REQUEST_SCHEMA,
    )

    bucket_ids = (shingles % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket_ids << 32 | posting_ids)
    bucket_offsets = arrays.run_offsets(bucket_ids[order])
    columns = {
        "bucket": bucket_ids[order[bucket_offsets[:-1]]].astype(np.int32),
        "block": np.full(len(bucket_offsets) - 1, block),
        "roster": pa.nulls(len(bucket_offsets) - 1, _BLOCK_METADATA_TYPE),
        "circles": arrays.pack_binary(
            posting_ids[order].astype(np.uint32), bucket_offsets
        ),
        "shingles": arrays.pack_binary(shingles[order], bucket_offsets),
        "holders": arrays.pack_binary(
            doc_counts[order].astype(np.uint32), bucket_offsets
        ),
    }
    yield pa.record_batch(columns, schema=_REQUEST_SCHEMA)


def _count_document_frequencies(bucket: pa.Table) -> pa.Table:
    """Return, per block, each shared shingle's document frequency and a signature of the documents containing it."""
    arrays.release_memory()
    shingles, request_offsets = arrays.unpack_binary(bucket["shingles"], np.uint64)
    posting_ids, doc_counts = (
        arrays.unpack_binary(bucket[name], np.uint32)[0]
        for name in ("circles", "holders")
    )
    inverse = np.unique(shingles, return_inverse=True)[1]
    frequencies = np.bincount(inverse, doc_counts)
    shared = np.flatnonzero(frequencies[inverse] > 1)
    offsets = np.searchsorted(shared, request_offsets)
    inverse = inverse[shared]
    posting_ids = posting_ids[shared]
    block_hashes = arrays.splitmix64(bucket["block"].to_numpy())[
        arrays.parent_indices(offsets)
    ]
    signatures = np.zeros(len(frequencies), np.uint64)
    np.add.at(signatures, inverse, arrays.splitmix64(block_hashes + posting_ids))
    columns = {
        "block": bucket["block"],
        "roster": bucket["roster"],
        "circles": arrays.pack_binary(posting_ids, offsets),
        "signatures": arrays.pack_binary(signatures[inverse], offsets),
        "frequencies": arrays.pack_binary(
            np.minimum(frequencies[inverse], 0xFFFFFFFF).astype(np.uint32), offsets
        ),
    }
    return pa.table(columns, schema=_RESPONSE_SCHEMA)


def _assemble_shingle_sets(block: pa.Table) -> pa.Table:
    metadata = block["roster"].drop_null()[0]
    sizes, postings, posting_sizes = (
        metadata[name].values.to_numpy()
        for name in ("sizes", "members", "circle_sizes")
    )
    posting_ids, frequencies = (
        arrays.unpack_binary(block[name], np.uint32)[0]
        for name in ("circles", "frequencies")
    )
    signatures = arrays.unpack_binary(block["signatures"], np.uint64)[0]

    order = np.lexsort((posting_ids, signatures, frequencies))
    token_offsets = arrays.run_offsets(signatures[order], posting_ids[order])
    first_idx = order[token_offsets[:-1]]
    tokens = np.rec.fromarrays(
        [frequencies[first_idx], signatures[first_idx], np.diff(token_offsets)],
        dtype=TOKEN,
    )

    doc_counts = posting_sizes[posting_ids[first_idx]]
    rows = postings[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(posting_sizes)[posting_ids[first_idx]], doc_counts
        )
    ]
    doc_tokens = np.asarray(tokens).repeat(doc_counts)[np.argsort(rows, kind="stable")]
    doc_offsets = arrays.lengths_to_offsets(np.bincount(rows, minlength=len(sizes)))
    return pa.table(
        {
            "doc_id": metadata["doc_ids"].values,
            "n_shingles": sizes,
            "n_shared": arrays.segment_sums(
                doc_tokens["weight"].astype(np.int64), doc_offsets
            ),
            "tokens": arrays.pack_binary(doc_tokens, doc_offsets),
        }
    )
