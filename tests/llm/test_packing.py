import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartloom.llm import cutting, packing, queries
from cartloom.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)

FRAGMENTS = [
    *" \n\t'.<a1é\u00a0\u0085\u2003\u3000日😀\x1c",
    "  ",
    "'s",
    "the",
    " The",
    "<|endoftext|>",
]


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, path: str) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return [lengths[sequence_id] for sequence_id in sorted(lengths)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(5000)),
    ]
    texts.append(" a" + "\n" * 1_200_000 + "b")
    ids, offsets = Encoder(tokenizer_path(name)).encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, tokenizer_path(name))


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 500), max_size=12))
@settings(deadline=None, max_examples=60, database=None)
def test_patterns_cover_histogram_exactly(histogram):
    packed_counts = Counter()
    for pattern, repeats in cutting.plan_patterns(histogram, 40):
        assert 0 < sum(length * count for length, count in pattern.items()) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram


def test_column_generation_finds_optimum_missed_by_first_fit():
    # First fit needs 11,000 sequences here; the patterns 51 + 26 + 23 and 27 + 27 + 23 + 23 need 9,000.
    plan = cutting.plan_patterns({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100)
    assert sum(repeats for _, repeats in plan) == 9000


def test_packed_pieces_cover_each_token_once_with_low_padding(
    spark, sample_dir, sample_texts
):
    encoded = reference_token_ids(sample_texts.values(), tokenizer_path())
    expected = {doc_id: [*ids, 0] for doc_id, ids in zip(sample_texts, encoded)}
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    covered = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            covered[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4")
        )
        covered[piece.doc_id] += piece.length
    assert covered == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and sum(lengths) > 0.995 * 1024 * len(lengths)
    assert len(pieces) < 1.01 * sum(
        math.ceil(len(ids) / 1024) for ids in expected.values()
    )


def test_packing_round_trips_edge_cases_and_hard_to_pack_duplicates(spark, encoder):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text(1, 2000),
        *["the" + " the" * 38] * 200,
    ]
    docs = with_colliding_columns(
        documents(spark, texts, [None, *range(1, len(texts) - 1), len(texts) - 2])
    )
    pieces = packing.pack_documents(
        docs, encoder, capacity=64, keep=["doc_id", "draw"]
    ).cache()
    sequences = packing.assemble_sequences(pieces, encoder, 64).collect()
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, encoder.dtype) for row in sequences
    }
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        ids_by_doc[piece.doc_id] += ids_by_sequence[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    *unique_docs, duplicate_doc, _ = [
        [*ids, 0] for ids in reference_token_ids(texts, tokenizer_path())
    ]
    assert [
        ids_by_doc[doc_id or None] for doc_id in range(len(unique_docs))
    ] == unique_docs
    assert sorted(ids_by_doc[len(unique_docs)]) == sorted(duplicate_doc * 2)
    assert {len(ids) for ids in ids_by_sequence.values()} == {64} and min(
        sequence_lengths(pieces.collect())[:-1]
    ) >= 63
    assert pieces.first().draw == "own draw"
    pieces.unpersist()


def test_encoder_counts_tokens_in_column(spark, encoder):
    counts = (
        documents(spark, EDGE_CASE_TEXTS).select(encoder.count(F.col("text"))).collect()
    )
    assert [count for (count,) in counts] == list(
        map(len, reference_token_ids(EDGE_CASE_TEXTS, tokenizer_path()))
    )


def test_empty_input_returns_no_pieces(spark, encoder):
    assert packing.pack_documents(documents(spark, []), encoder).collect() == []
