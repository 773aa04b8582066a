import random

import pytest

from cartloom.llm import jaccard, queries, shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    classes,
    documents,
    generate_text,
    shingle_set,
    with_colliding_columns,
)
from tests.support.comparing import assert_same_rows


def brute_force(ids, texts, percent=80, width=5):
    shingle_sets = [shingle_set(text, width) for text in texts]

    def is_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    return [
        (doc_id, len(doc_shingles), *link_info)
        for doc_id, doc_shingles, link_info in zip(
            ids, shingle_sets, classes(ids, is_linked)
        )
    ]


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    tokens = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(tokens))
        tokens[start : start + rng.randint(0, 2)] = [
            rng.choice(["new", "other", f"w{rng.random()}"])
        ]
    return " ".join(tokens)


def make_near_duplicate_corpus() -> list[str | None]:
    """Build near-threshold clusters, a footer shared by a third of texts, a transitive chain, duplicates and edge cases."""
    rng = random.Random(1)
    footer = generate_text(1000, 60)
    chain_tokens = generate_text(7, 400).split()
    originals = [
        generate_text(cluster_id, 40 + 20 * cluster_id) for cluster_id in range(9)
    ]
    texts = [
        apply_random_edits(original, rng, rng.randint(0, 3))
        for original in originals
        for _ in range(25)
    ]
    texts += [f"{generate_text(2000 + i, i % 20)} {footer}" for i in range(130)]
    texts += [
        " ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 10)
    ]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a  B c\n",
        "a b",
        "É b c",
        "é b c",
        "a " * 50,
        "a " * 5,
    ]


def test_text_duplicates_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force(list(sample_texts), sample_texts.values())
    assert_same_rows(queries.text_duplicates(spark, sample_dir), expected)
    assert sum(doc_id != component_id for doc_id, _, component_id, _ in expected) > 50


@pytest.mark.parametrize(
    ("percent", "width", "tile_tokens"), [(80, 5, 60), (50, 2, 1 << 17)]
)
def test_near_duplicates_match_brute_force_regardless_of_tile_size(
    spark, monkeypatch, percent, width, tile_tokens
):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 10_000)
    texts = make_near_duplicate_corpus()
    ids = random.Random(2).sample(range(-500, 500), len(texts))
    ids = [*ids, ids[0], None]
    texts = [*texts, texts[0], texts[0]]
    result_df = jaccard.near_duplicates(
        with_colliding_columns(documents(spark, texts, ids)),
        percent,
        width,
        tile_tokens,
    )
    assert_same_rows(result_df, brute_force(ids, texts, percent, width))


def test_deduplication_keeps_one_row_per_component_with_inclusive_threshold(spark):
    short_tokens = generate_text(1, 14).split()
    long_tokens = generate_text(2, 104).split()
    texts = [
        " ".join(tokens)
        for tokens in (short_tokens, short_tokens[:12], long_tokens, long_tokens[:83])
    ] + [None, None, None, "same", "same"]
    docs = with_colliding_columns(
        documents(spark, texts, [1, 2, 3, 4, 5, 5, 6, None, 7])
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "id"),
        [(doc_id, "own id") for doc_id in (1, 3, 4, 5, 6, 7, None)],
    )


def test_distinct_texts_with_same_id_are_linked(spark):
    ids = [7, 7, 7, 9]
    texts = [f"{generate_text(1, 60)} ending{i} and so on" for i in (0, 1, 2, 2)]
    assert_same_rows(
        jaccard.near_duplicates(documents(spark, texts, ids)), brute_force(ids, texts)
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.near_duplicates(documents(spark, [])).collect() == []
