import math
from collections import Counter, defaultdict

import pytest

from cartloom.llm import mixing, queries
from cartloom.storage.tables import create_local_relation
from tests.llm.corpora import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
    words,
)
from tests.support.comparing import assert_same_rows

SIZES = {9000: 1, 900: 1, 50: 2}


def test_exponent_achieves_target_entropy():
    baseline_entropy = -sum(
        count * size / 10_000 * math.log2(size / 10_000)
        for size, count in SIZES.items()
    )
    assert mixing.solve_mixture(SIZES, 0.5, math.inf, 1).entropy == pytest.approx(
        (baseline_entropy + 2) / 2
    )
    assert mixing.solve_mixture(SIZES, 0, math.inf, 1).exponent == pytest.approx(1)
    assert mixing.solve_mixture(SIZES, 1, math.inf, 1).exponent == pytest.approx(
        0, abs=1e-6
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    mixture = mixing.solve_mixture(SIZES, 1, 4, 1)
    assert (
        mixture.scale * 50**mixture.exponent == pytest.approx(4 * 50)
        and mixture.entropy < 2
    )
    with pytest.raises(ValueError):
        mixing.solve_mixture(SIZES, 1, max_epochs=1, budget=2)


def test_each_source_is_sampled_by_epoch_up_to_its_token_quota(spark):
    sources = ["hot"] * 500 + ["mid"] * 100 + [None] * 30 + ["null"] * 20
    rows = [
        (i, generate_text(i, 5 + i % 30), None, source, 0)
        for i, source in enumerate(sources)
    ]
    rows += [
        (1000 + i, text, None, "hot", 0) for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    rows += [
        (None, "no id", None, "hot", 0),
        (None, "no id", None, "hot", 0),
        (2000, "", None, "blank", 0),
    ]
    docs = with_colliding_columns(create_local_relation(spark, rows, DOCUMENTS_DDL))
    mixed_rows = mixing.mix(docs, evenness=0.7, block_tokens=500).collect()

    token_counts = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source, _ in rows:
        token_counts[source] += len(words(text))
    for row in sorted(mixed_rows, key=lambda row: (row.position, row.n_tokens)):
        assert (
            row.position
            == sum(prev_row.n_tokens for prev_row in rows_by_source[row.source])
            and row.block == "own block"
        )
        rows_by_source[row.source].append(row)
    exponent = mixing.solve_mixture(
        Counter((+token_counts).values()), 0.7, 4, 1
    ).exponent
    assert 0 < exponent < 1 and rows_by_source.keys() == (+token_counts).keys()
    for source, source_rows in rows_by_source.items():
        weight = token_counts[source] ** exponent / sum(
            size**exponent for size in token_counts.values()
        )
        assert (
            abs(
                sum(row.n_tokens for row in source_rows) - weight * token_counts.total()
            )
            <= 18
        )
        occurrences = Counter(
            row.doc_id for row in source_rows if row.doc_id is not None
        ).values()
        epochs = weight * token_counts.total() / token_counts[source]
        assert (
            math.floor(epochs) <= min(occurrences)
            and max(occurrences) <= math.ceil(epochs) <= 4
        )
    repartitioned_result_df = mixing.mix(
        docs.repartition(3), evenness=0.7, block_tokens=500
    )
    assert_same_rows(repartitioned_result_df.collect(), mixed_rows)


def test_mixed_documents_query_preserves_total_token_count(
    spark, sample_dir, sample_texts
):
    mixed_rows = queries.mixed_documents(spark, sample_dir).collect()
    assert all(row.text == sample_texts[row.doc_id] for row in mixed_rows)
    total_tokens = sum(len(words(text)) for text in sample_texts.values())
    assert sum(row.n_tokens for row in mixed_rows) == pytest.approx(
        total_tokens, rel=0.02
    )


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix(documents(spark, [])).collect() == []
