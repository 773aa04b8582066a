from collections import defaultdict

import numpy as np

from cartloom.llm import queries, sharding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
    words,
)
from tests.support.comparing import assert_same_rows


def group_by_shard(rows) -> list[list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return list(shards.values())


def skew_ratio(totals: list[int]) -> float:
    return max(totals) / min(totals)


def test_dot_product_heuristic_pairs_complementary_loads():
    loads = np.array([[0.4, 0.1], [0.4, 0.1], [0.1, 0.4], [0.1, 0.4]])
    _, residual = sharding.place(loads, np.full((2, 2), 0.5))
    assert np.allclose(residual, 0)


def test_shard_assignments_balance_sizes_and_colocate_duplicates(
    spark, sample_dir, sample_texts
):
    actual = queries.shard_assignments(spark, sample_dir).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, len(text.encode()) + 1) for doc_id, text in sample_texts.items()],
    )
    shards = group_by_shard(actual)
    assert (
        len(shards) == 16
        and skew_ratio([sum(row.size for row in shard) for shard in shards]) < 1.01
    )
    assert len({(sample_texts[row.doc_id], row.shard) for row in actual}) == len(
        set(sample_texts.values())
    )


def test_balances_bytes_tokens_and_rows_with_multiple_batches(spark):
    texts = [
        generate_text(i, 1 + i % 60).replace(" ", " " if i % 3 else "")
        for i in range(4000)
    ]
    shards = group_by_shard(
        sharding.assign_shards(documents(spark, texts), 4, lot_rows=500).collect()
    )
    for load_fn in (
        lambda row: row.size,
        lambda row: len(words(row.text)),
        lambda row: 1,
    ):
        assert skew_ratio([sum(map(load_fn, shard)) for shard in shards]) < 1.03


def test_splits_oversized_group_and_writes_edge_case_rows(spark, tmp_path):
    texts = [
        *[generate_text(0, 30)] * 300,
        *(generate_text(i, 30) for i in range(1, 600)),
        *EDGE_CASE_TEXTS[:-1],
        None,
        None,
    ]
    docs = with_colliding_columns(
        documents(spark, texts, [*range(len(texts) - 2), None, None])
    )
    assigned = sharding.assign_shards(docs, 8)
    written = sharding.write_shards(assigned.drop("odd.name"), str(tmp_path)).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.group) for row in written],
        docs.select("doc_id", "text", "group"),
    )
    assert (
        skew_ratio(
            [sum(row.size for row in shard) for shard in group_by_shard(written)]
        )
        < 1.02
    )


def test_empty_input_returns_no_rows(spark):
    assert sharding.assign_shards(documents(spark, [])).collect() == []
