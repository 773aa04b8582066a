import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartloom.llm import cores, embeddings, jaccard, linking
from cartloom.llm.shingles import TOKEN
from cartloom.storage.tables import create_local_relation
from tests.llm import test_embeddings, test_jaccard
from tests.llm.corpora import documents, generate_text
from tests.support.comparing import assert_same_rows


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of member-probe candidate pairs that share a tile in each similarity join."""
    pair_counts = []

    def link_groups_spy(members_df, probes_df, *args):
        group_sizes = [
            dict(df.groupBy("group").count().collect())
            for df in (members_df, probes_df)
        ]
        pair_counts.append(
            sum(
                size * group_sizes[1].get(group, 0)
                for group, size in group_sizes[0].items()
            )
        )
        return linking.link_groups(members_df, probes_df, *args)

    for module in (jaccard, embeddings):
        monkeypatch.setattr(module, "link_groups", link_groups_spy)
    return pair_counts


def test_dense_near_duplicate_cluster_is_linked_without_pairwise_comparisons(
    spark, comparisons
):
    rng = random.Random(0)
    template = generate_text(0, 200)
    texts = [test_jaccard.apply_random_edits(template, rng, 1) for _ in range(5000)]
    result_df = jaccard.near_duplicates(documents(spark, texts))
    assert_same_rows(
        result_df.groupBy("component_id", "n_links").count(), [(0, 4999, 5000)]
    )
    assert comparisons == [0]


def test_texts_matching_only_template_are_not_compared_with_each_other(
    spark, comparisons
):
    template = generate_text(0, 104)
    texts = [
        template,
        *(f"{template} {generate_text(i, 20, 'qrstuvwxyz')}" for i in range(1, 501)),
    ]
    result_df = jaccard.near_duplicates(documents(spark, texts))
    assert_same_rows(
        result_df.groupBy("component_id", "n_links").count(), [(0, 500, 1), (0, 1, 500)]
    )
    assert comparisons == [500]


def test_core_and_non_core_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cores, "MIN_CROWD", 20)
    rng = random.Random(1)
    template = generate_text(1, 150)
    templates = [template, f"{template} {generate_text(2, 25)}", generate_text(3, 120)]
    texts = [
        test_jaccard.apply_random_edits(text, rng, rng.choice([0, 1, 1, 1, 2, 4]))
        for text in templates * 150
    ]
    ids = rng.sample(range(1000), len(texts))
    result_df = jaccard.near_duplicates(documents(spark, texts, ids), tile_tokens=3000)
    assert_same_rows(result_df, test_jaccard.brute_force(ids, texts))


def test_core_and_non_core_vectors_match_brute_force_with_fewer_comparisons(
    spark, comparisons
):
    rng = np.random.default_rng(0)
    std_devs = np.repeat([0.01, 0.05, 1.0], [700, 60, 140])[:, None]
    points = (np.eye(8)[0] + std_devs * rng.normal(size=(900, 8))).tolist()
    rows = [(i, point, i % 2) for i, point in enumerate([*points, *points[:50]])]
    result_df = embeddings.near_duplicates(
        create_local_relation(spark, rows, test_embeddings.VECTORS_DDL),
        tile_numbers=1000,
    )
    assert_same_rows(result_df, test_embeddings.brute_force(rows))
    assert comparisons[0] < 2 * 350**2 / 2


@settings(deadline=None)
@given(
    changes=st.lists(
        st.tuples(st.sets(st.integers(0, 59), max_size=6), st.integers(0, 12)),
        min_size=2,
    ),
    percent=st.integers(1, 100),
)
def test_all_pairs_in_jaccard_ball_meet_similarity_threshold(changes, percent):
    def serialize_tokens(tokens):
        return np.array(
            [(2, token, token % 3 + 1) for token in sorted(tokens)], TOKEN
        ).tobytes()

    def sum_weights(tokens):
        return sum(token % 3 + 1 for token in tokens)

    center = set(range(50))
    token_sets = [center ^ toggled for toggled, _ in changes]
    sizes = [
        sum_weights(token_set) + n_unique
        for token_set, (_, n_unique) in zip(token_sets, changes)
    ]
    batch = pa.record_batch(
        {"n_shingles": sizes, "tokens": list(map(serialize_tokens, token_sets))}
    )
    for i, j in combinations(
        np.flatnonzero(
            jaccard.JaccardBall(percent).holds(batch, serialize_tokens(center))
        ),
        2,
    ):
        overlap = sum_weights(token_sets[i] & token_sets[j])
        assert 100 * overlap >= percent * (sizes[i] + sizes[j] - overlap)
