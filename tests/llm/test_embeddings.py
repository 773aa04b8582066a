import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartloom.llm import embeddings, queries
from cartloom.storage.tables import create_local_relation
from tests.llm.corpora import classes, with_colliding_columns
from tests.support.comparing import assert_same_rows

VECTORS_DDL = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows, min_cosine=0.98):
    def normalize(vector):
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return [x / math.hypot(*vector) for x in vector] if is_valid else []

    ids, unit_vectors, labels = zip(
        *((vec_id, normalize(vector), label) for vec_id, vector, label in rows)
    )

    def is_linked(i, j):
        is_comparable = (
            labels[i] is not None
            and labels[i] == labels[j]
            and len(unit_vectors[i]) == len(unit_vectors[j])
        )
        return (
            is_comparable
            and sum(a * b for a, b in zip(unit_vectors[i], unit_vectors[j]))
            >= min_cosine
        )

    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (component_id, n_links) in zip(ids, classes(ids, is_linked))
    ]


def test_embedding_duplicates_query_matches_brute_force(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    assert_same_rows(queries.embedding_duplicates(spark, sample_dir), brute_force(rows))


@pytest.mark.parametrize(
    ("min_cosine", "tile_numbers"), [(0.98, 150), (0.996, 1 << 18)]
)
def test_links_across_cells_and_tiles_are_counted_once(spark, min_cosine, tile_numbers):
    rng = np.random.default_rng(0)
    points = [
        *rng.normal(size=(700, 3)),
        *(1 + rng.normal(size=(200, 3)) / 50),
        *[np.array([3.0, 0, 4])] * 100,
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 1.0, 1.0],
        [1.0, 1.0],
        [1e200] * 3,
    ]
    vectors = [*(point.tolist() for point in points), *edge_cases, *edge_cases]
    ids = rng.permutation(2000).tolist()
    rows = [(ids[i], vector, i % 10 // 9) for i, vector in enumerate(vectors)]
    rows += [
        rows[0],
        (None, [1.0, 1.0, 1.0], 0),
        (5000, [1.0, 1.0, 1.0], None),
        (5001, [1.0, 1.0, 1.0], None),
    ]
    result_df = embeddings.near_duplicates(
        with_colliding_columns(create_local_relation(spark, rows, VECTORS_DDL)),
        min_cosine,
        64,
        tile_numbers,
    )
    assert_same_rows(result_df, brute_force(rows, min_cosine))


def test_most_clustered_vectors_are_assigned_to_single_cell():
    rng = np.random.default_rng(1)
    points = (
        np.repeat(rng.normal(size=(20, 32)), 50, axis=0)
        + rng.normal(size=(1000, 32)) / 5
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    primary_cells, probe_mask = embeddings.assign_cells(
        points, points[::50], radius=0.2
    )
    assert probe_mask[np.arange(1000), primary_cells].all() and probe_mask.sum() < 1050


def test_each_label_is_partitioned_by_pivots_from_its_own_cluster(spark):
    rng = np.random.default_rng(2)
    std_devs = {0: 0.1, 1: 0.1, 2: 0.1, 3: 0.001}
    clusters = {
        label: np.eye(32)[label] + std_dev * rng.normal(size=(1600, 32))
        for label, std_dev in std_devs.items()
    }
    rows = [
        (label, i, point)
        for label, points in clusters.items()
        for i, point in enumerate(points.tolist())
    ]
    vectors_df = create_local_relation(
        spark, [*rows, (4, 0, [1.0])], "space bigint, id bigint, vector array<double>"
    )
    pivots = embeddings.choose_pivots(vectors_df, max_pivots=64, radius=0.2)
    assert sorted(pivots) == [0, 1, 2, 3] and len(pivots[3]) == 1
    for label in range(3):
        points = clusters[label] / np.linalg.norm(
            clusters[label], axis=1, keepdims=True
        )
        primary_cells, _ = embeddings.assign_cells(points, pivots[label], radius=0.2)
        assert (pivots[label].argmax(axis=1) == label).all() and np.bincount(
            primary_cells
        ).max() < len(points) / 3


def test_labels_with_few_or_no_pivots_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "MAX_DIVIDED_SPACES", 2)
    monkeypatch.setattr(embeddings, "MAX_PIVOT_NUMBERS", 18)
    points = np.random.default_rng(3).normal(size=(800, 3)).tolist()
    rows = [(i, point, i % 4) for i, point in enumerate(points)]
    result_df = embeddings.near_duplicates(
        create_local_relation(spark, rows, VECTORS_DDL), tile_numbers=150
    )
    assert_same_rows(result_df, brute_force(rows))


def test_distinct_vectors_with_same_id_are_linked(spark):
    rows = [(7, [1.0, 0.0], 0), (7, [1.0, 0.01], 0), (9, [1.0, 0.02], 0)]
    assert_same_rows(
        embeddings.near_duplicates(create_local_relation(spark, rows, VECTORS_DDL)),
        brute_force(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        embeddings.near_duplicates(
            create_local_relation(spark, [], VECTORS_DDL)
        ).collect()
        == []
    )
