"""Test vector search and deduplication against brute-force results."""

from collections import Counter
from math import dist, inf, nan

import numpy as np
import pyarrow as pa
import pytest

from sirenlake.llm.nearest import Quantised, nearest_neighbours
from sirenlake.llm.nn_descent import Descent
from sirenlake.llm.vector_duplicates import find_vector_duplicates
from tests.llm.corpus import (
    as_stored,
    make_embeddings,
    connected_component_ids,
    with_conflicting_columns,
)

DIMS = 12
INVALID_VECTORS = [
    None,
    [],
    [0.0] * DIMS,
    *([invalid] + [1.0] * (DIMS - 1) for invalid in (None, nan, inf, -inf)),
]


def generate_cluster(rng, size, spread):
    return rng.standard_normal(DIMS) + spread * rng.standard_normal((size, DIMS))


def test_quantised_bounds_contain_exact_distances():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((200, 1500)) * 10.0 ** rng.integers(-8, 8, (200, 1))
    block = Quantised.of(pa.table({"id": range(200), "vector": vectors.tolist()}))
    lower, upper = block.bounds(block)
    exact = np.array([np.linalg.norm(vectors - vector, axis=1) for vector in vectors])
    assert block.codes.dtype == np.int8
    assert ((lower <= exact) & (exact <= upper)).all()
    assert np.median((upper - lower) / (exact + 1e-30)) < 0.05


@pytest.mark.parametrize("block_values", [40 * DIMS, 1 << 20])
def test_nearest_neighbours_match_brute_force(spark, block_values):
    rng = np.random.default_rng(2)
    duplicates = generate_cluster(rng, 40, 0)
    near_duplicates = generate_cluster(rng, 60, 1e-5)
    scaled = rng.standard_normal((2400, DIMS)) * rng.choice([1e-3, 1, 1e3], (2400, 1))
    vectors = rng.permutation(np.vstack([duplicates, near_duplicates, scaled]))
    valid_vectors = dict(enumerate(map(as_stored, vectors))) | {
        5000: [1.0, 2.0],
        5001: [1.0, 3.0],
    }
    rows = [*valid_vectors.items(), (50, valid_vectors[50]), (None, valid_vectors[0])]
    rows += [(10_000 + 50 * i, vector) for i, vector in enumerate(INVALID_VECTORS)]
    df = with_conflicting_columns(make_embeddings(spark, rows))

    actual = nearest_neighbours(
        df.where("vec_id % 50 = 0"), df, 10, block_values
    ).collect()
    expected = [
        (query_id, rank, vec_id, pytest.approx(distance, rel=1e-12))
        for query_id, query in valid_vectors.items()
        if query_id % 50 == 0
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (dist(query, vector), vec_id)
                for vec_id, vector in valid_vectors.items()
                if vec_id != query_id and len(vector) == len(query)
            )[:10],
            start=1,
        )
    ]
    assert sorted(map(tuple, actual)) == expected


def brute_force_duplicates(rows, threshold):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    components = connected_component_ids(ids.tolist(), adjacency)
    return Counter(zip(ids, adjacency.sum(axis=1) - 1, components, ids == components))


def test_duplicates_match_brute_force_when_clusters_exceed_max_neighbours(spark):
    rng = np.random.default_rng(3)
    cluster_specs = [(2, 0.02), (3, 0.1), (9, 0.03), (30, 0), (120, 0.1), (40, 0.01)]
    arc = np.zeros((25, DIMS))
    arc[:, 0], arc[:, 1] = np.cos(0.15 * np.arange(25)), np.sin(0.15 * np.arange(25))
    vectors = np.vstack(
        [
            *(generate_cluster(rng, *spec) for spec in cluster_specs),
            arc,
            generate_cluster(rng, 300, 9),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = list(zip(ids, as_stored(vectors), [int(vec_id % 7 == 0) for vec_id in ids]))
    rows += rows[::40]
    singletons = [
        (1000 + i, vector, 0) for i, vector in enumerate([*INVALID_VECTORS, [1.0]])
    ]
    singletons += [
        (2000, rows[0][1], None),
        (2001, rows[0][1], None),
        (2002, INVALID_VECTORS[2], 0),
    ]
    df = with_conflicting_columns(
        make_embeddings(spark, [*rows, *singletons, (None, [1.0, 2.0], 0)])
    )

    config = Descent(0.98, neighbours=4, max_neighbours=16, circle_rows=64)
    result = find_vector_duplicates(df, config, within="label", target_recall=1.0)
    expected_singletons = [
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in singletons),
        (None, 0, None, False),
    ]
    assert Counter(map(tuple, result.rows.collect())) == brute_force_duplicates(
        rows, 0.98
    ) + Counter(expected_singletons)
    assert result.audited_recall == 1


def test_nn_descent_recovers_from_poor_initialisation_and_audit_reports_recall(
    spark, caplog
):
    rng = np.random.default_rng(4)
    vectors = np.vstack([generate_cluster(rng, 3, 0.08) for _ in range(150)])
    rows = [(vec_id, as_stored(vector), 0) for vec_id, vector in enumerate(vectors)]
    df = make_embeddings(spark, rows)
    config = Descent(0.98, neighbours=8, orders=2, circle_rows=4)

    initial = find_vector_duplicates(df, config, max_steps=1)
    assert initial.audited_recall < 0.85
    assert "audited recall" in caplog.text

    refined = find_vector_duplicates(df, config, target_recall=0)
    expected_links = sum(
        n_links for _, n_links, _, _ in brute_force_duplicates(rows, 0.98)
    )
    assert sum(row.n_links for row in refined.rows.collect()) >= 0.98 * expected_links
    assert refined.audited_recall >= 0.98


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings(spark, [])
    query_df = make_embeddings(spark, [(1, [1.0], 0)])
    assert nearest_neighbours(query_df, empty_df).collect() == []
    assert find_vector_duplicates(empty_df, Descent(0.98)).rows.collect() == []
