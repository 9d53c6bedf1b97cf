from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from pawtally.llm import neighbours
from pawtally.llm.batches import combine
from pawtally.llm.multiprobe import HashTables
from pawtally.llm.neighbours import exhaustive, measure_recall, nearest_neighbours
from pawtally.llm.queries import embedding_neighbours, read_corpus_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import frame, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_expected_neighbours(
    vectors: dict[int, np.ndarray], query_ids, k=10
) -> list[tuple]:
    expected = []
    for query_id in sorted(query_ids):
        distances = (
            (np.linalg.norm(v - vectors[query_id]), i)
            for i, v in vectors.items()
            if i != query_id
        )
        ranked = enumerate(sorted(distances)[:k], 1)
        expected += [
            (query_id, rank, i, pytest.approx(d, rel=1e-12)) for rank, (d, i) in ranked
        ]
    return expected


def create_vectors_df(spark, vectors: dict[int, np.ndarray]):
    return frame(
        spark, VECTOR_SCHEMA, [(i, vector.tolist()) for i, vector in vectors.items()]
    )


def test_sample_meets_recall_target_with_exact_scores(spark, large_sample_dir):
    rows = pq.read_table(f"{large_sample_dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    expected = compute_expected_neighbours(
        vectors, [i for i in vectors if i % 100 == 0]
    )
    actual = collect_sorted_rows(embedding_neighbours(spark, large_sample_dir))

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(vectors[query_id] - vectors[vec_id]), rel=1e-12
        )
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(hits) >= 0.9 * len(expected)


def test_recall_holds_for_queries_outside_the_fitted_sample(spark, large_sample_dir):
    vectors_df = read_corpus_table(spark, large_sample_dir, "embeddings")
    queries_df = vectors_df.filter("vec_id % 4 = 0")
    approx_df = nearest_neighbours(vectors_df, queries_df, sample_queries=50)
    exact_df = nearest_neighbours(vectors_df, queries_df, tables=exhaustive(64))
    assert 0.9 <= measure_recall(approx_df, exact_df) < 1


def test_handles_skewed_bucket(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = {i: rng.normal(size=8) if i % 3 else np.ones(8) for i in range(900)}
    vectors_df = create_vectors_df(spark, vectors).repartition(3)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = nearest_neighbours(
        vectors_df, queries_df, tables=exhaustive(8), cell_rows=100
    )
    assert collect_sorted_rows(exact_df) == compute_expected_neighbours(
        vectors, range(0, 900, 20)
    )
    assert (
        measure_recall(
            nearest_neighbours(vectors_df, queries_df, cell_rows=200), exact_df
        )
        >= 0.9
    )


def test_handles_edge_case_rows_and_queries_with_too_few_candidates(spark):
    valid = {
        0: [1, 0],
        1: [0, 1],
        2: [0, -1],
        3: [1, 0],
        -100: [1e30, 1e30],
        100: [1e-30, 0],
    }
    invalid = [None, [], [0.0, -0.0], [1, None], [1, np.nan], [np.inf, 1], [1, 2, 3]]
    rows = [*valid.items(), (1, [0, 1]), (None, [1, 1]), *enumerate(invalid, 200)]
    vectors_df = with_conflicting_columns(frame(spark, VECTOR_SCHEMA, rows))
    arrays = {i: np.array(vector, float) for i, vector in valid.items()}
    expected = compute_expected_neighbours(arrays, valid)
    assert collect_sorted_rows(nearest_neighbours(vectors_df, vectors_df)) == expected


def test_finds_outlier_neighbours_by_probing_wider_slots(spark, monkeypatch):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 16))[np.arange(1200) % 40] + rng.normal(
        0, 0.05, (1200, 16)
    )
    points[:30] = rng.normal(0, 2, (30, 16))
    vectors = dict(enumerate(points))
    vectors_df = create_vectors_df(spark, vectors)
    monkeypatch.setattr(neighbours, "exhaustive", pytest.fail)
    actual = collect_sorted_rows(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id < 60"), tables=HashTables(16)
        )
    )

    expected = compute_expected_neighbours(vectors, range(60))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(row[0], row[2]) for row in actual} & {
        (row[0], row[2]) for row in expected[:300]
    }
    assert len(hits) >= 270


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors = {i: np.full(2 + i % 2, i + 1.0) for i in range(7)}
    vectors_df = create_vectors_df(spark, vectors)
    by_dimension = ({i: vectors[i] for i in range(start, 7, 2)} for start in (0, 1))
    expected = [
        row
        for group in by_dimension
        for row in compute_expected_neighbours(group, group)
    ]
    assert collect_sorted_rows(nearest_neighbours(vectors_df, vectors_df)) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_probes_are_ordered_by_score():
    tables = HashTables(dimension=5, projections=4, probes=30)
    vector = np.random.default_rng(1).normal(size=(1, 5))
    (slots,), (offsets,) = tables._slots(vector, 0)

    def score_perturbation(deltas):
        return sum(
            {0: 0, -1: x**2, 1: (1 - x) ** 2}[delta]
            for delta, x in zip(deltas, offsets)
        )

    def compute_bucket_key(deltas):
        key = np.ones(1, np.uint64)
        for slot in slots + deltas:
            key = combine(key, slot)
        return key[0]

    expected = [
        compute_bucket_key(deltas)
        for deltas in sorted(product((0, -1, 1), repeat=4), key=score_perturbation)[:30]
    ]
    assert tables.probe_sequence(vector, 0)[0].tolist() == expected
    assert expected[0] == tables.buckets(vector, 0)[0]


def test_probing_skips_most_rows_of_clustered_data():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 32))[np.arange(3000) % 100] + rng.normal(
        0, 0.1, (3000, 32)
    )
    same_cluster = vectors[100:1100].reshape(10, 100, 32).swapaxes(0, 1)
    tables = HashTables(32).fitted_to(vectors[:100], same_cluster, 0.95)
    candidate_masks = [
        np.isin(
            tables.buckets(vectors, table), tables.probe_sequence(vectors[:1], table)
        )
        for table in range(tables.tables)
    ]
    assert np.any(candidate_masks, axis=0).mean() < 0.05


def test_larger_dataset_uses_finer_buckets_at_same_recall():
    rng = np.random.default_rng(4)
    queries = rng.normal(size=(80, 24))
    sample = rng.normal(size=(2000, 24))
    nearest = queries[:, None] + rng.normal(0, 0.4, (80, 10, 24))
    coarse = HashTables(24, tables=4, projections=6, probes=16)
    small, large = (
        coarse.sized_for(queries[:40], nearest[:40], 0.95, sample, count)
        for count in (2000, 10**6)
    )
    assert (small.projections, small.probes) == (6, 16) and large.projections > 6

    def estimate_cost(tables):
        return 30 * 4 * tables.probes + 10**6 * tables.meetings_per_pair(
            queries[:40], sample
        )

    candidate_tables = (
        HashTables(24, 1.0, 4, *params).fitted_to(queries[:40], nearest[:40], 0.95)
        for params in product((6, 10, 14, 18), (16, 32, 64, 128))
    )
    assert (
        estimate_cost(large)
        < 1.1 * min(map(estimate_cost, candidate_tables))
        < estimate_cost(small) / 2
    )
    assert large._are_found(queries[40:], nearest[40:]).mean() >= 0.9


def test_empty_input_returns_no_rows(spark):
    empty_df = frame(spark, VECTOR_SCHEMA, [])
    assert nearest_neighbours(empty_df, empty_df).collect() == []
