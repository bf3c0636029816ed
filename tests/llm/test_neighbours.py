import math

import numpy as np
import pytest

from candlewick.llm import multiprobe, neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_close, create_df, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def make_clustered_vectors(count: int, noise: float = 0.3) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 24))[np.arange(count) % 40]
    points += rng.normal(scale=noise, size=points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def find_nearest_brute_force(
    points: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(axis=1)
        neighbour_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        rows += [
            (query_id, rank, n, float(scores[n]))
            for rank, n in enumerate(neighbour_ids, 1)
        ]
    return rows


def test_probes_start_at_query_bucket_and_decrease_in_hit_rate():
    points = make_clustered_vectors(2000)
    family = multiprobe.HashFamily(24, max_norm=1, width=1.5, probes=64)
    probes = family.probe_keys(points)
    assert np.mean(probes[..., 0] == family.bucket_keys(points)) > 0.999
    assert len(np.unique(probes[0])) == probes[0].size
    hit_rates = (probes[:-40] == family.bucket_keys(points[40:])[..., None]).mean(
        axis=(0, 1)
    )
    stage_hit_rates = [part.mean() for part in np.split(hit_rates, [1, 4, 16])]
    assert stage_hit_rates == sorted(stage_hit_rates, reverse=True)


def test_tuned_hash_tables_prune_most_candidates_on_clustered_data():
    points = make_clustered_vectors(4000)
    query_ids, _, neighbour_ids, _ = map(
        list, zip(*find_nearest_brute_force(points, range(100), 10))
    )
    family = multiprobe.tune_hash_family(
        points[query_ids], points[neighbour_ids], max_norm=1, recall=0.97
    )
    tables = multiprobe.HashTables(family, points)
    candidates = [tables.candidates(keys) for keys in family.probe_keys(points[:300])]
    held_out_neighbours = find_nearest_brute_force(points, range(100, 300), 10)
    assert (
        np.mean([candidates[query_id][n] for query_id, _, n, _ in held_out_neighbours])
        >= 0.9
    )
    assert np.mean(candidates) < 0.05


@pytest.mark.parametrize("kind", ["clustered", "uniform with a hot vector"])
def test_recall_against_brute_force_with_exact_scores(spark, kind):
    rng = np.random.default_rng(1)
    points = (
        make_clustered_vectors(3000)
        if kind == "clustered"
        else rng.normal(size=(3000, 24))
    )
    points *= rng.uniform(0.5, 2, (len(points), 1))
    if kind != "clustered":
        points[::3] = points[0]
    vectors = create_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 10 = 0")
    expected = find_nearest_brute_force(points, range(0, 3000, 10), 20)
    assert_close(
        collect_sorted_tuples(
            neighbours.find_exact_neighbours(queries, vectors, block_bytes=1)
        ),
        expected,
    )

    actual = collect_sorted_tuples(
        neighbours.find_approximate_neighbours(
            queries, vectors, tuning_queries=100, block_bytes=100_000
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(points[query_id] @ points[n])
        for query_id, _, n, score in actual
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-5.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 9.0]),
    ]
    rows += [
        (3, [7.0, 7.0]),
        (None, [9.0, 9.0]),
        (4, [1.0, 1.0, 1.0]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors = with_conflicting_columns(create_df(spark, VECTOR_SCHEMA, rows))
    actual = collect_sorted_tuples(
        neighbours.find_approximate_neighbours(vectors, vectors)
    )
    assert actual[:3] == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -5.0)]
    assert [query_id for query_id, *_ in actual] == sorted([0, 1, 2, 3] * 3)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors = create_df(spark, VECTOR_SCHEMA, rows)
    result_df = neighbours.find_approximate_neighbours(vectors, vectors)
    assert collect_sorted_tuples(result_df) == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
