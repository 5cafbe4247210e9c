import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tillroll.llm import permutation_index
from tillroll.llm.permutation_index import (
    InvertedIndex,
    Search,
    build_index,
    measure_recall,
    find_nearest_neighbours,
)

SCHEMA = "vec_id long, embedding array<float>"


def test_inverted_index_footrule_matches_full_ranking_distance():
    rng = np.random.default_rng(0)
    indexed = np.array([rng.permutation(60)[:5] for _ in range(20)])
    query = rng.permutation(60)[:10]

    def to_ranks(pivots):
        return np.array(
            [
                list(pivots).index(pivot) if pivot in pivots else 10
                for pivot in range(60)
            ]
        )

    assert InvertedIndex(indexed).footrule(query).tolist() == [
        abs(to_ranks(row) - to_ranks(query)).sum() for row in indexed
    ]


@pytest.mark.parametrize("shard_rows", [50, 2000])
def test_recall_against_brute_force_on_random_vectors(spark, shard_rows):
    vectors = np.random.default_rng(1).normal(size=(6000, 32)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df)
    queries = df.filter("vec_id % 50 = 0")
    search = Search(shard_rows=shard_rows, min_reranked=20)
    actual = sorted(find_nearest_neighbours(index, queries, search).collect())
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 6000, 50) for rank in range(1, 11)
    ]
    hits = 0
    for start in range(0, len(actual), 10):
        query_id, ids = actual[start].query_id, [
            row.vec_id for row in actual[start : start + 10]
        ]
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[:11]
            if vec_id != query_id
        ][:10]
        assert [row.score for row in actual[start : start + 10]] == pytest.approx(
            sorted(distances[ids]), abs=1e-12
        )
        assert query_id % 3 or ids == expected_ids
        hits += len(set(ids) & set(expected_ids))
    assert measure_recall(index, queries, search) == hits / len(actual) >= 0.95


def test_recall_in_large_dense_cluster_that_pivots_cannot_separate(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 32))
    vectors[::3] = vectors[1] + 1e-3 * vectors[::3]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df, pivots=64)
    assert (
        measure_recall(
            index,
            df.filter("vec_id % 30 = 0"),
            Search(rerank_share=0.02, min_reranked=50),
        )
        >= 0.95
    )


def test_queries_on_clustered_vectors_prune_most_shards(spark, monkeypatch):
    rng = np.random.default_rng(2)
    shard_probes = spark.sparkContext.accumulator(0)
    original_search_shard = permutation_index._search_shard
    vectors = np.repeat(rng.normal(0, 5, (50, 16)), 100, axis=0) + rng.normal(
        size=(5000, 16)
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)

    def search_shard_spy(shard, inverted_index, queries, search):
        shard_probes.add(len(queries) * (search.coverage < 1))
        return original_search_shard(shard, inverted_index, queries, search)

    monkeypatch.setattr(permutation_index, "_search_shard", search_shard_spy)
    assert (
        measure_recall(
            build_index(df, pivots=256),
            df.filter("vec_id % 50 = 0"),
            Search(shard_rows=20),
        )
        >= 0.95
    )
    assert 0 < shard_probes.value < 0.15 * 100 * 250


@pytest.mark.parametrize("shard_rows", [2, 100])
def test_handles_edge_case_vectors(spark, shard_rows):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [9.0, 9.0]),
        (2, [1.0]),
        (3, [1.0, 0.0, 2.0]),
        (4, [1.0, -2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    actual = sorted(
        find_nearest_neighbours(
            build_index(df), df, Search(shard_rows=shard_rows)
        ).collect()
    )
    assert actual[:3] == [(1, 1, 2, 0.0), (1, 2, 3, 2.0), (1, 3, 4, 2.0)]
    assert [row.query_id for row in actual] == sorted([1, 2, 3, 4] * 3)


def test_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    query_df = spark.createDataFrame([(1, [1.0, 2.0])], SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), query_df).collect() == []
    assert find_nearest_neighbours(build_index(query_df), query_df).collect() == []
    assert find_nearest_neighbours(build_index(query_df), empty_df).collect() == []
