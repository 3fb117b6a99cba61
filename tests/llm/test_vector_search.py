from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from cardtide.llm import queries, vector_search
from cardtide.llm.mtree import MTree
from tests.llm.corpus import with_clashing_columns


def brute_force_top_k(
    query_id: int, query: list[int], rows: list[tuple[int, list[int]]], k: int
) -> list:
    scores = [
        (sum(a * b for a, b in zip(query, v)), vec_id)
        for vec_id, v in rows
        if vec_id != query_id
    ]
    ranked = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
    return [
        (query_id, rank, vec_id, score)
        for rank, (score, vec_id) in enumerate(ranked, 1)
    ]


def assert_matches_brute_force(
    tree: MTree, vectors: np.ndarray, query_ids: np.ndarray, k: int
) -> None:
    rows = list(enumerate(vectors.tolist()))
    hits = tree.search(query_ids, vectors[query_ids], k)
    actual = list(
        zip(query_ids[hits.queries].tolist(), hits.ids.tolist(), hits.scores.tolist())
    )
    expected = [
        hit
        for query_id in query_ids.tolist()
        for hit in brute_force_top_k(*rows[query_id], rows, k)
    ]
    assert actual == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


@pytest.mark.parametrize("reach, width", [(1, 2), (2, 3), (50, 16), (10**9, 4), (0, 3)])
@pytest.mark.parametrize("page_size", [2, 16])
def test_mtree_matches_brute_force_with_ties_duplicates_and_large_values(
    reach, width, page_size
):
    vectors = np.random.default_rng(reach).integers(-reach, reach + 1, (300, width))
    assert_matches_brute_force(
        MTree(np.arange(300), vectors, page_size), vectors, np.arange(0, 300, 11), 7
    )


def test_mtree_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 12))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        centroids[rng.integers(40, size=4000)] + rng.normal(0, 8, (4000, 12))
    ).astype(int)
    tree = MTree(np.arange(4000), vectors, 32)
    query_ids = np.arange(0, 4000, 100)

    assert_matches_brute_force(tree, vectors, query_ids, 5)
    assert tree.products < 0.2 * len(query_ids) * len(vectors)


def test_sharded_and_blocked_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, [3, 3, 3] if n % 3 else rng.integers(-4, 5, 3).tolist()) for n in range(200)
    ]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, vector array<long>"
    ).coalesce(2)

    actual_df = vector_search.top_inner_products(
        vectors_df.where("vec_id < 30"), vectors_df, 9, 40, 8, 4
    )

    expected = [hit for row in rows[:30] for hit in brute_force_top_k(*row, rows, 9)]
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_handles_edge_case_embeddings(spark, tmp_path):
    valid_rows = [
        (0, [0.5, -0.01]),
        (20, [1.0]),
        (20, [1.0]),
        (3, []),
        (4, [0.25, 0.5, 9.0]),
    ]
    valid_rows.insert(0, (80, [5e7, 0.0]))
    invalid_rows = [(40, None), (60, [1.0, None]), (7, [math.nan]), (8, [-math.inf])]
    rows = [*valid_rows, *invalid_rows, (None, [1.0])]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).coalesce(2)
    with_clashing_columns(embeddings_df).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    actual_df = queries.nearest_embeddings(spark, str(tmp_path))

    quantized_rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = [
        hit
        for row in quantized_rows[:4]
        for hit in brute_force_top_k(*row, quantized_rows, 20)
    ]
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)
    empty_df = vector_search.quantize(embeddings_df.limit(0), 64)
    assert vector_search.top_inner_products(empty_df, empty_df, 3).isEmpty()


@pytest.mark.parametrize(
    "size, error", [(1e30, "does not fit a long"), (1e8, "OverflowError")]
)
def test_raises_when_component_or_score_overflows_long(spark, size, error):
    embeddings_df = spark.createDataFrame(
        [(0, [size]), (1, [size])], "vec_id long, embedding array<float>"
    )
    vectors_df = vector_search.quantize(embeddings_df.coalesce(1), 64)
    with pytest.raises(PySparkException, match=error):
        vector_search.top_inner_products(vectors_df, vectors_df, 1).collect()


def test_search_prunes_most_shards_on_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(12, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = (
        centroids[rng.integers(12, size=2000)] + rng.normal(0, 9, (2000, 16))
    ).astype(int)
    rows = list(enumerate(points.tolist()))
    original_search = vector_search._search
    probed_fractions = []
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, vector array<long>"
    ).coalesce(2)

    def search_spy(probes_df, assigned_df, shard_counts, *args):
        probed_fractions.append(
            sum(shard_counts[row.region] for row in probes_df.collect())
            / shard_counts.sum()
            / 40
        )
        return original_search(probes_df, assigned_df, shard_counts, *args)

    monkeypatch.setattr(vector_search, "_search", search_spy)
    actual_df = vector_search.top_inner_products(
        vectors_df.where("vec_id < 40"), vectors_df, 3, 250
    )

    assert sorted(map(tuple, actual_df.collect())) == [
        hit for row in rows[:40] for hit in brute_force_top_k(*row, rows, 3)
    ]
    assert sum(probed_fractions) < 0.3
