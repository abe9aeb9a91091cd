"""Tests for the permutation index, compared against brute-force search."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from tests.llm.corpus import to_multiset
from workflow_audit.llm import neighbours, queries
from workflow_audit.llm.neighbours import (
    build_index,
    exact_neighbours,
    nearest_neighbours,
    compute_recall,
)
from workflow_audit.session import materialize

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def reference_top_k_pairs(
    vectors: np.ndarray, query_stride: int, k: int = 20
) -> set[tuple[int, int]]:
    pairs = set()
    for query_id in range(0, len(vectors), query_stride):
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        pairs |= {
            (query_id, vec_id)
            for vec_id in ranked_ids[ranked_ids != query_id][:k].tolist()
        }
    return pairs


@pytest.mark.parametrize(
    "shape", ["uniform", "uneven lengths", "dense cluster", "copies"]
)
def test_recall_is_high_over_split_files_and_scores_are_exact(
    spark, monkeypatch, shape
):
    monkeypatch.setattr(neighbours, "SLICE_ROWS", 1000)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(7500, 48))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (7500, 1))
    elif shape != "uniform":
        vectors[::3] = vectors[0] + 0.1 * vectors[::3] * (shape == "dense cluster")
    vectors_df = materialize(spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA))
    actual = nearest_neighbours(
        build_index(vectors_df), vectors_df.where("vec_id % 50 = 0")
    ).collect()

    expected = reference_top_k_pairs(vectors, 50)
    assert (
        len(expected & {(row.query_id, row.vec_id) for row in actual})
        >= 0.95 * len(expected)
        == 0.95 * len(actual)
    )
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12)
        for row in actual
    )
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_clustered_queries_probe_few_files_and_large_files_are_split(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    tile_sizes = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )
    cluster_ids = rng.integers(0, 60, 9000)
    vectors = (
        rng.normal(size=(60, 32))[cluster_ids] + 0.2 * rng.normal(size=(9000, 32))
    ).astype(np.float32)

    def rank_spy(
        pivots, query_block, index_file, original_rank=neighbours._by_footrule
    ):
        tile_sizes.add(Counter({(len(query_block), len(index_file)): 1}))
        return original_rank(pivots, query_block, index_file)

    monkeypatch.setattr(neighbours, "SLICE_ROWS", 80)
    monkeypatch.setattr(neighbours, "_by_footrule", rank_spy)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(9000), "embedding": list(vectors)})
    )
    actual = to_multiset(
        nearest_neighbours(
            build_index(vectors_df), vectors_df.where("vec_id % 50 = 0")
        ),
        "query_id",
        "vec_id",
    )

    assert (
        len(reference_top_k_pairs(vectors.astype(float), 50) & actual.keys())
        >= 0.95 * 180 * 20
    )
    assert max(n_vectors for _, n_vectors in tile_sizes.value) < 120
    assert sum(n_queries for n_queries, _ in tile_sizes.value.elements()) < 180 * 20


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, -5.0]),
        (2, [-1.0, 0.0]),
        (2, [-9.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), (5, [9.0, 9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    conflicting_columns = [
        f"1 AS {name}" for name in ("pivots", "shard", "score", "rank", "query_id")
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    index = build_index(vectors_df)
    queries_df = vectors_df.where("vec_id = 1 OR vec_id >= 5")
    approx_df = nearest_neighbours(index, queries_df)
    exact_df = exact_neighbours(index, queries_df)

    assert (
        to_multiset(approx_df)
        == to_multiset(exact_df)
        == to_multiset([(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)])
    )
    assert compute_recall(approx_df.where("rank < 3"), exact_df) == pytest.approx(2 / 3)
    assert nearest_neighbours(index, vectors_df.limit(0)).isEmpty()
    assert nearest_neighbours(build_index(vectors_df.limit(0)), vectors_df).isEmpty()


def test_query_meets_recall_target(spark, sample_dir):
    embeddings_df = queries.read_table(spark, sample_dir, "embeddings").orderBy(
        "vec_id"
    )
    expected = reference_top_k_pairs(
        np.array([row.embedding for row in embeddings_df.collect()]), 20
    )
    actual = set(
        to_multiset(queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
