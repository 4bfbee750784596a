"""Tests for the impact-ordered index and exact top-k search across index shards."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from dialtally.llm import queries, queries_sql
from dialtally.llm.impact_index import ImpactIndex
from dialtally.llm.top_k import quantize_embeddings, top_k
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import with_conflicting_columns


def reference_top_k(matrix, query_id, k):
    scores = (matrix.astype(object) @ matrix[query_id].astype(object)).clip(
        -(2**63), 2**63 - 1
    )
    ranked = sorted(
        (-score, vec_id) for vec_id, score in enumerate(scores) if vec_id != query_id
    )
    return [(vec_id, -score) for score, vec_id in ranked[:k]]


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>"
    ).coalesce(2)


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 120), st.integers(0, 5)),
        elements=st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1),
    ),
    st.integers(1, 3),
)
def test_search_handles_ties_zeros_and_extreme_values(matrix, k):
    actual = ImpactIndex(np.arange(len(matrix)), matrix).search(
        matrix[0], k, without_id=0
    )
    assert list(zip(*actual)) == reference_top_k(matrix, 0, k)


def test_search_terminates_early_with_exact_results():
    matrix = (np.random.default_rng(0).laplace(size=(4000, 24)) * 100).astype(np.int64)
    index = ImpactIndex(np.arange(len(matrix)), matrix)
    for row in range(30):
        assert list(zip(*index.search(matrix[row], 10, row))) == reference_top_k(
            matrix, row, 10
        )
    assert index.postings_read < 0.7 * 30 * matrix.size


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    matrix = np.random.default_rng(1).integers(-4, 5, (300, 6))
    matrix[::3] = matrix[0]
    vectors_df = quantize_embeddings(
        embeddings(spark, enumerate((matrix / 8).tolist())), scale=8
    )
    actual = top_k(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), k=4, part_components=500
    )
    expected = [
        (query_id, rank, *neighbor)
        for query_id in range(0, 300, 2)
        for rank, neighbor in enumerate(reference_top_k(matrix, query_id, 4), 1)
    ]
    assert_same_rows(actual, expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, -0.25]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (3, [1.0, 1.0, 9.0]),
        (4, [0.0, 0.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    vectors_df = quantize_embeddings(
        with_conflicting_columns(embeddings(spark, rows + invalid_rows)), scale=2
    )
    actual = top_k(vectors_df, vectors_df.filter("vec_id IN (0, 5)"))
    assert_same_rows(actual, [(0, 1, 1, 8), (0, 2, 3, 2), (0, 3, 2, 0), (0, 4, 4, 0)])
    empty_df = quantize_embeddings(embeddings(spark, []), scale=2)
    assert (
        top_k(empty_df, vectors_df).isEmpty() and top_k(vectors_df, empty_df).isEmpty()
    )


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    rows = queries.nearest_vectors(spark, sample_dir).collect()
    assert_matches_sql(rows, queries_sql.NEAREST_VECTORS, sample_dir)
