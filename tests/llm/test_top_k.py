"""Tests for bit-sliced top-k search against brute-force references."""

import math

import numpy as np
import pytest

from tests.comparison import assert_rows
from tests.llm.corpora import query_table_rows
from tripatlas.llm import queries
from tripatlas.llm.bit_slices import BitSlicedBlock
from tripatlas.llm.top_k import BitSlicedIndex

SCHEMA = "vec_id bigint, embedding array<double>, score string, block string"


@pytest.mark.parametrize("rows", [1, 63, 64, 200])
@pytest.mark.parametrize("reach", [0, 1, 200, 2**53])
def test_block_returns_exact_top_k_rows(rows, reach):
    rng = np.random.default_rng(rows)
    values, weights = (
        rng.integers(-reach, reach + 1, (count, 9)) for count in (rows, 7)
    )
    candidate_mask = rng.random((7, rows)) < 0.9
    scores = weights.astype(object) @ values.T.astype(object)
    expected = [
        (query, row, scores[query, row])
        for query in range(7)
        for row in sorted(
            sorted(
                np.flatnonzero(candidate_mask[query]), key=(-scores[query]).__getitem__
            )[:5]
        )
    ]
    assert (
        list(
            zip(
                *BitSlicedBlock.of(values).top_rows(weights, candidate_mask, 5),
                strict=True
            )
        )
        == expected
    )


def test_nearest_vectors_matches_reference_sql(spark, tiny_dir):
    assert_rows(
        queries.nearest_vectors(spark, tiny_dir),
        query_table_rows(queries.NEAREST_VECTORS_SQL, tiny_dir, "embeddings"),
    )


def test_multi_block_search_handles_ties_duplicates_and_edge_case_vectors(spark):
    valid_rows = list(
        enumerate((np.random.default_rng(3).integers(-2, 3, (60, 4)) / 300).tolist())
    )
    valid_rows += [
        valid_rows[0],
        (70, []),
        (71, [0.5]),
        (72, [0.0, 0.0, 0.0, -0.001, 9.0]),
        (-73, [1e6] * 4),
    ]
    invalid_rows = [
        (80, None),
        (81, [None, 1.0]),
        (82, [math.nan]),
        (83, [-math.inf]),
        (84, [1e300]),
        (None, [1.0]),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, "clash", "clash") for row in valid_rows + invalid_rows], SCHEMA
    )
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query_vector in dict(quantized_rows).items():
        candidates = [row for row in quantized_rows if row[0] != query_id]
        ranked = sorted(
            (-sum(map(int.__mul__, query_vector, candidate)), vec_id)
            for vec_id, candidate in candidates
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:3], 1)
        ]
    assert_rows(
        BitSlicedIndex.build(vectors_df, block_rows=20).search(
            vectors_df, 3, block_queries=25
        ),
        expected,
    )


def test_search_handles_fewer_than_k_vectors_score_overflow_and_empty_index(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1e12], "", ""), (2, [1e12], "", ""), (3, [2e12], "", "")], SCHEMA
    )
    results_df = BitSlicedIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1"), 5
    )
    assert_rows(results_df, [(1, 1, 3, None), (1, 2, 2, None)])
    assert (
        BitSlicedIndex.build(vectors_df.limit(0)).search(vectors_df, 5).collect() == []
    )
