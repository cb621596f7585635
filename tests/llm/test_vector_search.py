"""Tests for exact top-k search with vector-approximation files."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickgrove.llm.vector_search import (
    ApproximationFile,
    to_fixed_point,
    top_k_by_inner_product,
)
from clickgrove.sources.small import from_rows
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def vectors(spark, rows):
    return from_rows(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        products = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        ranked = sorted(
            (-min(max(product, -(2**63)), 2**63 - 1), vec_id)
            for product, vec_id in products
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("spread", [2, 200])
def test_matches_brute_force_across_shards_and_blocks_with_duplicate_vectors(
    spark, spread
):
    matrix = np.random.default_rng(spread).integers(-spread, spread, (900, 8))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    top_k_df = top_k_by_inner_product(
        vectors(spark, rows),
        vectors(spark, rows[::20]),
        5,
        shard_size=200,
        block_size=16,
    )
    assert "Join" not in get_physical_plan(top_k_df)
    assert_same_rows(collect_tuples(top_k_df), brute_force_top_k(rows, rows[::20], 5))


def test_search_prunes_most_exact_vector_reads():
    matrix = np.random.default_rng(0).normal(0, 32, (5000, 64)).astype(np.int64)
    va_file = ApproximationFile(np.arange(5000), matrix)
    assert len(list(va_file.search(np.arange(20), matrix[:20], 5))) == 20
    assert va_file.n_vectors_read < 0.02 * 20 * 5000


def test_handles_edge_case_rows_column_name_collisions_and_fewer_than_k_candidates(
    spark,
):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [0, 0, 5]),
        (5, [2**62, -(2**62)]),
        (6, [-(2**62), 1]),
    ]
    df = with_clashing_columns(
        vectors(spark, [*valid_rows, (None, [9, 9]), (7, None), (8, [None, 1])])
    )
    assert_same_rows(
        collect_tuples(top_k_by_inner_product(df, df, 9)),
        brute_force_top_k(valid_rows, dict(valid_rows).items(), 9),
    )


def test_empty_inputs_and_single_vector_return_no_neighbors(spark):
    empty_df = vectors(spark, [])
    single_df = vectors(spark, [(0, [1])])
    for corpus_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert collect_tuples(top_k_by_inner_product(corpus_df, queries_df, 5)) == []


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_values(spark):
    df = from_rows(
        spark,
        [([0.5, -0.001],), ([math.nan],), ([-math.inf],), ([None],), (None,)],
        "v array<float>",
    )
    assert collect_tuples(df.select(to_fixed_point(col("v"), 256))) == [
        ([128, -1],),
        *[(None,)] * 4,
    ]
