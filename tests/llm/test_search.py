import math

import numpy as np
import pytest

from seatloom.llm import queries, queries_sql
from seatloom.llm.ball_tree import HIGHEST, LOWEST, TopSearch, build_tree
from seatloom.llm.search import quantize, top_inner_products
from seatloom.llm.sweep import Shards
from seatloom.session import create_small_dataframe
from tests.llm.made_up import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_shuffle_row_counts,
    collect_tuples,
)


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, vector array<long>")
    )


def expected_top_k(rows, query_rows, k):
    def filter_valid(records):
        return [
            (i, tuple(vector))
            for i, vector in records
            if None not in (i, vector) and None not in vector
        ]

    for query_id, query in set(filter_valid(query_rows)):
        scored = [
            (max(LOWEST, min(HIGHEST, sum(a * b for a, b in zip(query, v)))), i)
            for i, v in filter_valid(rows)
        ]
        top_k = sorted((-score, i) for score, i in scored if i != query_id)[:k]
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize(
    "sizes", [{}, {"rows_per_shard": 30, "queries_per_block": 20, "leaf_size": 4}]
)
def test_search_matches_brute_force_with_ties_and_edge_cases(spark, sizes):
    rows = list(enumerate(np.random.default_rng(0).integers(-3, 4, (300, 4)).tolist()))
    rows += [(1000 + i, [3, 3, 3, 3]) for i in range(150)]
    edge_cases = [
        (None, [9, 9, 9, 9]),
        (400, None),
        (401, [1, None, 1, 1]),
        (402, []),
        (403, [5]),
        (404, [1] * 7),
    ]
    edge_cases += [
        (405, [0, 4, 0, 0]),
        (405, [0, 4, 0, 0]),
        (405, [0, 0, -4, 0]),
        (406, [2**62, 1, 0, 0]),
        (407, [-(2**62)]),
    ]
    edge_cases += [(408, [2**30 + 1, 1]), (409, [2**30 + 1, 2]), (410, [2**30 + 1, 3])]
    query_rows = rows[::10] + edge_cases
    result_df = top_inner_products(
        create_vectors_df(spark, rows + edge_cases),
        create_vectors_df(spark, query_rows),
        10,
        **sizes
    )
    assert_rows_equal(result_df, expected_top_k(rows + edge_cases, query_rows, 10))


def test_handles_fewer_rows_than_k_and_empty_inputs(spark):
    rows = [(1, [1, 0]), (2, [0, 1]), (3, [-(2**63), 0])]
    query_rows = [(1, [2, 0])]
    result_df = top_inner_products(
        create_vectors_df(spark, rows),
        create_vectors_df(spark, query_rows),
        rows_per_shard=1,
    )
    assert_rows_equal(result_df, expected_top_k(rows, query_rows, 10))
    assert top_inner_products(
        create_vectors_df(spark, []), create_vectors_df(spark, rows)
    ).isEmpty()
    assert top_inner_products(
        create_vectors_df(spark, rows), create_vectors_df(spark, [])
    ).isEmpty()


def test_shuffles_each_vector_once_regardless_of_query_block_count(spark, monkeypatch):
    rows = list(enumerate(np.random.default_rng(2).integers(-9, 9, (400, 3)).tolist()))
    shuffle_row_counts = []

    def spy_sweep(shards, *args, original_sweep=Shards.sweep):
        sweep_df = original_sweep(shards, *args)
        shuffle_row_counts.extend(get_shuffle_row_counts(sweep_df))
        return sweep_df

    monkeypatch.setattr(Shards, "sweep", spy_sweep)
    result_df = top_inner_products(
        create_vectors_df(spark, rows),
        create_vectors_df(spark, rows[:90]),
        rows_per_shard=50,
        queries_per_block=3,
    )
    assert_rows_equal(result_df, expected_top_k(rows, rows[:90], 10))
    assert sum(shuffle_row_counts) == len(rows)


def test_bounds_prune_clustered_vectors_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.integers(-1000, 1000, (32, 16)), 128, axis=0
    ) + rng.integers(-9, 9, (4096, 16))
    ids = np.arange(len(vectors))

    def run_search(min_scores):
        return TopSearch(ids, vectors, ids[::64], vectors[::64], min_scores, 10).search(
            build_tree(1.0 * vectors, ids, 16)
        )

    baseline = run_search(np.full(64, LOWEST))
    with_threshold = run_search(baseline.scores[:, -1])
    assert np.array_equal(baseline.rows, with_threshold.rows)
    assert with_threshold.n_scored < baseline.n_scored < 0.25 * 64 * len(vectors)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([math.nan],),
        ([math.inf],),
        ([-math.inf],),
        ([None, 1.0],),
        (None,),
        ([3e38],),
    ]
    actual = collect_tuples(
        create_small_dataframe(spark, rows, "v array<float>").select(quantize("v"))
    )
    assert actual == [([512, -1],), *[(None,)] * 5, ([HIGHEST],)]


def test_query_matches_sql(spark, delivered):
    data_dir = delivered(0.1)
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir),
        queries_sql.NEAREST_EMBEDDINGS_SQL,
        data_dir,
    )
