import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from seatloom.llm.hard_negatives import mine_hard_negatives
from seatloom.llm.segment_filter import HIGHEST, LOWEST, Summaries, score_candidates
from seatloom.session import create_small_dataframe
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_rows_equal


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "vec_id long, vector array<long>, label int"
        )
    )


def expected_hard_negatives(
    rows, anchors, n_positives=5, n_negatives=5, band_percent=(80, 100)
):
    def filter_valid(input_rows):
        return [
            (i, tuple(v), label)
            for i, v, label in input_rows
            if None not in (i, v, label) and None not in v
        ]

    min_pct, max_pct = band_percent
    for anchor_id, anchor_vector, anchor_label in set(filter_valid(anchors)):
        scores = [
            max(LOWEST, min(HIGHEST, sum(a * b for a, b in zip(anchor_vector, v))))
            for _, v, _ in filter_valid(rows)
        ]
        ranked = sorted(
            (-score, i, label)
            for score, (i, _, label) in zip(scores, filter_valid(rows))
        )
        for pos_score, positive_id in [
            (-s, i)
            for s, i, label in ranked
            if label == anchor_label and i != anchor_id
        ][:n_positives]:
            negatives = [
                (-s, i)
                for s, i, label in ranked
                if label != anchor_label
                and min_pct * pos_score <= -100 * s <= max_pct * pos_score
            ]
            yield from (
                (anchor_id, positive_id, rank, i, pos_score, neg_score)
                for rank, (neg_score, i) in enumerate(negatives[:n_negatives], 1)
            )


@pytest.mark.parametrize("rows_per_shard", [10_000, 130])
def test_mining_matches_brute_force_with_ties_skew_and_edge_cases(
    spark, rows_per_shard
):
    rng = np.random.default_rng(0)
    rows = [
        (i, rng.integers(-3, 4, 11).tolist(), int(rng.integers(3)))
        for i in range(1_000)
    ]
    rows += [(2_000 + i, [3] * 11, i % 4) for i in range(500)]
    edge_cases = [
        (None, [9] * 11, 0),
        (1400, None, 0),
        (1401, [1, None], 0),
        (1402, [9] * 11, None),
        (1403, [], 1),
    ]
    edge_cases += [
        (1404, [5], 2),
        (1405, [0, 9], 0),
        (1405, [0, 9], 0),
        (1405, [0, 0, -9], 1),
        (1406, [1] * 13, 77),
    ]
    anchors = rows[::4] + edge_cases
    actual_df = mine_hard_negatives(
        create_vectors_df(spark, rows + edge_cases),
        create_vectors_df(spark, anchors),
        rows_per_shard=rows_per_shard,
    )
    assert_rows_equal(actual_df, expected_hard_negatives(rows + edge_cases, anchors))


def test_handles_band_boundaries_negative_scores_overflow_and_custom_options(spark):
    values_by_label = [100, 0, -50, 2**62, 2**30 + 1], [
        79,
        80,
        100,
        101,
        121,
        0,
        -40,
        -50,
        2**62,
        -(2**62),
        2**30,
        2**30 + 2,
    ]
    rows = [
        (100 * label + i, [x], label)
        for label, label_values in enumerate(values_by_label)
        for i, x in enumerate(label_values)
    ]
    anchors = [(-1, [1], 0), (-2, [4], 0), (-3, [2**30 + 1], 0), (-4, [-1], 1)]
    for options in {}, {"n_positives": 4, "n_negatives": 2, "band_percent": (0, 120)}:
        actual_df = mine_hard_negatives(
            create_vectors_df(spark, rows), create_vectors_df(spark, anchors), **options
        )
        assert_rows_equal(actual_df, expected_hard_negatives(rows, anchors, **options))


def test_empty_corpus_or_anchors_returns_no_rows(spark):
    rows = [(1, [1], 0), (2, [1], 0), (3, [1], 1)]
    assert mine_hard_negatives(
        create_vectors_df(spark, []), create_vectors_df(spark, rows)
    ).isEmpty()
    assert mine_hard_negatives(
        create_vectors_df(spark, rows), create_vectors_df(spark, [])
    ).isEmpty()


@given(
    st.integers(1, 70).flatmap(
        lambda n: arrays(np.int64, (6, n), elements=st.integers(-(10**7), 10**7))
    )
)
def test_pruning_keeps_pairs_on_band_boundary(vectors):
    summaries = Summaries.of(vectors)
    expected_scores = vectors @ vectors[0]
    query_indices, row_indices, actual_scores = score_candidates(
        summaries,
        summaries[:1],
        np.ones((6, 1), bool),
        expected_scores,
        expected_scores,
    )
    assert (
        query_indices.tolist() == list(range(6))
        and not row_indices.any()
        and np.array_equal(actual_scores, expected_scores)
    )


def test_finer_segments_prune_more_candidates():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-1000, 1000, (32, 64)), 16, axis=0) + rng.integers(
        -9, 9, (512, 64)
    )
    min_scores = np.sort(vectors @ vectors.T)[:, -5]
    max_scores = np.full(512, HIGHEST)
    full_summaries = Summaries.of(vectors)
    summaries_by_depth = (
        Summaries(vectors, full_summaries.points, full_summaries.levels[:n_levels])
        for n_levels in (1, 2, 3)
    )
    n_scored = [
        len(
            score_candidates(
                summaries, summaries, np.ones((512, 512), bool), min_scores, max_scores
            )[0]
        )
        for summaries in summaries_by_depth
    ]
    assert (
        512**2 > n_scored[0] > n_scored[1] > n_scored[2] and n_scored[2] < 0.05 * 512**2
    )
