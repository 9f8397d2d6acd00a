from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatloom.llm import queries
from seatloom.llm.best_fit import best_fit_decreasing
from seatloom.llm.documents import explode_copies
from seatloom.llm.packing import (
    pack_documents,
    pack_lengths,
    training_costs,
    variable_best_fit,
)
from seatloom.llm.tokenizer import Tokenizer
from seatloom.session import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from tests.support import assert_rows_equal, collect_tuples

COSTS = {8: 10, 16: 17, 32: 40}


def expected_bins(sizes, costs):
    """Return the used size and final capacity of each bin, using a linear scan of all bins for each chunk."""
    bins, remaining_size = [], sum(sizes)
    for size in sorted(sizes, reverse=True):
        candidates = [entry for entry in bins if entry[1] - entry[0] >= size]
        if candidates:
            bins.remove(
                best_bin := min(candidates, key=lambda entry: entry[1] - entry[0])
            )
        else:
            best_bin = (
                0,
                min(
                    (costs[length] / min(length, remaining_size), length)
                    for length in costs
                    if length >= size
                )[1],
            )
        bins.insert(0, (best_bin[0] + size, best_bin[1]))
        remaining_size -= size
    return sorted(
        (used, min((costs[length], length) for length in costs if length >= used)[1])
        for used, _ in bins
    )


def assert_valid_plan(plan):
    """Assert that each sequence's chunks are contiguous and within capacity. Return (used tokens, total capacity)."""
    sequences = defaultdict(list)
    for row in plan:
        if row.sequence_id is not None:
            sequences[row.sequence_id].append(
                (row.sequence_offset, row.n_tokens, row.capacity)
            )
    for chunks in sequences.values():
        offsets, sizes, capacities = zip(*sorted(chunks))
        assert list(offsets) == [0, *np.cumsum(sizes)[:-1]]
        assert len(set(capacities)) == 1 and sum(sizes) <= capacities[0]
    return sum(row.n_tokens for row in plan), sum(
        chunks[0][2] for chunks in sequences.values()
    )


@given(st.lists(st.integers(1, 32), max_size=60))
def test_variable_best_fit_matches_linear_scan(sizes):
    bins, _, capacities = variable_best_fit(np.array(sizes, np.int64), COSTS)
    assert sorted(zip(np.bincount(bins, sizes), capacities)) == expected_bins(
        sizes, COSTS
    )


@given(st.data(), st.integers(1, 70))
def test_segment_tree_finds_best_fit_bin_at_any_capacity(data, capacity):
    sizes = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    bins, _ = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    assert sorted(np.bincount(bins, sizes)) == [
        used for used, _ in expected_bins(sizes, {capacity: 1})
    ]


def test_selects_cheapest_capacity_and_shrinks_underfilled_bins():
    bins, offsets, capacities = variable_best_fit(np.array([7, 7, 7]), {8: 10, 12: 12})
    assert (list(bins), list(offsets), list(capacities)) == (
        [0, 1, 2],
        [0, 0, 0],
        [8, 8, 8],
    )
    assert list(variable_best_fit(np.array([6, 6, 6, 6]), {8: 10, 12: 12})[2]) == [
        12,
        12,
    ]


def test_packs_every_token_once_regardless_of_input_order(spark):
    rows = (
        [(i, i * 7 % 45) for i in range(200)]
        + [(5, 3)] * 150
        + [(None, 9), (None, 70), (1, None), (2, -4), (3, 64)]
    )
    lengths_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, size long")
    ).drop("n_tokens")
    lengths_df = lengths_df.withColumnRenamed("size", "n_tokens")
    plan_df = pack_lengths(lengths_df, COSTS, pieces_per_shard=50)
    assert_valid_plan(plan_df.collect())
    doc_lengths = [(doc_id, max(size or 0, 0)) for doc_id, size in rows]
    expected_chunks = [
        (doc_id, start, min(32, size - start))
        for doc_id, size in doc_lengths
        for start in range(0, size or 1, 32)
    ]
    assert_rows_equal(
        plan_df.select("doc_id", "doc_offset", "n_tokens"), expected_chunks
    )
    assert_rows_equal(
        pack_lengths(lengths_df.repartition(5), COSTS, pieces_per_shard=50),
        collect_tuples(plan_df),
    )


def test_explode_copies_assigns_consecutive_indices_for_large_counts(spark):
    exploded_df = explode_copies(
        create_small_dataframe(
            spark, [(1, 140_000), (2, 65_536), (3, 1)], "id long, n_copies long"
        )
    )
    assert_rows_equal(
        exploded_df,
        [
            (i, copy)
            for i, count in [(1, 140_000), (2, 65_536), (3, 1)]
            for copy in range(count)
        ],
    )


def test_handles_edge_cases_and_empty_input(spark):
    plan = pack_documents(
        documents(spark, EDGE_CASE_DOCUMENTS), Tokenizer(spark)
    ).collect()
    assert Counter(row.doc_id for row in plan) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert {row.n_tokens for row in plan if row.doc_id in (900, 901)} == {1}
    assert pack_documents(documents(spark, []), Tokenizer(spark)).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), Tokenizer(spark), costs={})


def test_query_uses_multiple_sequence_lengths_with_little_padding(spark, delivered):
    plan = queries.packing_plan(spark, delivered(0.01)).collect()
    used_tokens, total_capacity = assert_valid_plan(plan)
    assert (
        used_tokens > 0.99 * total_capacity
        and {2048, 4096, 8192}
        <= {row.capacity for row in plan}
        <= training_costs().keys()
    )
