import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from seatloom.llm import queries
from seatloom.llm.components import find_connected_components
from seatloom.llm.hamming import find_close_pairs
from seatloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from seatloom.scratch import materialize
from seatloom.session import create_small_dataframe
from tests.llm.made_up import ASCII_LOWER, EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_rows_equal


def signed(number):
    return number - (number >> 63 << 64)


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def expected_simhash_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            groups.update(
                dict.fromkeys(
                    groups[left] | groups[right], groups[left] | groups[right]
                )
            )
    for (doc_id, _), value in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in groups[value] and row[0] is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def test_groups_match_brute_force(spark):
    near_duplicates = [
        (100 + i, f"{generate_text(20, 1500)} extra{i}") for i in range(30)
    ]
    rows = (
        EDGE_CASE_DOCUMENTS
        + near_duplicates
        + [(200 + i, generate_text(21, 50)) for i in range(40)]
        + [(300, generate_text(22, 150_000))]
    )
    expected = [
        (doc_id, signed(value), group_id)
        for doc_id, value, group_id in expected_simhash_groups(rows)
    ]
    assert len({value for _, value, group_id in expected if group_id == 100}) > 3
    assert_rows_equal(find_near_duplicate_groups(documents(spark, rows)), expected)


@pytest.mark.parametrize(
    "max_distance, n_segments", [(2, 2), (0, 2), (2, 1), (3, 3), (2, 4)]
)
def test_close_pairs_match_brute_force_in_sparse_and_dense_buckets(
    spark, no_broadcast, max_distance, n_segments
):
    rng = random.Random(1)

    def generate_neighbors(center, bit_positions, count):
        return {
            center
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(5)))
            for _ in range(count)
        }

    fingerprints = generate_neighbors(
        rng.getrandbits(64), range(30, 64), 1300
    ) | generate_neighbors(rng.getrandbits(64), range(34), 1300)
    for _ in range(30):
        fingerprints |= generate_neighbors(rng.getrandbits(64), range(64), 8)
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    fingerprints_df = create_small_dataframe(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    assert_rows_equal(
        find_close_pairs(fingerprints_df, max_distance, n_segments),
        [sorted(map(signed, pair), reverse=True) for pair in expected_pairs],
    )


@pytest.mark.parametrize("links_per_piece", [1000, 40])
def test_connected_components_of_path_and_star_graphs(spark, links_per_piece):
    path = random.Random(2).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(400, 450)), (-1, -2)]
    expected = (
        [(node, 0) for node in path]
        + [(node, 400) for node in (500, *range(400, 450))]
        + [(-1, -2), (-2, -2)]
    )
    assert_rows_equal(
        find_connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), links_per_piece
        ),
        expected,
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (7, generate_text(1, 30).replace(" ", "\n")),
            (950, "ONE"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    dropped_rows = [
        (901, ""),
        EDGE_CASE_DOCUMENTS[2],
        (None, None),
        (None, generate_text(1, 30)),
    ]
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        {*EDGE_CASE_DOCUMENTS, (7, generate_text(1, 30).replace(" ", "\n"))}
        - set(dropped_rows),
    )


def test_deduplication_does_not_shuffle_texts(spark):
    deduped_df = drop_near_duplicates(
        materialize(
            documents(spark, [(i, generate_text(i % 5, 40)) for i in range(20)])
        )
    )
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(deduped_df.select("doc_id"), [(i,) for i in range(5)])


def test_deduplication_handles_null_and_duplicate_ids_without_broadcast(
    spark, no_broadcast
):
    rows = [(None, generate_text(1, 40), f"note {i}") for i in range(50)] + [
        (i, generate_text(2, 40), "note") for i in (1, 2, 2)
    ]
    deduped_df = drop_near_duplicates(
        create_small_dataframe(spark, rows, "doc_id long, text string, key string")
    )
    assert_rows_equal(
        deduped_df,
        [(None, generate_text(1, 40), "note 0"), (1, generate_text(2, 40), "note")],
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, delivered):
    table = pq.read_table(f"{delivered(0.01)}/documents.parquet").to_pydict()
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in expected_simhash_groups(
            [*zip(table["doc_id"], table["text"])]
        )
    ]
    assert_rows_equal(queries.near_duplicates(spark, delivered(0.01)), expected)
