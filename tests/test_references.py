"""Check composite foreign key discovery, and candidate key discovery on pruned tables, against brute force."""

import random
from collections import Counter
from functools import cache
from itertools import combinations, permutations, product

from seatloom.operators import discovery, references
from seatloom.queries import audits
from seatloom.schema import (
    CHECKINS,
    FLIGHTS,
    PASSENGERS,
    SEAT_KEY,
    RESERVATIONS,
    SEATS,
    TableSpec,
    fields,
)
from seatloom.session import create_small_dataframe
from tests import by_hand
from tests.support import (
    assert_rows_equal,
    create_table_df,
    records,
    get_shuffle_row_counts,
)


def expected_references(
    tables: dict[TableSpec, list[dict]], tolerance_percent: int = 5
):
    @cache
    def get_stats(child: TableSpec, parent: TableSpec, pairs: tuple) -> tuple | None:
        """Count non-null child rows, orphans and duplicate parent keys, or return None if `pairs` or a subset fails."""
        if len(pairs) > 1 and not all(
            get_stats(child, parent, sub) for sub in combinations(pairs, len(pairs) - 1)
        ):
            return None
        child_counts, parent_counts = (
            Counter(
                value
                for row in tables[spec]
                if None not in (value := tuple(map(row.get, names)))
            )
            for spec, names in zip((child, parent), zip(*pairs))
        )
        n_orphans = sum(
            n for value, n in child_counts.items() if value not in parent_counts
        )
        is_valid = (
            child_counts and 100 * n_orphans <= tolerance_percent * child_counts.total()
        )
        return (
            (
                child_counts.total(),
                n_orphans,
                sum(n > 1 for n in parent_counts.values()),
            )
            if is_valid
            else None
        )

    for child, parent in permutations(tables, 2):
        type_matches = [
            [(fk.name, ref.name) for ref in parent.fields if fk.type == ref.type]
            for fk in child.fields
        ]
        choices = [
            [None, *(pair for pair in matches if get_stats(child, parent, (pair,)))]
            for matches in type_matches
        ]
        mappings = (tuple(filter(None, chosen)) for chosen in product(*choices))
        valid_mappings = [
            m
            for m in mappings
            if 1 < len(m) == len({ref for _, ref in m}) and get_stats(child, parent, m)
        ]
        for pairs in valid_mappings:
            child_columns, parent_columns = map(",".join, zip(*pairs))
            is_maximal = not any(set(pairs) < set(other) for other in valid_mappings)
            yield child.name, child_columns, parent.name, parent_columns, *get_stats(
                child, parent, pairs
            ), is_maximal


def test_discovers_composite_foreign_key_from_reservations_to_seats(spark, delivered):
    tables = {
        spec: records(delivered(0.01), spec)
        for spec in (PASSENGERS, FLIGHTS, SEATS, RESERVATIONS, CHECKINS)
    }
    expected = list(expected_references(tables))
    assert ("reservations", ",".join(SEAT_KEY), "seats", ",".join(SEAT_KEY)) in {
        row[:4] for row in expected
    }
    assert_rows_equal(
        audits.discover_composite_references(spark, delivered(0.01)), expected
    )


def test_handles_permuted_columns_nulls_empty_strings_and_empty_tables(
    spark, monkeypatch
):
    monkeypatch.setattr(references, "PAIRINGS_PER_PASS", 40)
    rng = random.Random(0)
    columns = fields(a="int", b="int", c="string", d="string", e="bigint")
    values = {
        "int": [None, 0, 0, 0, 1, 2],
        "bigint": [0, 1],
        "string": [None, "", "", "-", "1:-"],
    }
    tables = {
        TableSpec(name, columns): [
            {field.name: rng.choice(values[field.type]) for field in columns}
            for _ in range(n)
        ]
        for name, n in {"few": 30, "many": 200, "none": 0}.items()
    }
    expected = list(expected_references(tables, tolerance_percent=20))
    assert {row[1].count(",") for row in expected} >= {1, 2, 3} and any(
        row[5] for row in expected
    )
    input_dfs = {
        spec.name: create_table_df(spark, spec, rows) for spec, rows in tables.items()
    }
    assert_rows_equal(
        references.discover_composite_references(input_dfs, tolerance_percent=20),
        expected,
    )


def test_key_discovery_prunes_rows_unique_on_columns_shared_by_candidates(
    spark, monkeypatch
):
    rows = [(key, key % 2, key % 3, key % 5, None) for key in range(600)] + [
        (0, 1, 1, 1, None),
        (1, 0, 2, 2, 7),
    ]
    stacked_row_counts = []

    def record_row_counts(df, candidates, *args, original=discovery._suspects):
        stacked_row_counts.append(df.count() * len(candidates))
        return original(df, candidates, *args)

    monkeypatch.setattr(discovery, "_suspects", record_row_counts)
    keys = discovery.discover_candidate_keys(
        create_small_dataframe(
            spark, rows, "a int, b int, c int, d int, e int"
        ).coalesce(1)
    )
    assert sorted(keys) == sorted(
        tuple("abcde"[idx] for idx in key) for key in by_hand.candidate_keys(rows, 5)
    )
    assert len(keys) == 3 and sum(stacked_row_counts) < 50


def test_value_is_shuffled_once_per_table_regardless_of_column_count(spark):
    df = spark.range(1000, numPartitions=2).selectExpr("id AS a", "id AS b", "id AS c")
    tables = {"child": df, "parent": df}
    overlaps_df = references._count_overlaps(
        tables, [(name, (idx,)) for name in tables for idx in range(3)]
    )
    assert 2000 <= sum(get_shuffle_row_counts(overlaps_df)) < 2100
