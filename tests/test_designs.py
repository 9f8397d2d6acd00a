"""Test 3NF synthesis, design review and DDL script generation against brute-force references."""

import random
from collections import defaultdict
from itertools import chain, combinations
from pathlib import Path

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatloom.operators.dependencies import Dependency, closure, implied_keys
from seatloom.operators.synthesis import (
    design_3nf,
    enforced_closure,
    join_size,
    minimal_cover,
    review_designs,
)
from seatloom.operators.wide_table import (
    DECLARED_DEPENDENCIES,
    extract_normalized_rows,
    nullify_empty_strings,
)
from seatloom.plans import normalization_job
from seatloom.plans.reconciliation import reconcile_normalized
from seatloom.plans.restructuring import store_3nf
from seatloom.plans.schema_script import SCRIPT_FOLDER, SCRIPT_NAME, write_schema_script
from seatloom.queries import normalization
from seatloom.schema import NORMALIZED_TABLES, SEAT_EXPORT
from seatloom.session import create_small_dataframe
from seatloom.sources.datasets import load, load_all
from tests.support import (
    assert_rows_equal,
    create_table_df,
    records,
    stored,
    collect_tuples,
)

COLUMN_NAMES = "abcdef"
DEPENDENCY_SIDES = st.lists(
    st.sampled_from(COLUMN_NAMES), min_size=1, max_size=3, unique=True
).map(tuple)
DEPENDENCIES = st.lists(
    st.builds(Dependency, DEPENDENCY_SIDES, DEPENDENCY_SIDES), max_size=6
)


def subsets(columns):
    return chain.from_iterable(
        combinations(columns, size) for size in range(len(columns) + 1)
    )


def project_dependencies(dependencies, design) -> list[Dependency]:
    return [
        Dependency(lhs, tuple(closure(lhs, dependencies) & set(table)))
        for table in design
        for lhs in subsets(table)
    ]


def distinct(rows: list[dict], columns) -> set[tuple]:
    return {tuple(row[name] for name in columns) for row in rows}


def count_joined_rows(rows: list[dict], design) -> int:
    """Count the rows in the natural join of the projections, as a product over connected groups of tables."""
    if not design:
        return 1
    remaining, joined, joined_columns = list(design), [{}], set()
    while table := next(
        (
            cols
            for cols in remaining
            if not joined_columns or joined_columns & set(cols)
        ),
        None,
    ):
        join_keys, rows_by_key = sorted(joined_columns & set(table)), defaultdict(list)
        for row in (dict(zip(table, values)) for values in distinct(rows, table)):
            rows_by_key[tuple(map(row.get, join_keys))].append(row)
        joined = [
            row | other
            for row in joined
            for other in rows_by_key[tuple(map(row.get, join_keys))]
        ]
        remaining.remove(table)
        joined_columns.update(table)
    return len(joined) * count_joined_rows(rows, remaining)


@given(DEPENDENCIES)
def test_synthesized_design_preserves_dependencies_contains_key_and_is_3nf(
    dependencies,
):
    design = [
        relation.columns
        for relation in design_3nf(COLUMN_NAMES, minimal_cover(dependencies))
    ]
    preserved_fds = project_dependencies(dependencies, design)
    assert all(
        closure(lhs, preserved_fds) == closure(lhs, dependencies)
        for lhs in subsets(COLUMN_NAMES)
    )
    assert closure(design[0], dependencies) == set(COLUMN_NAMES)
    for table in design:
        table_fds = project_dependencies(dependencies, [table])
        prime_attributes = set().union(*implied_keys(table, table_fds))
        assert all(
            set(fd.rhs) == set(table) or set(fd.rhs) <= prime_attributes.union(fd.lhs)
            for fd in table_fds
        )


@given(DEPENDENCIES, st.lists(DEPENDENCY_SIDES, max_size=4), DEPENDENCY_SIDES)
def test_enforced_closure_matches_closure_of_projected_dependencies(
    dependencies, design, lhs
):
    assert enforced_closure(lhs, dependencies, design) == closure(
        lhs, project_dependencies(dependencies, design)
    )


def test_store_3nf_is_lossless_and_preserves_dependencies_with_overlapping_keys(
    spark, warehouse
):
    # No BCNF decomposition preserves both zip -> city and (city, street) -> zip.
    rows = [
        (key, key % 6, key % 2 or None, key % 3, key % 2 * 7, tag)
        for key in range(30)
        for tag in ("x", None)
    ]
    wide_df = create_small_dataframe(
        spark,
        rows + rows[:5],
        "id int, zip int, city int, street int, mayor int, tag string",
    )
    result = store_3nf(
        warehouse, wide_df, [["id"], ["zip"], ["city", "street"], ["city"]]
    )
    expected_columns = [
        ("id", "tag"),
        ("id", "zip"),
        ("zip", "city", "street"),
        ("city", "mayor"),
    ]
    assert (
        result.lossless
        and [relation.columns for relation in result.design] == expected_columns
    )
    expected_fds = [
        ("id", "zip"),
        ("zip", "city,street"),
        ("city,street", "zip"),
        ("city", "mayor"),
    ]
    assert_rows_equal(
        stored(warehouse, "kept_dependencies").filter("holds").select("lhs", "rhs"),
        expected_fds,
    )


def test_synthesized_wide_table_schema_matches_reference(spark, data_dir):
    rows = records(data_dir, SEAT_EXPORT)
    columns = SEAT_EXPORT.columns

    def infer_rhs(lhs) -> tuple:
        return tuple(
            c
            for c in columns
            if c not in lhs
            and len(distinct(rows, [*lhs, c])) == len(distinct(rows, lhs))
        )

    design = design_3nf(
        columns,
        minimal_cover(
            Dependency(tuple(x), infer_rhs(x)) for x in normalization.LEFT_SIDES
        ),
    )
    expected = [
        (
            ",".join(table.columns),
            ",".join(table.key),
            len(distinct(rows, table.key)),
            True,
        )
        for table in design
    ]
    assert_rows_equal(normalization.synthesize_3nf_schema(spark, data_dir), expected)


@pytest.mark.parametrize("design", ["ab bc ca", "abc cd ce f", "ab cd", "abc ab abc"])
def test_join_size_for_cyclic_star_and_disconnected_designs(
    spark, no_broadcast, design
):
    rng = random.Random(design)
    rows = [
        {name: rng.choice([None, None, *range(6)]) for name in COLUMN_NAMES}
        for _ in range(25)
    ]
    wide_df = create_small_dataframe(
        spark,
        (row.values() for row in rows),
        ", ".join(f"{name} int" for name in COLUMN_NAMES),
    )
    assert join_size(
        [wide_df.select(*table).distinct() for table in design.split()]
    ) == count_joined_rows(rows, design.split())


def test_design_review_matches_reference_and_rejects_unknown_columns(spark, data_dir):
    rows = records(data_dir, SEAT_EXPORT)
    expected = []
    for name, design in normalization.DESIGNS.items():
        n_spurious = count_joined_rows(rows, design) - len(
            distinct(rows, SEAT_EXPORT.columns)
        )
        preserved_fds = project_dependencies(DECLARED_DEPENDENCIES, design)
        for (lhs,) in (fd.lhs for fd in DECLARED_DEPENDENCIES):
            for attribute in closure([lhs], DECLARED_DEPENDENCIES) - {lhs}:
                in_same_table = any({lhs, attribute} <= set(table) for table in design)
                status = (
                    "direct"
                    if in_same_table
                    else (
                        "implied"
                        if attribute in closure([lhs], preserved_fds)
                        else "lost"
                    )
                )
                lhs_values = [value for value, _ in distinct(rows, [lhs, attribute])]
                expected.append(
                    (
                        name,
                        lhs,
                        attribute,
                        status,
                        sum(lhs_values.count(x) > 1 for x in set(lhs_values)),
                        n_spurious,
                    )
                )
    assert {row[3] for row in expected} == {"direct", "implied", "lost"}
    assert_rows_equal(normalization.dependency_preservation(spark, data_dir), expected)
    with pytest.raises(ValueError, match="colour"):
        review_designs(
            load(spark, data_dir, SEAT_EXPORT),
            DECLARED_DEPENDENCIES,
            {"odd": [["seat_id", "colour"]]},
        )


def test_schema_script_is_idempotent_and_loads_normalized_rows_in_duckdb(
    spark, data_dir, warehouse
):
    wide_df = load(spark, data_dir, SEAT_EXPORT)
    write_schema_script(warehouse, wide_df)
    with duckdb.connect() as conn:
        for _ in range(2):
            conn.execute(Path(warehouse.root, SCRIPT_FOLDER, SCRIPT_NAME).read_text())
        for spec in NORMALIZED_TABLES:
            assert_rows_equal(
                extract_normalized_rows(nullify_empty_strings(wide_df), spec),
                conn.table(spec.name).fetchall(),
            )


def test_schema_script_infers_types_and_keys_without_overwriting_existing_file(
    spark, warehouse, caplog
):
    seat = {
        "seat_id": 2**31,
        "flight_id": -(2**31),
        "origin": "AAAA ",
        "seat_class": "",
        "seat_number": "1A",
    }
    rows = [
        seat
        | {
            "reservation_id": key,
            "passenger_id": 5,
            "lastname": "\U0001f3e0" * (50 + key),
        }
        for key in (1, 2)
    ]
    (script_path := Path(warehouse.root, SCRIPT_FOLDER, SCRIPT_NAME)).parent.mkdir(
        parents=True
    )
    script_path.write_text("-- edited by hand")
    columns = {
        row[:2]: row[3:]
        for row in collect_tuples(
            write_schema_script(warehouse, create_table_df(spark, SEAT_EXPORT, rows))
        )
    }
    assert (
        len(columns) == 19
        and columns.items()
        > {
            ("flights_norm", "origin"): ("CHAR(5)", True, False, None),
            ("passengers_norm", "passenger_id"): ("INT", True, False, None),
            ("passengers_norm", "lastname"): ("VARCHAR(52)", True, False, None),
            ("reservations_norm", "passenger_id"): ("INT", True, False, None),
            ("seats_norm", "seat_id"): ("BIGINT", True, True, None),
            ("seats_norm", "flight_id"): ("INT", True, False, "flights_norm"),
            ("seats_norm", "seat_class"): ("VARCHAR(20)", False, False, None),
            ("seats_norm", "is_reserved"): ("BOOLEAN", False, False, None),
        }.items()
    )
    assert "passengers_norm.passenger_id cannot be a primary key" in caplog.text
    assert script_path.read_text() == "-- edited by hand"


def test_reconciliation_summary_matches_finding_counts(spark, awkward_dir, warehouse):
    tables = load_all(spark, awkward_dir, *normalization_job.SOURCE_TABLES)
    normalization_job.store_normalized(warehouse, tables)
    findings = [
        (name, finding == "altered")
        for name, _, finding, _ in collect_tuples(
            reconcile_normalized(warehouse, tables)
        )
    ]
    counts_by_table = {
        name: (findings.count((name, True)), findings.count((name, False)))
        for name in tables
    }
    expected = [
        (name, tables[name].count() - sum(counts), *counts)
        for name, counts in counts_by_table.items()
    ]
    assert_rows_equal(stored(warehouse, "reconciliation_summary"), expected)
