import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatloom.operators import decomposition, dependencies, discovery
from seatloom.operators.decomposition import Part
from seatloom.operators.dependencies import Dependency
from seatloom.plans.restructuring import repair_table, store_design
from seatloom.queries import dependencies as queries
from seatloom.queries.normalization import discover_bcnf_schema
from seatloom.schema import SEAT_EXPORT
from seatloom.session import create_small_dataframe
from tests import by_hand
from tests.support import assert_rows_equal, records, collect_tuples

COLUMN_NAMES = "abcdef"


def table(spark, rows: list[tuple]):
    return create_small_dataframe(
        spark,
        rows,
        ", ".join(
            f"{name} string" for name in COLUMN_NAMES[: len(rows[0]) if rows else 3]
        ),
    )


def spelled(positions, names=COLUMN_NAMES) -> tuple[str, ...]:
    return tuple(names[i] for i in positions)


def random_rows(seed: int) -> list[tuple]:
    """Generate rows that satisfy `a, b -> d` and `d -> e`. Other functional dependencies may hold by chance."""
    rng = random.Random(seed)
    values = [None, "", "-", "1:", "x"]
    independent_values = {
        (rng.randrange(5), rng.randrange(5), rng.randrange(3), rng.randrange(5))
        for _ in range(25)
    }
    return [
        tuple(values[n] for n in (a, b, c, (a + b) % 5, (a + b) % 5 // 2, f))
        for a, b, c, f in independent_values
    ]


def assert_bcnf(rows: list[tuple], positions: list[int]) -> None:
    n_rows = by_hand.n_distinct(rows, positions)
    for size in range(1, len(positions)):
        for lhs in combinations(positions, size):
            n_groups = by_hand.n_distinct(rows, lhs)
            closure = [
                i for i in positions if by_hand.n_distinct(rows, (*lhs, i)) == n_groups
            ]
            assert len(closure) == size or n_groups == n_rows


def test_parses_and_validates_dependency_notation():
    assert Dependency.of(" a, b->c ,d") == Dependency(("a", "b"), ("c", "d"))
    for notation in ("a", "a ->", "a -> b -> c"):
        with pytest.raises(ValueError):
            Dependency.of(notation)


@pytest.mark.parametrize(
    "check",
    [
        dependencies.normal_forms,
        dependencies.partial_dependencies,
        dependencies.transitive_dependencies,
    ],
)
def test_rejects_unknown_columns(spark, check):
    df = table(spark, [("1", "2")])
    with pytest.raises(ValueError, match="nowhere"):
        check(df, ["a"], [Dependency.of("a -> nowhere")])
    with pytest.raises(ValueError, match="nowhere"):
        check(df, ["nowhere"], [Dependency.of("a -> b")])


def test_null_is_a_distinct_value_and_composite_keys_do_not_collide(spark):
    df = table(
        spark,
        [
            (None, "x", None),
            (None, "x", ""),
            ("x", None, "1"),
            ("", "x", "2"),
            ("x", "", "3"),
        ],
    )
    assert_rows_equal(
        dependencies.validate(df, [Dependency.of("a, b -> c")]), [(1, 4, 1, 2, False)]
    )


def test_handles_nested_columns_and_special_characters_in_names(spark):
    df = spark.range(4).selectExpr(
        "id AS `the.id`", "array(id % 2) AS `a list`", "map(1, id % 2) AS pairs"
    )
    report_df = dependencies.normal_forms(
        dependencies.as_relation(df), ["the.id"], [Dependency.of("a list -> pairs")]
    )
    assert_rows_equal(
        report_df,
        [
            (form, n, n, False, True)
            for form, n in {"1NF": 2, "2NF": 0, "3NF": 1, "BCNF": 1}.items()
        ],
    )


def test_partial_dependency_violates_second_normal_form(spark):
    df = table(
        spark, [("1", "1", "x", "p"), ("1", "2", "y", "p"), ("2", "1", "y", "q")]
    )
    declared = [Dependency.of("a, b -> c"), Dependency.of("a -> d")]
    assert_rows_equal(
        dependencies.partial_dependencies(df, ["a", "b"], declared),
        [("a", "d", True, 1)],
    )
    assert_rows_equal(
        dependencies.normal_forms(df, ["a", "b"], declared)
        .filter("passes")
        .select("normal_form"),
        [("1NF",)],
    )


DEPENDENCY_SIDES = st.lists(
    st.sampled_from(COLUMN_NAMES), min_size=1, max_size=3, unique=True
).map(tuple)


@given(st.lists(st.builds(Dependency, DEPENDENCY_SIDES, DEPENDENCY_SIDES), max_size=6))
def test_implied_keys_match_brute_force_search(declared):
    expected = by_hand.minimal_sets(
        6, 6, lambda key: len(dependencies.closure(spelled(key), declared)) == 6
    )
    assert sorted(dependencies.implied_keys(COLUMN_NAMES, declared)) == sorted(
        map(spelled, expected)
    )


@pytest.mark.parametrize(
    "rows", [random_rows(1), [], [("1", "2", None)]], ids=["random", "empty", "one row"]
)
@pytest.mark.parametrize("head_start", [0, discovery.MAX_INITIAL_AGREEMENTS])
def test_discovery_is_exact_with_or_without_initial_agree_sets(
    spark, monkeypatch, rows, head_start
):
    monkeypatch.setattr(discovery, "MAX_INITIAL_AGREEMENTS", head_start)
    df = table(spark, rows)
    n_columns = len(df.columns)
    assert sorted(discovery.discover_candidate_keys(df)) == sorted(
        map(spelled, by_hand.candidate_keys(rows, n_columns))
    )
    actual = [
        (fd.lhs, name)
        for fd in discovery.discover_minimal_dependencies(df.union(df))
        for name in fd.rhs
    ]
    expected = by_hand.dependencies(rows, n_columns, n_columns - 1)
    assert sorted(actual) == sorted(
        (spelled(lhs), COLUMN_NAMES[rhs]) for lhs, rhs in expected
    )


def test_discovers_keys_and_dependencies_of_seat_export(spark, data_dir):
    rows = [tuple(row.values()) for row in records(data_dir, SEAT_EXPORT)]
    names = SEAT_EXPORT.columns
    keys = by_hand.candidate_keys(rows, len(names))
    assert_rows_equal(
        queries.candidate_keys(spark, data_dir),
        [(",".join(spelled(key, names)), len(key)) for key in keys],
    )
    assert_rows_equal(
        queries.discover_dependencies(spark, data_dir),
        [
            (",".join(spelled(lhs, names)), names[rhs], len(lhs))
            for lhs, rhs in by_hand.dependencies(rows, len(names), 3)
        ],
    )


def test_seat_export_decomposition_is_lossless_and_in_bcnf(spark, data_dir):
    rows = [tuple(row.values()) for row in records(data_dir, SEAT_EXPORT)]
    design = discover_bcnf_schema(spark, data_dir).collect()
    assert {name for part in design for name in part.column_names.split(",")} == set(
        SEAT_EXPORT.columns
    )
    for part in design:
        columns = [
            SEAT_EXPORT.columns.index(name) for name in part.column_names.split(",")
        ]
        key = [SEAT_EXPORT.columns.index(name) for name in part.key_columns.split(",")]
        assert part.lossless and part.n_rows == by_hand.n_distinct(
            rows, columns
        ) == by_hand.n_distinct(rows, key)
        assert_bcnf(rows, columns)


def test_bcnf_decomposition_supports_composite_join_keys(spark, warehouse):
    rows = random_rows(2)
    design = decomposition.design_bcnf(table(spark, rows))
    assert any(len(part.link) > 1 for part in design)
    assert store_design(warehouse, table(spark, rows), design).lossless
    for part in design:
        assert_bcnf(rows, [COLUMN_NAMES.index(name) for name in part.columns])


def test_later_dependency_decomposes_previously_extracted_table(spark, warehouse):
    df = table(
        spark,
        [
            ("1", "x", "p", "u"),
            ("2", "x", "p", "u"),
            ("3", None, "p", "u"),
            ("4", "y", None, None),
        ],
    )
    design = decomposition.design_from_declared(
        df, [Dependency.of("b -> a, c, d"), Dependency.of("c -> d")]
    )
    assert {part.name: "".join(part.columns) for part in design} == {
        "remainder": "ab",
        "by_b": "bc",
        "by_c": "cd",
    }
    assert store_design(warehouse, df, design).lossless


@pytest.mark.parametrize(
    ("key", "declared", "tables", "unreachable"),
    [
        ("ab", "a, b -> c; a -> d", ["abc", "ad"], []),
        ("a", "a -> b, d; b -> c", ["ad", "bc"], ["bc"]),
        ("a", "a -> b, d; b -> a, c", ["ad", "bc"], ["bc"]),
        ("ab", "a -> c; c -> d", ["ab", "ac", "cd"], []),
    ],
)
def test_single_pass_decomposition(key, declared, tables, unreachable):
    design = decomposition.design_in_one_pass(
        "abcd", key, [Dependency.of(text) for text in declared.split(";")]
    )
    assert ["".join(part.columns) for part in design] == tables
    assert [
        "".join(part.columns) for part in design[1:] if part.parent is None
    ] == unreachable


def test_detects_lossy_decomposition(spark, warehouse):
    df = table(spark, [("1", "x", "p"), ("2", "x", "q")])
    design = [
        Part("left", ("a", "b"), ("a",)),
        Part("right", ("b", "c"), ("b",), "left", (("b", "b"),)),
    ]
    stored_design = store_design(warehouse, df, design)
    assert not stored_design.lossless
    assert_rows_equal(
        decomposition.build_key_report(stored_design.tables, design),
        [("left", 2, 2, True), ("right", 2, 1, False)],
    )


def test_repair_quarantines_conflicting_rows(spark, warehouse):
    versions = [
        ("x", "p"),
        ("x", "p"),
        ("x", None),
        ("y", "p"),
        ("y", None),
        (None, "q"),
    ]
    df = table(
        spark, [(str(row_id), *version) for row_id, version in enumerate(versions, 1)]
    )
    assert_rows_equal(
        repair_table(warehouse, "people", df, Dependency.of("b -> c")),
        [("x", "p", 2, 1), ("y", None, 2, 1)],
    )
    quarantine_spec = next(
        spec for spec in warehouse.stored_specs() if spec.name == "people_outvoted"
    )
    assert sorted(collect_tuples(warehouse.read(quarantine_spec))) == [
        ("3", "x", None),
        ("4", "y", "p"),
    ]


def test_join_sizes_beyond_bigint_are_reported_exactly(spark, monkeypatch):
    df = table(spark, [("a", "b", "c")])
    candidate_splits = {"unlinked": Dependency((), ("a",))}
    report_df = decomposition.check_splits(df, candidate_splits)
    assert dict(decomposition.downcast_sizes(report_df).dtypes)["n_joined"] == "bigint"
    # Four billion rows per join side is too many to materialize in a test, so mock the counts.
    n = 4_000_000_001
    with monkeypatch.context() as patch:
        patch.setattr(type(df), "collect", lambda _: [(0, n, n, n * n, n)])
        report_df = decomposition.check_splits(df, candidate_splits)
    assert_rows_equal(
        decomposition.downcast_sizes(report_df),
        [("unlinked", n, n, n * n, n * n - n, False)],
    )


def test_discovery_is_exact_with_one_counterexample_per_candidate(
    spark, monkeypatch, no_broadcast
):
    rng = random.Random(5)
    rows = [
        (
            str(i),
            str(i // 2),
            str(i % 7),
            str(i // 4 + (i == 77)),
            str(rng.randrange(3)),
        )
        for i in range(120)
    ]
    monkeypatch.setattr(discovery, "WITNESSES_PER_CLAIM", 1)
    monkeypatch.setattr(discovery, "MAX_INITIAL_AGREEMENTS", 0)
    actual = {
        (fd.lhs, name)
        for fd in discovery.discover_minimal_dependencies(table(spark, rows))
        for name in fd.rhs
    }
    assert actual == {
        (spelled(lhs), COLUMN_NAMES[rhs])
        for lhs, rhs in by_hand.dependencies(rows, 5, 5)
    }


def test_approximate_dependencies_aggregate_across_shards_without_broadcast(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(discovery, "ROWS_PER_SHARD", 40)
    rng = random.Random(0)
    rows = [
        (str(i), rng.choice([None, "", "x"]), str(rng.randrange(60)))
        for i in range(200)
    ]
    actual = discovery.near_dependencies(table(spark, rows)).collect()
    assert len(actual) == 6
    for lhs, attribute, n_to_remove, *_ in actual:
        counts = Counter(
            (row[COLUMN_NAMES.index(lhs)], row[COLUMN_NAMES.index(attribute)])
            for row in rows
        )
        max_count_by_lhs = {
            lhs_value: n for (lhs_value, _), n in reversed(counts.most_common())
        }
        assert n_to_remove == len(rows) - sum(max_count_by_lhs.values())


def test_prunes_candidates_violated_by_adjacent_rows(spark):
    df = table(spark, [("1", None, "x"), ("1", None, "y"), ("2", "", "y")]).coalesce(1)
    assert discovery.prune_candidates(df, [Dependency.of("a -> b, c")]) == [
        Dependency.of("a -> b")
    ]
