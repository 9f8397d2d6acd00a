"""Wide rows are shuffled only when they can affect the result. All names and addresses are synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from seatloom.operators import screening
from seatloom.operators.decomposition import have_same_rows
from seatloom.operators.dependencies import (
    Dependency,
    DependencyResult,
    check_dependencies,
    verify_implied_keys,
)
from seatloom.operators.identity import match_travellers
from seatloom.operators.relational import HotKeys, with_group_aggregates
from seatloom.operators.screening import BloomFilter, deduplicate_mostly_unique
from seatloom.plans.normalization_job import run_normalization_job
from seatloom.plans.reconciliation import reconcile_normalized
from seatloom.queries.repairs import repair_run
from seatloom.schema import CHECKINS, FLIGHTS, PASSENGERS, RESERVATIONS, SEATS
from seatloom.scratch import materialize
from seatloom.sources.datasets import load_all
from tests.made_up import write_table
from tests.support import DAY, assert_rows_equal, booking, collect_tuples

N_BOOKINGS, ADDRESS_LENGTH = 2000, 2000
TOTAL_ADDRESS_BYTES = N_BOOKINGS * ADDRESS_LENGTH


@pytest.fixture
def shuffled(spark, monkeypatch, no_broadcast) -> list[float]:
    """Record the uncompressed size in bytes of each shuffle triggered by a write or collect."""
    shuffle_sizes = []
    write = DataFrame.write.fget
    collect = DataFrame.collect

    def record_shuffle_sizes(df: DataFrame) -> DataFrame:
        collect(df)
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        matches = re.findall(
            r"ShuffleQueryStage \(\d+\), .*sizeInBytes=([\d.]+) (\w)", plan
        )
        shuffle_sizes.extend(
            float(size) * 1024 ** "BKM".index(unit) for size, unit in matches
        )
        return df

    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: write(record_shuffle_sizes(df)))
    )
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: collect(record_shuffle_sizes(df))
    )
    return shuffle_sizes


@pytest.fixture
def few_seated(tmp_path) -> str:
    """Write many bookings with long addresses. Only three have a seat, and the second duplicates the first."""
    bookings = [
        booking(key, address=f"{max(key, 1)}".ljust(ADDRESS_LENGTH, "x"))
        for key in range(N_BOOKINGS)
    ]
    write_table(tmp_path, PASSENGERS, [tuple(row.values()) for row in bookings])
    write_table(tmp_path, FLIGHTS, [(1, "AAA", "BBB", DAY, 1, 1, 1)])
    write_table(
        tmp_path, SEATS, [(key, 1, "economy", f"{key}A", True) for key in range(3)]
    )
    write_table(
        tmp_path,
        RESERVATIONS,
        [(key, key, 1, "economy", f"{key}A") for key in range(3)],
    )
    write_table(tmp_path, CHECKINS, [(key, key, 1, True, None) for key in range(3)])
    return str(tmp_path)


@pytest.mark.parametrize("max_words", [1, screening.MAX_WORDS])
def test_bloom_filter_join_matches_plain_join_even_when_saturated(
    spark, no_broadcast, monkeypatch, max_words
):
    monkeypatch.setattr(screening, "MAX_WORDS", max_words)
    probe_df = spark.range(600).selectExpr("nullif(id % 300, 7) AS key", "id")
    build_df = spark.range(40).selectExpr(
        "nullif(id % 30 * 13, 26) AS key", "-id AS detail"
    )
    bloom_filter = BloomFilter(build_df, "key")
    for how in "inner", "left", "left_semi", "left_anti":
        assert_rows_equal(
            bloom_filter.join(probe_df, how),
            collect_tuples(probe_df.join(build_df, "key", how)),
        )


def test_deduplicate_mostly_unique_keeps_first_row_per_key(spark, no_broadcast):
    df = spark.range(104).selectExpr("nullif(id % 100, 1) AS key", "id")
    assert_rows_equal(
        deduplicate_mostly_unique(df, "key", ["id"]),
        collect_tuples(df.filter("id < 100")),
    )


def test_singleton_groups_are_counted_without_shuffling_values(spark, shuffled):
    df = spark.range(N_BOOKINGS).selectExpr(
        "id", "IF(id > 2, id, NULL) AS a", f"rpad(id, {ADDRESS_LENGTH}) AS b"
    )
    key_dependency = Dependency.of("id -> b")
    violated_dependency = Dependency.of("a -> b")
    assert check_dependencies(
        materialize(df), [key_dependency, violated_dependency]
    ) == [
        DependencyResult(key_dependency, ("b",), N_BOOKINGS, N_BOOKINGS, 1),
        DependencyResult(violated_dependency, (), N_BOOKINGS, N_BOOKINGS - 2, 3, 1, 3),
    ]
    assert 0 < sum(shuffled) < TOTAL_ADDRESS_BYTES / 4
    assert check_dependencies(df.limit(0), [key_dependency]) == [
        DependencyResult(key_dependency, ("b",))
    ]


def test_reconciliation_does_not_shuffle_text_of_bookings_without_seats(
    spark, few_seated, shuffled
):
    warehouse = run_normalization_job(
        spark, few_seated, f"{few_seated}/out", csv_compression="gzip"
    )
    result_df = reconcile_normalized(
        warehouse, load_all(spark, few_seated, SEATS, FLIGHTS, RESERVATIONS, PASSENGERS)
    )
    findings = [("altered", "address")] * 3 + [("no_reservation", None)] * (
        N_BOOKINGS - 3
    )
    assert_rows_equal(
        result_df,
        [("passengers", key, *finding) for key, finding in enumerate(findings)],
    )
    assert 0 < sum(shuffled) < TOTAL_ADDRESS_BYTES / 4
    assert {path.suffix for path in Path(warehouse.root).glob("csv/*/v*/part-*")} == {
        ".gz"
    }


def test_repair_does_not_shuffle_text_of_valid_bookings(spark, few_seated, shuffled):
    assert_rows_equal(
        repair_run(spark, few_seated),
        [(0, "kept", 0, 1, 0), (1, "kept", 0, 1, 1), (2, "kept", 2, 1, 2)],
    )
    assert 0 < sum(shuffled) < TOTAL_ADDRESS_BYTES / 4


def test_key_verification_shuffles_only_keys_and_counts(spark, shuffled):
    df = spark.range(N_BOOKINGS).selectExpr("greatest(id, 1) AS a", "id AS b")
    assert_rows_equal(
        verify_implied_keys(df, [Dependency.of("a -> b")]),
        [("a", 1, N_BOOKINGS - 1, 1, False)],
    )
    # Eight bytes each for the null bitmap, key index, string offset/length, string data and count.
    assert 0 < max(shuffled) < 41 * N_BOOKINGS


def test_traveller_matching_shuffles_text_once_per_rule(spark, shuffled):
    address = f"rpad(id DIV 2, {ADDRESS_LENGTH}, 'x') AS address"
    names = "'Ann' AS firstname", "md5(string(id DIV 2)) AS lastname"
    bookings_df = spark.range(N_BOOKINGS).selectExpr(
        "id AS passenger_id", *names, address, "int(30 + id % 2) AS age"
    )
    assert_rows_equal(
        match_travellers(bookings_df),
        [(key, key - key % 2, 2) for key in range(N_BOOKINGS)],
    )
    # One shuffle to repartition, one to find exact duplicates, and one for each of the three address-based rules.
    assert 0 < sum(shuffled) < 7 * TOTAL_ADDRESS_BYTES


def test_group_aggregates_cover_full_group_for_hot_and_rare_keys(spark, no_broadcast):
    df = spark.range(20_000).selectExpr("IF(id < 10000, id DIV 2, NULL) AS key", "id")
    assert HotKeys(df, ["key"]).has_hot(["key"])
    result_df = with_group_aggregates(
        df, ["key"], {"lowest": F.min("id"), "size": F.count("*")}
    )
    rare_key_rows = [
        (row_id // 2, row_id, row_id - row_id % 2, 2) for row_id in range(10_000)
    ]
    assert_rows_equal(
        result_df,
        rare_key_rows
        + [(None, row_id, 10_000, 10_000) for row_id in range(10_000, 20_000)],
    )


def test_rows_with_same_shuffle_key_are_compared_individually(spark):
    df = spark.range(20_000).selectExpr("IF(id < 10000, id DIV 4, NULL) AS key", "id")
    assert have_same_rows(df, df.union(df), ["key"])
    for missing_id in 5, 15_000:
        subset_df = df.filter(F.col("id") != missing_id)
        assert not have_same_rows(df, subset_df, ["key"]) and not have_same_rows(
            subset_df, df, ["key"]
        )
