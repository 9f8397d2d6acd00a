import random
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seatloom.operators import ordering
from seatloom.operators.ordering import (
    add_last_preceding_value,
    number_rows,
    prefix_scan,
    take_within_capacity,
    add_running_totals,
)
from seatloom.session import create_small_dataframe
from tests.made_up import EDGE_CASE_TEXT, START_TIME
from tests.support import assert_rows_equal, get_shuffle_row_counts, collect_tuples

SORT_COLUMNS = ["label", "moment", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    data = [
        (
            rng.choice([None, "hot", "hot", rng.choice(EDGE_CASE_TEXT)]),
            rng.choice(EDGE_CASE_TEXT),
            rng.choice(
                [
                    None,
                    START_TIME,
                    START_TIME.replace(hour=2),
                    START_TIME.replace(microsecond=251),
                ]
            ),
            row_id,
            rng.choice([None] * 30 + [-3, 1, 2**31 - 1]),
        )
        for row_id in range(3_000)
    ]
    return create_small_dataframe(
        spark,
        data,
        "team string, label string, moment timestamp_ntz, id bigint, value int",
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_results_match_builtin_window_functions(rows, within):
    window = Window.partitionBy(*within).orderBy(*SORT_COLUMNS)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("value")
    assert_rows_equal(
        number_rows(rows, "n", SORT_COLUMNS, within, after=7),
        collect_tuples(rows.select("*", F.row_number().over(window) + 7)),
    )
    assert_rows_equal(
        add_running_totals(rows, {"n": value}, SORT_COLUMNS, within),
        collect_tuples(
            rows.select("*", F.coalesce(F.sum(value).over(preceding), F.lit(0)))
        ),
    )
    assert_rows_equal(
        add_last_preceding_value(rows, "n", value, SORT_COLUMNS, within),
        collect_tuples(
            rows.select("*", F.last(value, ignorenulls=True).over(preceding))
        ),
    )


def test_totals_and_last_values_share_one_shuffle(rows):
    preceding = (
        Window.partitionBy("team")
        .orderBy(*SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value = F.col("value")
    scanned_df = prefix_scan(
        rows, {"total": value}, {"last": value}, SORT_COLUMNS, ["team"]
    )
    total = F.coalesce(F.sum(value).over(preceding), F.lit(0))
    last = F.last(value, ignorenulls=True).over(preceding)
    assert_rows_equal(scanned_df, collect_tuples(rows.select("*", total, last)))
    assert get_shuffle_row_counts(scanned_df) == [3_000]


@pytest.mark.parametrize("n_rows", [0, 1, 16, 17])
def test_number_rows_handles_empty_and_small_inputs(spark, n_rows):
    assert_rows_equal(
        number_rows(spark.range(n_rows), "n", ["id"]),
        [(row_id, row_id + 1) for row_id in range(n_rows)],
    )


@pytest.mark.parametrize(
    ("estimate", "n_scans"),
    [(320_000, 1), (0, 2), (10**40, 2)],
    ids=["near", "low", "high"],
)
def test_skewed_group_is_split_across_partitions_for_any_size_estimate(
    spark, settings, monkeypatch, estimate, n_scans
):
    scan_spy = Mock(wraps=ordering._count_and_cut)
    monkeypatch.setattr(ordering, "_count_and_cut", scan_spy)
    monkeypatch.setattr(ordering, "estimated_bytes", lambda df: estimate)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.range(40_000).withColumns({"team": F.lit("hot"), "tied": F.lit(0)})
        numbered_df = number_rows(df, "n", ["tied", "id"], ["team"])
        partition_counts_df = (
            numbered_df.filter("n = id + 1").groupBy(F.spark_partition_id()).count()
        )
        partition_sizes = [count for _, count in collect_tuples(partition_counts_df)]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 12_000
    assert scan_spy.call_count == n_scans


def test_take_within_capacity_keeps_rows_with_preceding_demand_below_capacity(rows):
    demand = F.col("id") % 5 + 1
    preceding_demand = (
        F.sum(demand).over(Window.partitionBy("team").orderBy(*SORT_COLUMNS)) - demand
    )
    expected_df = rows.withColumn("ahead", preceding_demand).filter("ahead < 40")
    assert_rows_equal(
        take_within_capacity(rows, demand, F.lit(40), SORT_COLUMNS, ["team"]),
        collect_tuples(expected_df),
    )


def test_sampling_prunes_hot_key_rows_before_single_shuffle(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 9_000)
    df = spark.range(300_000).withColumns(
        {"team": skewed_key, "time": F.nullif(F.hash("id") % 1_000, F.lit(0))}
    )
    args = F.col("id") % 5 + 1, F.lit(400), ["time", "id"], ["team"]
    actual_df = take_within_capacity(df, *args, rescan=True)
    assert_rows_equal(
        actual_df.select(*df.columns, "demand_ahead"),
        collect_tuples(take_within_capacity(df, *args)),
    )
    (n_shuffled,) = get_shuffle_row_counts(actual_df)
    assert n_shuffled < 230_000
