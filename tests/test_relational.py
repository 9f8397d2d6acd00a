import pytest
from pyspark.sql import functions as F

from seatloom.operators.relational import (
    first_per_key,
    fits_broadcast,
    last_per_key,
    lookup,
    lookup_null_safe,
    skew_join,
)
from seatloom.session import create_small_dataframe
from tests.support import assert_rows_equal, collect_tuples


@pytest.fixture
def facts(spark):
    return spark.range(9_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def details(spark):
    return create_small_dataframe(
        spark,
        [(7, "a"), (7, "b"), (1, "c"), (None, "d"), (-1, "e")],
        "key bigint, text string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(facts, details, no_broadcast, how):
    assert_rows_equal(
        lookup(facts, details, ["key"], how),
        collect_tuples(facts.join(details, "key", how)),
    )


def test_salted_lookup_handles_mismatched_join_key_types(facts, details, no_broadcast):
    int_key_df = details.withColumn("key", F.col("key").cast("int"))
    assert_rows_equal(
        lookup(facts, int_key_df, ["key"]),
        collect_tuples(facts.join(int_key_df, "key")),
    )


def test_lookup_distributes_hot_and_null_keys_across_partitions(
    facts, details, no_broadcast, settings
):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = lookup(facts, details, ["key"], "left")
        partition_sizes = [
            count
            for _, count in collect_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_skew_join_distributes_hot_keys_on_both_sides(
    spark, facts, no_broadcast, settings
):
    left_df = spark.range(9_000).selectExpr(
        "IF(id % 3 = 0, 4, id) AS key", "id AS left_id"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = skew_join(left_df, facts, ["key"])
        partition_sizes = [
            count
            for _, count in collect_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
    assert_rows_equal(joined_df, collect_tuples(left_df.join(facts, "key")))


def test_only_small_tables_are_broadcast(spark, details):
    assert fits_broadcast(details)
    assert not fits_broadcast(spark.range(10**9))


def test_null_safe_lookup_matches_nulls(facts, details):
    assert (
        lookup_null_safe(facts, details, ["key"]).filter("text = 'd'").count() == 3_000
    )


def test_first_and_last_per_key_sort_nulls_first_and_return_whole_rows(spark):
    df = create_small_dataframe(
        spark,
        [("x", 1, 2), (None, 1, None), ("z", None, 5)],
        "text string, key int, rank int",
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["rank"]), [(None, 1, None), ("z", None, 5)]
    )
    assert_rows_equal(
        last_per_key(df, ["key"], ["rank"]), [("x", 1, 2), ("z", None, 5)]
    )
