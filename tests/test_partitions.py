"""Changes and key checks scale with the affected data, and bucketed joins avoid a shuffle."""

import re
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seatloom.operators.relational import semi_join_keys
from seatloom.operators.wide_table import split_seats_by_sale
from seatloom.plans import normalization_job
from seatloom.plans.monthly_bookings import apply_in_batches, store_by_month
from seatloom.plans.sql import run_statements
from seatloom.plans.table_changes import (
    KeyViolation,
    append_missing,
    delete_rows,
    insert_rows,
    update_rows,
)
from seatloom.schema import PASSENGER_CHANGES, PASSENGERS, RESERVATIONS, SEATS
from seatloom.scratch import materialize
from seatloom.sources.datasets import load_all
from seatloom.sources.partitioned import PartitionedTable, Partitioning
from seatloom.sources.tables import Table
from seatloom.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    booking,
    create_table_df,
    get_shuffle_row_counts,
    collect_tuples,
)

STORED_SEATS = [
    (key, key % 40 or None, "first", f"{key // 40}A", False) for key in range(200)
]
SALE = (1, 1, 7, "first", "0A")


@pytest.fixture
def seats(spark, warehouse):
    warehouse.store_partitioned(SEATS, create_table_df(spark, SEATS, STORED_SEATS))
    return warehouse.table(SEATS)


def files(table) -> set[str]:
    return set(table.read().inputFiles())


def test_rejected_and_noop_changes_do_not_rewrite_files(spark, seats, settings):
    files_before = files(seats)
    with settings({"spark.sql.ansi.enabled": "false"}), pytest.raises(
        PySparkException, match="ARITHMETIC_OVERFLOW"
    ):
        update_rows(seats, {"seat_class": F.expr("int(seat_id)") * 2**24 % 7})
    with pytest.raises(KeyViolation):
        update_rows(seats, {"seat_id": "1"}, "seat_id = 2")
    with pytest.raises(KeyViolation):
        insert_rows(
            seats, create_table_df(spark, SEATS, [(1, 2, "first", "9A", False)])
        )
    with pytest.raises(Exception, match="not being rewritten"):
        seats.rewrite(
            seats.read().filter("flight_id = 7"),
            lambda df: df.withColumn("flight_id", F.col("seat_id")),
        )
    delete_rows(seats, "seat_id < 0")
    assert files(seats) == files_before


def test_rows_move_between_month_partitions_without_leaving_stale_rows(
    spark, warehouse
):
    days = [date(2025, 1, 5), date(2025, 2, 5), date(2025, 3, 5), None]
    df = create_table_df(
        spark,
        PASSENGERS,
        [booking(key, travel_date=day) for key, day in enumerate(days)],
    )
    catalog_warehouse = Warehouse(spark, warehouse.root, "monthly")
    table = catalog_warehouse.store_partitioned(
        PASSENGERS, df, Partitioning("travel_date")
    )
    (march_file,) = table.read_near(df.filter("passenger_id = 2")).inputFiles()

    append_missing(
        table,
        create_table_df(
            spark, PASSENGERS, [booking(key, travel_date=days[1]) for key in (0, 4)]
        ),
    )
    assignments = {
        "travel_date": "DATE '2025-02-09'",
        "passenger_id": "passenger_id + 10",
    }
    update_rows(table, assignments, "passenger_id % 3 = 0")
    expected = [(10, 2), (1, 2), (2, 3), (13, 2), (4, 2)]
    assert (
        warehouse.expire_replaced() == []
        and march_file in files(table)
        and len(files(table)) == 2
    )
    for actual_df in warehouse.read(PASSENGERS), spark.table("monthly.passengers"):
        assert_rows_equal(
            actual_df.select("passenger_id", F.month("travel_date")), expected
        )

    delete_rows(table)
    warehouse.expire_replaced()
    assert (
        warehouse.stored_specs() == [PASSENGERS]
        and warehouse.read(PASSENGERS).isEmpty()
    )
    assert warehouse.table(PASSENGERS).partitioning == Partitioning("travel_date")


def test_key_check_shuffle_size_does_not_scale_with_table_size(spark, no_broadcast):
    batch_df = spark.range(-500, 500).select((F.col("id") * 37).alias("key"))

    def measure_shuffles(n_stored: int) -> list[int]:
        matched_df = semi_join_keys(
            materialize(spark.range(n_stored).toDF("key")), batch_df
        )
        assert_rows_equal(matched_df, zip(range(0, 500 * 37, 37)))
        return get_shuffle_row_counts(matched_df)

    small_counts = measure_shuffles(50_000)
    large_counts = measure_shuffles(500_000)
    assert (
        1_000 <= sum(small_counts) <= sum(large_counts) < sum(small_counts) + 10 < 2_000
    )


def test_bucketed_seats_and_reservations_join_without_exchange(
    spark, delivered, no_broadcast, capsys
):
    unbucketed = load_all(spark, delivered(0.01), SEATS, RESERVATIONS)
    bucketed = normalization_job.bucket_by_place(
        Warehouse.temporary(spark, in_catalog=True), unbucketed
    )
    for shuffled_df, bucketed_df in zip(
        *(split_seats_by_sale(*tables.values()) for tables in (unbucketed, bucketed))
    ):
        assert_rows_equal(bucketed_df, collect_tuples(shuffled_df))
        bucketed_df.explain()
        assert not re.search(
            "Exchange", capsys.readouterr().out
        ) and get_shuffle_row_counts(shuffled_df)


def test_batch_is_atomic_and_rewrites_only_changed_partitions(
    spark, warehouse, monkeypatch
):
    bookings = [
        booking(month, travel_date=date(2025, month, 9)) for month in (1, 2, 3, 4)
    ]
    table = store_by_month(warehouse, create_table_df(spark, PASSENGERS, bookings))
    cdc_fields = {"changed_at": datetime(2024, 5, 5), "change_kind": "UPDATE"}
    changes = [
        bookings[0] | cdc_fields,
        bookings[1] | cdc_fields | {"travel_date": date(2025, 3, 1)},
    ]
    changes = create_table_df(spark, PASSENGER_CHANGES, changes)
    files_before = files(table)

    def fail_during_write(
        table, kind, df, *args, write=PartitionedTable._write_version
    ):
        write(
            table,
            kind,
            df.filter("IF(passenger_id = 3, raise_error('power cut'), true)"),
            *args,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(PartitionedTable, "_write_version", fail_during_write)
        apply_in_batches(warehouse, changes)
    assert files(table) == files_before

    quarter = date(2024, 4, 1)
    expected = [
        (quarter, date(2025, 2, 1), 0, 1, 0, 0, 0),
        (quarter, date(2025, 3, 1), 1, 0, 0, 2, 2),
    ]
    assert_rows_equal(apply_in_batches(warehouse, changes), expected)
    assert sorted(
        re.search("month=2025-(..)", path)[1] for path in files_before & files(table)
    ) == ["01", "04"]


@pytest.mark.parametrize("logged", [False, True])
def test_interrupted_run_resumes_and_logs_each_batch_exactly_once(
    spark, warehouse, monkeypatch, logged
):
    record = booking(1, travel_date=date(2025, 3, 9))
    march = date(2025, 3, 1)
    table = store_by_month(warehouse, create_table_df(spark, PASSENGERS, [record]))
    updates = [
        {
            "changed_at": datetime(2024, month, 5),
            "change_kind": "update",
            "npass": month,
        }
        for month in (4, 7)
    ]
    changes = create_table_df(
        spark, PASSENGER_CHANGES, [record | update for update in updates]
    )

    def fail_on_second_batch(log_table, df, append=Table.append):
        is_second_batch = log_table.location() is not None
        if logged or not is_second_batch:
            append(log_table, df)
        if is_second_batch:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "append", fail_on_second_batch)
        apply_in_batches(warehouse, changes)
    expected = [(date(2024, month, 1), march, 0, 0, 1, 1, month) for month in (4, 7)]
    assert_rows_equal(apply_in_batches(warehouse, changes), expected)
    files_before = files(table)
    assert_rows_equal(apply_in_batches(warehouse, changes), expected)
    assert files(table) == files_before


def test_batch_is_reapplied_after_late_changes_or_table_rebuild(spark, warehouse):
    record = booking(1, travel_date=date(2025, 3, 9))
    update = record | {"changed_at": datetime(2024, 5, 5), "change_kind": "update"}
    for should_rebuild, npass in (True, 5), (False, 6), (True, 6):
        if should_rebuild:
            table = store_by_month(
                warehouse, create_table_df(spark, PASSENGERS, [record])
            )
        apply_in_batches(
            warehouse,
            create_table_df(spark, PASSENGER_CHANGES, [update | {"npass": npass}]),
        )
        assert collect_tuples(table.read().select("npass")) == [(npass,)]
