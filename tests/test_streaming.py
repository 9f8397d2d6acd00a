"""Streaming jobs match their batch equivalents despite duplicate delivery, late data and mid-batch failures."""

from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from seatloom.operators.wide_table import DECLARED_DEPENDENCIES, FLIGHT_DEPENDENCY
from seatloom.plans.sql import run_statements
from seatloom.queries import streams, streams_sql
from seatloom.schema import (
    BOOKING_FEED,
    BOOKING_WORKBOOKS,
    CHECKINS,
    FLIGHTS,
    PASSENGER_CHANGES,
    PASSENGERS,
    RESERVATIONS,
    SEAT_EXPORT,
    TableSpec,
    fields,
)
from seatloom.session import create_small_dataframe
from seatloom.sources import workbooks
from seatloom.sources.change_logs import ChangeLog
from seatloom.sources.datasets import load, stream
from seatloom.sources.workbooks import HEADER_NAMES, stream_workbooks
from seatloom.streaming.bookings import (
    BookingLoader,
    BookingWindows,
    FlightDemand,
    SeatAllocator,
    SelloutAlerts,
)
from seatloom.streaming.dependencies import DependencyMonitor
from seatloom.streaming.operations import CheckinProgress, PassengerMirror
from seatloom.streaming.replay import replay_rows, replay_workbooks
from seatloom.streaming.workbooks import WorkbookIntake
from tests import by_hand
from tests.made_up import START_TIME, workbook, write_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_table_df,
    records,
    collect_tuples,
)

# Job class -> (streaming source, static input tables, SQL for the expected result).
JOBS = {
    BookingLoader: (BOOKING_FEED, [], streams_sql.STREAM_LOAD_BOOKINGS),
    FlightDemand: (BOOKING_FEED, [], streams_sql.STREAM_FLIGHT_DEMAND),
    BookingWindows: (BOOKING_FEED, [], streams_sql.STREAM_BOOKING_WINDOWS),
    SeatAllocator: (BOOKING_FEED, [], streams_sql.STREAM_SEAT_ALLOCATION),
    SelloutAlerts: (BOOKING_FEED, [], streams_sql.STREAM_SELLOUT_ALERTS),
    PassengerMirror: (
        PASSENGER_CHANGES,
        [PASSENGERS],
        streams_sql.STREAM_PASSENGER_CHANGES,
    ),
    CheckinProgress: (
        CHECKINS,
        [RESERVATIONS, FLIGHTS],
        streams_sql.STREAM_CHECKIN_PROGRESS,
    ),
    DependencyMonitor: (SEAT_EXPORT, [], streams_sql.STREAM_DEPENDENCY_MONITOR),
}


@pytest.fixture
def failing_once(monkeypatch):
    """Fail the second micro-batch once after each table write, forcing Spark to replay it."""
    original_publish = ChangeLog.publish
    failed_tables = set()

    def publish_then_fail(table, rows, batch_id):
        original_publish(table, rows, batch_id)
        if batch_id == 1 and table.spec.name not in failed_tables:
            failed_tables.add(table.spec.name)
            raise RuntimeError("power cut")

    monkeypatch.setattr(ChangeLog, "publish", publish_then_fail)


@pytest.mark.parametrize("kind", JOBS)
def test_result_is_unaffected_by_duplicates_and_failures(
    spark, awkward_dir, warehouse, tmp_path, failing_once, kind
):
    spec, static_specs, expected_sql = JOBS[kind]
    static_dfs = [load(spark, awkward_dir, static_spec) for static_spec in static_specs]
    job_args = [DECLARED_DEPENDENCIES] if kind is DependencyMonitor else static_dfs
    rows = [tuple(row.values()) for row in records(awkward_dir, spec)]
    input_dir = tmp_path / "inbox"
    for batch_index in range(3):
        (input_dir / str(batch_index)).mkdir(parents=True)
        write_table(input_dir / str(batch_index), spec, rows[batch_index::3])
        with suppress(StreamingQueryException):
            kind(warehouse, *job_args).catch_up(stream(spark, str(input_dir), spec))
    job = kind(warehouse, *job_args)
    job.catch_up(stream(spark, str(input_dir), spec))
    assert_matches_sql(job.result(), expected_sql, awkward_dir)
    (sink_spec,) = (
        spec
        for spec in warehouse.stored_specs()
        if spec.columns == job.result().columns
    )
    assert_matches_sql(
        run_statements(warehouse, [sink_spec], [f"TABLE {sink_spec.name}"])[0].rows,
        expected_sql,
        awkward_dir,
    )


def test_every_record_is_either_loaded_or_quarantined(spark, awkward_dir, warehouse):
    job = BookingLoader(warehouse)
    feed_df = load(spark, awkward_dir, BOOKING_FEED)
    loaded_df = replay_rows(job, feed_df, n_deliveries=2).select("record_id")
    assert_rows_equal(
        job.quarantine().drop("problems"),
        collect_tuples(feed_df.join(loaded_df, "record_id", "left_anti").distinct()),
    )
    assert job.quarantine().filter("size(problems) = 0").isEmpty()


def test_workbook_ledger(spark, data_dir):
    assert_rows_equal(
        streams.stream_workbook_intake(spark, data_dir),
        by_hand.build_ledger(records(data_dir, BOOKING_WORKBOOKS)),
    )


def test_each_distinct_workbook_is_staged_once(spark, awkward_dir, warehouse):
    job = WorkbookIntake(warehouse)
    files = records(awkward_dir, BOOKING_WORKBOOKS)
    replay_workbooks(job, load(spark, awkward_dir, BOOKING_WORKBOOKS))
    status_by_id = {
        file_id: status for file_id, status, *_ in by_hand.build_ledger(files)
    }
    assert set(status_by_id.values()) == {"staged", "resent", "malformed", "no_rows"}
    staged_files = [file for file in files if status_by_id[file["file_id"]] == "staged"]
    assert_rows_equal(job.staged_records(), by_hand.staged_records(staged_files))
    assert_rows_equal(
        job.malformed_files().select("file_id"),
        [
            (file_id,)
            for file_id in status_by_id
            if status_by_id[file_id] == "malformed"
        ],
    )


def test_large_workbooks_are_ingested_without_whole_file_reads(
    spark, settings, warehouse, tmp_path, monkeypatch, failing_once
):
    # Synthetic workbooks: original, duplicate, modified near the end, truncated, without rows, and small.
    rows = [
        [f"{row}.{cell}" if row % 7 else "" for cell in range(9 + row % 3)]
        for row in range(200)
    ]
    large_xml = workbook([[HEADER_NAMES, *rows[:80]], rows[80:]])
    small_xml = workbook([[HEADER_NAMES, rows[1]]])
    contents = [
        large_xml,
        large_xml,
        large_xml.replace("199.1", "199.x"),
        large_xml[:-20],
        f"<a>{' ' * 30_000}</a>",
        small_xml,
    ]
    files = [
        {"file_id": file_id, "received_at": START_TIME, "content": content}
        for file_id, content in enumerate(contents)
    ]
    monkeypatch.setattr(workbooks, "BLOCK_BYTES", 10_000)
    (input_dir := tmp_path / "in box+1").mkdir()
    job = WorkbookIntake(warehouse)
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": 20_000,
            "spark.sql.sources.binaryFile.maxLength": 10_000,
        }
    ):
        for file_ids in [1, 3, 5], [0, 2, 4], [], []:
            for file_id in file_ids:
                (input_dir / f"{file_id}@{START_TIME:%Y%m%dT%H%M%S.%f}.xml").write_text(
                    contents[file_id]
                )
            with suppress(StreamingQueryException):
                job.catch_up(stream_workbooks(spark, str(input_dir)))
    expected_ledger = sorted(by_hand.build_ledger(files))
    assert [status for _, status, *_ in expected_ledger] == [
        "staged",
        "resent",
        "staged",
        "malformed",
        "no_rows",
        "staged",
    ]
    assert_rows_equal(job.result(), expected_ledger)
    assert_rows_equal(
        job.staged_records(),
        by_hand.staged_records([files[file_id] for file_id in (0, 2, 5)]),
    )


def test_large_workbook_filename_is_not_treated_as_glob(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(workbooks, "BLOCK_BYTES", 100)
    (input_dir := tmp_path / "inbox").mkdir()
    job = WorkbookIntake(warehouse)
    names = ["a1", "a[1]", "a*", "{a,b}%20"]
    for name in names:
        (input_dir / f"{name}.xml").write_text(workbook([[HEADER_NAMES, [name] * 10]]))
    job.catch_up(stream_workbooks(spark, str(input_dir)))
    assert_rows_equal(job.result().drop("file_id"), [("staged", 0, 0, 1)] * len(names))
    assert_rows_equal(job.staged_records().select("firstname"), zip(names))


@pytest.mark.parametrize("name", ["bookings.xml", "1.xml"])
def test_same_named_files_in_different_directories_are_all_staged(
    spark, warehouse, tmp_path, name
):
    job = WorkbookIntake(warehouse)
    days = ("mon", "tue", "wed")
    for day in days:
        (day_dir := tmp_path / "in box" / day).mkdir(parents=True)
        (day_dir / name).write_text(workbook([[HEADER_NAMES, [day] * 10]]))
        if day != "mon":
            job.catch_up(stream_workbooks(spark, str(tmp_path / "in box")))
    file_ids = (
        spark.range(1)
        .select(*(F.xxhash64(F.lit(f"{day}/{name}")) for day in days))
        .first()
    )
    assert_rows_equal(
        job.result(), [(file_id, "staged", 0, 0, 1) for file_id in file_ids]
    )
    assert_rows_equal(
        job.staged_records().select("file_id", "firstname"), zip(file_ids, days)
    )


def test_small_batch_writes_only_changed_allocations(spark, warehouse, tmp_path):
    def make_booking(record_id: int, time: str, n_passengers: int) -> tuple:
        return (
            record_id,
            START_TIME,
            "Ann",
            "Ode",
            "",
            "30",
            "AAA",
            "BBB",
            "2025-06-01",
            "first",
            time,
            str(n_passengers),
        )

    batches = [
        [make_booking(1, "08:00:00", 20), make_booking(2, "10:00:00", 20)],
        [make_booking(3, "09:00:00", 20)],
    ]
    for batch_index, rows in enumerate(batches):
        (batch_dir := tmp_path / "inbox" / str(batch_index)).mkdir(parents=True)
        write_table(batch_dir, BOOKING_FEED, rows)
        SeatAllocator(warehouse).catch_up(
            stream(spark, str(batch_dir.parent), BOOKING_FEED)
        )
    written_df = spark.read.parquet(f"{warehouse.root}/allocations/_batch=1").select(
        "record_id", "take_first"
    )
    assert_rows_equal(written_df, [(2, 0), (3, 20)])


def test_change_log_returns_latest_row_per_key_and_rejects_external_writes(
    spark, warehouse
):
    spec = TableSpec("prices", fields(item="string", price="int"))
    for price in 1, 9:
        warehouse.change_log(spec, ["item"]).seed(
            create_small_dataframe(spark, [(item, price) for item in "abce"], spec.ddl)
        )
    batches = [
        [("a", 2, False)],
        [("b", None, True), ("d", 4, False)],
        [("a", 3, False), ("c", None, True)],
        [("b", 5, False)],
    ]
    for batch_id in (0, 1, 2, 2, 3):
        changes_df = create_small_dataframe(
            spark, batches[batch_id], "item string, price int, _deleted boolean"
        )
        warehouse.change_log(spec, ["item"]).publish(changes_df, 4 * batch_id)
    assert_rows_equal(warehouse.read(spec), [("a", 3), ("b", 5), ("d", 4), ("e", 1)])
    (delete_result,) = run_statements(
        warehouse, warehouse.stored_specs(), ["DELETE FROM prices"]
    )
    assert "kept by a streaming job" in delete_result.error


def test_hot_key_rows_are_reduced_before_reaching_state_store(
    spark, warehouse, tmp_path
):
    booking_fields = (
        "Ann",
        "Ode",
        "",
        "30",
        "AAA",
        "BBB",
        "2025-06-01",
        "first",
        "08:00:00",
        "1",
    )
    write_table(
        tmp_path,
        BOOKING_FEED,
        [
            (record_id, START_TIME, *booking_fields)
            for record_id in [*range(2_000), *[7] * 1_000]
        ],
    )

    def run_and_get_state_metrics(job) -> list:
        (query,) = job.start(
            stream(spark, f"{tmp_path}/*.parquet", BOOKING_FEED), availableNow=True
        )
        query.awaitTermination()
        return query.recentProgress[0].stateOperators

    (allocation_state,), (_, dedup_state) = map(
        run_and_get_state_metrics, [SeatAllocator(warehouse), FlightDemand(warehouse)]
    )
    assert allocation_state.numRowsTotal == 1 and dedup_state.numRowsTotal == 2_000
    assert dedup_state.customMetrics["numDroppedDuplicateRows"] == 0
    assert (
        SeatAllocator(warehouse)
        .result()
        .filter("take_economy + take_business + take_first = 0")
        .count()
        == 1_700
    )


def test_dependency_monitor_stores_one_row_per_key_version(spark, warehouse):
    seats = [
        {
            "seat_id": i,
            "flight_id": 7,
            "origin": "AAA",
            "destination": "BBB" if i else None,
        }
        for i in range(9)
    ]
    job = DependencyMonitor(warehouse, [FLIGHT_DEPENDENCY])
    assert_rows_equal(
        replay_rows(job, create_table_df(spark, SEAT_EXPORT, seats), 1),
        [("flight_id", 7, "destination", 2)],
    )
    versions_df = spark.read.parquet(f"{warehouse.root}/dependency_versions")
    assert versions_df.count() == 2
