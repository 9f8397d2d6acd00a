"""End-to-end tests for job outputs, rejected records and rerun behaviour."""

from collections import Counter

import pytest

from seatloom.plans import booking_job, csv_loads, intake, normalization_job
from seatloom.queries import intake as intake_queries
from seatloom.queries import normalization as normalization_queries
from seatloom.schema import (
    AIRPORT_LINES,
    BOOKING_FEED,
    BOOKING_WORKBOOKS,
    CHECKINS,
    CSV_FILES,
    FLIGHTS,
    NORMALIZED_TABLES,
    OPERATIONAL_TABLES,
    PASSENGER_CHANGES,
    PASSENGERS,
    PASSENGERS_NORM,
    SEAT_KEY,
    RESERVATIONS,
    SEATS,
    TableSpec,
)
from seatloom.sources import archives
from seatloom.sources.datasets import load, working_copy
from seatloom.sources.tables import Table
from seatloom.sources.warehouse import Warehouse
from seatloom.sources.workbooks import HEADER_NAMES
from tests import by_hand
from tests.made_up import workbook
from tests.support import (
    assert_rows_equal,
    create_table_df,
    records,
    stored,
    collect_tuples,
)


def get_table_locations(warehouse: Warehouse) -> dict[str, str]:
    return {
        spec.name: warehouse.table(spec).location() for spec in warehouse.stored_specs()
    }


def read_table_contents(warehouse: Warehouse) -> dict[str, Counter]:
    return {
        spec.name: Counter(collect_tuples(warehouse.read(spec)))
        for spec in warehouse.stored_specs()
    }


@pytest.fixture
def given(spark, awkward_dir):
    return lambda spec: load(spark, awkward_dir, spec)


@pytest.fixture
def database(spark, awkward_dir) -> Warehouse:
    return working_copy(
        spark, awkward_dir, PASSENGERS, FLIGHTS, SEATS, RESERVATIONS, CHECKINS
    )


def test_booking_job_reservations_match_reference(spark, data_dir):
    bookings = by_hand.workbook_bookings(records(data_dir, BOOKING_WORKBOOKS))
    assert_rows_equal(
        intake_queries.booking_run(spark, data_dir), by_hand.reservations(bookings)
    )


def test_booking_then_normalization_matches_reference(spark, data_dir):
    bookings = by_hand.workbook_bookings(records(data_dir, BOOKING_WORKBOOKS))
    seats = by_hand.allocate(bookings)
    expected = [
        (
            key,
            row["lastname"],
            row["address"],
            row["npass"],
            row["requested_class"],
            seats[key].total(),
        )
        for key, row in enumerate(bookings, 1)
        if key in seats
    ]
    assert_rows_equal(
        normalization_queries.workbooks_to_normalized(spark, data_dir), expected
    )


def test_booking_job_resumes_after_failure(
    spark, given, awkward_dir, tmp_path, monkeypatch
):
    inputs = archives.restore_workbooks(
        given(BOOKING_WORKBOOKS)
    ), archives.restore_lines(given(AIRPORT_LINES))
    baseline = booking_job.run_booking_job(spark, *inputs, str(tmp_path / "unbroken"))

    def replace_but_fail_on_seats(table, df, original_replace=Table.replace):
        original_replace(
            table,
            (
                df.filter("IF(seat_id = 400, raise_error('power cut'), true)")
                if table.spec == SEATS
                else df
            ),
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Table, "replace", replace_but_fail_on_seats)
        booking_job.run_booking_job(spark, *inputs, str(tmp_path / "broken"))
    partial_locations = get_table_locations(Warehouse(spark, str(tmp_path / "broken")))
    assert "flights" in partial_locations and "seats" not in partial_locations

    resumed = booking_job.run_booking_job(spark, *inputs, str(tmp_path / "broken"))
    final_locations = get_table_locations(resumed)
    assert (
        partial_locations.items() < final_locations.items()
        and final_locations.keys() > {spec.name for spec in OPERATIONAL_TABLES}
    )
    assert read_table_contents(resumed) == read_table_contents(baseline)
    assert (
        get_table_locations(booking_job.run_booking_job(spark, *inputs, resumed.root))
        == final_locations
    )

    reservations_df = resumed.read(RESERVATIONS)
    assert_rows_equal(
        resumed.read(SEATS).filter("is_reserved").select(SEAT_KEY),
        collect_tuples(reservations_df.select(SEAT_KEY)),
    )
    assert_rows_equal(
        resumed.read(CHECKINS).select(CHECKINS.columns[:3]),
        collect_tuples(reservations_df.select(CHECKINS.columns[:3])),
    )
    ledger = by_hand.build_ledger(records(awkward_dir, BOOKING_WORKBOOKS))
    malformed = [(file_id,) for file_id, status, *_ in ledger if status == "malformed"]
    assert malformed
    assert_rows_equal(
        stored(resumed, "malformed_workbooks").select("file_id"), malformed
    )


def test_staged_records_are_reused_unless_overwritten(given, warehouse):
    n_staged = intake.stage_workbooks(
        warehouse, archives.restore_workbooks(given(BOOKING_WORKBOOKS))
    ).count()
    empty_dir = archives.restore_workbooks(given(BOOKING_WORKBOOKS).limit(0))
    assert intake.stage_workbooks(warehouse, empty_dir).count() == n_staged > 0
    assert intake.stage_workbooks(warehouse, empty_dir, overwrite=True).count() == 0


def test_normalization_job_writes_reports_and_skips_existing_outputs(
    spark, awkward_dir, warehouse
):
    initial_locations = get_table_locations(
        normalization_job.run_normalization_job(spark, awkward_dir, warehouse.root)
    )
    assert stored(warehouse, "export_columns").count() == 17
    checks_df = stored(warehouse, "dependency_checks").select("fd_no", "holds")
    assert_rows_equal(checks_df, [(1, False), (2, True), (3, True), (4, True)])
    assert_rows_equal(
        stored(warehouse, "normal_forms").filter("passes").select("normal_form"),
        [("1NF",), ("2NF",)],
    )
    assert (
        get_table_locations(
            normalization_job.run_normalization_job(spark, awkward_dir, warehouse.root)
        )
        == initial_locations
    )


def test_csv_load_is_idempotent_and_counts_skipped_records(
    given, awkward_dir, warehouse
):
    csv_dir = archives.restore_csv_files(given(CSV_FILES), by_target=True)
    files = records(awkward_dir, CSV_FILES)
    csv_loads.load_received_csv(warehouse, csv_dir)

    def expected_counts(spec: TableSpec) -> tuple:
        n_records = sum(
            len(by_hand.csv_records(file["content"])[1:])
            for file in files
            if file["target"] == spec.name
        )
        n_loaded = len(by_hand.expected_loaded_rows(files, spec))
        return spec.name, n_loaded, n_records - n_loaded

    assert_rows_equal(
        stored(warehouse, "load_report"), map(expected_counts, NORMALIZED_TABLES)
    )
    initial_locations = get_table_locations(warehouse)
    csv_loads.load_received_csv(warehouse, csv_dir)
    assert get_table_locations(warehouse) == initial_locations


def test_load_passengers_reports_truncated_and_unparseable_values(spark, warehouse):
    record = {
        "record_id": 7,
        "firstname": "",
        "age": "two",
        "source": "AAAA",
        "dest": "BBB",
        "npass": "2.0",
    }
    loaded_df = intake.load_passengers(
        warehouse,
        create_table_df(spark, BOOKING_FEED, [record, record, {"record_id": 3}]),
    )
    assert_rows_equal(
        loaded_df, [(1, 7, None, None, None, None, "AAA", "BBB", None, None, None, 2)]
    )
    assert_rows_equal(
        stored(warehouse, "coerced_values"),
        [(7, "age", "untyped", "two"), (7, "source", "cut", "AAAA")],
    )


def make_booking(lastname: str, npass: int) -> list[str]:
    return [
        "Ann",
        lastname,
        "1 Elm Way",
        "30",
        "AAA",
        "BBB",
        "2025-06-01",
        "economy",
        "08:00:00",
        str(npass),
    ]


def test_rows_with_values_only_in_unknown_columns_still_consume_an_id(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    misspelt_header_sheet = [
        ["fristname", *HEADER_NAMES[1:]],
        ["Ann", *[None] * 9],
        make_booking("Good", 1),
    ]
    title_row_sheet = [["Bookings of June"], HEADER_NAMES, make_booking("Lost", 1)]
    sheets = [
        misspelt_header_sheet,
        title_row_sheet,
        [HEADER_NAMES, make_booking("Last", 1)],
    ]
    files = [
        {"file_id": file_id, "content": workbook([sheet])}
        for file_id, sheet in enumerate(sheets)
    ]
    for file in files:
        (inbox / f"{file['file_id']}.xml").write_text(file["content"])
    passengers_df = booking_job.run_booking_job(
        spark, str(inbox), None, str(tmp_path / "out")
    ).read(PASSENGERS)
    expected = [
        (row["passenger_id"], row["lastname"])
        for row in by_hand.workbook_bookings(files)
    ]
    assert {(2, "Good"), (5, "Last")} < set(expected)
    assert_rows_equal(passengers_df.select("passenger_id", "lastname"), expected)


def test_corrected_workbook_updates_tables_only_with_overwrite(spark, tmp_path, caplog):
    def run_pipeline(lastname: str, npass: int, **options) -> tuple:
        (tmp_path / "june.xml").write_text(
            workbook([[HEADER_NAMES, make_booking(lastname, npass)]])
        )
        warehouse = booking_job.book_and_normalize(
            spark, str(tmp_path / "june.xml"), None, str(tmp_path / "out"), **options
        )
        return (
            warehouse.read(PASSENGERS_NORM).first().lastname,
            *booking_job.flight_totals(warehouse).first()[3:],
        )

    assert run_pipeline("Wrong", 5) == run_pipeline("Right", 2) == ("Wrong", 1, 5, 5, 5)
    assert "Reused the finished tables passengers, flights" in caplog.text
    assert run_pipeline("Right", 2, overwrite=True) == ("Right", 1, 2, 2, 2)
