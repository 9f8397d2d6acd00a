"""A rerun rebuilds exactly the stages whose stored inputs have changed since their last build."""

import pytest

from seatloom.plans import booking_job, normalization_job
from seatloom.plans.table_changes import append_missing, update_rows
from seatloom.schema import AIRPORTS, PASSENGERS, PASSENGERS_NORM, SEATS
from seatloom.sources.tables import Table
from seatloom.sources.workbooks import HEADER_NAMES
from tests.made_up import workbook
from tests.support import assert_rows_equal, create_table_df
from tests.test_jobs import read_table_contents, get_table_locations, make_booking


def write_input_files(input_dir, lastname: str, npass: int) -> tuple[str, str]:
    (input_dir / "june.xml").write_text(
        workbook([[HEADER_NAMES, make_booking(lastname, npass)]])
    )
    (input_dir / "codes.txt").write_text(lastname)
    return str(input_dir / "june.xml"), str(input_dir / "codes.txt")


@pytest.fixture(autouse=True)
def few_tasks(settings):
    with settings({"spark.sql.shuffle.partitions": 1}):
        yield


@pytest.fixture
def stop_before(monkeypatch):
    """`stop_before(table_name, job)` runs `job` and injects a failure just before it writes `table_name`."""

    def run_with_failure(table_name: str, job) -> None:
        def replace_or_fail(table, df, replace=Table.replace):
            if table.spec.name == table_name:
                raise RuntimeError("power cut")
            replace(table, df)

        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="power cut"
        ):
            patch.setattr(Table, "replace", replace_or_fail)
            job()

    return run_with_failure


def test_rerun_without_overwrite_resumes_rebuild_interrupted_at_any_stage(
    spark, warehouse, tmp_path, stop_before
):
    booking_job.run_booking_job(
        spark, *write_input_files(tmp_path, "Old", 9), warehouse.root
    )
    stages = [
        "staged_records",
        "airports",
        "passengers",
        "flights",
        "reservations",
        "seats",
        "checkins",
    ]
    for npass, stage in enumerate(stages, 1):
        paths = *write_input_files(tmp_path, stage, npass), warehouse.root
        stop_before(
            stage, lambda: booking_job.run_booking_job(spark, *paths, overwrite=True)
        )
        booking_job.run_booking_job(spark, *paths)
        assert booking_job.flight_totals(warehouse).first()[3:] == (
            1,
            npass,
            npass,
            npass,
        )
        assert_rows_equal(warehouse.read(AIRPORTS), [(stage,)])


def test_recovered_jobs_match_fresh_build_and_edits_rebuild_only_normalized_tables(
    spark, tmp_path, stop_before
):
    def run_jobs(lastname: str, npass: int, output_dir: str, **options):
        paths = *write_input_files(tmp_path, lastname, npass), str(
            tmp_path / output_dir
        )
        return booking_job.book_and_normalize(spark, *paths, **options)

    run_jobs("Wrong", 5, "out")
    stop_before("seats_norm", lambda: run_jobs("Right", 1, "out", overwrite=True))
    recovered = run_jobs("Right", 1, "out")
    assert read_table_contents(recovered) == read_table_contents(
        run_jobs("Right", 1, "fresh")
    )

    update_rows(recovered.table(PASSENGERS), {"lastname": "'Edited'"})
    locations_before = get_table_locations(recovered)
    locations_after = get_table_locations(run_jobs("Right", 1, "out"))
    assert all(
        locations_after[spec.name] == locations_before[spec.name]
        for spec in normalization_job.SOURCE_TABLES
    )
    assert recovered.read(PASSENGERS_NORM).first().lastname == "Edited"


def test_append_changes_content_id_but_not_build_id(spark, warehouse):
    table = warehouse.table(SEATS)
    table.ensure(lambda: create_table_df(spark, SEATS, [{"seat_id": 1}]))
    build_id = table.build_id()
    content_id = table.content_id()
    append_missing(table, create_table_df(spark, SEATS, [{"seat_id": 2}]))
    assert table.build_id() == build_id and table.content_id() != content_id
