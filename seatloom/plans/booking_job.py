"""The booking job: from workbooks to stored passengers, flights, reservations, seats and check-ins.

Each stage writes one table, and notes which builds of the earlier tables it read. It is skipped if its table is
finished, has rows, and none of those has been rebuilt since. Rows that are edited later make no stage stale.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.cabins import STANDARD_LAYOUT, Layout
from seatloom.operators.allocation import allocate
from seatloom.operators.inventory import (
    derive_flights,
    flag_reserved,
    generate_seats,
    match_flights,
)
from seatloom.operators.records import has_content, assign_booking_ids
from seatloom.operators.relational import union_all
from seatloom.operators.seating import assign_seats, sample_checkins
from seatloom.plans.intake import stage_workbooks
from seatloom.plans.normalization_job import run_normalization_job
from seatloom.schema import (
    AIRPORTS,
    BOOKED_FLIGHT_KEY,
    CHECKINS,
    FLIGHTS,
    PASSENGERS,
    RESERVATIONS,
    SEATS,
    STAGED_RECORDS,
    STORED_FLIGHT_KEY,
)
from seatloom.scratch import materialize
from seatloom.sources.builds import Inputs
from seatloom.sources.code_lists import read_airport_codes
from seatloom.sources.warehouse import Warehouse
from seatloom.task_sizes import limit_task_size

logger = logging.getLogger(__name__)


def run_booking_job(
    spark: SparkSession,
    workbooks_path: str,
    airports_path: str | None,
    output: str,
    database: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    overwrite: bool = False,
) -> Warehouse:
    """Run all stages on XML workbooks and an optional airport list, and return the warehouse at `output`.

    Set `overwrite` to re-read the workbooks and rebuild every table, which is required after correcting the input.
    If an overwrite run is interrupted, a rerun without `overwrite` completes it.
    """
    warehouse = Warehouse(spark, output, database)
    records = stage_workbooks(warehouse, workbooks_path, overwrite)
    airports = read_airport_codes(spark, airports_path) if airports_path else None
    input_builds = {STAGED_RECORDS.name: warehouse.csv_table(STAGED_RECORDS).build_id()}
    if reused := book_records(
        warehouse,
        records,
        ["file_id", "row_no"],
        airports,
        layout,
        overwrite,
        input_builds,
    ):
        logger.warning(
            "Reused the finished tables %s; overwrite rebuilds them", ", ".join(reused)
        )
    return warehouse


def book_and_normalize(
    spark: SparkSession,
    workbooks_path: str,
    airports_path: str | None,
    output: str,
    database: str | None = None,
    overwrite: bool = False,
) -> Warehouse:
    """Run the booking job, then normalize its tables. Both jobs write to the warehouse at `output`."""
    run_booking_job(
        spark, workbooks_path, airports_path, output, database, overwrite=overwrite
    )
    return run_normalization_job(spark, output, output, database, overwrite)


def book_feed(
    warehouse: Warehouse, feed: DataFrame, airports: DataFrame | None = None
) -> list[str]:
    """Run `book_records` on a feed after dropping blank and duplicate records."""
    return book_records(
        warehouse, feed.filter(has_content()).distinct(), ["record_id"], airports
    )


def book_records(
    warehouse: Warehouse,
    records: DataFrame,
    order_by: list[str],
    airports: DataFrame | None = None,
    layout: Layout = STANDARD_LAYOUT,
    overwrite: bool = False,
    input_builds: Inputs | None = None,
) -> list[str]:
    """Run the stages downstream of staging, and return the names of the tables that were reused.

    `order_by` must uniquely identify a record and determines the order of the booking IDs. `input_builds` identifies
    the build that produced `records`.
    """
    read = warehouse.read

    def build_reservations() -> DataFrame:
        return match_flights(
            assign_seats(allocate(read(PASSENGERS), layout), layout), read(FLIGHTS)
        )

    def build_seats() -> DataFrame:
        return flag_reserved(
            generate_seats(read(FLIGHTS), layout), read(RESERVATIONS), all_distinct=True
        )

    # Build seats after reservations so the largest table is written only once, with its final flags.
    stages = {
        **({} if airports is None else {AIRPORTS: (lambda: airports, [])}),
        PASSENGERS: (lambda: assign_booking_ids(materialize(records), order_by), []),
        FLIGHTS: (lambda: derive_flights(read(PASSENGERS), layout), [PASSENGERS]),
        RESERVATIONS: (build_reservations, [PASSENGERS, FLIGHTS]),
        SEATS: (build_seats, [FLIGHTS, RESERVATIONS]),
        CHECKINS: (
            lambda: sample_checkins(read(RESERVATIONS), read(FLIGHTS)),
            [RESERVATIONS, FLIGHTS],
        ),
    }
    reused, build_ids = [], {}
    for spec, (build, sources) in stages.items():
        table = warehouse.table(spec)
        n_rows = read(FLIGHTS).count() * layout.seats if spec == SEATS else 0
        with limit_task_size(
            *map(read, sources) if sources else [records], n_rows=n_rows
        ):
            if table.ensure(
                build,
                overwrite,
                {source.name: build_ids[source] for source in sources} or input_builds,
            ):
                reused.append(spec.name)
        build_ids[spec] = table.build_id()
    return reused


def build_inventory(
    warehouse: Warehouse, bookings: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> None:
    """Write the flights referenced by `bookings` and an unreserved seat inventory for each, unless already stored."""
    flights = warehouse.table(FLIGHTS)
    flights.ensure(lambda: derive_flights(bookings, layout))
    input_builds = {FLIGHTS.name: flights.build_id()}
    warehouse.table(SEATS).ensure(
        lambda: generate_seats(flights.read(), layout), inputs=input_builds
    )


def flight_totals(warehouse: Warehouse) -> DataFrame:
    """Count bookings, reservations, reserved seats and check-ins per stored flight. The last three should match."""
    dfs_by_metric = {
        "n_bookings": match_flights(
            warehouse.read(PASSENGERS), warehouse.read(FLIGHTS)
        ),
        "n_reservations": warehouse.read(RESERVATIONS),
        "n_flagged": warehouse.read(SEATS).filter("is_reserved"),
        "n_checkins": warehouse.read(CHECKINS),
    }
    combined = union_all(
        df.select("flight_id", F.lit(True).alias(name))
        for name, df in dfs_by_metric.items()
    )
    counts = combined.groupBy("flight_id").agg(
        *(F.count(name).alias(name) for name in dfs_by_metric)
    )
    flights = (
        warehouse.read(FLIGHTS)
        .select("flight_id", *STORED_FLIGHT_KEY)
        .toDF("flight_id", *BOOKED_FLIGHT_KEY)
    )
    return flights.join(counts, "flight_id", "left").fillna(0).drop("flight_id")
