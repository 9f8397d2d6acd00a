"""Ingestion of files, feeds and dumps into the warehouse. Every job in this module is safe to rerun."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.operators.inventory import (
    booked_flights,
    match_flights,
    assign_flight_ids,
)
from seatloom.operators.records import (
    find_lossy_casts,
    has_content,
    assign_booking_ids,
    cast_records,
    with_problems,
)
from seatloom.operators.relational import lookup, union_all
from seatloom.plans.table_changes import (
    append_missing,
    get_max_key,
    insert_rows,
    read_rows_by_key,
)
from seatloom.schema import (
    AIRPORTS,
    BOOKED_FLIGHT_KEY,
    BOOKING_FIELDS,
    FLIGHTS,
    OPERATIONAL_TABLES,
    PASSENGERS,
    POSITIONAL_RECORDS,
    STAGED_RECORDS,
    STORED_FLIGHT_KEY,
    TableSpec,
    fields,
)
from seatloom.scratch import materialize, observe_metrics
from seatloom.session import map_concurrently
from seatloom.sources.code_lists import read_airport_codes
from seatloom.sources.warehouse import Warehouse
from seatloom.sources.workbooks import (
    booking_records,
    malformed_workbooks,
    positional_records,
    read_workbooks,
)

logger = logging.getLogger(__name__)

_IDS = fields(passenger_id="bigint", record_id="bigint")

# Passengers table for a warehouse loaded only from the feed: each booking includes its source record ID.
FED_PASSENGERS = TableSpec(PASSENGERS.name, _IDS + BOOKING_FIELDS)
# Maps source records to bookings when the passengers table has no record ID column.
DELIVERED_RECORDS = TableSpec("delivered_records", _IDS)


def load_airports(warehouse: Warehouse, path: str) -> DataFrame:
    """Append new codes from the text file at `path` to the airports table, and return that table."""
    airports = warehouse.table(AIRPORTS)
    append_missing(airports, read_airport_codes(warehouse.spark, path))
    return airports.read()


def stage_workbooks(
    warehouse: Warehouse, path: str, overwrite: bool = False
) -> DataFrame:
    """Stage the bookings from the workbooks at `path` as CSV, and return the records read back from staging.

    Malformed files are listed in `malformed_workbooks`. Previously staged records are reused without reading the
    source files, unless `overwrite` is set.
    """
    return _stage(warehouse, path, STAGED_RECORDS, booking_records, overwrite)


def stage_by_position(
    warehouse: Warehouse, path: str, overwrite: bool = False
) -> DataFrame:
    """Like `stage_workbooks`, but map fields by cell position, for a workbook with an unreliable header.

    The file can be of any size, and each record keeps its source row number. If the file is truncated or malformed
    anywhere, none of its records are staged.
    """
    return _stage(warehouse, path, POSITIONAL_RECORDS, positional_records, overwrite)


def _stage(
    warehouse: Warehouse,
    path: str,
    spec: TableSpec,
    parse_records: Callable[[DataFrame], DataFrame],
    overwrite: bool,
) -> DataFrame:
    def extract_records() -> DataFrame:
        workbooks = read_workbooks(warehouse.spark, path)
        malformed, metrics = observe_metrics(
            malformed_workbooks(workbooks), n_files=F.count("*"), example=F.min("path")
        )
        warehouse.store("malformed_workbooks", malformed)
        if metrics.get["n_files"]:
            logger.warning(
                "Staged nothing from %(n_files)d malformed workbooks, such as %(example)s",
                metrics.get,
            )
        return parse_records(workbooks)

    staging_table = warehouse.csv_table(spec)
    if staging_table.ensure(extract_records, overwrite):
        logger.warning(
            "Reused the staged records without reading %s; overwrite reads it again",
            path,
        )
    return staging_table.read()


def screen_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Write valid feed records to `sound_records` and the rest to `quarantine`; return the latter with `problems`."""
    validated = with_problems(feed)
    is_valid = F.size("problems") == 0
    outputs = {
        "sound_records": validated.filter(is_valid).drop("problems").distinct(),
        "quarantine": validated.filter(~is_valid).distinct(),
    }
    return warehouse.store_all(outputs)["quarantine"]


def load_passengers(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append new feed records as typed bookings, and return the passengers table.

    Feed values that were truncated or could not be cast are listed in `coerced_values`.
    """
    passengers = warehouse.table(FED_PASSENGERS)
    records = materialize(feed.distinct())
    warehouse.store("coerced_values", find_lossy_casts(records, ["record_id"]))
    new_records = records.filter(has_content()).join(
        passengers.read(), "record_id", "left_anti"
    )
    passengers.append(
        assign_booking_ids(new_records, ["record_id"], after=get_max_key(passengers))
    )
    return passengers.read()


def add_missing_flights(warehouse: Warehouse, bookings: DataFrame) -> DataFrame:
    """Insert flights referenced by `bookings` but missing from the flights table, and return the inserted rows."""
    # Disable length limits: a flight with truncated codes would no longer match its bookings.
    flights = warehouse.table(
        TableSpec(
            FLIGHTS.name, tuple(replace(field, length=None) for field in FLIGHTS.fields)
        )
    )
    missing = booked_flights(bookings).join(
        flights.read().select(STORED_FLIGHT_KEY).distinct(),
        STORED_FLIGHT_KEY,
        "left_anti",
    )
    return insert_rows(flights, assign_flight_ids(missing, after=get_max_key(flights)))


def append_delivery(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Incrementally load a batch of feed records, and any missing flights, into an existing warehouse.

    Returns each record's `passenger_id`, `flight_id` and `new_flight` flag (true if this call inserted the flight).
    Assigned IDs are written to `delivered_records` first, so an interrupted load can be retried safely.
    """
    passengers = warehouse.table(PASSENGERS)
    delivered = warehouse.table(DELIVERED_RECORDS)
    records = materialize(feed.distinct())
    new_records = records.filter(has_content()).join(
        delivered.read(), "record_id", "left_anti"
    )
    delivered.append(
        assign_booking_ids(new_records, ["record_id"], after=_max_booking_id(warehouse))
    )

    bookings = materialize(cast_records(records).join(delivered.read(), "record_id"))
    passengers.append(
        bookings.join(
            read_rows_by_key(passengers, bookings, ["passenger_id"]),
            "passenger_id",
            "left_anti",
        )
    )
    added_flights = add_missing_flights(warehouse, bookings).select(
        "flight_id", F.lit(True).alias("added")
    )
    booking_keys = bookings.select("record_id", "passenger_id", *BOOKED_FLIGHT_KEY)
    matched = match_flights(booking_keys, warehouse.read(FLIGHTS), "left")
    is_new_flight = F.when(F.isnotnull("flight_id"), F.isnotnull("added")).alias(
        "new_flight"
    )
    return lookup(matched, added_flights, ["flight_id"], "left").select(
        "record_id", "passenger_id", "flight_id", is_new_flight
    )


def restore_dump(warehouse: Warehouse, dump: Mapping[str, DataFrame]) -> None:
    """Recreate the six operational tables from `dump`, filling nulls with column defaults where defined."""

    def restore_table(spec: TableSpec) -> None:
        defaults = {
            field.name: F.coalesce(field.name, F.lit(field.default))
            for field in spec.fields
            if field.default is not None and field.name in dump[spec.name].columns
        }
        warehouse.table(spec).replace(dump[spec.name].withColumns(defaults))

    map_concurrently(warehouse.spark, restore_table, OPERATIONAL_TABLES)


def _max_booking_id(warehouse: Warehouse) -> int:
    ids = union_all(
        warehouse.read(spec).select("passenger_id")
        for spec in (PASSENGERS, DELIVERED_RECORDS)
    )
    return ids.agg(F.max("passenger_id")).collect()[0][0] or 0
