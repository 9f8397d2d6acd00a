"""Queries that build and maintain the flight and seat inventory."""

from pyspark.sql import DataFrame, SparkSession

from seatloom.operators import inventory
from seatloom.operators.relational import flag_members
from seatloom.plans import booking_job, maintenance
from seatloom.schema import (
    BOOKED_FLIGHT_KEY,
    FLIGHTS,
    PASSENGERS,
    RESERVATIONS,
    SEATS,
    STORED_FLIGHT_KEY,
)
from seatloom.sources.datasets import load, working_copy
from seatloom.sources.warehouse import Warehouse


def derive_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one flight per booked route and date, with a sequential id and standard capacities."""
    return inventory.derive_flights(load(spark, data_dir, PASSENGERS))


def match_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each booking to an existing flight and count its candidate flights. Unmatched bookings are dropped."""
    bookings = load(spark, data_dir, PASSENGERS).select(
        "passenger_id", *BOOKED_FLIGHT_KEY
    )
    return inventory.match_flights(bookings, load(spark, data_dir, FLIGHTS)).drop(
        *BOOKED_FLIGHT_KEY
    )


def build_seat_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full set of unreserved seats for every booked flight and return each seat with its route and date."""
    warehouse = Warehouse.temporary(spark)
    booking_job.build_inventory(warehouse, load(spark, data_dir, PASSENGERS))
    seats = warehouse.read(SEATS).join(warehouse.read(FLIGHTS), "flight_id")
    return seats.select(
        "seat_id",
        "flight_id",
        *STORED_FLIGHT_KEY,
        "seat_class",
        "seat_number",
        "is_reserved"
    )


def free_seat_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreserved seats, ranked in allocation order within each cabin."""
    return inventory.free_seat_queue(load(spark, data_dir, SEATS))


def open_missing_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill seats so every existing flight has the full standard layout, and return the added seats."""
    return maintenance.open_missing_seats(
        working_copy(spark, data_dir, SEATS), load(spark, data_dir, FLIGHTS)
    )


def mark_reserved_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark every sold seat as reserved and return the seats table with updated rows flagged `changed`."""
    warehouse = working_copy(spark, data_dir, SEATS)
    changed = maintenance.mark_reserved_seats(
        warehouse, load(spark, data_dir, RESERVATIONS)
    )
    return flag_members(warehouse.read(SEATS), changed, "changed")


def mark_reserved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags a system would set if it joined reservations on flight and seat number, ignoring the class."""
    return inventory.flag_reserved(
        load(spark, data_dir, SEATS),
        load(spark, data_dir, RESERVATIONS),
        any_class=True,
    )
