"""Data quality checks for the operational tables."""

from pyspark.sql import DataFrame, SparkSession

from seatloom.operators import audits, constraints, references
from seatloom.operators.constraints import Rule
from seatloom.schema import (
    AIRPORT_LINES,
    BOOKING_FEED,
    CHECKINS,
    FLIGHTS,
    FOREIGN_KEYS,
    PASSENGERS,
    SEAT_KEY,
    RESERVATIONS,
    SEAT_EXPORT,
    SEATS,
    STORED_FLIGHT_KEY,
)
from seatloom.sources.code_lists import airport_codes
from seatloom.sources.datasets import load, load_all

KEYED_TABLES = (
    PASSENGERS,
    FLIGHTS,
    SEATS,
    RESERVATIONS,
    CHECKINS,
    SEAT_EXPORT,
    BOOKING_FEED,
)
RULES = (
    *(Rule(spec.name, "primary_key", [spec.key]) for spec in KEYED_TABLES),
    Rule(FLIGHTS.name, "natural_key", STORED_FLIGHT_KEY),
    Rule(SEATS.name, "natural_key", SEAT_KEY),
    Rule(RESERVATIONS.name, "natural_key", SEAT_KEY),
    Rule(
        CHECKINS.name,
        "required",
        ["passenger_id", "flight_id", "check_in"],
        unique=False,
    ),
)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nulls and duplicates that violate each primary key, natural key and not-null constraint."""
    return constraints.check_rules(load_all(spark, data_dir, *KEYED_TABLES), RULES)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seats, reservations and check-ins that reference a nonexistent flight or booking."""
    tables = load_all(
        spark, data_dir, PASSENGERS, FLIGHTS, SEATS, RESERVATIONS, CHECKINS
    )
    return constraints.find_orphans(tables, FOREIGN_KEYS)


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every column of the five operational tables as a candidate foreign key to each key of the other tables."""
    tables = load_all(
        spark, data_dir, PASSENGERS, FLIGHTS, SEATS, RESERVATIONS, CHECKINS
    )
    return constraints.discover_references(tables)


def discover_composite_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate composite foreign keys between operational tables with an orphan rate of at most 5%."""
    tables = load_all(
        spark, data_dir, PASSENGERS, FLIGHTS, SEATS, RESERVATIONS, CHECKINS
    )
    return references.discover_composite_references(tables)


def find_repeated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bookings, which match a booking with a lower id on all ten fields."""
    return constraints.find_duplicates(
        load(spark, data_dir, PASSENGERS), PASSENGERS.key
    )


def unknown_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport codes that appear in bookings but not in the airport code file."""
    airports = airport_codes(load(spark, data_dir, AIRPORT_LINES))
    return audits.find_unknown_airports(load(spark, data_dir, PASSENGERS), airports)


def seat_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seats that are double-booked, sold but missing or not flagged as reserved, or flagged but unsold."""
    return audits.find_seat_conflicts(
        load(spark, data_dir, SEATS), load(spark, data_dir, RESERVATIONS)
    )


def reconcile_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile check-ins with reservations by row count and ids for each booking and flight."""
    return audits.reconcile_checkins(
        load(spark, data_dir, CHECKINS), load(spark, data_dir, RESERVATIONS)
    )


def booking_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each booking's reserved seats and classes with those it requested."""
    return audits.audit_booking_fulfilment(
        load(spark, data_dir, PASSENGERS), load(spark, data_dir, RESERVATIONS)
    )
