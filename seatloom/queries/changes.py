"""Queries that insert, update and delete bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.cabins import STANDARD_LAYOUT
from seatloom.operators.changes import CHANGE_ORDER, is_kind, summarize_replay
from seatloom.operators.relational import flag_members
from seatloom.plans import maintenance, monthly_bookings, sql, table_changes
from seatloom.schema import (
    BOOKING_FEED,
    CHECKINS,
    PASSENGER_CHANGES,
    PASSENGERS,
    RESERVATIONS,
    SEATS,
)
from seatloom.sources.datasets import load, working_copy
from seatloom.sources.warehouse import Warehouse

IMPOSSIBLE_BOOKING = "npass <= 0 OR age > 120"

# The boarding_passes table does not exist, so the fourth statement demonstrates error reporting.
CHECKIN_CLEANUP = (
    "SELECT * FROM seats WHERE is_reserved",
    """
    INSERT INTO checkins (reservation_id, passenger_id, flight_id, check_in)
    SELECT reservation_id, passenger_id, flight_id, false
    FROM reservations LEFT ANTI JOIN checkins USING (reservation_id)
    WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
    """,
    "UPDATE seats SET is_reserved = false WHERE is_reserved IS NULL",
    "SELECT * FROM boarding_passes",
    "DELETE FROM checkins WHERE NOT check_in",
    "SELECT * FROM seats WHERE NOT is_reserved",
)

_INSERT_FEED = """
    INSERT INTO passengers (passenger_id, lastname, address)
    SELECT DISTINCT
        record_id - (SELECT min(record_id) FROM booking_feed)
            + (SELECT coalesce(max(passenger_id), 0) + 1 FROM passengers),
        lastname, address
    FROM booking_feed
"""
# Statements that test column length and type limits. Most violate a limit and must be rejected atomically.
BORDERLINE_CHANGES = (
    "UPDATE seats SET seat_number = concat(seat_class, seat_number) WHERE is_reserved",
    "UPDATE seats SET flight_id = 'abc' WHERE is_reserved = 1",
    "UPDATE seats SET seat_number = concat(left(seat_class, 1), seat_number) WHERE is_reserved",
    "UPDATE passengers SET booking_secs = booking_secs * 100000",
    _INSERT_FEED,
    f"{_INSERT_FEED} WHERE coalesce(length(lastname), 0) <= 50 AND coalesce(length(address), 0) <= 255",
)


def append_new_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending inserts, skipping existing ids, and return all bookings with new rows flagged `appended`."""
    passengers = working_copy(spark, data_dir, PASSENGERS).table(PASSENGERS)
    inserts = load(spark, data_dir, PASSENGER_CHANGES).filter(is_kind("insert"))
    appended = table_changes.append_missing(passengers, inserts, CHANGE_ORDER)
    return flag_members(passengers.read(), appended.select("passenger_id"), "appended")


def update_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase known class names, and return all bookings with changed rows flagged `updated`."""
    passengers = working_copy(spark, data_dir, PASSENGERS).table(PASSENGERS)
    normalized_class = F.lower(F.trim("requested_class"))
    needs_update = normalized_class.isin(STANDARD_LAYOUT.classes) & (
        normalized_class != F.col("requested_class")
    )
    updated = table_changes.update_rows(
        passengers, {"requested_class": normalized_class}, needs_update
    )
    return flag_members(passengers.read(), updated, "updated")


def delete_passengers(
    spark: SparkSession, data_dir: str, where: str = IMPOSSIBLE_BOOKING
) -> DataFrame:
    """Return the bookings after a delete. Matches with a reservation or check-in are kept and flagged `protected`."""
    passengers = working_copy(spark, data_dir, PASSENGERS).table(PASSENGERS)
    child_dfs = [load(spark, data_dir, RESERVATIONS), load(spark, data_dir, CHECKINS)]
    delete_result = table_changes.delete_rows(
        passengers, where, referenced_by=child_dfs
    )
    return flag_members(passengers.read(), delete_result.protected, "protected")


def upsert_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest change per booking and return all bookings with that change's id as `last_change_id`."""
    warehouse = working_copy(spark, data_dir, PASSENGERS)
    latest_changes = maintenance.upsert_passengers(
        warehouse, load(spark, data_dir, PASSENGER_CHANGES)
    )
    last_change_ids = latest_changes.select(
        "passenger_id", F.col("change_id").alias("last_change_id")
    )
    return warehouse.read(PASSENGERS).join(last_change_ids, "passenger_id", "left")


def maintain_monthly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply changes in quarterly batches and count added, removed and changed bookings per rewritten travel month."""
    warehouse = Warehouse.temporary(spark)
    monthly_bookings.store_by_month(warehouse, load(spark, data_dir, PASSENGERS))
    return monthly_bookings.apply_in_batches(
        warehouse, load(spark, data_dir, PASSENGER_CHANGES), expire=True
    )


def replay_passenger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log in order and return each affected booking's final state and applied/rejected counts."""
    warehouse = working_copy(spark, data_dir, PASSENGERS)
    change_outcomes = maintenance.replay_changes(
        warehouse, load(spark, data_dir, PASSENGER_CHANGES)
    )
    return summarize_replay(change_outcomes, warehouse.read(PASSENGERS))


def cancel_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seats released by deleted bookings, and whether another reservation still holds each one."""
    warehouse = working_copy(spark, data_dir, PASSENGERS, RESERVATIONS, CHECKINS, SEATS)
    return maintenance.cancel_bookings(
        warehouse, load(spark, data_dir, PASSENGER_CHANGES)
    )


def run_sql_script(
    spark: SparkSession, data_dir: str, statements: tuple[str, ...] = CHECKIN_CLEANUP
) -> DataFrame:
    """Run SQL queries and DML on seats, reservations and check-ins, and report each statement's outcome."""
    tables = (SEATS, RESERVATIONS, CHECKINS)
    return sql.build_statement_report(
        spark,
        sql.run_statements(working_copy(spark, data_dir, *tables), tables, statements),
    )


def enforce_column_limits(
    spark: SparkSession, data_dir: str, statements: tuple[str, ...] = BORDERLINE_CHANGES
) -> DataFrame:
    """Report whether each change to seats or passengers satisfies the column limits, and the resulting table size."""
    tables = (SEATS, PASSENGERS, BOOKING_FEED)
    return sql.audit_changes(working_copy(spark, data_dir, *tables), tables, statements)
