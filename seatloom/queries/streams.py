"""Queries that run each streaming job as a backfill, replaying a full table in several batches."""

from pyspark.sql import DataFrame, SparkSession

from seatloom.operators.wide_table import DECLARED_DEPENDENCIES
from seatloom.schema import (
    BOOKING_FEED,
    BOOKING_WORKBOOKS,
    CHECKINS,
    FLIGHTS,
    PASSENGER_CHANGES,
    PASSENGERS,
    RESERVATIONS,
    SEAT_EXPORT,
)
from seatloom.sources.datasets import load
from seatloom.sources.warehouse import Warehouse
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


def stream_load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed record eligible for allocation into a typed table exactly once and return the table."""
    return replay_rows(
        BookingLoader(Warehouse.temporary(spark)), load(spark, data_dir, BOOKING_FEED)
    )


def stream_flight_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed by flight into demand per class, first and last booking times and an oversold flag."""
    return replay_rows(
        FlightDemand(Warehouse.temporary(spark)), load(spark, data_dir, BOOKING_FEED)
    )


def stream_booking_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and requested seats per origin over seven-day sliding windows on `sent_at`."""
    return replay_rows(
        BookingWindows(Warehouse.temporary(spark)), load(spark, data_dir, BOOKING_FEED)
    )


def stream_seat_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate seats per class to each eligible feed record, reallocating when an earlier booking arrives late."""
    return replay_rows(
        SeatAllocator(Warehouse.temporary(spark)), load(spark, data_dir, BOOKING_FEED)
    )


def stream_sellout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first feed record at which demand exceeded capacity for each oversold cabin."""
    return replay_rows(
        SelloutAlerts(Warehouse.temporary(spark)), load(spark, data_dir, BOOKING_FEED)
    )


def stream_passenger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC stream to the bookings and return the final rows, each with its latest change timestamp."""
    job = PassengerMirror(Warehouse.temporary(spark), load(spark, data_dir, PASSENGERS))
    return replay_rows(job, load(spark, data_dir, PASSENGER_CHANGES))


def stream_checkin_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the checked-in and outstanding reservations per flight."""
    reservations = load(spark, data_dir, RESERVATIONS)
    flights = load(spark, data_dir, FLIGHTS)
    job = CheckinProgress(Warehouse.temporary(spark), reservations, flights)
    return replay_rows(job, load(spark, data_dir, CHECKINS))


def stream_dependency_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependency violations in the wide table: IDs with multiple values of a dependent attribute."""
    job = DependencyMonitor(Warehouse.temporary(spark), DECLARED_DEPENDENCIES)
    return replay_rows(job, load(spark, data_dir, SEAT_EXPORT))


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion log, which marks each incoming workbook as staged, duplicate, empty or malformed."""
    return replay_workbooks(
        WorkbookIntake(Warehouse.temporary(spark)),
        load(spark, data_dir, BOOKING_WORKBOOKS),
    )
