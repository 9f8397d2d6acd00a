"""Exact and approximate reports on demand, sales and the route network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.functions.columns import all_not_null
from seatloom.operators import graphs, profiling, reports, sketches
from seatloom.schema import (
    BOOKED_FLIGHT_KEY,
    CHECKINS,
    FLIGHTS,
    PASSENGERS,
    RESERVATIONS,
    SEAT_EXPORT,
    SEATS,
)
from seatloom.sources.datasets import load, load_all
from seatloom.sources.warehouse import Warehouse

PREVIEW_ROWS = 10
TOP_ROUTES = 10
BOOKING_TIME_PERCENTS = (10, 25, 50, 75, 90, 99)
HEAVY_FLIGHT_SHARE = 0.01


def preview_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten reservations with the lowest IDs to spot-check a completed load."""
    return profiling.preview(load(spark, data_dir, RESERVATIONS), PREVIEW_ROWS)


def preview_reserved_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten reserved seats in the wide table, skipping unreserved seats as their rows are sparse."""
    return profiling.preview(
        load(spark, data_dir, SEAT_EXPORT).filter("is_reserved"), PREVIEW_ROWS
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each operational table, along with reserved seats and completed check-ins."""
    tables = load_all(
        spark, data_dir, PASSENGERS, FLIGHTS, SEATS, RESERVATIONS, CHECKINS
    )
    return profiling.row_counts(
        tables, {SEATS.name: F.col("is_reserved"), CHECKINS.name: F.col("check_in")}
    )


def cabin_load_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stated capacity, actual seat count, seats sold and load factor per flight and cabin."""
    return reports.cabin_load_factors(
        *load_all(spark, data_dir, FLIGHTS, SEATS, RESERVATIONS).values()
    )


def flight_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each flight's passenger manifest in cabin order, partitioned by travel date."""
    manifests = reports.flight_manifests(
        *load_all(spark, data_dir, RESERVATIONS, FLIGHTS, PASSENGERS, CHECKINS).values()
    )
    return Warehouse.temporary(spark).publish(
        "manifests", manifests, "travel_date", order_by=["flight_id", "line_no"]
    )


def route_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up flights, bookings, requested seats and overselling per route, per origin and overall."""
    return reports.route_demand(load(spark, data_dir, PASSENGERS))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by requested seats for each travel month."""
    return reports.top_routes(load(spark, data_dir, PASSENGERS), TOP_ROUTES)


def checkin_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the check-in rate per origin and travel month."""
    return reports.checkin_rates(
        load(spark, data_dir, CHECKINS), load(spark, data_dir, FLIGHTS)
    )


def route_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leg count and first stop of the shortest path from each airport to every reachable airport."""
    return graphs.find_shortest_trips(load(spark, data_dir, FLIGHTS))


def approx_route_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct traveller count per route, per origin and overall."""
    return sketches.estimate_route_travellers(load(spark, data_dir, PASSENGERS))


def approx_booking_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate booking time percentiles per origin; booking time determines allocation priority."""
    estimates = sketches.approx_quantiles(
        load(spark, data_dir, PASSENGERS),
        "source",
        "booking_secs",
        BOOKING_TIME_PERCENTS,
    )
    return estimates.withColumnsRenamed(
        {"n_rows": "n_bookings", "estimate": "approx_secs"}
    )


def approx_heavy_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter flights that account for at least 1% of all bookings."""
    bookings = load(spark, data_dir, PASSENGERS).filter(all_not_null(BOOKED_FLIGHT_KEY))
    heavy_hitters = sketches.find_heavy_hitters(
        bookings, BOOKED_FLIGHT_KEY, HEAVY_FLIGHT_SHARE
    )
    return heavy_hitters.withColumnRenamed("n_rows", "approx_bookings")
