"""Queries that repair data quality issues in the operational tables."""

from pyspark.sql import DataFrame, SparkSession

from seatloom.plans import repair_job, repairs
from seatloom.schema import CHECKINS, FLIGHTS, PASSENGERS, RESERVATIONS, SEATS
from seatloom.scratch import scratch_path
from seatloom.sources.datasets import load, working_copy


def merge_repeated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flights and count the merged duplicates and referencing rows for each surviving flight."""
    return repairs.merge_duplicate_flights(
        working_copy(spark, data_dir, FLIGHTS, SEATS, RESERVATIONS, CHECKINS)
    )


def merge_repeated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bookings and count the merged duplicates and referencing rows for each surviving booking."""
    return repairs.merge_duplicate_bookings(
        working_copy(spark, data_dir, PASSENGERS, RESERVATIONS, CHECKINS)
    )


def reseat_double_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve double-booked seats and return each displaced reservation with its new seat in the same cabin."""
    return repairs.reseat_double_sales(
        working_copy(spark, data_dir, SEATS, RESERVATIONS)
    )


def relink_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the check-in table with one row per reservation ID that has non-null booking and flight IDs."""
    return repairs.relink_checkins(
        working_copy(spark, data_dir, CHECKINS), load(spark, data_dir, RESERVATIONS)
    )


def repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full repair job and return each reservation's outcome with its final booking, flight and seat."""
    return repair_job.run_repair_job(
        spark, data_dir, scratch_path(spark, "repaired")
    ).read(repair_job.REPAIR_OUTCOMES)
