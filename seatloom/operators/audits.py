"""Reconciliation checks between the operational tables. Each side is aggregated before the join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import all_not_null
from seatloom.functions.text import ascii_upper
from seatloom.operators.relational import flag_members, lookup, union_all
from seatloom.schema import SEAT_KEY


def find_unknown_airports(bookings: DataFrame, airports: DataFrame) -> DataFrame:
    """Return booked airport codes missing from `airports`, with usage counts and an uppercase `suggestion`."""
    endpoints = bookings.select(
        F.posexplode(F.array("source", "dest")).alias("end", "code")
    ).dropna()
    code_counts = endpoints.groupBy("code").agg(
        F.count_if(F.col("end") == 0).alias("n_as_source"),
        F.count_if(F.col("end") == 1).alias("n_as_dest"),
    )
    unknown_codes = code_counts.join(
        airports.select(F.col("iata_code").alias("code")), "code", "left_anti"
    )
    suggestions = airports.select(F.col("iata_code").alias("suggestion"))
    return unknown_codes.join(
        suggestions, ascii_upper("code") == F.col("suggestion"), "left"
    )


def find_seat_conflicts(seats: DataFrame, reservations: DataFrame) -> DataFrame:
    """Return the seats on which inventory and reservations disagree, each with its most severe `problem`.

    no_such_seat: sold, but not in the inventory. sold_twice: multiple reservations. not_flagged: sold, but
    marked as free. flagged_by_label: unsold but marked as reserved, with the same seat number sold in another class.
    flagged_unsold: marked as reserved for no apparent reason.
    """
    sales = reservations.select(*SEAT_KEY, F.lit(True).alias("is_sale"))
    combined = union_all([seats.select(*SEAT_KEY, "is_reserved"), sales]).filter(
        all_not_null(SEAT_KEY)
    )
    seat_counts = combined.groupBy(*SEAT_KEY).agg(
        F.count_if(F.isnull("is_sale")).alias("n_seat_rows"),
        F.count("is_sale").alias("n_reservations"),
        (F.count_if("is_reserved") > 0).alias("flagged"),
    )
    label_key = ["flight_id", "seat_number"]
    sold_labels = (
        sales.filter(all_not_null(SEAT_KEY))
        .select(*label_key, F.lit(True).alias("label_sold"))
        .distinct()
    )
    conflicts = seat_counts.filter(
        F.col("n_reservations") != F.col("flagged").cast("int")
    )
    problem = (
        F.when(F.col("n_seat_rows") == 0, "no_such_seat")
        .when(F.col("n_reservations") > 1, "sold_twice")
        .when(F.col("n_reservations") == 1, "not_flagged")
        .when(F.col("label_sold"), "flagged_by_label")
        .otherwise("flagged_unsold")
    )
    return lookup(conflicts, sold_labels, label_key, "left", keys_from=seats).select(
        *SEAT_KEY, "n_seat_rows", "n_reservations", problem.alias("problem")
    )


def link_checkins(checkins: DataFrame, reservations: DataFrame) -> DataFrame:
    """Add `linked`: whether a reservation matches on reservation ID, passenger and flight. Supports streaming."""
    return flag_members(
        checkins,
        reservations.select("reservation_id", "passenger_id", "flight_id"),
        "linked",
    )


def reconcile_checkins(checkins: DataFrame, reservations: DataFrame) -> DataFrame:
    """Reconcile check-ins with reservations per passenger and flight: missing, surplus, misnumbered or ok."""
    party_key = ["passenger_id", "flight_id"]
    combined = union_all(
        [
            link_checkins(checkins, reservations).select(*party_key, "linked"),
            reservations.select(party_key),
        ]
    )
    counts = (
        combined.filter(all_not_null(party_key))
        .groupBy(*party_key)
        .agg(
            F.count_if(F.isnull("linked")).alias("n_reservations"),
            F.count("linked").alias("n_checkins"),
            F.count_if("linked").alias("n_linked"),
        )
    )
    status = (
        F.when(F.col("n_checkins") < F.col("n_reservations"), "missing")
        .when(F.col("n_checkins") > F.col("n_reservations"), "surplus")
        .when(F.col("n_linked") < F.col("n_checkins"), "misnumbered")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)


def audit_booking_fulfilment(bookings: DataFrame, reservations: DataFrame) -> DataFrame:
    """Count each booking's reserved seats and classes, and add `status`: invalid, unseated, short, full or excess."""
    reserved = reservations.groupBy(
        "passenger_id", F.lower("seat_class").alias("seat_class")
    ).count()
    requests = bookings.select(
        "passenger_id", "npass", F.lower("requested_class").alias("requested_class")
    )
    requested_class_seats = F.when(
        F.col("seat_class") == F.col("requested_class"), F.col("count")
    )
    totals = (
        requests.join(reserved, "passenger_id", "left")
        .groupBy("passenger_id", "npass")
        .agg(
            F.sum("count").alias("n_seats"),
            F.count("seat_class").alias("n_classes"),
            F.sum(requested_class_seats).alias("n_in_requested"),
        )
        .fillna(0, ["n_seats", "n_in_requested"])
    )
    status = (
        F.when(F.isnull("npass") | (F.col("npass") < 1), "invalid")
        .when(F.col("n_seats") == 0, "unseated")
        .when(F.col("n_seats") < F.col("npass"), "short")
        .when(F.col("n_seats") == F.col("npass"), "full")
        .otherwise("excess")
    )
    return totals.withColumn("status", status)
