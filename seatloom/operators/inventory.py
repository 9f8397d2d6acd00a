"""Derive flights and seats from bookings, and track seat availability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.cabins import STANDARD_LAYOUT, Layout
from seatloom.functions.columns import all_not_null, is_true
from seatloom.operators.ordering import number_rows, add_running_totals
from seatloom.operators.relational import lookup, lookup_null_safe
from seatloom.schema import BOOKED_FLIGHT_KEY, SEAT_KEY, STORED_FLIGHT_KEY
from seatloom.scratch import materialize
from seatloom.task_sizes import current_partitions


def booked_flights(bookings: DataFrame) -> DataFrame:
    """Return the distinct (origin, destination, travel_date) keys in `bookings`, excluding keys with nulls."""
    return (
        bookings.select(*BOOKED_FLIGHT_KEY)
        .filter(all_not_null(BOOKED_FLIGHT_KEY))
        .distinct()
        .toDF(*STORED_FLIGHT_KEY)
    )


def assign_flight_ids(flights: DataFrame, after: int = 0) -> DataFrame:
    """Assign distinct flights a sequential `flight_id` from `after` + 1, ordered by origin, destination and date."""
    return number_rows(
        materialize(flights), "flight_id", STORED_FLIGHT_KEY, after=after
    ).select("flight_id", *STORED_FLIGHT_KEY)


def derive_flights(bookings: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Build the flights table from `bookings`, with cabin capacities from `layout`."""
    capacities = {
        f"{cabin.name}_class_seats": F.lit(cabin.seats) for cabin in layout.cabins
    }
    return assign_flight_ids(booked_flights(bookings)).withColumns(capacities)


def build_flight_lookup(flights: DataFrame) -> DataFrame:
    """Build a lookup table from (source, dest, travel_date) to `flight_id`.

    Flights are deduplicated by keeping the highest `flight_id`. `n_candidates` is the number of stored rows per key.
    """
    key_columns = [
        F.col(stored).alias(booked)
        for stored, booked in zip(STORED_FLIGHT_KEY, BOOKED_FLIGHT_KEY)
    ]
    return (
        flights.filter(all_not_null(STORED_FLIGHT_KEY))
        .groupBy(*key_columns)
        .agg(F.max("flight_id").alias("flight_id"), F.count("*").alias("n_candidates"))
    )


def match_flights(
    bookings: DataFrame, flights: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join bookings to their flights, adding `flight_id` and `n_candidates`. See `build_flight_lookup`."""
    return lookup(bookings, build_flight_lookup(flights), BOOKED_FLIGHT_KEY, how)


def vacancies_from_capacity(
    flights: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return deduplicated flights with their capacity as `left_<class>`, using `layout` where capacity is null."""
    capacities = [
        F.greatest(
            F.coalesce(f"{cabin.name}_class_seats", F.lit(cabin.seats)), F.lit(0)
        )
        .cast("bigint")
        .alias(f"left_{cabin.name}")
        for cabin in layout.cabins
    ]
    return (
        build_flight_lookup(flights)
        .drop("n_candidates")
        .join(flights.select("flight_id", *capacities), "flight_id")
    )


def vacancies_from_seats(
    flights: DataFrame, free_seats: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return deduplicated flights that have `free_seats`, with the count per class as `left_<class>`."""
    counts = [
        F.count_if(F.col("seat_class") == name).alias(f"left_{name}")
        for name in layout.classes
    ]
    free_seat_counts = free_seats.groupBy("flight_id").agg(*counts)
    return (
        build_flight_lookup(flights)
        .drop("n_candidates")
        .join(free_seat_counts, "flight_id")
    )


def generate_seats(flights: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Generate every seat in `layout`, unreserved, for each flight. Seat IDs start at 1 if flight IDs do."""
    # Repartition first: each flight explodes into hundreds of rows, so the input splits would be far too coarse.
    flight_ids = flights.select("flight_id").repartition(
        current_partitions(flights.sparkSession), "flight_id"
    )
    seats = flight_ids.select(
        "flight_id", F.posexplode(_seat_plan(layout)).alias("position", "seat")
    )
    seat_id = (F.col("flight_id") - 1) * layout.seats + F.col("position") + 1
    return seats.select(
        seat_id.alias("seat_id"),
        "flight_id",
        "seat.*",
        F.lit(False).alias("is_reserved"),
    )


def generate_missing_seats(
    flights: DataFrame, seats: DataFrame, after: int, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Generate the `layout` seats missing from `seats`, with IDs from `after` + 1 ordered by flight and position."""
    seat_plan = _seat_plan(layout)
    positions = (
        seats.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(seat_plan))
        .select("pos", "col.*")
    )
    existing = (
        seats.join(F.broadcast(positions), ["seat_class", "seat_number"])
        .groupBy("flight_id")
        .agg(F.collect_set("pos").alias("present"))
    )
    missing = F.array_except(
        F.sequence(F.lit(0), F.lit(layout.seats - 1)), F.coalesce("present", F.array())
    )
    missing_by_flight = flights.join(existing, "flight_id", "left").select(
        "flight_id", missing.alias("absent")
    )
    offsets = add_running_totals(
        materialize(missing_by_flight), {"n_ahead": F.size("absent")}, ["flight_id"]
    )
    new_seats = offsets.select(
        "flight_id",
        "n_ahead",
        F.posexplode(F.transform("absent", lambda pos: seat_plan[pos])),
    )
    seat_id = F.col("n_ahead") + F.col("pos") + after + 1
    return new_seats.select(
        seat_id.alias("seat_id"),
        "flight_id",
        "col.*",
        F.lit(False).alias("is_reserved"),
    )


def flag_reserved(
    seats: DataFrame,
    reservations: DataFrame,
    any_class: bool = False,
    all_distinct: bool = False,
) -> DataFrame:
    """Set `is_reserved` on seats that match a reservation and add `changed`. Unmatched seats keep their flag.

    With `any_class`, a reservation matches its seat number in every class, as in some legacy systems.
    Set `all_distinct` when the seats are known to be unique to skip hot key detection.
    """
    join_keys = ["flight_id", "seat_number"] if any_class else SEAT_KEY
    sold = reservations.select(*join_keys).distinct().withColumn("_sold", F.lit(True))
    flags = {
        "changed": is_true(F.col("_sold")) & ~is_true(F.col("is_reserved")),
        "is_reserved": F.coalesce("_sold", "is_reserved"),
    }
    joined = (
        seats.join(sold, join_keys, "left")
        if all_distinct
        else lookup(seats, sold, join_keys, "left")
    )
    return joined.withColumns(flags).select(*seats.columns, "changed")


def unsold_seats(seats: DataFrame, reservations: DataFrame) -> DataFrame:
    """Return seats that are flagged free and have no reservation, deduplicated by keeping the lowest `seat_id`."""
    free_seats = seats.filter(~F.col("is_reserved") & all_not_null(SEAT_KEY))
    distinct_seats = free_seats.groupBy(*SEAT_KEY).agg(
        F.min("seat_id").alias("seat_id")
    )
    return distinct_seats.join(
        reservations.select(*SEAT_KEY).distinct(), SEAT_KEY, "left_anti"
    )


def rank_seats(seats: DataFrame) -> DataFrame:
    """Add `seat_rank`, the allocation order of seats within each flight and class."""
    return number_rows(seats, "seat_rank", ["seat_id"], ["flight_id", "seat_class"])


def free_seat_queue(seats: DataFrame) -> DataFrame:
    """Return seats flagged free, with their `seat_rank` and their cabin's free seat count as `n_free`."""
    cabin_key = ["flight_id", "seat_class"]
    free_seats = seats.filter(~F.col("is_reserved")).select("seat_id", *SEAT_KEY)
    free_seat_counts = free_seats.groupBy(*cabin_key).agg(F.count("*").alias("n_free"))
    return lookup_null_safe(rank_seats(free_seats), free_seat_counts, cabin_key)


def _seat_plan(layout: Layout) -> Column:
    """Build an array literal of every (seat_class, seat_number) in `layout`, ordered front to back."""
    seat_structs = ", ".join(
        f"named_struct('seat_class', {cabin.name!r}, 'seat_number', '{row}{letter}')"
        for cabin in layout.cabins
        for row in range(1, cabin.rows + 1)
        for letter in cabin.letters
    )
    return F.expr(f"array({seat_structs})")
