"""Demand, sales and check-in reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatloom.cabins import STANDARD_LAYOUT, Layout
from seatloom.functions.columns import sum_columns, all_not_null
from seatloom.functions.seats import label_order, per_cabin
from seatloom.operators.allocation import (
    explode_by_cabin,
    build_seat_requests,
    allocated_seat_columns,
)
from seatloom.operators.inventory import match_flights
from seatloom.operators.ordering import number_rows
from seatloom.operators.relational import flag_members, lookup, union_all
from seatloom.schema import BOOKED_FLIGHT_KEY, SEAT_KEY
from seatloom.scratch import materialize


def class_changes(allocation: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Count bookings and seats per route, requested class and assigned class, labeling upgrades and downgrades."""
    requested, assigned = (
        F.array_position(F.lit(layout.classes), F.col(name))
        for name in ("requested_class", "seat_class")
    )
    direction = (
        F.when(assigned > requested, "up")
        .when(assigned < requested, "down")
        .otherwise("same")
    )
    return (
        explode_by_cabin(allocation, layout)
        .groupBy("source", "dest", "requested_class", "seat_class")
        .agg(
            direction.alias("direction"),
            F.count("*").alias("n_bookings"),
            F.sum("n_seats").alias("n_seats"),
        )
    )


def flight_demand(bookings: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Count the bookings eligible for allocation and their requested seats per booked flight."""
    return (
        build_seat_requests(bookings, layout)
        .groupBy(*BOOKED_FLIGHT_KEY)
        .agg(F.count("*").alias("n_bookings"), F.sum("npass").alias("seats_wanted"))
    )


def flight_sales(
    flights: DataFrame,
    bookings: DataFrame,
    allocation: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Count bookings, seats sold per class and requested seats left unallocated for each flight in `flights`."""
    sold_cols = [f"sold_{name}" for name in layout.classes]
    demand = match_flights(flight_demand(bookings, layout), flights).select(
        "flight_id", "n_bookings", "seats_wanted"
    )
    sales = (
        allocation.groupBy("flight_id")
        .sum(*allocated_seat_columns(layout))
        .toDF("flight_id", *sold_cols)
    )
    totals = (
        flights.select("flight_id")
        .join(demand, "flight_id", "left")
        .join(sales, "flight_id", "left")
        .fillna(0)
    )
    n_unseated = F.col("seats_wanted") - sum_columns(map(F.col, sold_cols))
    return totals.select(
        "flight_id", "n_bookings", *sold_cols, n_unseated.alias("n_unseated")
    )


def roll_up_routes(routes: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate per route, per origin and overall, with a `level` column. Empty input yields an all-zero total."""
    level = (
        F.when(F.grouping("source") == 1, "total")
        .when(F.grouping("dest") == 1, "origin")
        .otherwise("route")
    )
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    rollup = routes.rollup("source", "dest").agg(level.alias("level"), *aggregates)
    default_total = routes.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("level")
    )
    return (
        union_all([rollup, default_total])
        .groupBy("level", "source", "dest")
        .agg(*(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in measures))
    )


def route_demand(bookings: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Report demand and overselling per route, per origin and overall. Spare seats are not netted across flights."""
    seats_denied = F.greatest(F.col("seats_wanted") - layout.seats, F.lit(0))
    return roll_up_routes(
        flight_demand(bookings, layout),
        n_flights=F.count("*"),
        n_bookings=F.sum("n_bookings"),
        seats_wanted=F.sum("seats_wanted"),
        n_oversold=F.count_if(seats_denied > 0),
        seats_denied=F.sum(seats_denied),
    )


def top_routes(bookings: DataFrame, n: int) -> DataFrame:
    """Return the top `n` routes by requested seats for each travel month, with their share of the monthly total."""
    demand = (
        bookings.filter(all_not_null(BOOKED_FLIGHT_KEY) & (F.col("npass") > 0))
        .groupBy(
            F.trunc("travel_date", "month").alias("travel_month"), "source", "dest"
        )
        .agg(F.sum("npass").alias("seats_wanted"))
    )
    # Aggregate monthly totals separately so that Spark can limit each task to `n` routes before ranking.
    monthly_totals = demand.groupBy("travel_month").agg(
        F.sum("seats_wanted").alias("month_total")
    )
    rank_window = Window.partitionBy("travel_month").orderBy(
        F.desc("seats_wanted"), "source", "dest"
    )
    top_n = demand.withColumn("route_rank", F.row_number().over(rank_window)).filter(
        F.col("route_rank") <= n
    )
    share = (F.col("seats_wanted") / F.col("month_total")).alias("share")
    ranked = top_n.join(monthly_totals, "travel_month")
    return ranked.select(
        "travel_month", "route_rank", "source", "dest", "seats_wanted", share
    )


def cabin_load_factors(
    flights: DataFrame,
    seats: DataFrame,
    reservations: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Report stated capacity, distinct seats, reserved seats and load factor per flight and class."""
    capacities = flights.select(
        "flight_id",
        *(F.col(f"{name}_class_seats").alias(name) for name in layout.classes),
    )
    cabins = capacities.unpivot(
        "flight_id", layout.classes, "seat_class", "stated_capacity"
    )
    seat_flags = union_all(
        [
            seats.select(*SEAT_KEY, F.lit(True).alias("exists")),
            reservations.select(*SEAT_KEY, F.lit(True).alias("sold")),
        ]
    )
    counts = (
        seat_flags.filter(all_not_null(SEAT_KEY))
        .groupBy(*SEAT_KEY)
        .agg(F.max("exists").alias("exists"), F.max("sold").alias("sold"))
        .filter(F.col("exists"))
        .groupBy("flight_id", "seat_class")
        .agg(F.count("*").alias("n_seats"), F.count("sold").alias("n_sold"))
    )
    return (
        cabins.join(counts, ["flight_id", "seat_class"], "left")
        .fillna(0, ["n_seats", "n_sold"])
        .withColumns(
            {
                "load_factor": F.try_divide("n_sold", "n_seats"),
                "capacity_gap": F.col("stated_capacity") - F.col("n_seats"),
            }
        )
    )


def flight_manifests(
    reservations: DataFrame,
    flights: DataFrame,
    bookings: DataFrame,
    checkins: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """List each flight's reserved seats with passenger name and check-in status, numbered front to back as `line_no`."""
    checked_in = checkins.filter("check_in").select(
        "reservation_id", "passenger_id", "flight_id"
    )
    with_dates = lookup(
        reservations, flights.select("flight_id", "travel_date"), ["flight_id"]
    )
    passenger_names = bookings.select("passenger_id", "firstname", "lastname")
    with_names = lookup(
        with_dates, passenger_names, ["passenger_id"], keys_from=reservations
    )
    manifest = materialize(flag_members(with_names, checked_in, "checked_in"))

    cabin_no = F.coalesce(
        per_cabin(F.col("seat_class"), layout, layout.cabins.index),
        F.lit(len(layout.cabins)),
    )
    with_sort_keys = manifest.withColumns(
        {"cabin_no": cabin_no, "seat_order": label_order(F.col("seat_number"))}
    )
    return number_rows(
        with_sort_keys,
        "line_no",
        ["cabin_no", "seat_order", "reservation_id"],
        ["flight_id"],
    ).select(
        "flight_id",
        F.col("line_no").cast("int"),
        "travel_date",
        "reservation_id",
        "passenger_id",
        "seat_class",
        "seat_number",
        "firstname",
        "lastname",
        "checked_in",
    )


def checkin_rates(checkins: DataFrame, flights: DataFrame) -> DataFrame:
    """Report row count, check-in rate and check-ins before or after the travel date, per origin and travel month."""
    daily_counts = checkins.groupBy("flight_id", "check_in_date").agg(
        F.count("*").alias("n"), F.count_if("check_in").alias("n_in")
    )

    def count_checkins(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("n_in")).otherwise(0))

    return (
        daily_counts.join(flights, "flight_id")
        .groupBy("origin", F.trunc("travel_date", "month").alias("travel_month"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("n_in").alias("n_checked_in"),
            (F.sum("n_in") / F.sum("n")).alias("checkin_rate"),
            count_checkins("check_in_date < travel_date").alias("n_early"),
            count_checkins("check_in_date > travel_date").alias("n_late"),
        )
    )
