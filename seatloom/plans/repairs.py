"""Repair jobs for audit findings: duplicate rows, double-booked seats, and check-ins with incorrect ids.

All jobs are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.operators.constraints import find_duplicates
from seatloom.operators.inventory import build_flight_lookup, rank_seats, unsold_seats
from seatloom.operators.ordering import number_rows
from seatloom.operators.relational import lookup, union_all
from seatloom.plans.maintenance import mark_reserved_seats
from seatloom.plans.table_changes import append_missing
from seatloom.schema import (
    BOOKED_FLIGHT_KEY,
    CHECKINS,
    FLIGHTS,
    FOREIGN_KEYS,
    PASSENGERS,
    SEAT_KEY,
    RESERVATIONS,
    SEATS,
    STORED_FLIGHT_KEY,
    TableSpec,
)
from seatloom.scratch import materialize
from seatloom.session import map_concurrently
from seatloom.sources.warehouse import Warehouse


def merge_duplicate_flights(warehouse: Warehouse) -> DataFrame:
    """Deduplicate flights by route and date, keeping the highest id. See `merge_rows` for details."""
    survivors = build_flight_lookup(warehouse.read(FLIGHTS)).select(
        *BOOKED_FLIGHT_KEY, "flight_id"
    )
    joined = lookup(
        warehouse.read(FLIGHTS),
        survivors.toDF(*STORED_FLIGHT_KEY, "survivor"),
        STORED_FLIGHT_KEY,
    )
    return merge_rows(warehouse, FLIGHTS, joined.filter("flight_id <> survivor"))


def merge_duplicate_bookings(warehouse: Warehouse) -> DataFrame:
    """Deduplicate bookings that match on all ten fields, keeping the lowest id. See `merge_rows` for details."""
    duplicates = find_duplicates(warehouse.read(PASSENGERS), PASSENGERS.key)
    return merge_rows(
        warehouse, PASSENGERS, duplicates.withColumnRenamed("original_id", "survivor")
    )


def merge_rows(
    warehouse: Warehouse, parent: TableSpec, duplicates: DataFrame
) -> DataFrame:
    """Repoint foreign keys from each duplicate to its `survivor`, then delete `duplicates` from the parent table.

    Returns one row per remaining key with the number of duplicates merged into it (`n_merged`), the number of
    referencing rows in each child table, and how many of those were repointed.
    """
    key = parent.key
    duplicates = materialize(duplicates.select(key, "survivor"))
    children = {
        child: lookup(warehouse.read(child), duplicates, [key], "left").withColumn(
            key, F.coalesce("survivor", key)
        )
        for child, referenced in FOREIGN_KEYS
        if referenced == parent
    }
    if not duplicates.isEmpty():
        map_concurrently(
            warehouse.spark,
            lambda child: warehouse.table(child).replace(children[child]),
            children,
        )
        warehouse.table(parent).replace(
            warehouse.read(parent).join(duplicates, key, "left_anti")
        )

    references = {"merged": duplicates.select(F.col("survivor").alias(key))}
    references |= {
        child.name: df.select(key, "survivor") for child, df in children.items()
    }
    counts = (
        union_all(df.withColumn(kind, F.lit(True)) for kind, df in references.items())
        .groupBy(key)
        .agg(
            *(F.count(kind).alias(f"n_{kind}") for kind in references),
            F.count("survivor").alias("n_repointed"),
        )
    )
    return warehouse.read(parent).select(key).join(counts, key, "left").fillna(0)


def reseat_double_sales(warehouse: Warehouse) -> DataFrame:
    """Keep the earliest reservation for each seat and reassign later ones to unsold seats in the same cabin.

    Returns the later reservations with their `new_seat_number`, which is null if the cabin is full.
    """
    reservations = warehouse.table(RESERVATIONS)
    cabin_key = ["flight_id", "seat_class"]
    current = reservations.read()
    sales = current.groupBy(SEAT_KEY).agg(
        F.min("reservation_id").alias("first_sale"), F.count("*").alias("n_sales")
    )
    displaced = materialize(
        lookup(current, sales.filter("n_sales > 1"), SEAT_KEY).filter(
            "reservation_id > first_sale"
        )
    )

    cabin_seats = lookup(
        warehouse.read(SEATS),
        displaced.select(cabin_key).distinct(),
        cabin_key,
        "left_semi",
    )
    available = rank_seats(
        materialize(unsold_seats(cabin_seats, current))
    ).withColumnRenamed("seat_number", "new_seat_number")
    reassignments = materialize(
        number_rows(displaced, "seat_rank", ["reservation_id"], cabin_key)
        .join(available, [*cabin_key, "seat_rank"], "left")
        .select(*RESERVATIONS.columns, "new_seat_number")
    )
    reseated = reassignments.filter(F.isnotnull("new_seat_number"))
    if not reseated.isEmpty():
        joined = current.join(
            reseated.select("reservation_id", "new_seat_number"),
            "reservation_id",
            "left",
        )
        reservations.replace(
            joined.withColumn(
                "seat_number", F.coalesce("new_seat_number", "seat_number")
            )
        )
        mark_reserved_seats(
            warehouse, reseated.withColumn("seat_number", F.col("new_seat_number"))
        )
    return reassignments


def relink_checkins(warehouse: Warehouse, reservations: DataFrame) -> DataFrame:
    """Rebuild the check-in table with exactly one row per reservation id that has a booking and a flight.

    Check-ins with an incorrect id are reassigned, in id order, to unmatched reservations of the same booking and
    flight. Reservations that remain unmatched are marked as not checked in, and remaining check-ins are appended to
    `surplus_checkins`. Returns the rebuilt rows, each with its `former_id`.
    """
    checkins = warehouse.table(CHECKINS)
    rebuilt, surplus = pair_checkins(checkins.read(), reservations)
    append_missing(
        warehouse.table(TableSpec("surplus_checkins", CHECKINS.fields)), surplus
    )
    checkins.replace(rebuilt)
    return rebuilt


def pair_checkins(
    checkins: DataFrame, reservations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rebuilt and surplus check-ins for `relink_checkins` without writing them to the warehouse."""
    booking_key = ["passenger_id", "flight_id"]
    join_key = ["reservation_id", *booking_key]
    existing = checkins.withColumn("former_id", F.col("reservation_id"))
    expected = reservations.select(join_key).dropna()

    def rank_unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
        return number_rows(
            materialize(left.join(right, join_key, "left_anti")),
            "turn",
            ["reservation_id"],
            booking_key,
        )

    orphans = rank_unmatched(existing, expected).drop("reservation_id")
    joined = materialize(
        rank_unmatched(expected, existing).join(orphans, [*booking_key, "turn"], "full")
    )
    surplus = joined.filter(F.isnull("reservation_id")).withColumn(
        "reservation_id", F.col("former_id")
    )
    relinked = (
        joined.filter(F.isnotnull("reservation_id"))
        .fillna({"check_in": False})
        .drop("turn")
    )
    return existing.join(expected, join_key, "left_semi").unionByName(relinked), surplus
