"""Repair job: rebuilds a corrupted dump into tables with consistent keys, references, seat flags and check-ins.

The input is never modified, and each table is written once. Removed rows are saved to `removed_<table>` with a
`reason`. The job is idempotent: running it on repaired tables changes nothing.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.cabins import STANDARD_LAYOUT, Layout
from seatloom.functions.columns import all_not_null
from seatloom.operators.constraints import (
    Rule,
    check_rules,
    find_duplicates,
    find_orphans,
)
from seatloom.operators.inventory import rank_seats
from seatloom.operators.ordering import number_rows
from seatloom.operators.relational import lookup, union_all
from seatloom.operators.screening import BloomFilter
from seatloom.plans.repairs import pair_checkins
from seatloom.plans.table_changes import KeyViolation
from seatloom.schema import (
    CHECKINS,
    FLIGHTS,
    FOREIGN_KEYS,
    PASSENGERS,
    SEAT_KEY,
    RESERVATIONS,
    SEATS,
    STORED_FLIGHT_KEY,
    TableSpec,
    fields,
)
from seatloom.scratch import materialize
from seatloom.session import map_concurrently
from seatloom.sources.datasets import load_all
from seatloom.sources.warehouse import Warehouse
from seatloom.task_sizes import limit_task_size

REPAIRED_TABLES = (PASSENGERS, FLIGHTS, SEATS, RESERVATIONS, CHECKINS)
REPAIR_OUTCOMES = TableSpec(
    "repair_outcomes",
    fields(
        reservation_id="bigint",
        outcome="string",
        passenger_id="bigint",
        flight_id="bigint",
        seat_id="bigint",
    ),
)
_CABIN = ["flight_id", "seat_class"]


def run_repair_job(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    database: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> Warehouse:
    """Repair the five operational tables in `tables_dir`, and return the warehouse at `output`.

    Deduplication keeps the highest ID for flights and the lowest ID for bookings and seats. A double-booked seat goes
    to its earliest reservation. `repair_outcomes` records each reservation's outcome: kept, moved (within its class),
    reclassed, cancelled (no seat available) or orphan (no matching booking or seat).
    """
    tables = load_all(spark, tables_dir, *REPAIRED_TABLES)
    warehouse = Warehouse(spark, output, database)
    # Exclude bookings from the size estimate, since few full booking rows are shuffled.
    with limit_task_size(
        *(tables[spec.name] for spec in (SEATS, RESERVATIONS, CHECKINS))
    ):
        _verify_constraints(warehouse.store_all(_build_repaired_tables(tables, layout)))
    return warehouse


def _build_repaired_tables(
    tables: Mapping[str, DataFrame], layout: Layout
) -> dict[str, DataFrame]:
    """Return the repaired tables, their removed rows and the reservation outcomes, keyed by output table name."""
    bookings, flights, seats, reservations, checkins = (
        tables[spec.name] for spec in REPAIRED_TABLES
    )
    spark = bookings.sparkSession
    max_flight_ids = flights.groupBy(STORED_FLIGHT_KEY).agg(
        F.max("flight_id").alias("survivor")
    )
    duplicates = {
        "flight_id": lookup(flights, max_flight_ids, STORED_FLIGHT_KEY).filter(
            "flight_id <> survivor"
        ),
        "passenger_id": find_duplicates(bookings, "passenger_id").withColumnRenamed(
            "original_id", "survivor"
        ),
    }
    duplicates = {
        key: materialize(df.select(key, "survivor")) for key, df in duplicates.items()
    }

    def remap_foreign_keys(df: DataFrame) -> DataFrame:
        original_df = df
        for key in duplicates.keys() & df.columns:
            df = lookup(df, duplicates[key], [key], "left", keys_from=original_df)
            df = df.withColumn(key, F.coalesce("survivor", key)).drop("survivor")
        return materialize(df)

    remapped_seats, remapped_reservations, remapped_checkins = map_concurrently(
        spark, remap_foreign_keys, [seats, reservations, checkins]
    )
    valid_seats = lookup(
        remapped_seats.filter(all_not_null(SEAT_KEY)),
        flights.select("flight_id"),
        ["flight_id"],
        "left_semi",
    )
    unique_seats = materialize(
        valid_seats.groupBy(SEAT_KEY).agg(F.min("seat_id").alias("seat_id"))
    )
    resolved = materialize(
        _resolve_reservations(remapped_reservations, bookings, unique_seats, layout)
    )
    seated_reservations = resolved.filter(F.isnotnull("seat_id"))
    matched_checkins, unmatched_checkins = pair_checkins(
        remapped_checkins, seated_reservations
    )

    repaired = {
        PASSENGERS: BloomFilter(duplicates["passenger_id"], "passenger_id").join(
            bookings, "left_anti"
        ),
        FLIGHTS: flights.join(duplicates["flight_id"], "flight_id", "left_anti"),
        SEATS: unique_seats.join(
            seated_reservations.select("seat_id", "outcome"), "seat_id", "left"
        ).withColumn("is_reserved", F.isnotnull("outcome")),
        RESERVATIONS: seated_reservations,
        CHECKINS: matched_checkins,
    }
    outcomes = reservations.select("reservation_id").join(
        resolved, "reservation_id", "left"
    )
    outcomes = outcomes.fillna({"outcome": "orphan"})
    removed_seats = seats.select("seat_id").join(unique_seats, "seat_id", "left_anti")
    removal_reasons = {
        PASSENGERS: duplicates["passenger_id"].selectExpr(
            "passenger_id", "'repeats ' || survivor"
        ),
        FLIGHTS: duplicates["flight_id"].selectExpr(
            "flight_id", "'repeats ' || survivor"
        ),
        SEATS: removed_seats.join(valid_seats, "seat_id", "left").selectExpr(
            "seat_id",
            "IF(flight_id IS NULL, 'lacks a flight, class or label', 'repeats a seat')",
        ),
        RESERVATIONS: outcomes.filter(F.isnull("seat_id")).select(
            "reservation_id", "outcome"
        ),
        CHECKINS: unmatched_checkins.selectExpr(
            "reservation_id", "'has no reservation'"
        ),
    }
    outputs = {
        spec.name: df.select(spec.columns)
        for spec, df in (repaired | {REPAIR_OUTCOMES: outcomes}).items()
    }

    def get_removed_rows(spec: TableSpec) -> tuple[str, DataFrame]:
        removed_keys = materialize(removal_reasons[spec].toDF(spec.key, "reason"))
        return f"removed_{spec.name}", BloomFilter(removed_keys, spec.key).join(
            tables[spec.name]
        )

    return outputs | dict(map_concurrently(spark, get_removed_rows, REPAIRED_TABLES))


def _resolve_reservations(
    reservations: DataFrame, bookings: DataFrame, seats: DataFrame, layout: Layout
) -> DataFrame:
    """Return the `outcome` and final seat of each non-orphan reservation. Cancelled rows have only an ID and outcome."""
    with_booking = lookup(
        reservations, bookings.select("passenger_id"), ["passenger_id"], "left_semi"
    )
    matched = materialize(lookup(with_booking, seats, SEAT_KEY, keys_from=reservations))
    earliest_per_seat = materialize(
        matched.groupBy("seat_id").agg(F.min("reservation_id").alias("reservation_id"))
    )
    displaced = materialize(
        matched.join(earliest_per_seat, "reservation_id", "left_anti")
    )
    unchanged = BloomFilter(displaced, "reservation_id").join(
        matched.dropna(subset="reservation_id"), "left_anti"
    )
    unchanged = unchanged.withColumn("outcome", F.lit("kept"))

    candidate_seats = lookup(
        seats, displaced.select("flight_id").distinct(), ["flight_id"], "left_semi"
    )
    reseated = _reseat(
        displaced,
        materialize(candidate_seats.join(earliest_per_seat, "seat_id", "left_anti")),
        layout,
    )
    outcome = F.when(F.col("seat_class") == F.col("own_class"), "moved").otherwise(
        "reclassed"
    )
    moved = (
        reseated.filter(F.isnotnull("seat_id"))
        .withColumn("outcome", outcome)
        .select(unchanged.columns)
    )
    cancelled = reseated.filter(F.isnull("seat_id")).select(
        "reservation_id", F.lit("cancelled").alias("outcome")
    )
    return union_all([unchanged, moved, cancelled])


def _reseat(displaced: DataFrame, free_seats: DataFrame, layout: Layout) -> DataFrame:
    """Assign each reservation, in ID order, the lowest free seat in its class, or else in the highest available class.

    Uses deferred acceptance (Gale-Shapley) to avoid processing each flight sequentially. All reservations propose to
    their first choice in parallel, each cabin tentatively accepts the lowest IDs it has seats for, and rejected
    reservations propose to their next choice. Because all cabins share one priority order, the result is identical to
    sequential assignment, and the number of iterations depends only on the number of classes.
    """
    ranked_seats = materialize(rank_seats(free_seats))
    choices = F.array_distinct(
        F.array_prepend(F.lit(layout.classes[::-1]), F.col("seat_class"))
    )
    original_class = F.col("seat_class").alias("own_class")
    requests = displaced.select(
        "reservation_id",
        "passenger_id",
        "flight_id",
        original_class,
        choices.alias("choices"),
    )
    should_retry = F.isnull("seat_id") & (F.size("choices") > 1)
    while True:
        proposals = requests.withColumn("seat_class", F.col("choices")[0])
        ranked_proposals = number_rows(
            proposals, "seat_rank", ["reservation_id"], _CABIN
        )
        assignments = materialize(
            ranked_proposals.join(ranked_seats, [*_CABIN, "seat_rank"], "left")
        )
        if assignments.filter(should_retry).isEmpty():
            return assignments
        remaining_choices = F.when(
            should_retry, F.slice("choices", 2, F.size("choices"))
        ).otherwise(F.col("choices"))
        requests = assignments.withColumn("choices", remaining_choices).select(
            requests.columns
        )


def _verify_constraints(tables: Mapping[str, DataFrame]) -> None:
    """Raise KeyViolation if the stored tables violate a primary or foreign key, or if a seat is double-booked."""
    rules = [Rule(spec.name, "primary_key", [spec.key]) for spec in REPAIRED_TABLES]
    failed_rules = check_rules(
        tables, [*rules, Rule(RESERVATIONS.name, "seat", SEAT_KEY)]
    ).filter("NOT passes")
    orphans = (
        find_orphans(tables, FOREIGN_KEYS)
        .select("table_name", "column_name")
        .distinct()
    )
    if (
        violations := failed_rules.select("table_name", "rule_name")
        .union(orphans)
        .collect()
    ):
        raise KeyViolation(
            f"The repaired tables still break {', '.join(map('.'.join, violations))}"
        )
