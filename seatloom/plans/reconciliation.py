"""Row-level reconciliation of the stored normalized tables with the operational ones, to find lost or altered rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.operators.relational import flag_members, lookup, union_all
from seatloom.operators.screening import BloomFilter
from seatloom.schema import (
    FLIGHTS,
    FLIGHTS_NORM,
    PASSENGERS,
    PASSENGERS_NORM,
    SEAT_KEY,
    RESERVATIONS,
    RESERVATIONS_NORM,
    SEATS,
    SEATS_NORM,
    TableSpec,
)
from seatloom.scratch import materialize, observe_metrics
from seatloom.session import map_concurrently, create_small_dataframe
from seatloom.sources.warehouse import Warehouse
from seatloom.task_sizes import limit_task_size

NORMALIZED_BY_SOURCE = {
    SEATS: SEATS_NORM,
    FLIGHTS: FLIGHTS_NORM,
    RESERVATIONS: RESERVATIONS_NORM,
    PASSENGERS: PASSENGERS_NORM,
}
_SUMMARY_SCHEMA = (
    "table_name string, n_unchanged bigint, n_altered bigint, n_lost bigint"
)


def reconcile_normalized(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one finding per row of the operational `tables` that is missing or different in its normalized table.

    `finding` is either `altered`, with the mismatched columns in `column_names`, or the reason the row is missing:

    - `no_flight`: a seat has no matching flight.
    - `no_seat`: a flight, a reservation, or every reservation of a booking has no matching seat.
    - `no_passenger`: a reservation has no matching passenger.
    - `no_reservation`: a booking has no reservation.

    Writes the unchanged, altered and lost row counts for each table to `reconciliation_summary`.
    """

    def reconcile_table(spec: TableSpec) -> tuple[DataFrame, tuple]:
        normalized_spec = NORMALIZED_BY_SOURCE[spec]
        aliases = {
            name: f"stored_{name}"
            for name in normalized_spec.columns
            if name != spec.key
        }
        normalized = (
            warehouse.read(normalized_spec)
            .withColumnsRenamed(aliases)
            .withColumn("stored", F.lit(True))
        )
        mismatched_cols = (
            F.when(~F.col(name).eqNullSafe(F.col(alias)), name)
            for name, alias in aliases.items()
        )
        is_missing = F.isnull("stored")
        compared = BloomFilter(normalized, spec.key).join(tables[spec.name], "left")
        compared = compared.withColumn(
            "column_names", F.when(~is_missing, F.concat_ws(",", *mismatched_cols))
        )
        is_altered = F.col("column_names") != ""
        counts = {
            "n_unchanged": F.count_if(~is_altered),
            "n_altered": F.count_if(is_altered),
            "n_lost": F.count_if(is_missing),
        }
        compared, metrics = observe_metrics(compared, **counts)
        required_cols = spec.columns if spec == RESERVATIONS else [spec.key]
        discrepancies = materialize(
            compared.filter(is_missing | is_altered).select(
                *required_cols, "column_names"
            )
        )
        missing = _with_reason(
            spec, discrepancies.filter(F.isnull("column_names")), tables
        )
        discrepancies = union_all(
            [
                discrepancies.filter(is_altered).withColumn(
                    "finding", F.lit("altered")
                ),
                missing,
            ]
        )
        id_cols = F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_id")
        return discrepancies.select(*id_cols, "finding", "column_names"), (
            spec.name,
            *(metrics.get[name] for name in counts),
        )

    with limit_task_size(*tables.values()):
        findings, summary = zip(
            *map_concurrently(warehouse.spark, reconcile_table, NORMALIZED_BY_SOURCE)
        )
    warehouse.store(
        "reconciliation_summary",
        create_small_dataframe(warehouse.spark, summary, _SUMMARY_SCHEMA),
    )
    return union_all(findings)


def _with_reason(
    spec: TableSpec, missing: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    if spec == RESERVATIONS:
        seats = lookup(
            tables[SEATS.name],
            tables[FLIGHTS.name].select("flight_id"),
            ["flight_id"],
            "left_semi",
        )
        missing = lookup(
            missing,
            seats.select(SEAT_KEY).distinct().withColumn("seated", F.lit(True)),
            SEAT_KEY,
            "left",
        )
        return missing.withColumn(
            "finding", F.when(F.col("seated"), "no_passenger").otherwise("no_seat")
        )
    if spec == PASSENGERS:
        missing = flag_members(
            missing,
            tables[RESERVATIONS.name].select("passenger_id").distinct(),
            "reserved",
        )
        return missing.withColumn(
            "finding", F.when(F.col("reserved"), "no_seat").otherwise("no_reservation")
        )
    return missing.withColumn(
        "finding", F.lit("no_flight" if spec == SEATS else "no_seat")
    )
