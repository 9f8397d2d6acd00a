"""Normalization job: operational tables -> one wide export -> four CSV folders -> four keyed tables.

Each output records the versions of its input tables, and is skipped if it is complete and those versions are
unchanged. The job can therefore simply be rerun after a failure or a change to its inputs.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seatloom.functions.parsing import parse_field
from seatloom.operators.changes import is_kind, get_latest_changes
from seatloom.operators.dependencies import validate_with_normal_forms
from seatloom.operators.profiling import describe_columns
from seatloom.operators.relational import lookup, ensure_min_partitions, union_all
from seatloom.operators.screening import deduplicate_mostly_unique
from seatloom.operators.wide_table import (
    DECLARED_DEPENDENCIES,
    DECLARED_KEY,
    denormalize,
    extract_normalized_rows,
)
from seatloom.plans.table_changes import apply_differences
from seatloom.schema import (
    FLIGHTS,
    NORMALIZED_TABLES,
    PASSENGERS,
    PASSENGERS_NORM,
    SEAT_KEY,
    RESERVATIONS,
    RESERVATIONS_NORM,
    SEAT_EXPORT,
    SEATS,
    TableSpec,
)
from seatloom.scratch import materialize, materialize_with_metrics
from seatloom.session import map_concurrently
from seatloom.sources.builds import Inputs
from seatloom.sources.datasets import load_all
from seatloom.sources.warehouse import Warehouse
from seatloom.task_sizes import limit_task_size

logger = logging.getLogger(__name__)

SOURCE_TABLES = (SEATS, FLIGHTS, RESERVATIONS, PASSENGERS)


def run_normalization_job(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    database: str | None = None,
    overwrite: bool = False,
    csv_compression: str | None = None,
) -> Warehouse:
    """Normalize the operational tables in `tables_dir`, and return the warehouse at `output`.

    Also writes three reports on the wide table: `export_columns`, `dependency_checks` and `normal_forms`. With
    `overwrite`, completed outputs are rebuilt too. `csv_compression` sets the codec (e.g. gzip) for the CSV files,
    which make up most of the output.
    """
    warehouse = Warehouse(spark, output, database, csv_compression)
    source = Warehouse(spark, tables_dir)
    versions = {spec.name: source.table(spec).content_id() for spec in SOURCE_TABLES}
    wide_df = export_wide_table(
        warehouse, load_all(spark, tables_dir, *SOURCE_TABLES), overwrite, versions
    )
    origin = {SEAT_EXPORT.name: warehouse.csv_table(SEAT_EXPORT).build_id()}
    if not all(
        warehouse.csv_table(spec).is_current(origin) for spec in NORMALIZED_TABLES
    ):
        # The export has no duplicate rows. Materialize it as Parquet so that five scans don't each parse the full CSV.
        wide_df, metrics = materialize_with_metrics(
            ensure_min_partitions(wide_df), n_rows=F.count("*")
        )
        checks, normal_forms = validate_with_normal_forms(
            wide_df, DECLARED_KEY, DECLARED_DEPENDENCIES
        )
        column_stats = describe_columns(wide_df, metrics["n_rows"])
        warehouse.store_all(
            {
                "export_columns": column_stats,
                "dependency_checks": checks,
                "normal_forms": normal_forms,
            }
        )
        split_export(warehouse, wide_df, origin=origin)
    load_split(warehouse)
    return warehouse


def export_wide_table(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    overwrite: bool = False,
    versions: Inputs | None = None,
) -> DataFrame:
    """Export the wide table as CSV, unless already exported for these `versions` of `tables`, and read it back."""
    export = warehouse.csv_table(SEAT_EXPORT)
    with limit_task_size(*(tables[spec.name] for spec in SOURCE_TABLES)):
        export.ensure(
            lambda: denormalize(*(tables[spec.name] for spec in SOURCE_TABLES)),
            overwrite,
            versions,
        )
    return export.read()


def bucket_by_place(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return `tables` with seats and reservations stored in matching buckets, so exports join them without a shuffle.

    Bucketing by flight, class and label together avoids skew even when one flight holds a third of the rows.
    """
    return {
        **tables,
        **warehouse.store_bucketed(
            {spec: tables[spec.name] for spec in (SEATS, RESERVATIONS)}, SEAT_KEY
        ),
    }


def split_export(
    warehouse: Warehouse,
    wide_df: DataFrame,
    specs: Sequence[TableSpec] = NORMALIZED_TABLES,
    origin: Inputs | None = None,
) -> dict[str, bool]:
    """Write a CSV folder for each normalized table, and return whether each table's folder was reused.

    A complete folder built from the same `origin` is reused even if it contains only a header.
    """

    def write_csv(spec: TableSpec) -> tuple[str, bool]:
        csv_table = warehouse.csv_table(spec)
        return spec.name, csv_table.ensure(
            lambda: extract_normalized_rows(wide_df, spec),
            inputs=origin,
            keep_empty=True,
        )

    with limit_task_size(wide_df):
        return dict(map_concurrently(warehouse.spark, write_csv, specs))


def load_split(warehouse: Warehouse) -> dict[str, bool]:
    """Load each normalized table from its CSV folder, deduplicating by key and keeping the row that sorts first.

    Strings that exceed their column length are truncated. Returns whether each table's load was skipped.
    """

    def load_table(spec: TableSpec) -> tuple[str, bool]:
        csv_table = warehouse.csv_table(spec)
        metrics = Observation()

        def build() -> DataFrame:
            df = _apply_csv_coercions(
                deduplicate_mostly_unique(csv_table.read(), spec.key, spec.columns),
                spec,
            )
            return df.observe(metrics, F.count("*").alias("n_rows"))

        with limit_task_size(csv_table.read()):
            skipped = warehouse.table(spec).ensure(
                build, inputs={spec.name: csv_table.build_id()}
            )
        if not skipped:
            logger.info("%s: %d rows loaded", spec.name, metrics.get["n_rows"])
        return spec.name, skipped

    return dict(map_concurrently(warehouse.spark, load_table, NORMALIZED_TABLES))


def store_normalized(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Write the four normalized tables, partitioned, directly from the operational `tables` with no CSV step."""
    wide_df = materialize(
        _apply_csv_coercions(
            denormalize(*(tables[spec.name] for spec in SOURCE_TABLES)), SEAT_EXPORT
        )
    )

    def store_table(spec: TableSpec) -> None:
        warehouse.store_partitioned(spec, extract_normalized_rows(wide_df, spec))

    map_concurrently(warehouse.spark, store_table, NORMALIZED_TABLES)


def refresh_normalized(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], changes: DataFrame
) -> DataFrame:
    """Incrementally apply booking `changes` to the stored normalized tables, and return the row-level diff.

    `tables` holds the unchanged seats, flights and reservations. Only rows for changed bookings are recomputed and
    compared; the flights and seats tables are not modified. Repeating the call returns an empty diff.
    """
    latest_changes = materialize(get_latest_changes(changes))
    upserts = latest_changes.filter(~is_kind("delete"))
    reservations = lookup(
        tables[RESERVATIONS.name],
        upserts.select("passenger_id"),
        ["passenger_id"],
        "left_semi",
    )
    reservations = lookup(
        materialize(reservations),
        tables[FLIGHTS.name].select("flight_id"),
        ["flight_id"],
        "left_semi",
    )
    reservations = materialize(
        lookup(
            reservations,
            tables[SEATS.name].select(SEAT_KEY).distinct(),
            SEAT_KEY,
            "left_semi",
        )
    )
    passengers = _apply_csv_coercions(
        upserts.join(reservations.select("passenger_id").distinct(), "passenger_id"),
        PASSENGERS_NORM,
    )

    def refresh_table(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        new_rows = reservations if spec == RESERVATIONS_NORM else passengers
        changed_ids = latest_changes.select("passenger_id")
        old_rows = lookup(
            table.read_near(changed_ids), changed_ids, ["passenger_id"], "left_semi"
        )
        differences = apply_differences(table, old_rows, new_rows)
        id_cols = F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_key")
        return differences.withColumn("row", F.coalesce("new", "old")).select(
            *id_cols, "action", "row.*"
        )

    return union_all(
        map_concurrently(
            warehouse.spark, refresh_table, [RESERVATIONS_NORM, PASSENGERS_NORM]
        )
    )


def _apply_csv_coercions(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Coerce strings as a CSV load into `spec` would: truncate long values and convert empty ones to null."""
    string_fields = (field for field in spec.fields if field.type == "string")
    return df.withColumns(
        {field.name: parse_field(F.col(field.name), field) for field in string_fields}
    )
