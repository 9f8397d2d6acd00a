"""Queries that build the denormalized wide table and decompose it into normalized tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.operators import decomposition, synthesis, wide_table
from seatloom.operators.dependencies import Dependency, as_relation
from seatloom.operators.relational import union_all
from seatloom.operators.wide_table import (
    DECLARED_DEPENDENCIES,
    DECLARED_KEY,
    FLIGHT_DEPENDENCY,
    PASSENGER_DEPENDENCY,
    RESERVATION_DEPENDENCY,
)
from seatloom.plans import (
    booking_job,
    csv_loads,
    normalization_job,
    reconciliation,
    restructuring,
    schema_script,
    sql,
)
from seatloom.schema import (
    BOOKING_WORKBOOKS,
    CSV_FILES,
    NORMALIZED_TABLES,
    PASSENGER_CHANGES,
    PASSENGERS,
    PASSENGERS_NORM,
    PERSON_COLUMNS,
    SEAT_KEY,
    RESERVATIONS_NORM,
    SEAT_EXPORT,
    STORED_FLIGHT_KEY,
)
from seatloom.session import create_small_dataframe
from seatloom.sources import archives
from seatloom.sources.datasets import load, load_all
from seatloom.sources.warehouse import Warehouse

# Candidate decompositions of the wide table: LHS columns stay in both tables and RHS columns move to the new one.
SPLIT_PROPOSALS = {
    "flight": FLIGHT_DEPENDENCY,
    "passenger": PASSENGER_DEPENDENCY,
    "route": Dependency(("origin",), ("destination",)),
    "unlinked": Dependency((), ("reservation_id", "passenger_id", *PERSON_COLUMNS)),
}

# Candidate determinants: the surrogate and natural keys of the wide table.
LEFT_SIDES = (
    ["seat_id"],
    ["flight_id"],
    ["passenger_id"],
    ["reservation_id"],
    STORED_FLIGHT_KEY,
    SEAT_KEY,
)

# One table per declared dependency, plus two variants whose seat table omits the reservation foreign key,
# or both the reservation and flight foreign keys.
_SEAT_TABLE, *_OTHER_TABLES = (
    dependency.lhs + dependency.rhs for dependency in DECLARED_DEPENDENCIES
)
_OMITTED_LINKS = {
    "linked": [],
    "stored": ["reservation_id"],
    "planned": ["reservation_id", "flight_id"],
}
DESIGNS = {
    name: [[column for column in _SEAT_TABLE if column not in omitted], *_OTHER_TABLES]
    for name, omitted in _OMITTED_LINKS.items()
}

ROUTE_OCCUPANCY = """
    WITH cabins AS (
        SELECT flight_id, seat_class, count(*) AS seats, count_if(is_reserved) AS reserved
        FROM seats_norm
        GROUP BY flight_id, seat_class
    )
    SELECT origin, destination, seat_class,
           count(DISTINCT flight_id) AS n_flights,
           sum(seats) AS n_seats,
           sum(reserved) AS n_reserved,
           sum(reserved) / sum(seats) AS occupancy
    FROM cabins JOIN flights_norm USING (flight_id)
    GROUP BY origin, destination, seat_class
"""


def export_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each seat to its flight, reservation and booking, export the result to CSV and read it back."""
    tables = load_all(spark, data_dir, *normalization_job.SOURCE_TABLES)
    return normalization_job.export_wide_table(Warehouse.temporary(spark), tables)


def export_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `export_wide_table` with seats and reservations bucketed so that they join without a shuffle."""
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    tables = normalization_job.bucket_by_place(
        warehouse, load_all(spark, data_dir, *normalization_job.SOURCE_TABLES)
    )
    return normalization_job.export_wide_table(warehouse, tables)


def normalize_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the wide table into four normalized CSV tables and return their rows, tagged with `table_name`."""
    warehouse = Warehouse.temporary(spark)
    normalization_job.split_export(
        warehouse, wide_table.nullify_empty_strings(load(spark, data_dir, SEAT_EXPORT))
    )
    dfs = (
        warehouse.csv_table(spec).read().withColumn("table_name", F.lit(spec.name))
        for spec in NORMALIZED_TABLES
    )
    return union_all(dfs).select("table_name", *SEAT_EXPORT.columns)


def load_normalized_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming CSV files into the four normalized tables and return their rows with `table_name` and `row_key`."""
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    csv_dir = archives.restore_csv_files(
        load(spark, data_dir, CSV_FILES), by_target=True
    )
    csv_loads.load_received_csv(warehouse, csv_dir)
    dfs = (
        warehouse.read(spec).withColumns(
            {"table_name": F.lit(spec.name), "row_key": F.col(spec.key)}
        )
        for spec in NORMALIZED_TABLES
    )
    return union_all(dfs).select("table_name", "row_key", *SEAT_EXPORT.columns)


def normalization_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full normalization job and return the row count and key range of each output table."""
    target = Warehouse.temporary(spark, in_catalog=True)
    warehouse = normalization_job.run_normalization_job(
        spark, data_dir, target.root, target.database
    )
    return union_all(
        warehouse.read(spec).agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.min(spec.key).alias("min_key"),
            F.max(spec.key).alias("max_key"),
        )
        for spec in NORMALIZED_TABLES
    )


def workbooks_to_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the booking and normalization jobs on the workbooks and return each seated booking with its seat count."""
    target = Warehouse.temporary(spark, in_catalog=True)
    workbook_dir = archives.restore_workbooks(load(spark, data_dir, BOOKING_WORKBOOKS))
    warehouse = booking_job.book_and_normalize(
        spark, workbook_dir, None, target.root, target.database
    )
    seat_counts = (
        warehouse.read(RESERVATIONS_NORM)
        .groupBy("passenger_id")
        .agg(F.count("*").alias("n_seats"))
    )
    bookings = warehouse.read(PASSENGERS_NORM).select(
        "passenger_id", "lastname", "address", "npass", "requested_class"
    )
    return bookings.join(seat_counts, "passenger_id")


def refresh_normalized_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending booking changes to the normalized tables and return the inserted, updated and deleted rows."""
    warehouse = Warehouse.temporary(spark)
    tables = load_all(spark, data_dir, *normalization_job.SOURCE_TABLES)
    normalization_job.store_normalized(warehouse, tables)
    return normalization_job.refresh_normalized(
        warehouse, tables, load(spark, data_dir, PASSENGER_CHANGES)
    )


def reconcile_normalized_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row that the normalization job drops or modifies, with the reason."""
    output_dir = Warehouse.temporary(spark).root
    warehouse = normalization_job.run_normalization_job(
        spark, data_dir, output_dir, csv_compression="gzip"
    )
    return reconciliation.reconcile_normalized(
        warehouse, load_all(spark, data_dir, *normalization_job.SOURCE_TABLES)
    )


def generate_schema_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a DDL script that the normalized data satisfies and return each column's type, length and keys."""
    return schema_script.write_schema_script(
        Warehouse.temporary(spark), load(spark, data_dir, SEAT_EXPORT)
    )


def sql_route_occupancy(
    spark: SparkSession, data_dir: str, question: str = ROUTE_OCCUPANCY
) -> DataFrame:
    """Run the SQL query `question` on the normalized tables; the default reports occupancy by route and class."""
    wide_df = load(spark, data_dir, SEAT_EXPORT)
    return sql.ask(
        spark,
        question,
        {
            spec.name: wide_table.extract_normalized_rows(wide_df, spec)
            for spec in NORMALIZED_TABLES
        },
    )


def split_multivalued_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each booking's comma-separated address into a child table and return that table."""
    warehouse = Warehouse.temporary(spark)
    bookings = load(spark, data_dir, PASSENGERS)
    return restructuring.move_to_child_table(
        warehouse, PASSENGERS.name, bookings, PASSENGERS.key, "address"
    )


def lossless_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spurious rows that each candidate decomposition of the wide table would produce when rejoined."""
    relation = as_relation(load(spark, data_dir, SEAT_EXPORT))
    return decomposition.downcast_sizes(
        decomposition.check_splits(relation, SPLIT_PROPOSALS)
    )


def repair_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bookings in the wide table, keeping the most frequent version of each."""
    relation = as_relation(load(spark, data_dir, SEAT_EXPORT))
    return restructuring.repair_table(
        Warehouse.temporary(spark),
        "repaired_passengers",
        relation,
        PASSENGER_DEPENDENCY,
    )


def decompose_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the wide table on the declared dependencies that hold in the data and describe the stored tables."""
    wide_df = load(spark, data_dir, SEAT_EXPORT)
    design = decomposition.design_from_declared(
        wide_df, [FLIGHT_DEPENDENCY, PASSENGER_DEPENDENCY, RESERVATION_DEPENDENCY]
    )
    return _store_and_describe(wide_df, design).drop(
        "key_columns", "parent_table", "join_step", "join_columns"
    )


def decompose_in_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive tables from the declared dependencies alone, then validate them against the data.

    `key_holds` indicates whether a table's key is unique, and `reachable` whether it can be joined to the seat table.
    """
    design = decomposition.design_in_one_pass(
        SEAT_EXPORT.columns, DECLARED_KEY, DECLARED_DEPENDENCIES
    )
    design_df = create_small_dataframe(
        spark,
        [
            (
                part.name,
                ",".join(part.columns),
                part is design[0] or part.parent is not None,
            )
            for part in design
        ],
        "table_name string, column_names string, reachable boolean",
    )
    tables = decomposition.project(load(spark, data_dir, SEAT_EXPORT), design)
    return design_df.join(decomposition.build_key_report(tables, design), "table_name")


def discover_bcnf_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a BCNF schema from the data alone, store its tables and return their keys and join order.

    To rebuild the wide table, join each table into its `parent_table` on `join_columns`, in `join_step` order.
    At each step, the parent includes the tables joined into it in earlier steps.
    """
    wide_df = load(spark, data_dir, SEAT_EXPORT)
    return _store_and_describe(wide_df, decomposition.design_bcnf(wide_df))


def synthesize_3nf_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and describe a 3NF schema that preserves all dependencies on the surrogate and natural keys."""
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    stored = restructuring.store_3nf(
        warehouse, load(spark, data_dir, SEAT_EXPORT), LEFT_SIDES
    )
    return _describe_design(stored).select(
        "column_names", "key_columns", "n_rows", "lossless"
    )


def dependency_preservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which declared dependencies each candidate design preserves and the spurious rows it would produce."""
    return synthesis.review_designs(
        load(spark, data_dir, SEAT_EXPORT), DECLARED_DEPENDENCIES, DESIGNS
    )


def _store_and_describe(
    wide_df: DataFrame, design: Sequence[decomposition.Part]
) -> DataFrame:
    return _describe_design(
        restructuring.store_design(
            Warehouse.temporary(wide_df.sparkSession, in_catalog=True), wide_df, design
        )
    )


def _describe_design(stored: restructuring.StoredDesign) -> DataFrame:
    design = stored.design
    return union_all(
        stored.tables[part.name].agg(
            F.lit(part.name).alias("table_name"),
            F.lit(",".join(part.columns)).alias("column_names"),
            F.lit(",".join(part.key)).alias("key_columns"),
            F.lit(part.parent).cast("string").alias("parent_table"),
            F.lit(part.parent and len(design) - position)
            .cast("int")
            .alias("join_step"),
            F.lit(
                part.parent and ",".join(child_column for _, child_column in part.link)
            )
            .cast("string")
            .alias("join_columns"),
            F.count("*").alias("n_rows"),
            F.lit(stored.lossless).alias("lossless"),
        )
        for position, part in enumerate(design)
    )
