"""Queries that ingest source files and feed records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.operators.profiling import count_default_usage
from seatloom.operators.relational import union_all
from seatloom.plans import booking_job, intake
from seatloom.schema import (
    AIRPORT_LINES,
    AIRPORTS,
    BOOKED_FLIGHT_KEY,
    BOOKING_FEED,
    BOOKING_WORKBOOKS,
    CSV_FILES,
    FLIGHTS,
    OPERATIONAL_TABLES,
    PASSENGERS,
    RESERVATIONS,
    SEAT_EXPORT,
    STORED_FLIGHT_KEY,
)
from seatloom.sources import archives, code_lists, csv_files, workbooks
from seatloom.sources.datasets import load, load_all, working_copy
from seatloom.sources.warehouse import Warehouse

# Map each wide table column, read as a string, to its accepted CSV header aliases.
_OTHER_SPELLINGS = {
    "travel_date": ["travelDate"],
    "booking_time": ["bookingTime", "booking_secs"],
}
_TEXT_COLUMNS = [
    name.replace("booking_secs", "booking_time") for name in SEAT_EXPORT.columns
]
CSV_HEADERS = {name: [name, *_OTHER_SPELLINGS.get(name, [])] for name in _TEXT_COLUMNS}


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every cell and its position from all well-formed workbooks, regardless of header or column count."""
    workbook_dir = archives.restore_workbooks(load(spark, data_dir, BOOKING_WORKBOOKS))
    return workbooks.workbook_cells(
        workbooks.read_workbooks(spark, workbook_dir)
    ).withColumn("row_no", _row_no_as_int())


def stage_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the booking records of all well-formed workbooks as CSV and read them back."""
    workbook_dir = archives.restore_workbooks(load(spark, data_dir, BOOKING_WORKBOOKS))
    return intake.stage_workbooks(Warehouse.temporary(spark), workbook_dir).withColumn(
        "row_no", _row_no_as_int()
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, missing value count and inferred type of each column in every source CSV file."""
    return csv_files.infer_column_types(
        spark, archives.restore_csv_files(load(spark, data_dir, CSV_FILES))
    )


def read_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all source CSV files as strings, mapping them to the wide table's columns by header name."""
    return csv_files.read_by_header(
        spark, archives.restore_csv_files(load(spark, data_dir, CSV_FILES)), CSV_HEADERS
    )


def load_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airports table from the trimmed, deduplicated lines of the airport code file."""
    airports_dir = archives.restore_lines(load(spark, data_dir, AIRPORT_LINES))
    return intake.load_airports(Warehouse.temporary(spark), airports_dir)


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quarantined feed record and field that failed validation."""
    quarantine = intake.screen_feed(
        Warehouse.temporary(spark), load(spark, data_dir, BOOKING_FEED)
    )
    return quarantine.select("record_id", F.inline("problems"))


def load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed as CSV and load it into a new passengers table, casting types and assigning ids."""
    warehouse = Warehouse.temporary(spark)
    staging_table = warehouse.csv_table(BOOKING_FEED)
    staging_table.replace(load(spark, data_dir, BOOKING_FEED))
    return intake.load_passengers(warehouse, staging_table.read())


def append_feed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed and return the booking id and the existing or new flight assigned to each record."""
    warehouse = working_copy(spark, data_dir, PASSENGERS, FLIGHTS)
    return intake.append_delivery(warehouse, load(spark, data_dir, BOOKING_FEED))


def create_operational_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the database from the table dump and count rows, nulls and default values per column."""
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    dump = load_all(
        spark, data_dir, *(spec for spec in OPERATIONAL_TABLES if spec != AIRPORTS)
    )
    dump[AIRPORTS.name] = code_lists.airport_codes(load(spark, data_dir, AIRPORT_LINES))
    intake.restore_dump(warehouse, dump)
    tables = map(warehouse.table, OPERATIONAL_TABLES)
    return union_all(
        count_default_usage(spark.table(table.catalog_name), table.spec)
        for table in tables
    )


def booking_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the booking job end to end on the workbooks and return each allocated seat with its flight and booking."""
    target = Warehouse.temporary(spark, in_catalog=True)
    warehouse = booking_job.run_booking_job(
        spark,
        workbooks_path=archives.restore_workbooks(
            load(spark, data_dir, BOOKING_WORKBOOKS)
        ),
        airports_path=archives.restore_lines(load(spark, data_dir, AIRPORT_LINES)),
        output=target.root,
        database=target.database,
    )
    flights = warehouse.read(FLIGHTS).withColumnsRenamed(
        dict(zip(STORED_FLIGHT_KEY, BOOKED_FLIGHT_KEY))
    )
    seats = warehouse.read(RESERVATIONS).join(flights, "flight_id")
    return seats.select(*BOOKED_FLIGHT_KEY, "seat_class", "seat_number", "passenger_id")


def _row_no_as_int() -> Column:
    """Cast `row_no` to int. This cannot overflow because an archived workbook is a single value of at most 2 GB."""
    return F.col("row_no").cast("int")
