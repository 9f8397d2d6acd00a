"""Test helpers for building and comparing small DataFrames."""

import re
from collections import Counter
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seatloom.schema import PASSENGERS, TableSpec
from seatloom.session import create_small_dataframe
from seatloom.sources.warehouse import Warehouse

DAY = date(2025, 6, 1)


def booking(
    passenger_id: int,
    npass: int | None = 1,
    requested_class: str | None = "economy",
    **fields,
) -> dict:
    """Build a booking from AAA to BBB on DAY. Allocation order follows its id unless `booking_secs` is set."""
    defaults = {"source": "AAA", "dest": "BBB", "travel_date": DAY, "booking_secs": 0}
    provided = {
        "passenger_id": passenger_id,
        "npass": npass,
        "requested_class": requested_class,
    }
    return dict.fromkeys(PASSENGERS.columns) | defaults | provided | fields


def create_table_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of `spec`. Columns missing from a dict row are null."""
    values = [
        tuple(map(row.get, spec.columns)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_small_dataframe(spark, values, spec.ddl)


def records(data_dir: str, spec: TableSpec) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def stored(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a warehouse table using its stored schema."""
    return warehouse.read(warehouse.table(TableSpec(name, ())).stored_spec())


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the row count of each shuffle stage."""
    df.toArrow()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        int(float(count))
        for count in re.findall(r"ShuffleQueryStage \(\d+\), .*rowCount=([^)]+)", plan)
    ]


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(map(tuple, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names and rows match DuckDB's result for `statement` on the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(statement)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())
