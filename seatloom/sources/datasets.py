"""Load input tables from a directory of `<name>.parquet` datasets or a warehouse written by an upstream job."""

from pyspark.sql import DataFrame, SparkSession

from seatloom.schema import TableSpec
from seatloom.session import map_concurrently
from seatloom.sources.folders import WATCH_OPTIONS
from seatloom.sources.warehouse import Warehouse


def load(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Load an input table with its declared schema."""
    warehouse = Warehouse(spark, data_dir)
    for table in (warehouse.table(spec), warehouse.csv_table(spec)):
        if table.location():
            return table.read()
    return spark.read.schema(spec.ddl).parquet(f"{data_dir}/{spec.name}.parquet")


def load_all(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> dict[str, DataFrame]:
    """Load several input tables, keyed by table name."""
    return {spec.name: load(spark, data_dir, spec) for spec in specs}


def stream(spark: SparkSession, input_dir: str, spec: TableSpec) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories, using the declared schema."""
    return spark.readStream.schema(spec.ddl).options(**WATCH_OPTIONS).parquet(input_dir)


def working_copy(spark: SparkSession, data_dir: str, *specs: TableSpec) -> Warehouse:
    """Create a temporary warehouse with partitioned copies of the given input tables, for jobs that modify them."""
    warehouse = Warehouse.temporary(spark)
    map_concurrently(
        spark,
        lambda spec: warehouse.store_partitioned(spec, load(spark, data_dir, spec)),
        specs,
    )
    return warehouse
