"""Manage the tables stored under a warehouse root folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from seatloom.functions.columns import quoted, sql_string_literal
from seatloom.schema import NORMALIZED_TABLES, OPERATIONAL_TABLES, TableSpec
from seatloom.scratch import scratch_database, scratch_path
from seatloom.session import (
    limit_listing_parallelism,
    map_concurrently,
    shuffle_partitions,
)
from seatloom.sources.change_logs import ChangeLog
from seatloom.sources.folders import Folder
from seatloom.sources.partitioned import PartitionedTable, Partitioning, bucket_count
from seatloom.sources.tables import StreamTable, Table, infer_table_spec


class Warehouse:
    """The tables under one root folder. If `database` is set, plain Parquet tables are registered in the catalog.

    CSV is written uncompressed unless a `csv_compression` codec is set. Reads support both forms.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        csv_compression: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.csv_compression = csv_compression
        if database:
            database_uri = Folder(spark, f"{self.root}/_database").uri
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {sql_string_literal(database_uri)}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession, in_catalog: bool = False) -> "Warehouse":
        """Create an empty warehouse in scratch space, for testing a job without affecting real tables."""
        database = scratch_database() if in_catalog else None
        return cls(spark, scratch_path(spark, "warehouse"), database)

    def table(self, spec: TableSpec) -> Table:
        """Return the Parquet table for `spec`, even if it has not been written yet. Streaming tables are read-only."""
        folder = Folder(self.spark, f"{self.root}/{spec.name}")
        plain_table = self._plain_table(spec)
        stream_table = ChangeLog.find(
            self.spark, folder, spec.name
        ) or StreamTable.find(self.spark, folder, spec.name)
        return stream_table or PartitionedTable.find(plain_table) or plain_table

    def change_log(self, spec: TableSpec, key_columns: Sequence[str]) -> ChangeLog:
        """Return the change log table for `spec`, for use by the streaming job that writes it."""
        return ChangeLog(self.spark, f"{self.root}/{spec.name}", spec, key_columns)

    def csv_table(self, spec: TableSpec) -> Table:
        """Return the CSV table for `spec`. It is stored under `csv`, so a Parquet table may have the same name."""
        return Table(
            self.spark,
            f"{self.root}/csv/{spec.name}",
            spec,
            "csv",
            compression=self.csv_compression,
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a Parquet table."""
        return self.table(spec).read()

    def stored_specs(self) -> list[TableSpec]:
        """Return the specs of all committed Parquet tables. Declared airline tables include their column defaults."""
        declared_specs = {
            (spec.name, spec.ddl): spec
            for spec in (*OPERATIONAL_TABLES, *NORMALIZED_TABLES)
        }
        inferred_specs = (
            table.stored_spec() for table in self._tables() if table.location()
        )
        return [
            declared_specs.get((spec.name, spec.ddl), spec) for spec in inferred_specs
        ]

    def expire_replaced(self) -> list[str]:
        """Delete superseded versions written by this process, invalidating any DataFrames that still read them.

        Returns the superseded locations left by other runs, to be deleted with the storage system's own tools.
        """
        exports = (
            self.csv_table(TableSpec(name, ()))
            for name in Folder(self.spark, f"{self.root}/csv").names()
        )
        return [
            location
            for table in (*self._tables(), *exports)
            for location in table.expire_replaced()
        ]

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with the data and schema of `df`, and read it back."""
        table = self.table(infer_table_spec(name, df))
        table.replace(df)
        return table.read()

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run `store` concurrently for several independent tables."""
        stored_dfs = map_concurrently(
            self.spark, lambda name: self.store(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs))

    def store_partitioned(
        self, spec: TableSpec, df: DataFrame, scheme: Partitioning | None = None
    ) -> Table:
        """Overwrite the table with `df`, partitioned by `scheme`. Later writes preserve the partitioning.

        Defaults to hash partitioning on the first available of `flight_id`, `passenger_id` and the table's key.
        """
        column = next(
            name
            for name in ("flight_id", "passenger_id", spec.key)
            if name in spec.columns
        )
        scheme = scheme or Partitioning(column, bucket_count(df))
        table = PartitionedTable(
            self.spark,
            f"{self.root}/{spec.name}",
            spec,
            scheme,
            self._catalog_name(spec),
        )
        table.replace(df)
        return table

    def store_bucketed(
        self, tables: Mapping[TableSpec, DataFrame], join_keys: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables, bucketed to join on `join_keys` without a shuffle, and return them by name."""
        n_buckets = max(bucket_count(*tables.values()), shuffle_partitions(self.spark))

        def write_bucketed(spec: TableSpec) -> tuple[str, DataFrame]:
            return spec.name, self._plain_table(spec).replace_bucketed(
                tables[spec], join_keys, n_buckets
            )

        return dict(map_concurrently(self.spark, write_bucketed, tables))

    def publish(
        self, name: str, df: DataFrame, partition_column: str, order_by: Sequence[str]
    ) -> DataFrame:
        """Write a table like `store`, but partitioned by `partition_column` with files sorted by `order_by`.

        Rows are repartitioned by range, so a small partition gets one file and a large one is spread across tasks.
        """
        table = Table(
            self.spark,
            f"{self.root}/{name}",
            infer_table_spec(name, df),
            partition_by=[partition_column],
        )
        repartitioned_df = df.repartitionByRange(
            shuffle_partitions(self.spark), partition_column, *order_by
        )
        table.replace(
            repartitioned_df.sortWithinPartitions(partition_column, *order_by)
        )
        with limit_listing_parallelism(self.spark):
            return table.read()

    def _catalog_name(self, spec: TableSpec) -> str | None:
        return self.database and f"{quoted(self.database)}.{quoted(spec.name)}"

    def _plain_table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{spec.name}",
            spec,
            catalog_name=self._catalog_name(spec),
        )

    def _tables(self) -> list[Table]:
        return [
            self.table(TableSpec(name, ()))
            for name in Folder(self.spark, self.root).names()
        ]
