"""Versioned tables: plain Parquet or CSV folders that are overwritten by writing a new version alongside the old.

Versions are stored in `<root>/<name>/v000001`, `v000002` and so on. The current version is the latest one with Spark's
`_SUCCESS` marker. A failed write therefore leaves the previous data readable, a table can be overwritten from a query
that reads it, and data is deleted only on request. Assumes a single writer per table at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from hashlib import sha256
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from seatloom.functions.columns import quoted, sql_string_literal
from seatloom.schema import Field, TableSpec
from seatloom.scratch import SPLITTABLE_PARQUET_OPTIONS
from seatloom.session import create_small_dataframe
from seatloom.sources.builds import BuildLog, Inputs
from seatloom.sources.folders import Folder

_VERSION = re.compile(r"v([0-9]+)(?:-[a-z]+)?")
_SINK_LOG = "_spark_metadata"
# This process may delete only the locations it wrote.
_owned_locations: set[str] = set()

# The CSV options round-trip every value, except that empty strings are read back as null. Multiline CSV
# files are not splittable, so the number of records per file is capped.
_FORMAT_OPTIONS = {
    "parquet": SPLITTABLE_PARQUET_OPTIONS,
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "maxRecordsPerFile": 1_000_000,
    },
}


def infer_table_spec(name: str, df: DataFrame) -> TableSpec:
    """Build a table spec from the schema of `df`."""
    return TableSpec(
        name, tuple(Field(column, sql_type) for column, sql_type in df.dtypes)
    )


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast columns to match `spec`. Missing columns are filled with their default, or null."""
    source_types = dict(df.dtypes)

    def conform_column(field: Field) -> Column | str:
        if source_types.get(field.name) == field.type:
            return quoted(field.name)
        value = (
            F.col(quoted(field.name))
            if field.name in source_types
            else F.lit(field.default)
        )
        return value.cast(field.type).alias(field.name)

    return df.select(*map(conform_column, spec.fields))


def _parse_version_number(version: str) -> int:
    return int(_VERSION.fullmatch(version)[1])


class Table:
    """A versioned table. If `catalog_name` is set, the current version is registered under it for Spark SQL."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        catalog_name: str | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.catalog_name = catalog_name
        self._folder = Folder(spark, path)
        self._format = file_format
        self._compression = {"compression": compression} if compression else {}
        self._partition_by = list(partition_by)

    def location(self) -> str | None:
        """Return the location of the latest committed version, if any."""
        latest_committed = next(
            filter(self._is_finished, reversed(self._versions())), None
        )
        return latest_committed and f"{self._folder.uri}/{latest_committed}"

    def next_location(self) -> str:
        """Return the location for the next version."""
        return f"{self._folder.uri}/v{max(map(_parse_version_number, self._versions()), default=0) + 1:06d}"

    def build_id(self) -> str | None:
        """Return an ID that changes when `ensure` rebuilds the table, but not when its rows are updated."""
        return self._builds().latest()

    def content_id(self) -> str | None:
        """Return an ID that changes with every write to the table."""
        location = self.location()
        names = location and [
            location.rpartition("/")[2],
            *Folder(self.spark, location).names("[^_.]*"),
        ]
        return (
            names
            and f"{names[0]}-{sha256(repr((self.build_id(), names)).encode()).hexdigest()}"
        )

    def stored_spec(self) -> TableSpec:
        """Infer the spec of a committed table from its data files."""
        return infer_table_spec(
            self.spec.name, self.spark.read.parquet(self.location())
        )

    def is_filled(self) -> bool:
        """Return whether the table has a committed version and at least one row."""
        return self.location() is not None and not self.read().isEmpty()

    def is_current(self, inputs: Inputs) -> bool:
        """Return whether a committed version was built from `inputs`, with no interrupted rebuild since."""
        return self.location() is not None and self._builds().is_current(inputs)

    def read(self) -> DataFrame:
        """Read a snapshot that is unaffected by later writes. The result is empty if the table was never written."""
        location = self.location()
        if location is None:
            return create_small_dataframe(self.spark, [], self.spec.ddl)
        reader = self.spark.read.format(self._format).options(
            **_FORMAT_OPTIONS[self._format]
        )
        df = reader.schema(self.spec.ddl).load(location)
        return conform_to_spec(df, self.spec) if self._partition_by else df

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows that match `keys` on its columns. Partitioned tables prune where possible."""
        return self.read()

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`. A failed write leaves the table unchanged."""
        location = self.next_location()
        self._write(df, location, "errorifexists")
        self._note_written([location])
        self._register()

    def replace_bucketed(
        self, df: DataFrame, join_keys: Sequence[str], n_buckets: int
    ) -> DataFrame:
        """Overwrite the table with one sorted file per bucket of `join_keys`, and read it back from the catalog.

        Identically bucketed tables join on `join_keys` without a shuffle. Any later write drops the bucketing.
        """
        if not self.catalog_name:
            raise ValueError(
                "Spark keeps buckets in its catalog, so the warehouse needs a database"
            )
        location = self.next_location()
        staging_table = f"{self.catalog_name.removesuffix('`')}_{uuid.uuid4().hex}`"
        writer = self._writer(
            conform_to_spec(df, self.spec).repartition(n_buckets, *join_keys)
        )
        writer.bucketBy(n_buckets, *join_keys).sortBy(*join_keys).saveAsTable(
            staging_table, path=location
        )
        self._note_written([location])
        self._unregister()
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.catalog_name}")
        return self.spark.table(self.catalog_name)

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the partitions that the rows of `affected_df` map to, and overwrite them.

        An unpartitioned table counts as one partition. Nothing is written if `affected_df` is empty.
        """
        if not affected_df.isEmpty():
            self.replace(transform(self.read()))

    def append(self, df: DataFrame) -> None:
        """Append `df` without rewriting existing rows."""
        location = self.location()
        if location is None:
            self.replace(df)
        else:
            self._write(df, location, "append")
            self._register()

    def ensure(
        self,
        build: Callable[[], DataFrame],
        overwrite: bool = False,
        inputs: Inputs | None = None,
        keep_empty: bool = False,
    ) -> bool:
        """Write `build()` unless the table is committed, up to date and non-empty. Return whether it was reused.

        `inputs` holds the `build_id` or `content_id` of each upstream table that `build` reads; see `is_current`. If
        `keep_empty` is set, an empty table is also reused.
        """
        reused = (
            not overwrite
            and self.is_current(inputs or {})
            and (keep_empty or self.is_filled())
        )
        if reused:
            self._register()
        else:
            with self._builds().building(inputs or {}):
                self.replace(build())
        return reused

    def replaced_locations(self) -> list[str]:
        """Return the locations of superseded versions, which new readers do not need."""
        locations = [f"{self._folder.uri}/{version}" for version in self._versions()]
        current = self.location()
        return locations[: locations.index(current)] if current else []

    def expire_replaced(self) -> list[str]:
        """Delete the `replaced_locations` written by this process, and return those left by other runs."""
        superseded = self.replaced_locations()
        owned = _owned_locations.intersection(superseded)
        for location in owned:
            Folder(self.spark, location).remove()
        _owned_locations.difference_update(owned)
        return [location for location in superseded if location not in owned]

    def create_statements(self) -> list[str]:
        """Return the DDL that registers the current version as an external table, including column defaults."""
        location = sql_string_literal(self.location())
        return [
            f"CREATE TABLE {self._sql_name()} ({self._sql_columns()}) USING parquet LOCATION {location}"
        ]

    def _sql_name(self) -> str:
        return self.catalog_name or quoted(self.spec.name)

    def _sql_columns(self) -> str:
        return ", ".join(
            f"{quoted(field.name)} {field.type}"
            + ("" if field.default is None else f" DEFAULT {field.default}")
            for field in self.spec.fields
        )

    def _note_written(self, locations: Iterable[str]) -> None:
        _owned_locations.update(locations)

    def _builds(self) -> BuildLog:
        return BuildLog(Folder(self.spark, f"{self._folder.uri}/_builds"))

    def _versions(self) -> list[str]:
        return sorted(
            filter(_VERSION.fullmatch, self._folder.names()), key=_parse_version_number
        )

    def _is_finished(self, version: str) -> bool:
        return self._folder.contains(f"{version}/_SUCCESS")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        commit = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            # With the default attempt ID of 0, the commit would also include pending files from a killed append.
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31,
        }
        return df.write.format(self._format).options(
            **_FORMAT_OPTIONS[self._format], **self._compression, **commit
        )

    def _write(self, df: DataFrame, location: str, mode: str) -> None:
        self._writer(conform_to_spec(df, self.spec)).save(
            location, mode=mode, partitionBy=self._partition_by or None
        )

    def _unregister(self) -> None:
        if self.spark.catalog.tableExists(self.catalog_name):
            if self.spark.catalog.getTable(self.catalog_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{self.catalog_name} is not an external table; dropping it could delete its data"
                )
            self.spark.sql(f"DROP TABLE {self.catalog_name}")

    def _register(self) -> None:
        if self.catalog_name:
            self._unregister()
            for statement in self.create_statements():
                self.spark.sql(statement)


class StreamTable(Table):
    """A table that only its streaming job may modify. By default, it is the output folder of a Parquet file sink."""

    @classmethod
    def find(cls, spark: SparkSession, folder: Folder, name: str) -> Self | None:
        """Return the table in `folder` with its stored schema, or None if no stream has written there."""
        if not (
            folder.contains(_SINK_LOG)
            and Folder(spark, f"{folder.uri}/{_SINK_LOG}").names()
        ):
            return None
        return cls(
            spark, folder.uri, infer_table_spec(name, spark.read.parquet(folder.uri))
        )

    def location(self) -> str | None:
        return self._folder.uri

    def stored_spec(self) -> TableSpec:
        return self.spec

    def replaced_locations(self) -> list[str]:
        return []

    def _write(self, df: DataFrame, location: str, mode: str) -> None:
        raise ValueError(
            f"{self.spec.name} is kept by a streaming job and cannot be changed otherwise"
        )
