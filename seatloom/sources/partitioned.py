"""Partitioned tables whose updates rewrite only the affected partitions.

Spark's partitioned writer writes every version. `v000002-changed` holds only the overwritten partitions and
`v000003-added` only appended rows; all other files stay in place. This resembles dynamic partition overwrite, but
deletes nothing: an update to several partitions is atomic, and it can leave a partition empty.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.functions.columns import sql_string_literal
from seatloom.operators.relational import estimated_bytes
from seatloom.schema import TableSpec
from seatloom.session import limit_listing_parallelism, create_small_dataframe
from seatloom.sources.folders import Folder
from seatloom.sources.tables import Table, conform_to_spec, infer_table_spec

BYTES_PER_BUCKET = 256 << 20
MIN_BUCKETS, MAX_BUCKETS = 8, 16_384

_CHANGED, _ADDED = "-changed", "-added"
_NULL_PARTITION_VALUE = "none"
_PARTITION_DIR_PATTERN = re.compile(r"(\w+)__(?:month|bucket_of_([0-9]+))=.+")


def bucket_count(*dfs: DataFrame) -> int:
    """Choose a bucket count from the estimated size of the largest DataFrame."""
    return min(
        max(max(map(estimated_bytes, dfs)) // BYTES_PER_BUCKET, MIN_BUCKETS),
        MAX_BUCKETS,
    )


@dataclass(frozen=True)
class Partitioning:
    """Hash partitioning of `column` into `n_buckets`, or by calendar month if that is unset. Nulls are supported."""

    column: str
    n_buckets: int | None = None

    def __post_init__(self):
        if not _PARTITION_DIR_PATTERN.fullmatch(f"{self.name}=0"):
            raise ValueError(f"{self.column!r} cannot be part of a folder's name")

    @property
    def name(self) -> str:
        """The partition column name, which encodes the partitioning scheme for later runs."""
        return (
            f"{self.column}__bucket_of_{self.n_buckets}"
            if self.n_buckets
            else f"{self.column}__month"
        )

    def part(self, spec: TableSpec) -> Column:
        """Return a row's partition value in the table `spec` as a non-null string expression."""
        value = F.col(self.column).try_cast(
            spec.project(spec.name, self.column).fields[0].type
        )
        if self.n_buckets:
            return F.pmod(F.xxhash64(value), F.lit(self.n_buckets)).cast("string")
        return F.coalesce(
            F.trunc(value, "month").cast("string"), F.lit(_NULL_PARTITION_VALUE)
        )


class PartitionedTable(Table):
    """A partitioned Parquet table. The catalog lists the partition column and `version` after the data columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        scheme: Partitioning,
        catalog_name: str | None = None,
    ):
        super().__init__(spark, path, spec, catalog_name=catalog_name)
        self.partitioning = scheme

    @classmethod
    def find(cls, table: Table) -> Self | None:
        """Return `table` with the partitioning detected from its current version, or None if there is none."""
        location = table.location()
        dir_names = Folder(table.spark, location).names("*=*") if location else []
        if match := next(
            filter(None, map(_PARTITION_DIR_PATTERN.fullmatch, dir_names)), None
        ):
            scheme = Partitioning(match[1], match[2] and int(match[2]))
            return cls(
                table.spark,
                location.rpartition("/")[0],
                table.spec,
                scheme,
                table.catalog_name,
            )
        return None

    def stored_spec(self) -> TableSpec:
        return infer_table_spec(
            self.spec.name,
            self.spark.read.parquet(self.location(), recursiveFileLookup=True),
        )

    def read(self) -> DataFrame:
        return self._scan(
            folder for folders in self._folders().values() for folder in folders
        )

    def read_near(self, keys: DataFrame) -> DataFrame:
        return (
            self._read_parts(self._parts_of(keys))
            if self.partitioning.column in keys.columns
            else self.read()
        )

    def replace(self, df: DataFrame) -> None:
        self._write_version("", df)

    def append(self, df: DataFrame) -> None:
        self._write_version(_ADDED if self.location() else "", df)

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        if partitions := self._parts_of(affected_df):
            self._write_version(
                _CHANGED, transform(self._read_parts(partitions)), partitions
            )

    def replaced_locations(self) -> list[str]:
        versions = self._live_versions()
        active = {folder for folders in self._folders().values() for folder in folders}
        superseded = (
            self._versions()[: self._versions().index(versions[0])] if versions else []
        )
        paths = (
            folder
            for version in versions
            for folder in self._parts_in(version).values()
        )
        return [f"{self._folder.uri}/{version}" for version in superseded] + [
            p for p in paths if p not in active
        ]

    def create_statements(self) -> list[str]:
        name = self._sql_name()
        partition_columns = f"{self.partitioning.name} string, version string"
        partition_clauses = (
            f"PARTITION ({self.partitioning.name} = {sql_string_literal(value)}, version = '{folder.split('/')[-2]}')"
            f" LOCATION {sql_string_literal(folder)}"
            for value, folders in self._folders().items()
            for folder in folders
        )
        return [
            f"CREATE TABLE {name} ({self._sql_columns()}) USING parquet PARTITIONED BY ({partition_columns})"
            f" LOCATION {sql_string_literal(self._folder.uri)}",
            f"ALTER TABLE {name} ADD {' '.join(partition_clauses)}",
        ]

    def _parts_of(self, df: DataFrame) -> list[str]:
        return [
            partition
            for (partition,) in df.select(self.partitioning.part(self.spec))
            .distinct()
            .collect()
        ]

    def _live_versions(self) -> list[str]:
        """Return the latest committed full snapshot and the incremental versions committed after it."""
        live_versions = []
        for version in filter(self._is_finished, reversed(self._versions())):
            live_versions.insert(0, version)
            if not version.endswith((_CHANGED, _ADDED)):
                break
        return live_versions

    def _parts_in(self, version: str) -> dict[str, str]:
        folder = Folder(self.spark, f"{self._folder.uri}/{version}")
        return {
            name.partition("=")[2]: f"{folder.uri}/{name}"
            for name in folder.names("*=*")
        }

    def _folders(self) -> dict[str, list[str]]:
        """Map each partition value to its active folders."""
        folders = defaultdict(list)
        for version in self._live_versions():
            for partition, folder in self._parts_in(version).items():
                folders[partition] = (
                    [folder]
                    if version.endswith(_CHANGED)
                    else [*folders[partition], folder]
                )
        return folders

    def _read_parts(self, partitions: Sequence[str]) -> DataFrame:
        folders = self._folders()
        return self._scan(
            folder for partition in partitions for folder in folders[partition]
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if not (folders := list(folders)):
            return create_small_dataframe(self.spark, [], self.spec.ddl)
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self.spec.ddl).parquet(*folders)

    def _write_version(
        self, suffix: str, df: DataFrame, overwrite_partitions: Sequence[str] = ()
    ) -> None:
        location = self.next_location() + suffix
        name = self.partitioning.name
        expr = self.partitioning.part(self.spec)
        # Spark creates no folder for an empty partition, and every version needs at least one partition folder.
        folders = [
            f"{location}/{name}={value}"
            for value in overwrite_partitions or [_NULL_PARTITION_VALUE]
        ]
        for folder in folders:
            Folder(self.spark, folder).create()
        if overwrite_partitions:
            error = F.raise_error(
                "A row moved to a partition that is not being rewritten; is the change repeatable?"
            )
            expr = F.when(expr.isin(overwrite_partitions), expr).otherwise(error)
        rebalanced_df = (
            conform_to_spec(df, self.spec)
            .withColumn(name, expr)
            .hint("rebalance", name)
        )
        self._writer(rebalanced_df).save(location, mode="append", partitionBy=name)
        written_folders = self._parts_in(location.rpartition("/")[2]).values()
        if not any(Folder(self.spark, folder).names() for folder in written_folders):
            # Write an empty file so that a version with no rows still records its schema.
            self._scan([]).write.parquet(folders[0], mode="append")
        self._note_written([location, *written_folders])
        self._register()
