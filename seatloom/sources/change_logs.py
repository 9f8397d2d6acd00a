"""Change log tables for streaming output. Spark manages the state; each batch writes only the rows it changes."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.operators.relational import last_per_key
from seatloom.schema import Field, TableSpec
from seatloom.sources.folders import Folder
from seatloom.sources.tables import StreamTable, conform_to_spec, infer_table_spec

DELETED = Field("_deleted", "boolean", default=False)
_SEED_BATCH = -1


class ChangeLog(StreamTable):
    """A Parquet table partitioned by `_batch` and deduplicated on read to the latest row per key.

    Republishing a batch after a failure is idempotent. Other jobs can consume the directory as a change feed.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, key: Sequence[str]
    ):
        super().__init__(spark, path, spec)
        self._logged = TableSpec(spec.name, (*spec.fields, DELETED))
        self._key = list(key)
        self._folder.create()

    @classmethod
    def find(cls, spark: SparkSession, folder: Folder, name: str) -> Self | None:
        """Open the change log in `folder`, if one exists, inferring its schema and key from the files."""
        if not any(
            folder.contains(f"{batch_dir}/_SUCCESS")
            for batch_dir in folder.names("_batch=*")
        ):
            return None
        df = spark.read.parquet(folder.uri).drop("_batch", DELETED.name)
        key = [field.name for field in df.schema if field.metadata["key"]]
        return cls(spark, folder.uri, infer_table_spec(name, df), key)

    def history(self) -> DataFrame:
        """Return all published rows, with `_batch` and `_deleted`. A replayed batch appears twice."""
        return self.spark.read.schema(f"{self._logged.ddl}, _batch bigint").parquet(
            self._folder.uri
        )

    def read(self) -> DataFrame:
        log_df = self.history()
        df = last_per_key(
            log_df.filter(F.col("_batch") > _SEED_BATCH), self._key, ["_batch"]
        )
        if self._is_seeded():
            df = (
                log_df.filter(F.col("_batch") == _SEED_BATCH)
                .join(df, self._key, "left_anti")
                .unionByName(df)
            )
        return df.filter(~F.col(DELETED.name)).select(self.spec.columns)

    def seed(self, df: DataFrame) -> None:
        """Write `df` as the initial snapshot, unless the table is already seeded."""
        if not self._is_seeded():
            self.publish(df, _SEED_BATCH)

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch with one row per changed key. A row marked `_deleted` is a tombstone for its key."""
        tagged_cols = (
            F.col(name).alias(name, metadata={"key": name in self._key})
            for name in self._logged.columns
        )
        writer = self._writer(conform_to_spec(df, self._logged).select(*tagged_cols))
        writer.save(f"{self._folder.uri}/_batch={batch_id}", mode="append")

    def _is_seeded(self) -> bool:
        return self._folder.contains(f"_batch={_SEED_BATCH}/_SUCCESS")
