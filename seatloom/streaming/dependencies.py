"""Detect functional dependency violations in a stream of denormalized rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seatloom.functions.columns import quoted
from seatloom.operators.dependencies import Dependency
from seatloom.operators.relational import semi_join_keys, lookup, require_columns
from seatloom.schema import TableSpec, fields
from seatloom.scratch import materialize
from seatloom.sources.warehouse import Warehouse
from seatloom.streaming.base import StreamJob

DEPENDENCY_CONFLICTS = TableSpec(
    "dependency_conflicts",
    fields(lhs="string", lhs_value="bigint", attribute="string", n_values="bigint"),
)
DEPENDENCY_VERSIONS = TableSpec(
    "dependency_versions", fields(lhs="string", lhs_value="bigint", rhs="array<string>")
)
_DETERMINANT_KEY = ["lhs", "lhs_value"]
_CONFLICT_KEY = [*_DETERMINANT_KEY, "attribute"]


class DependencyMonitor(StreamJob):
    """Maintains the distinct value count for each id column, id and attribute that has conflicting values.

    Each dependency's determinant must be a single integer id column; rows with a null id are skipped.
    Each batch logs the distinct right-hand sides (versions) of each id. Their number is unbounded, so they stay on
    disk. Only ids that appear in the batch and have multiple logged versions are compared attribute by attribute.
    """

    def __init__(self, warehouse: Warehouse, dependencies: Sequence[Dependency]):
        super().__init__(warehouse)
        self._attributes: dict[str, list[str]] = {}
        for dependency in dependencies:
            if len(dependency.lhs) != 1:
                raise ValueError(
                    f"Expected one id column on the left, got {dependency.label!r}"
                )
            attributes = self._attributes.setdefault(dependency.label, [])
            attributes.extend(name for name in dependency.rhs if name not in attributes)
        self._versions = warehouse.change_log(
            DEPENDENCY_VERSIONS, DEPENDENCY_VERSIONS.columns
        )
        self._conflicts = warehouse.change_log(DEPENDENCY_CONFLICTS, _CONFLICT_KEY)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        require_columns(
            stream,
            (name for lhs, rhs in self._attributes.items() for name in (lhs, *rhs)),
        )
        return {DEPENDENCY_VERSIONS.name: stream.writeStream.foreachBatch(self._take)}

    def result(self) -> DataFrame:
        return self._conflicts.read()

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        """Publish a batch's versions and conflicts. Only distinct values are counted, so retries are idempotent."""

        def build_version(lhs: str, rhs: list[str]) -> Column:
            values = F.array(*(F.col(quoted(name)).cast("string") for name in rhs))
            columns = F.lit(lhs), F.col(quoted(lhs)).cast("bigint"), values
            return F.struct(
                *(
                    column.alias(name)
                    for column, name in zip(columns, DEPENDENCY_VERSIONS.columns)
                )
            )

        versions = batch.select(
            F.inline(
                F.array(
                    *(
                        build_version(*dependency)
                        for dependency in self._attributes.items()
                    )
                )
            )
        )
        self._versions.publish(
            versions.filter(F.isnotnull("lhs_value")).distinct(), batch_id
        )

        history = self._versions.history()
        affected_keys = semi_join_keys(
            history.select(_DETERMINANT_KEY),
            history.filter(F.col("_batch") == batch_id).select("lhs_value"),
        )
        multi_version_keys = materialize(
            affected_keys.groupBy(_DETERMINANT_KEY)
            .count()
            .filter("count > 1")
            .select(_DETERMINANT_KEY),
            history.sparkSession,
        )
        attribute_map = F.create_map(
            *(
                F.lit(side)
                for dependency in self._attributes.items()
                for side in dependency
            )
        )
        values = (
            lookup(history, multi_version_keys, _DETERMINANT_KEY, "left_semi")
            .select(*_DETERMINANT_KEY, F.posexplode("rhs"))
            .distinct()
        )
        counts = (
            values.groupBy(*_DETERMINANT_KEY, "pos")
            .agg(F.count("*").alias("n_values"))
            .filter("n_values > 1")
        )
        self._conflicts.publish(
            counts.withColumn("attribute", attribute_map[F.col("lhs")][F.col("pos")]),
            batch_id,
        )
