"""Bulk loading of typed, keyed tables from another office's CSV files of any size.

Fields map to columns by position. Only the first record per key is loaded, and records with a null key are skipped.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.operators.relational import lookup, union_all
from seatloom.schema import NORMALIZED_TABLES, TableSpec
from seatloom.scratch import materialize, observe_metrics
from seatloom.session import map_concurrently, create_small_dataframe
from seatloom.sources.csv_files import read_by_position
from seatloom.sources.folders import Folder
from seatloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_received_csv(warehouse: Warehouse, input_dir: str) -> None:
    """Recreate the normalized tables from the files in `input_dir`/<table name>, unless all four are populated.

    Writes the loaded and skipped record counts to `load_report`. The counts are collected while the tables are written.
    """
    spark = warehouse.spark
    if all(warehouse.table(spec).is_filled() for spec in NORMALIZED_TABLES):
        return

    def load_table(spec: TableSpec) -> tuple[str, int, int]:
        table = warehouse.table(spec)
        if not Folder(spark, input_dir).contains(spec.name):
            table.replace(create_small_dataframe(spark, [], spec.ddl))
            return spec.name, 0, 0
        first_record = F.min_by(
            F.struct(*spec.columns), F.struct("file_id", "record_no")
        ).alias("first")
        by_key = read_by_position(spark, f"{input_dir}/{spec.name}", spec).groupBy(
            spec.key
        )
        by_key = by_key.agg(first_record, F.count("*").alias("n"))
        by_key, metrics = observe_metrics(
            by_key,
            n_loaded=F.count(spec.key),
            n_records=F.coalesce(F.sum("n"), F.lit(0)),
        )
        table.replace(by_key.filter(F.isnotnull(spec.key)).select("first.*"))
        return (
            spec.name,
            metrics.get["n_loaded"],
            metrics.get["n_records"] - metrics.get["n_loaded"],
        )

    counts = map_concurrently(spark, load_table, NORMALIZED_TABLES)
    for table_counts in counts:
        logger.info("%s: %d records loaded, %d skipped", *table_counts)
    warehouse.store(
        "load_report",
        create_small_dataframe(
            spark, counts, "table_name string, n_loaded bigint, n_skipped bigint"
        ),
    )


def load_with_ledger(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    specs: Sequence[TableSpec] = NORMALIZED_TABLES,
) -> DataFrame:
    """Recreate each table in `specs` from its file in `paths`, and return a record-level audit ledger.

    The ledger has one row per non-header record, with its `table_name`, `record_no`, `line_no`, `n_fields`, `n_chars`
    (total length of its values), `row_key` and `status` (loaded, repeated or bad_key). Rejected records are written to
    `<table name>_rejected` with their line numbers and raw fields.
    """

    def load_table(spec: TableSpec) -> DataFrame:
        size_cols = {
            "n_fields": F.size("fields"),
            "n_chars": F.length(F.array_join("fields", "")).cast("long"),
        }
        records = materialize(
            read_by_position(warehouse.spark, paths[spec.name], spec).withColumns(
                size_cols
            )
        )
        # Aggregate only the keys, so full records are not shuffled unless there are very many duplicate keys.
        position = F.struct("file_id", "record_no")
        key_stats = records.groupBy(spec.key).agg(
            F.min(position).alias("first"), F.count(spec.key).alias("n")
        )
        status = (
            F.when(F.isnull(spec.key), "bad_key")
            .when(position > F.col("first"), "repeated")
            .otherwise("loaded")
        )
        classified = lookup(
            records, materialize(key_stats.filter("n > 1")), [spec.key], "left"
        ).withColumn("status", status)

        warehouse.table(spec).replace(classified.filter("status = 'loaded'"))
        rejected = classified.filter("status <> 'loaded'").select(
            "file_id", "record_no", "line_no", "status", "fields"
        )
        warehouse.store(f"{spec.name}_rejected", rejected)
        table_name = F.lit(spec.name).alias("table_name")
        row_key = F.col(spec.key).alias("row_key")
        return classified.select(
            table_name, "record_no", "line_no", *size_cols, row_key, "status"
        )

    return union_all(map_concurrently(warehouse.spark, load_table, specs))
