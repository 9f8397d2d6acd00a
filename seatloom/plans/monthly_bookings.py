"""Batched merges into a bookings table partitioned by travel month, with an audit log of each batch's changes.

The table and its log cannot be updated atomically. Each batch therefore writes its diff to a write-ahead journal
first, so a later run can resume the batch from any point of failure.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.operators.changes import CHANGE_ORDER, is_kind, is_known_kind
from seatloom.operators.relational import last_per_key, union_all
from seatloom.plans.table_changes import (
    find_differences,
    read_rows_by_key,
    write_differences,
)
from seatloom.schema import PASSENGERS, TableSpec, fields
from seatloom.scratch import materialize
from seatloom.sources.builds import BuildLog
from seatloom.sources.folders import Folder
from seatloom.sources.partitioned import Partitioning
from seatloom.sources.tables import Table, conform_to_spec, infer_table_spec
from seatloom.sources.warehouse import Warehouse

_DONE = "done"
_COUNTS = ["n_added", "n_removed", "n_changed", "n_rows", "total_npass"]
MONTHLY_LOG = TableSpec(
    "monthly_log",
    fields(batch_start="date", travel_month="date", **dict.fromkeys(_COUNTS, "bigint")),
)


def store_by_month(warehouse: Warehouse, bookings: DataFrame) -> Table:
    """Write `bookings` as the passengers table, with one partition per travel month and one for null dates.

    Resets batch tracking, so no batch is considered applied to the new table.
    """
    with BuildLog(_journal_folder(warehouse, "loads")).building({}):
        return warehouse.store_partitioned(
            PASSENGERS, bookings, Partitioning("travel_date")
        )


def apply_in_batches(
    warehouse: Warehouse,
    changes: DataFrame,
    period: str = "quarter",
    expire: bool = False,
) -> DataFrame:
    """Merge `changes` into the passengers table, one calendar `period` at a time, and return `monthly_log`.

    Each batch applies the latest change per booking. Only the month partitions with actual changes are rewritten, all
    at once. Each gets a log row with its added, removed and updated booking counts and its resulting row and seat
    totals. With `expire`, replaced files are deleted after each batch, but only those written by this process.

    Rerunning with the same changes resumes where the previous run stopped, without applying or logging a batch twice.
    If the changes for a period differ, that batch and all later ones are treated as new.
    """
    batch_start = F.trunc(F.col("changed_at").cast("date"), period).cast("string")
    valid_changes = (
        changes.filter(is_known_kind())
        .withColumn("batch_start", batch_start)
        .dropna(subset="batch_start")
    )
    latest_changes = materialize(
        last_per_key(valid_changes, ["batch_start", "passenger_id"], CHANGE_ORDER)
    )
    fingerprints = latest_changes.groupBy("batch_start").agg(
        F.count("*"), F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))
    )
    cumulative_hash = sha256(
        str(BuildLog(_journal_folder(warehouse, "loads")).latest()).encode()
    )
    for start_date, *fingerprint in sorted(fingerprints.collect()):
        cumulative_hash.update(repr(fingerprint).encode())
        journal_entry = _journal_folder(
            warehouse, f"{start_date}-{cumulative_hash.hexdigest()}"
        )
        if not journal_entry.contains(_DONE):
            _apply_batch(
                warehouse,
                latest_changes.filter(F.col("batch_start") == start_date),
                start_date,
                journal_entry,
            )
            journal_entry.write_text(_DONE, "")
        if expire:
            warehouse.table(PASSENGERS).expire_replaced()
    return warehouse.table(MONTHLY_LOG).read()


def _journal_folder(warehouse: Warehouse, name: str) -> Folder:
    return Folder(
        warehouse.spark, f"{warehouse.root}/{MONTHLY_LOG.name}/_journal/{name}"
    )


def _apply_batch(
    warehouse: Warehouse, changes: DataFrame, start_date: str, journal_entry: Folder
) -> None:
    passengers = warehouse.table(PASSENGERS)
    log = warehouse.table(MONTHLY_LOG)
    upserts = changes.filter(~is_kind("delete"))
    computed_differences = find_differences(
        passengers, read_rows_by_key(passengers, changes), upserts
    )
    journal_table = Table(
        warehouse.spark,
        journal_entry.uri,
        infer_table_spec("differences", computed_differences),
    )
    resumed = journal_table.ensure(lambda: computed_differences, keep_empty=True)
    write_differences(passengers, differences := journal_table.read())
    log_rows = conform_to_spec(
        _summarize_changed_months(passengers, differences).withColumn(
            "batch_start", F.lit(start_date)
        ),
        MONTHLY_LOG,
    )
    log.append(materialize(log_rows.exceptAll(log.read())) if resumed else log_rows)


def _summarize_changed_months(passengers: Table, differences: DataFrame) -> DataFrame:
    def trunc_month(date_col: str) -> Column:
        return F.trunc(date_col, "month")

    def flag_changes(side: str, metric: str, condition: Column) -> DataFrame:
        return differences.filter(F.isnotnull(side) & condition).select(
            f"{side}.travel_date", F.lit(1).alias(metric)
        )

    same_month = (F.col("action") == "update") & trunc_month(
        "old.travel_date"
    ).eqNullSafe(trunc_month("new.travel_date"))
    change_dfs = [
        flag_changes("new", "n_added", ~same_month),
        flag_changes("old", "n_removed", ~same_month),
        flag_changes("new", "n_changed", same_month),
    ]
    current_rows = passengers.read_near(union_all(change_dfs).select("travel_date"))
    current_rows = current_rows.select(
        "travel_date", F.lit(1).alias("n_rows"), F.col("npass").alias("total_npass")
    )
    by_month = union_all([*change_dfs, current_rows]).groupBy(
        trunc_month("travel_date").alias("travel_month")
    )
    totals = by_month.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNTS)
    )
    return totals.filter("n_added + n_removed + n_changed > 0")
