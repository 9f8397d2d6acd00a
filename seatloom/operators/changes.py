"""Apply a change data capture (CDC) log of inserts, updates and deletes to the bookings.

Each change has a `change_id`, a `changed_at`, a `change_kind` and the full new row. Changes may be duplicated
or arrive late, so they are ordered by `changed_at`, then `change_id`, and never by arrival.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.cabins import STANDARD_LAYOUT, Layout
from seatloom.functions.columns import is_true
from seatloom.operators.allocation import (
    allocate,
    build_seat_requests,
    allocated_seat_columns,
)
from seatloom.operators.ordering import add_last_preceding_value
from seatloom.operators.relational import last_per_key, lookup
from seatloom.schema import BOOKED_FLIGHT_KEY, BOOKING_COLUMNS
from seatloom.scratch import materialize

CHANGE_ORDER = ["changed_at", "change_id"]


def is_kind(*kinds: str) -> Column:
    """Check whether the lowercased `change_kind` is one of `kinds`."""
    return is_true(F.lower("change_kind").isin(*kinds))


def is_known_kind() -> Column:
    return is_kind("insert", "update", "delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest insert, update or delete for each booking. Supports streaming."""
    return last_per_key(changes.filter(is_known_kind()), ["passenger_id"], CHANGE_ORDER)


def flag_applied_changes(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate changes of a known kind and add `applied`: whether a primary-key table would accept each on replay.

    An insert requires its ID to be absent; an update or delete requires it to exist. No replay loop is needed: the
    ID exists after any insert and is absent after any delete, whether or not that change was accepted.
    """
    change_log = materialize(changes.filter(is_known_kind()).distinct())
    exists_after = F.when(is_kind("insert", "delete"), is_kind("insert"))
    with_state = add_last_preceding_value(
        change_log, "_present", exists_after, CHANGE_ORDER, ["passenger_id"]
    )
    stored_ids = bookings.select("passenger_id", F.lit(True).alias("_stored"))
    applied = F.coalesce("_present", "_stored", F.lit(False)) != is_kind("insert")
    return lookup(with_state, stored_ids, ["passenger_id"], "left").select(
        *change_log.columns, applied.alias("applied")
    )


def summarize_replay(
    flagged_changes: DataFrame, bookings_after: DataFrame
) -> DataFrame:
    """Summarize `flag_applied_changes` output per booking: final state and counts of applied and rejected changes."""
    change_counts = flagged_changes.groupBy("passenger_id").agg(
        F.count_if("applied").alias("n_applied"),
        F.count_if(~F.col("applied")).alias("n_refused"),
    )
    summary = change_counts.join(
        bookings_after.withColumn("is_present", F.lit(True)), "passenger_id", "left"
    )
    return summary.fillna({"is_present": False}).select(
        "passenger_id", "is_present", *BOOKING_COLUMNS, "n_applied", "n_refused"
    )


def diff_allocations(
    bookings: DataFrame, changes: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the bookings whose seats per class differ after merging `changes` and reallocating.

    The result has `old_<class>`, `new_<class>` and `knock_on`, which is true if the booking itself was not changed.
    Only flights that lose or gain a booking are reallocated.
    """
    latest_changes = materialize(get_latest_changes(changes))
    requests = build_seat_requests(bookings, layout)
    upserts = build_seat_requests(latest_changes.filter(~is_kind("delete")), layout)
    superseded = requests.join(latest_changes, "passenger_id", "left_semi")
    affected_flights = materialize(
        upserts.unionByName(superseded).select(*BOOKED_FLIGHT_KEY).distinct()
    )
    before = lookup(requests, affected_flights, BOOKED_FLIGHT_KEY, "left_semi")
    after = before.join(latest_changes, "passenger_id", "left_anti").unionByName(
        upserts
    )

    old_cols, new_cols = (
        [f"{prefix}_{name}" for name in layout.classes] for prefix in ("old", "new")
    )

    def allocate_as(df: DataFrame, output_cols: list[str]) -> DataFrame:
        allocated = allocate(df, layout, rescan=False)
        return allocated.select("passenger_id", *allocated_seat_columns(layout)).toDF(
            "passenger_id", *output_cols
        )

    joined = (
        allocate_as(before, old_cols)
        .join(allocate_as(after, new_cols), "passenger_id", "full")
        .fillna(0, old_cols + new_cols)
    )
    directly_changed = latest_changes.select(
        "passenger_id", F.lit(False).alias("knock_on")
    )
    return (
        joined.filter(F.array(*old_cols) != F.array(*new_cols))
        .join(directly_changed, "passenger_id", "left")
        .fillna({"knock_on": True})
    )
