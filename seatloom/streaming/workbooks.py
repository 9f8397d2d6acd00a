"""Streaming ingestion of workbooks from an input directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seatloom.operators.relational import first_per_key, lookup, filter_by_keys
from seatloom.schema import RECORD_FIELDS, STAGED_RECORDS, TableSpec, fields
from seatloom.scratch import materialize
from seatloom.sources.warehouse import Warehouse
from seatloom.sources.workbooks import (
    booking_records,
    is_booking,
    is_short,
    read_workbook_batch,
)
from seatloom.streaming.base import StreamJob

_COUNTS = ["n_short", "n_blank", "n_bookings"]

WORKBOOK_RECEIPTS = TableSpec(
    "workbook_receipts",
    fields(
        file_id="bigint",
        received_at="timestamp_ntz",
        path="string",
        digest="string",
        defect="string",
    )
    + fields(**dict.fromkeys(_COUNTS, "bigint")),
)
WORKBOOK_RECORDS = TableSpec(
    "workbook_records", fields(digest="string", row_no="bigint") + RECORD_FIELDS
)


class WorkbookIntake(StreamJob):
    """Stages the bookings of each distinct workbook once and maintains an ingestion log of all files.

    Consumes the output of `stream_workbooks`. Bookings are keyed by their file's content digest. The original among
    duplicate files is resolved at read time, so bookings are reassigned to a late-arriving earlier copy without
    being staged twice. Large files are hashed and decoded in parallel, and each batch shuffles only the log
    entries that may match its own files.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._receipts = warehouse.change_log(WORKBOOK_RECEIPTS, ["path"])
        self._records = warehouse.change_log(WORKBOOK_RECORDS, ["digest", "row_no"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"workbook_intake": stream.writeStream.foreachBatch(self._take_in)}

    def result(self) -> DataFrame:
        """Return each file's `status` (malformed, no_rows, resent or staged) and, if staged, its row counts."""
        originals = self._originals().select("digest", F.col("path").alias("original"))
        receipts = lookup(self._receipts.read(), originals, ["digest"])
        status = F.coalesce(
            "defect",
            F.when(F.col("path") == F.col("original"), "staged").otherwise("resent"),
        )
        counts = (
            F.when(status == "staged", F.col(name)).otherwise(0).alias(name)
            for name in _COUNTS
        )
        return receipts.select("file_id", status.alias("status"), *counts)

    def staged_records(self) -> DataFrame:
        """Return the staged bookings, each with the `file_id` of the earliest copy of its workbook."""
        return lookup(self._records.read(), self._originals(), ["digest"]).select(
            STAGED_RECORDS.columns
        )

    def malformed_files(self) -> DataFrame:
        """Return the `file_id` and `path` of files that were skipped because they could not be parsed."""
        return (
            self._receipts.read()
            .filter("defect = 'malformed'")
            .select("file_id", "path")
        )

    def _originals(self) -> DataFrame:
        receipts = self._receipts.read().select(
            "digest", "received_at", "file_id", "path"
        )
        return first_per_key(receipts, ["digest"], ["received_at", "file_id", "path"])

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        sections = read_workbook_batch(batch)
        receipts = materialize(_aggregate_receipts(sections))
        existing_digests = filter_by_keys(
            self._receipts.history().select("digest"), receipts.select("digest")
        )
        distinct_files = receipts.groupBy("digest").agg(F.min("path").alias("path"))
        new_files = materialize(
            distinct_files.join(
                existing_digests.distinct(), "digest", "left_anti"
            ).select("path")
        )
        # Publish records first: a receipt is the commit marker for its file's records.
        self._records.publish(
            booking_records(
                lookup(sections, new_files, ["path"], "left_semi"), "digest"
            ),
            batch_id,
        )
        self._receipts.publish(receipts, batch_id)


def _aggregate_receipts(sections: DataFrame) -> DataFrame:
    """Aggregate each file's sections into one WORKBOOK_RECEIPTS row."""
    data_rows = F.filter("rows", lambda _, index: F.col("n_before") + index > 0)
    n_short = F.sum(F.size(F.filter(data_rows, is_short)))
    n_bookings = F.sum(F.size(F.filter(data_rows, is_booking)))
    defect = F.when(F.bool_or(F.isnull("rows")), "malformed").when(
        F.sum(F.size("rows")) == 0, "no_rows"
    )
    return sections.groupBy("file_id", "received_at", "path", "digest").agg(
        defect.alias("defect"),
        n_short.alias("n_short"),
        (F.sum(F.size(data_rows)) - n_short - n_bookings).alias("n_blank"),
        n_bookings.alias("n_bookings"),
    )
