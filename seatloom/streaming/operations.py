"""Streaming jobs for booking changes and check-ins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seatloom.operators.audits import link_checkins
from seatloom.operators.changes import is_kind, get_latest_changes
from seatloom.schema import PASSENGERS, RESERVATIONS, TableSpec, fields
from seatloom.scratch import materialize
from seatloom.sources.warehouse import Warehouse
from seatloom.streaming.base import StreamJob

CURRENT_PASSENGERS = TableSpec(
    "current_passengers", PASSENGERS.fields + fields(changed_at="timestamp_ntz")
)
CHECKIN_PROGRESS = TableSpec(
    "checkin_progress",
    fields(
        **dict.fromkeys(
            ["flight_id", "n_reserved", "n_checked_in", "n_unmatched", "n_outstanding"],
            "bigint",
        )
    ),
)
_TICKETS = RESERVATIONS.project(
    "tickets", "reservation_id", "passenger_id", "flight_id"
)
_SOLD_SEATS = CHECKIN_PROGRESS.project("sold_seats", "flight_id", "n_reserved")


class PassengerMirror(StreamJob):
    """Applies a CDC stream to a copy of `bookings`, recording each row's last change time as `changed_at`.

    The state store holds the latest change for each booking, including deletes. An older change that arrives
    late therefore cannot overwrite a newer one or restore a deleted row.
    """

    def __init__(self, warehouse: Warehouse, bookings: DataFrame):
        super().__init__(warehouse)
        self._passengers = warehouse.change_log(CURRENT_PASSENGERS, [PASSENGERS.key])
        self._passengers.seed(bookings)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = (
            get_latest_changes(stream)
            .withColumn("_deleted", is_kind("delete"))
            .writeStream.outputMode("update")
        )
        return {CURRENT_PASSENGERS.name: writer.foreachBatch(self._passengers.publish)}

    def result(self) -> DataFrame:
        return self._passengers.read()


class CheckinProgress(StreamJob):
    """Maintains reserved and checked-in seat counts for each known flight with check-in rows.

    Rows that match no reservation are counted separately as `n_unmatched`. Projections of `reservations` and `flights`
    are stored as bucketed tables when the job is created, so a batch scans them but shuffles only its own rows.
    """

    def __init__(
        self, warehouse: Warehouse, reservations: DataFrame, flights: DataFrame
    ):
        super().__init__(warehouse)
        temp_warehouse = Warehouse.temporary(warehouse.spark, in_catalog=True)
        sold_seats = reservations.groupBy("flight_id").agg(
            F.count("*").alias("n_reserved")
        )
        sold_seats = (
            flights.select("flight_id").join(sold_seats, "flight_id", "left").fillna(0)
        )
        (self._tickets,) = temp_warehouse.store_bucketed(
            {_TICKETS: reservations}, _TICKETS.columns
        ).values()
        (self._flights,) = temp_warehouse.store_bucketed(
            {_SOLD_SEATS: materialize(sold_seats)}, ["flight_id"]
        ).values()
        self._progress = warehouse.change_log(CHECKIN_PROGRESS, ["flight_id"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_matched = F.col("linked")
        totals = link_checkins(stream, self._tickets).groupBy("flight_id")
        totals = totals.agg(
            F.count_if(is_matched & F.col("check_in")), F.count_if(~is_matched)
        )
        totals = totals.toDF("flight_id", "n_checked_in", "n_unmatched")
        return {
            CHECKIN_PROGRESS.name: totals.writeStream.outputMode("update").foreachBatch(
                self._publish
            )
        }

    def result(self) -> DataFrame:
        return self._progress.read()

    def _publish(self, totals: DataFrame, batch_id: int) -> None:
        # Materialize first: a join may stop reading early, and Spark commits state only for a fully consumed batch.
        progress = materialize(totals).join(self._flights, "flight_id")
        self._progress.publish(
            progress.withColumn("n_outstanding", F.expr("n_reserved - n_checked_in")),
            batch_id,
        )
