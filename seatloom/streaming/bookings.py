"""Streaming jobs for booking records.

Records may be redelivered or arrive arbitrarily late, and must still count exactly once. These jobs therefore avoid
watermarks, which would drop late records. Aggregation jobs deduplicate by keeping every record id in the state
store. Queue-based jobs store only the head of each queue, which duplicates cannot change.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seatloom.cabins import STANDARD_LAYOUT, Layout
from seatloom.functions.columns import is_true
from seatloom.functions.seats import per_cabin
from seatloom.operators.allocation import (
    is_servable,
    allocate_in_order,
    allocated_seat_columns,
)
from seatloom.operators.records import (
    PROBLEMS,
    cast_records,
    typed_value,
    with_problems,
)
from seatloom.schema import (
    BOOKED_FLIGHT_KEY,
    BOOKING_FEED,
    BOOKING_FIELDS,
    TableSpec,
    fields,
)
from seatloom.sources.warehouse import Warehouse
from seatloom.streaming.base import StreamJob
from seatloom.streaming.state import deduplicate_stream, track_queue_heads

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_CABIN_KEY = [*BOOKED_FLIGHT_KEY, "requested_class"]
_FLIGHT_FIELDS = fields(source="string", dest="string", travel_date="date")
_CABIN_FIELDS = _FLIGHT_FIELDS + fields(requested_class="string")
_ENVELOPE_FIELDS = fields(record_id="bigint", sent_at="timestamp_ntz")

LOADED_BOOKINGS = TableSpec("loaded_bookings", _ENVELOPE_FIELDS + BOOKING_FIELDS)
QUARANTINED_RECORDS = TableSpec("quarantined_records", (*BOOKING_FEED.fields, PROBLEMS))
BOOKING_WINDOWS = TableSpec(
    "booking_windows",
    fields(
        window_start="timestamp_ntz",
        source="string",
        n_bookings="bigint",
        seats_wanted="bigint",
    ),
)
SELLOUT_ALERTS = TableSpec(
    "sellout_alerts", _CABIN_FIELDS + _ENVELOPE_FIELDS + fields(seats_wanted="bigint")
)


def servable_bookings(
    records: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Cast feed records to their types, keep those eligible for allocation and lowercase `requested_class`."""
    return (
        cast_records(records)
        .filter(is_servable(layout))
        .withColumn("requested_class", F.lower("requested_class"))
    )


class BookingLoader(StreamJob):
    """Deduplicates records, appending servable ones to a typed table and the rest to a quarantine table."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        typed = cast_records(stream.withColumn("record", F.struct("*")))
        rejected = with_problems(
            typed.filter(~is_true(is_servable())).select("record.*")
        )
        return {
            spec.name: deduplicate_stream(df, ["record_id"])
            .writeStream.format("parquet")
            .options(path=self._path(spec))
            for spec, df in [
                (LOADED_BOOKINGS, servable_bookings(stream)),
                (QUARANTINED_RECORDS, rejected),
            ]
        }

    def result(self) -> DataFrame:
        return self._read(LOADED_BOOKINGS)

    def quarantine(self) -> DataFrame:
        """Return the raw rejected records with their `problems`."""
        return self._read(QUARANTINED_RECORDS)

    def _path(self, spec: TableSpec) -> str:
        return f"{self.warehouse.root}/{spec.name}"

    def _read(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.spark.read.schema(spec.ddl).parquet(self._path(spec))


class FlightDemand(StreamJob):
    """Maintains one row per booked flight with its booking count, requested seats per class and oversold flag."""

    def __init__(self, warehouse: Warehouse, layout: Layout = STANDARD_LAYOUT):
        super().__init__(warehouse)
        measures = fields(
            n_bookings="bigint",
            **{f"want_{name}": "bigint" for name in layout.classes},
            first_sent_at="timestamp_ntz",
            last_sent_at="timestamp_ntz",
            oversold="boolean",
        )
        spec = TableSpec("flight_demand", _FLIGHT_FIELDS + measures)
        self._flights = warehouse.change_log(spec, BOOKED_FLIGHT_KEY)
        self._layout = layout

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        requested_seats = (
            F.sum(
                F.when(F.col("requested_class") == name, F.col("npass")).otherwise(0)
            ).alias(f"want_{name}")
            for name in self._layout.classes
        )
        bookings = servable_bookings(stream, self._layout).select(
            "record_id", "sent_at", *_CABIN_KEY, "npass"
        )
        demand = (
            deduplicate_stream(bookings, ["record_id"])
            .groupBy(BOOKED_FLIGHT_KEY)
            .agg(
                F.count("*").alias("n_bookings"),
                *requested_seats,
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
                (F.sum("npass") > self._layout.seats).alias("oversold"),
            )
        )
        return {
            "flight_demand": demand.writeStream.outputMode("update").foreachBatch(
                self._flights.publish
            )
        }

    def result(self) -> DataFrame:
        return self._flights.read()


class BookingWindows(StreamJob):
    """Aggregates bookings and requested seats per origin over sliding `sent_at` windows starting every midnight."""

    def __init__(self, warehouse: Warehouse, days: int = 7):
        super().__init__(warehouse)
        self._windows = warehouse.change_log(
            BOOKING_WINDOWS, ["window_start", "source"]
        )
        self._days = days

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        records = stream.select(
            "record_id", "sent_at", typed_value("source"), typed_value("npass")
        )
        volumes = (
            deduplicate_stream(records.filter(F.isnotnull("source")), ["record_id"])
            .groupBy(F.window("sent_at", f"{self._days} days", "1 day"), "source")
            .agg(
                F.count("*").alias("n_bookings"),
                F.sum(F.greatest("npass", F.lit(0))).alias("seats_wanted"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        return {
            BOOKING_WINDOWS.name: volumes.writeStream.outputMode("update").foreachBatch(
                self._windows.publish
            )
        }

    def result(self) -> DataFrame:
        return self._windows.read()


class SeatAllocator(StreamJob):
    """Maintains each servable record's seats per class, matching a batch allocation of all records so far.

    A new booking can only move others back in the queue, so an unseated booking never gains a seat. The state store
    therefore holds only each flight's seated parties, and a batch publishes those from its first new booking onward.
    """

    def __init__(self, warehouse: Warehouse, layout: Layout = STANDARD_LAYOUT):
        super().__init__(warehouse)
        spec = TableSpec(
            "allocations",
            fields(
                record_id="bigint",
                **dict.fromkeys(allocated_seat_columns(layout), "int"),
            ),
        )
        self._allocations = warehouse.change_log(spec, ["record_id"])
        self._layout = layout

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        layout = self._layout
        classes = F.lit(self._layout.classes)
        queue_heads = track_queue_heads(
            servable_bookings(stream, layout),
            queue=F.to_json(F.struct(*BOOKED_FLIGHT_KEY)),
            room=F.lit(layout.seats),
            rank=F.coalesce("booking_secs", F.lit(-1)),
            id=F.col("record_id"),
            size=F.col("npass"),
            tag=F.array_position(classes, F.col("requested_class")) - 1,
        )

        def build_party(entry: Column, index: Column) -> Column:
            return F.struct(
                entry["id"].alias("record_id"),
                entry["size"].alias("npass"),
                classes[entry["tag"]].alias("requested_class"),
                (index >= F.col("n_unchanged")).alias("is_news"),
            )

        available_seats = (
            F.expr(f"IF(is_head, {cabin.seats}L, 0)").alias(f"left_{cabin.name}")
            for cabin in layout.cabins
        )
        allocations = allocate_in_order(
            queue_heads.select(
                F.transform("entries", build_party).alias("parties"), *available_seats
            ),
            layout,
        )
        writer = allocations.filter("is_news").writeStream.outputMode("update")
        return {"allocations": writer.foreachBatch(self._allocations.publish)}

    def result(self) -> DataFrame:
        return self._allocations.read()


class SelloutAlerts(StreamJob):
    """Maintains one alert per oversold cabin, identifying the record at which demand first exceeded capacity.

    Late records can only move that point earlier, so the records after it are evicted from state.
    """

    def __init__(self, warehouse: Warehouse, layout: Layout = STANDARD_LAYOUT):
        super().__init__(warehouse)
        self._alerts = warehouse.change_log(SELLOUT_ALERTS, _CABIN_KEY)
        self._layout = layout

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        capacity = per_cabin(
            F.col("requested_class"), self._layout, lambda cabin: cabin.seats
        )
        queue_heads = track_queue_heads(
            servable_bookings(stream, self._layout),
            queue=F.to_json(F.struct(*_CABIN_KEY)),
            room=capacity + 1,
            rank=F.expr(f"(sent_at - {_EPOCH})::decimal(19, 6) * 1000000"),
            id=F.col("record_id"),
            size=F.col("npass"),
            tag=capacity,
        )
        cabins = queue_heads.filter("is_head").select(
            F.from_json("queue", TableSpec("cabin", _CABIN_FIELDS).ddl).alias("cabin"),
            F.element_at("entries", -1).alias("last"),
            F.expr("aggregate(entries.size, 0L, (total, size) -> total + size)").alias(
                "seats_wanted"
            ),
        )
        sent_at = f"{_EPOCH} + make_dt_interval(0, 0, 0, last.rank::decimal(19, 0) / 1000000) AS sent_at"
        alerts = cabins.filter("seats_wanted > last.tag").selectExpr(
            "cabin.*", "last.id AS record_id", sent_at, "*"
        )
        return {
            SELLOUT_ALERTS.name: alerts.writeStream.outputMode("update").foreachBatch(
                self._alerts.publish
            )
        }

    def result(self) -> DataFrame:
        return self._alerts.read()
