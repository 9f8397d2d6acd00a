"""Rebook unseated parties onto later flights on the same route."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seatloom.cabins import STANDARD_LAYOUT, Layout
from seatloom.operators.allocation import (
    QUEUE_ORDER,
    build_seat_requests,
    compute_granted_seats,
)
from seatloom.operators.ordering import take_within_capacity
from seatloom.operators.relational import lookup, union_all
from seatloom.schema import BOOKED_FLIGHT_KEY
from seatloom.scratch import materialize

_ROUTE = ["source", "dest"]
_MOVES = pa.schema(
    {"passenger_id": pa.int64(), "new_travel_date": pa.date32(), "round_no": pa.int32()}
)


def rebook(bookings: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return one row per booking that got no seats on its original flight, with its replacement flight.

    Unseated parties try each later flight on their route in turn. A flight accepts every party it can seat in
    full, in booking order and regardless of class. `round_no` is the number of flights a party was deferred
    by. Both `round_no` and `new_travel_date` are null if the party cannot be rebooked.

    Rebooking is sequential within a route, so each route runs in a single task. Its input is prefiltered to
    parties that would be seated if they competed only with parties of the same size. This bounds the input
    per party size by the route's spare seats, regardless of how many bookings are waiting.
    """
    flights = materialize(
        _build_route_calendar(build_seat_requests(bookings, layout), layout)
    )
    unseated = compute_granted_seats(bookings, layout).where("n_granted = 0")
    unseated = materialize(unseated.select(*BOOKED_FLIGHT_KEY, *QUEUE_ORDER, "npass"))

    group_keys = [*BOOKED_FLIGHT_KEY, "npass"]
    with_limits = lookup(unseated, _compute_seat_limits(unseated, flights), group_keys)
    candidates = take_within_capacity(
        with_limits, F.col("npass"), F.col("allowance"), QUEUE_ORDER, group_keys
    )
    events = union_all(
        [
            candidates.select(*BOOKED_FLIGHT_KEY, "flight_no", *QUEUE_ORDER, "npass"),
            flights.where("spare > 0").select(*BOOKED_FLIGHT_KEY, "flight_no", "spare"),
        ]
    )
    rebookings = events.groupBy(*_ROUTE).applyInArrow(
        _rebook_route, from_arrow_schema(_MOVES)
    )
    return unseated.select("passenger_id", "travel_date").join(
        rebookings, "passenger_id", "left"
    )


def _build_route_calendar(requests: DataFrame, layout: Layout) -> DataFrame:
    """Number each route's flights by date and compute their spare seats. A route has at most one flight per day."""
    date_window = Window.partitionBy(*_ROUTE).orderBy("travel_date")
    later_window = (
        Window.partitionBy(*_ROUTE)
        .orderBy(F.desc("travel_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spare_seats = F.greatest(layout.seats - F.sum("npass"), F.lit(0))
    return (
        requests.groupBy(*BOOKED_FLIGHT_KEY)
        .agg(spare_seats.alias("spare"))
        .withColumns(
            {
                "flight_no": F.row_number().over(date_window),
                "spare_later": F.sum("spare").over(later_window),
                "widest_later": F.max("spare").over(later_window),
            }
        )
    )


def _compute_seat_limits(unseated: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute an upper bound on the seats available on later flights, per original flight and party size.

    Parties booked closer to the replacement flight take priority. The bound is therefore the maximum, over all
    spans of subsequent flights, of spare seats minus the demand from same-size parties within the span.
    """
    demand = unseated.groupBy(*BOOKED_FLIGHT_KEY, "npass").agg(
        F.sum("npass").alias("demand")
    )
    date_desc_window = Window.partitionBy(*_ROUTE, "npass").orderBy(
        F.desc("travel_date")
    )
    demand_later = F.sum("demand").over(date_desc_window) - F.col("demand")
    excess_demand = F.col("demand_later") - F.lag("spare_later", default=0).over(
        date_desc_window
    )
    seat_limit = (
        F.col("spare_later")
        - F.col("demand_later")
        + F.max("cut_off").over(date_desc_window)
    )
    return (
        demand.join(flights, BOOKED_FLIGHT_KEY)
        .where("npass <= widest_later")
        .withColumn("demand_later", demand_later)
        .withColumn("cut_off", excess_demand)
        .select(*BOOKED_FLIGHT_KEY, "npass", "flight_no", seat_limit.alias("allowance"))
    )


def _rebook_route(events: pa.Table) -> pa.Table:
    """Fill a route's flights in date order, using one waitlist stack per party size with highest priority on top."""
    sort_keys = [(name, "ascending") for name in QUEUE_ORDER]
    sorted_events = events.sort_by(
        [("flight_no", "descending"), *sort_keys], null_placement="at_start"
    ).to_pylist()
    waitlists, rebookings = defaultdict(list), []
    for priority, event in reversed(list(enumerate(sorted_events))):
        spare_seats = event["spare"]
        if spare_seats is None:
            waitlists[event["npass"]].append(priority)
            continue
        while candidates := [
            stack[-1]
            for size, stack in waitlists.items()
            if stack and size <= spare_seats
        ]:
            party = sorted_events[min(candidates)]
            waitlists[party["npass"]].pop()
            spare_seats -= party["npass"]
            rebookings.append(
                (
                    party["passenger_id"],
                    event["travel_date"],
                    event["flight_no"] - party["flight_no"],
                )
            )
    return pa.Table.from_pylist(
        [dict(zip(_MOVES.names, rebooking)) for rebooking in rebookings], _MOVES
    )
