import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given

from seatloom.cabins import Cabin, Layout
from seatloom.operators.allocation import (
    allocate,
    allocate_free_seats,
    compute_booking_outcomes,
    allocated_seat_columns,
)
from seatloom.operators.rebooking import rebook
from seatloom.schema import FLIGHTS, PASSENGERS, RESERVATIONS
from seatloom.session import create_small_dataframe
from seatloom.sources.datasets import load
from tests import by_hand
from tests.made_up import CLASSES
from tests.support import DAY, assert_rows_equal, booking, create_table_df

# Bookings in allocation order: destination, class and party size, then the expected outcome and seats per class.
EXPECTED_TRACE = [
    ("BBB", "economy", 148, "requested", 148, 0, 0),
    ("BBB", "economy", 3, "upgraded", 0, 0, 3),
    ("BBB", "economy", 48, "upgraded", 0, 48, 0),
    ("BBB", "First", 48, "downgraded", 0, 48, 0),
    ("BBB", "business", 44, "upgraded", 0, 0, 44),
    ("BBB", "economy", 0, "cancelled", 0, 0, 0),
    ("BBB", "first ", 1, "invalid", 0, 0, 0),
    ("BBB", "first", None, "invalid", 0, 0, 0),
    ("BBB", "first", 7, "split", 2, 4, 1),
    ("BBB", "business", 5, "partial", 0, 0, 2),
    ("BBB", "economy", 1, "cancelled", 0, 0, 0),
    ("CCC", "first", 50, "requested", 0, 0, 50),
    ("CCC", "business", 99, "requested", 0, 99, 0),
    ("CCC", "first", 2, "downgraded", 2, 0, 0),
    ("CCC", "business", 2, "downgraded", 2, 0, 0),
    ("CCC", "business", 1, "requested", 0, 1, 0),
]


@pytest.fixture
def traced(spark):
    rows = [
        booking(key, npass, seat_class, dest=dest)
        for key, (dest, seat_class, npass, *_) in enumerate(EXPECTED_TRACE)
    ]
    return create_table_df(spark, PASSENGERS, reversed(rows))


def random_bookings(
    seed: int,
    n_routes: int,
    n_days: int,
    booking_counts: list[int],
    party_sizes: list[int],
) -> list[dict]:
    rng = random.Random(seed)
    flights = [
        (f"R{route}", DAY + timedelta(day))
        for route in range(n_routes)
        for day in range(n_days)
    ]
    booked_flights = [
        flight for flight in flights for _ in range(rng.choice(booking_counts))
    ]
    return [
        booking(
            key,
            rng.choice(party_sizes),
            rng.choice(CLASSES),
            dest=dest,
            travel_date=day,
        )
        | {"booking_secs": rng.choice([None, 1, 2, 3])}
        for key, (dest, day) in enumerate(booked_flights)
    ]


def seats_to_rows(allocations: dict[int, Counter]) -> list[tuple]:
    return [
        (key, *(seat_counts[seat_class] for seat_class in CLASSES))
        for key, seat_counts in allocations.items()
    ]


def test_outcomes_for_every_allocation_branch(traced):
    outcomes_df = compute_booking_outcomes(traced).select(
        "passenger_id", "outcome", *allocated_seat_columns()
    )
    assert_rows_equal(
        outcomes_df, [(key, *step[3:]) for key, step in enumerate(EXPECTED_TRACE)]
    )


def test_random_flights_match_sequential_allocation(spark):
    bookings = random_bookings(
        1, 10, 8, [1, 16, 17, 60, 400], [1] * 12 + [2, 3, 5, 8, 21, 55, 140]
    )
    allocated_df = allocate(create_table_df(spark, PASSENGERS, bookings).repartition(5))
    assert_rows_equal(
        allocated_df.select("passenger_id", *allocated_seat_columns()),
        seats_to_rows(by_hand.allocate(bookings)),
    )


def test_flights_above_fold_limit_match_sequential_allocation(spark):
    bookings = random_bookings(2, 12, 1, [150], [1, 2, 3, 7, 30, 500])
    rng = random.Random(3)
    capacity = {
        by_hand.flight_key(row): {
            seat_class: rng.choice([0, 9, 400, 2**31]) for seat_class in CLASSES
        }
        for row in bookings
    }
    free_seats_df = create_small_dataframe(
        spark,
        [(*flight, *seats.values()) for flight, seats in capacity.items()],
        "source string, dest string, travel_date date, left_economy bigint, left_business bigint, left_first bigint",
    )
    allocated_df = allocate_free_seats(
        create_table_df(spark, PASSENGERS, bookings), free_seats_df, fold_limit=50
    )
    assert_rows_equal(
        allocated_df.select("passenger_id", *allocated_seat_columns()),
        seats_to_rows(by_hand.allocate(bookings, capacity)),
    )


def test_rebooking_matches_reference_under_high_seat_contention(spark):
    small_layout = Layout(
        (
            Cabin("first", 1, "AB"),
            Cabin("business", 1, "ABCD"),
            Cabin("economy", 2, "ABC"),
        )
    )
    bookings = random_bookings(
        4, 40, 25, [0, 1, 1, 2, 3, 9, 20], [1, 1, 2, 3, 5, 9, 13]
    )
    expected = by_hand.rebook(bookings, small_layout.seats)
    assert len({round_no for *_, round_no in expected}) > 8
    assert_rows_equal(
        rebook(create_table_df(spark, PASSENGERS, bookings), small_layout), expected
    )
