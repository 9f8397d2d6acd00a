"""Compare the repair job with a reference implementation that processes reservations sequentially."""

import random

import pytest

from seatloom.plans.repair_job import REPAIR_OUTCOMES, REPAIRED_TABLES, run_repair_job
from seatloom.queries.repairs import repair_run
from seatloom.schema import CHECKINS, SEAT_KEY, RESERVATIONS, SEATS
from tests.made_up import write_table, write_tables
from tests.support import DAY, assert_rows_equal, booking, records, collect_tuples


def expected_outcomes(data_dir: str) -> list[tuple]:
    bookings, flights, seats, reservations = (
        sorted(tuple(row.values()) for row in records(data_dir, spec))
        for spec in REPAIRED_TABLES[:4]
    )
    min_booking_ids = {row[1:]: row[0] for row in reversed(bookings)}
    max_flight_ids = {row[1:4]: row[0] for row in flights if None not in row[1:4]}
    booking_id_map = {row[0]: min_booking_ids[row[1:]] for row in bookings}
    flight_id_map = {row[0]: max_flight_ids.get(row[1:4], row[0]) for row in flights}
    seat_ids = {
        (flight_id_map.get(row[1]), *row[2:4]): row[0] for row in reversed(seats)
    }
    seat_ids = {
        seat_key: seat_id
        for seat_key, seat_id in seat_ids.items()
        if None not in seat_key
    }

    outcomes = []
    free_seats = dict(seat_ids)
    displaced = []
    for reservation_id, passenger_id, flight_id, *seat in reservations:
        parent_ids = booking_id_map.get(passenger_id), flight_id_map.get(flight_id)
        if parent_ids[0] is None or (parent_ids[1], *seat) not in seat_ids:
            outcomes.append((reservation_id, "orphan", None, None, None))
        elif (parent_ids[1], *seat) in free_seats:
            outcomes.append(
                (
                    reservation_id,
                    "kept",
                    *parent_ids,
                    free_seats.pop((parent_ids[1], *seat)),
                )
            )
        else:
            displaced.append(
                (reservation_id, parent_ids, [seat[0], "first", "business", "economy"])
            )
    for reservation_id, parent_ids, classes in displaced:
        available = {
            key: seat_id
            for key, seat_id in free_seats.items()
            if key[0] == parent_ids[1]
        }
        candidates = [
            (classes.index(key[1]), seat_id, key)
            for key, seat_id in available.items()
            if key[1] in classes
        ]
        if candidates:
            rank, _, seat_key = min(candidates)
            outcomes.append(
                (
                    reservation_id,
                    "reclassed" if rank else "moved",
                    *parent_ids,
                    free_seats.pop(seat_key),
                )
            )
        else:
            outcomes.append((reservation_id, "cancelled", None, None, None))
    return outcomes


@pytest.fixture
def oversold_dir(tmp_path) -> str:
    """Write a dataset of small aircraft with heavily overbooked front-row seats."""
    rng = random.Random(0)
    classes = ["economy", "business", "first", "crew"]
    bookings = [tuple(booking(key, npass=key // 2).values()) for key in range(12)]
    flights = [(key, "AAA", f"B{min(key, 18)}", DAY, 1, 1, 1) for key in range(20)]
    seat_keys = [
        (key, name, f"{row}A")
        for key in range(21)
        for name in classes
        for row in range(rng.randint(1, 8))
    ]
    reservations = [
        (key, rng.randrange(13), rng.randrange(21), rng.choice(classes), "0A")
        for key in range(380)
    ]
    checkins = [
        (key + rng.choice([0, 400]), *ids, key % 2 == 0, None)
        for key, *ids, _, _ in reservations[::2]
    ]
    rng.shuffle(seat_keys)
    seats = [
        (key, *seat_key, rng.choice([True, False, None]))
        for key, seat_key in enumerate(seat_keys)
    ]
    for spec, rows in zip(
        REPAIRED_TABLES, (bookings, flights, seats, reservations, checkins)
    ):
        write_table(tmp_path, spec, rows)
    return str(tmp_path)


def test_outcomes_match_reference_implementation(spark, data_dir):
    assert_rows_equal(repair_run(spark, data_dir), expected_outcomes(data_dir))


def test_empty_tables(spark, tmp_path):
    assert repair_run(spark, write_tables(tmp_path, empty=True)).isEmpty()


def test_repair_is_consistent_lossless_and_idempotent(spark, oversold_dir):
    repaired = run_repair_job(spark, oversold_dir, f"{oversold_dir}/once")
    expected = expected_outcomes(oversold_dir)
    assert len({outcome for _, outcome, *_ in expected}) == 5
    assert_rows_equal(repaired.read(REPAIR_OUTCOMES), expected)

    reservations_df = repaired.read(RESERVATIONS)
    id_columns = CHECKINS.columns[:3]
    assert_rows_equal(
        repaired.read(SEATS).filter("is_reserved").select(SEAT_KEY),
        collect_tuples(reservations_df.select(SEAT_KEY)),
    )
    assert_rows_equal(
        repaired.read(CHECKINS).select(id_columns),
        collect_tuples(reservations_df.select(id_columns)),
    )
    repaired_twice = run_repair_job(spark, repaired.root, f"{oversold_dir}/twice")
    for spec in REPAIRED_TABLES:
        assert_rows_equal(
            repaired_twice.read(spec), collect_tuples(repaired.read(spec))
        )
        combined_df = repaired.read(spec).union(
            repaired.read(spec.project(f"removed_{spec.name}", *spec.columns))
        )
        input_rows = records(oversold_dir, spec)
        if (
            spec == CHECKINS
        ):  # Check-in IDs change, but every recorded check-in must be preserved
            assert combined_df.filter("check_in").count() == sum(
                row["check_in"] for row in input_rows
            )
        else:
            assert_rows_equal(
                combined_df.select(spec.key), [(row[spec.key],) for row in input_rows]
            )
