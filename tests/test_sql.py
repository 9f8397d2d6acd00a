import pytest

from seatloom.plans.sql import run_statements, split_script
from seatloom.schema import FLIGHTS, SEATS
from tests.support import DAY, assert_rows_equal, create_table_df, collect_tuples

STORED_FLIGHTS = [
    (1, "AAA", "BBB", DAY, 5, 6, 7),
    (2, "BBB", None, None, None, None, None),
]


@pytest.fixture
def run(spark, warehouse):
    warehouse.table(FLIGHTS).replace(create_table_df(spark, FLIGHTS, STORED_FLIGHTS))
    warehouse.table(SEATS).replace(
        create_table_df(
            spark, SEATS, [(1, 1, "first", "1A", True), (2, 9, "first", "1B", None)]
        )
    )
    return lambda script: run_statements(
        warehouse, warehouse.stored_specs(), split_script(script)
    )


def test_scripts_split_outside_quotes_and_comments():
    script = "SELECT ';', `a;b`; -- it's; a note\n;; /* ; */ SELECT '--' ;"
    assert split_script(script) == ["SELECT ';', `a;b`", "SELECT '--'"]


def test_writes_are_visible_to_later_statements(run, warehouse):
    outcomes = run("""
        insert into Flights(flight_id, origin) values (3, 'CCC');
        UPDATE `flights` SET Destination = substr(concat('a, b', ' where '), 4, 3),
            first_class_seats = if(origin = 'x', 0, 1)
        WHERE flight_id NOT IN (SELECT flight_id FROM seats WHERE is_reserved);
        DELETE FROM seats WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = seats.flight_id);
        WITH f AS (SELECT * FROM flights) SELECT * FROM f JOIN seats s ON f.flight_id = s.flight_id;
        DELETE FROM seats
        """)
    assert [
        (outcome.kind, outcome.n_rows, outcome.table_rows, outcome.error)
        for outcome in outcomes
    ] == [
        ("insert", 1, 3, None),
        ("update", 2, 3, None),
        ("delete", 1, 1, None),
        ("select", 1, 3, None),
        ("delete", 1, 0, None),
    ]
    updated_rows = [
        (2, "BBB", "b w", None, 1, None, None),
        (3, "CCC", "b w", None, 1, 100, 150),
    ]
    assert_rows_equal(warehouse.read(FLIGHTS), [STORED_FLIGHTS[0], *updated_rows])


def test_coerces_numbers_to_booleans_and_strings_to_dates(run, warehouse):
    outcomes = run("""
        INSERT INTO flights VALUES (3, 'CCC', 'DDD', '2025-06-01', 1, 2, DEFAULT);
        INSERT INTO seats VALUES (3, 3, 'first', '1A', 1);
        INSERT INTO seats (seat_id) VALUES (4);
        UPDATE seats SET is_reserved = 0 WHERE is_reserved = 1 AND seat_id = 1;
        SELECT COUNT(*) FROM Seats WHERE is_reserved = 1
        """)
    assert [outcome.error for outcome in outcomes] == [None] * 5
    assert_rows_equal(outcomes[-1].rows, [(1,)])
    assert_rows_equal(
        warehouse.read(FLIGHTS), [*STORED_FLIGHTS, (3, "CCC", "DDD", DAY, 1, 2, 150)]
    )
    assert_rows_equal(
        warehouse.read(SEATS).select("seat_id", "is_reserved"),
        [(1, False), (2, None), (3, True), (4, False)],
    )


def test_results_preserve_sort_order(run, settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        (outcome,) = run(
            "SELECT id, repeat(md5(string(id)), int(id)) FROM range(200) ORDER BY id"
        )
        assert [key for key, _ in collect_tuples(outcome.rows)] == list(range(200))


def test_failed_statements_do_not_modify_tables_or_abort_script(spark, run, warehouse):
    *failed, last = run("""
        INSERT INTO flights (flight_id) VALUES (5), (1);
        INSERT INTO flights (flight_id, travel_date) VALUES (5, 'some day');
        INSERT OVERWRITE flights SELECT * FROM flights LIMIT 0;
        WITH f AS (SELECT * FROM flights) INSERT INTO flights SELECT * FROM f;
        UPDATE flights SET first_class_seats = 1 / (flight_id - 2);
        UPDATE flights SET colour = 1;
        UPDATE flights SET origin = 'X' WHERE;
        DELETE FROM flights WHERE;
        DELETE FROM flights LIMIT 1;
        DELETE FROM nowhere;
        DROP TABLE flights;
        SELECT 1 / (flight_id - 2) FROM flights;
        SELECT * FROM flights
        """)
    assert [
        outcome for outcome in failed if not outcome.error or outcome.n_rows is not None
    ] == []
    assert "flights.flight_id would hold 1 twice" in failed[0].error
    assert_rows_equal(last.rows, STORED_FLIGHTS)
    assert_rows_equal(warehouse.read(FLIGHTS), STORED_FLIGHTS)
    assert not spark.catalog.tableExists("flights")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rejects_invalid_values_regardless_of_predicate_syntax(
    run, warehouse, settings, ansi
):
    rows_before = collect_tuples(warehouse.read(SEATS))
    assignments = [
        "flight_id = 'abc'",
        "flight_id = flight_id + 9223372036854775807",
        "seat_number = '1A    '",
    ]
    script = [
        f"UPDATE seats SET {clause} WHERE is_reserved{suffix}"
        for clause in assignments
        for suffix in ("", "=1")
    ]
    script += [
        "INSERT INTO seats SELECT 7, cast('abc' AS int), 'first', '1A', true FROM seats WHERE is_reserved = 1",
        "INSERT INTO seats (seat_id, flight_id) VALUES (7, 1e30)",
        "INSERT INTO seats (seat_id, seat_number) VALUES (7, '1A'), (8, '123456789')",
    ]
    with settings({"spark.sql.ansi.enabled": ansi}):
        outcomes = run(";".join(script))
    assert all(outcome.error for outcome in outcomes)
    assert (
        "seat_number takes text of up to 5 characters, not: 123456789"
        in outcomes[-1].error
    )
    assert_rows_equal(warehouse.read(SEATS), rows_before)


def test_validates_only_written_values_and_preserves_string_literals(run, warehouse):
    outcomes = run("""
        UPDATE seats SET flight_id = 'abc' WHERE seat_id = 99;
        UPDATE seats SET seat_number = right('is_reserved = 1', 5), seat_class = NULL WHERE `is_reserved` <> 0
        """)
    assert [(outcome.error, outcome.n_rows) for outcome in outcomes] == [
        (None, 0),
        (None, 1),
    ]
    assert_rows_equal(
        warehouse.read(SEATS).filter("seat_id = 1"), [(1, 1, None, "d = 1", True)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rejects_lossy_numeric_casts(run, warehouse, settings, ansi):
    with settings({"spark.sql.ansi.enabled": ansi}):
        *rejected, accepted = run("""
            UPDATE flights SET first_class_seats = 41.9;
            UPDATE seats SET is_reserved = 7;
            INSERT INTO flights (flight_id, first_class_seats) VALUES (3, 41.9);
            INSERT INTO seats (seat_id, is_reserved) VALUES (3, 7);
            UPDATE flights SET first_class_seats = 82 / 2
            """)
    assert (
        all("takes" in outcome.error for outcome in rejected) and accepted.error is None
    )
    assert_rows_equal(
        warehouse.read(FLIGHTS).select("first_class_seats"), [(41,), (41,)]
    )


def test_booleans_work_in_numeric_expressions_and_casts_stay_strict(run, warehouse):
    *failed, selected, updated, deleted = run("""
        SELECT CAST('abc' AS INT) FROM seats WHERE is_reserved = 1;
        DELETE FROM seats WHERE is_reserved = 1 AND CAST(seat_class AS INT) IS NULL;
        SELECT sum(is_reserved) FROM seats;
        UPDATE seats SET is_reserved = false WHERE 1 = is_reserved;
        DELETE FROM seats WHERE coalesce(is_reserved, 1) IN (1, 2)
        """)
    assert all("CAST_INVALID_INPUT" in outcome.error for outcome in failed)
    assert collect_tuples(selected.rows) == [(1,)] and (
        updated.n_rows,
        deleted.n_rows,
    ) == (1, 1)
    assert_rows_equal(warehouse.read(SEATS), [(1, 1, "first", "1A", False)])
