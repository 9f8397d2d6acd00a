"""DuckDB SQL equivalents of the queries in `changes`."""

from seatloom.queries.shared_sql import (
    BOOKING_FIELDS,
    CHANGED_PASSENGERS,
    CLASSES,
    KNOWN_CHANGES,
    LATEST_CHANGES,
    union,
)

APPEND_NEW_PASSENGERS = f"""
    SELECT *, false AS appended FROM passengers
    UNION ALL
    SELECT passenger_id, {BOOKING_FIELDS}, true FROM passenger_changes ANTI JOIN passengers USING (passenger_id)
    WHERE lower(change_kind) = 'insert'
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at, change_id) = 1
"""

UPDATE_PASSENGERS = f"""
    SELECT * EXCLUDE (tidy) REPLACE (IF(updated, tidy, requested_class) AS requested_class)
    FROM (SELECT *, trim(lower(requested_class), ' ') AS tidy,
                 (tidy IN {CLASSES} AND tidy <> requested_class) IS TRUE AS updated
          FROM passengers)
"""

DELETE_PASSENGERS = """
    SELECT *, (npass <= 0 OR age > 120) IS TRUE AS protected FROM passengers
    WHERE NOT protected
       OR passenger_id IN (SELECT passenger_id FROM reservations UNION SELECT passenger_id FROM checkins)
"""

UPSERT_PASSENGERS = f"SELECT passenger_id, {BOOKING_FIELDS}, change_id AS last_change_id FROM ({CHANGED_PASSENGERS})"

REPLAY_PASSENGER_CHANGES = f"""
    WITH RECURSIVE log AS MATERIALIZED (
        SELECT passenger_id, change_kind, struct_pack({BOOKING_FIELDS}) AS new_row,
               row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at, change_id) AS turn
        FROM ({KNOWN_CHANGES})
    ), replay AS (
        SELECT passenger_id, 0::BIGINT AS turn, 0::BIGINT AS n_applied, stored
        FROM (SELECT DISTINCT passenger_id FROM log)
        LEFT JOIN (SELECT passenger_id, struct_pack({BOOKING_FIELDS}) AS stored FROM passengers)
        USING (passenger_id)
        UNION ALL
        SELECT passenger_id, log.turn, n_applied + ((stored IS NULL) = (change_kind = 'insert'))::INT,
               CASE WHEN change_kind = 'insert' THEN coalesce(stored, new_row)
                    WHEN change_kind = 'update' AND stored IS NOT NULL THEN new_row END
        FROM replay JOIN log USING (passenger_id) WHERE log.turn = replay.turn + 1)
    SELECT passenger_id, stored IS NOT NULL AS is_present, stored.*, n_applied, turn - n_applied AS n_refused
    FROM replay QUALIFY turn = max(turn) OVER (PARTITION BY passenger_id)
"""

CANCEL_BOOKINGS = f"""
    WITH cancelled AS (
        SELECT passenger_id, true AS gone FROM ({LATEST_CHANGES}) SEMI JOIN passengers USING (passenger_id)
        WHERE change_kind = 'delete')
    SELECT seat_id, flight_id, seat_class, seat_number, count(gone) AS n_removed,
           count(*) - n_removed AS n_remaining, n_remaining > 0 AS is_reserved
    FROM seats JOIN reservations USING (flight_id, seat_class, seat_number)
    LEFT JOIN cancelled USING (passenger_id)
    GROUP BY seat_id, flight_id, seat_class, seat_number HAVING n_removed > 0
"""

RUN_SQL_SCRIPT = """
    WITH counts AS (
        SELECT count(*) AS n_seats, count(*) FILTER (is_reserved) AS n_flagged,
               count(*) FILTER (is_reserved IS NULL) AS n_unknown,
               (SELECT count(*) FROM checkins) AS n_checkins, (SELECT count(*) FROM checkins WHERE check_in) AS n_in,
               (SELECT count(*) FROM reservations ANTI JOIN checkins USING (reservation_id)
                WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL) AS n_new
        FROM seats)
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS statement_no,
           unnest(['select', 'insert', 'update', 'select', 'delete', 'select']) AS kind,
           unnest(['ok', 'ok', 'ok', 'error', 'ok', 'ok']) AS status,
           unnest([n_flagged, n_new, n_unknown, NULL, n_checkins + n_new - n_in, n_seats - n_flagged]) AS n_rows,
           unnest([n_seats, n_checkins + n_new, n_seats, NULL, n_in, n_seats]) AS table_rows
    FROM counts
"""


def _statement_result_sql(
    statement_no: int, is_rejected: str, n_rows: str, table: str, text_columns: str
) -> str:
    return f"""
        SELECT {statement_no} AS statement_no, IF({is_rejected}, 'error', 'ok') AS status,
               IF({is_rejected}, NULL, {n_rows}) AS n_rows,
               count(*) AS table_rows, coalesce(sum(n_nulls), 0)::BIGINT AS n_nulls,
               coalesce(sum(length(concat({text_columns}))), 0)::BIGINT AS text_length
        FROM (SELECT *, len([cell FOR cell IN json_type(to_json(t), '$.*') IF cell = 'NULL']) AS n_nulls FROM {table} t)
    """


_N_RESERVED = "(SELECT count(*) FROM seats WHERE is_reserved)"
_SEAT_TEXTS = "seat_class, seat_number"
_BOOKING_TEXTS = "firstname, lastname, address, source, dest, requested_class"

ENFORCE_COLUMN_LIMITS = """
    WITH bad1 AS (FROM seats WHERE is_reserved AND length(seat_class || seat_number) > 5),
    after1 AS (
        SELECT * REPLACE (
            IF(is_reserved AND NOT EXISTS (FROM bad1), seat_class || seat_number, seat_number) AS seat_number)
        FROM seats),
    bad3 AS (FROM after1 WHERE is_reserved AND length(left(seat_class, 1) || seat_number) > 5),
    after3 AS (
        SELECT * REPLACE (
            IF(is_reserved AND NOT EXISTS (FROM bad3), left(seat_class, 1) || seat_number, seat_number) AS seat_number)
        FROM after1),
    bad4 AS (FROM passengers WHERE abs(booking_secs::BIGINT) * 100000 > 2147483647),
    records AS (SELECT DISTINCT record_id AS passenger_id, lastname, address FROM booking_feed),
    bad5 AS (FROM records WHERE length(lastname) > 50 OR length(address) > 255),
    after5 AS (FROM passengers UNION ALL BY NAME FROM records WHERE NOT EXISTS (FROM bad5)),
    fitting AS (FROM records EXCEPT FROM bad5),
    after6 AS (FROM after5 UNION ALL BY NAME FROM fitting)
""" + union(
    [
        _statement_result_sql(
            1, "EXISTS (FROM bad1)", _N_RESERVED, "after1", _SEAT_TEXTS
        ),
        _statement_result_sql(
            2, f"{_N_RESERVED} > 0", _N_RESERVED, "after1", _SEAT_TEXTS
        ),
        _statement_result_sql(
            3, "EXISTS (FROM bad3)", _N_RESERVED, "after3", _SEAT_TEXTS
        ),
        _statement_result_sql(
            4, "EXISTS (FROM bad4)", "count(*)", "passengers", _BOOKING_TEXTS
        ),
        _statement_result_sql(
            5,
            "EXISTS (FROM bad5)",
            "(SELECT count(*) FROM records)",
            "after5",
            _BOOKING_TEXTS,
        ),
        _statement_result_sql(
            6, "false", "(SELECT count(*) FROM fitting)", "after6", _BOOKING_TEXTS
        ),
    ]
)

MAINTAIN_MONTHLY_BOOKINGS = f"""
    WITH history AS (
        SELECT NULL::DATE AS batch_start, true AS present, passenger_id, {BOOKING_FIELDS} FROM passengers
        UNION ALL
        SELECT date_trunc('quarter', changed_at)::DATE AS batch_start, lower(change_kind) <> 'delete', passenger_id,
               {BOOKING_FIELDS}
        FROM passenger_changes WHERE lower(change_kind) IN ('insert', 'update', 'delete')
        QUALIFY row_number() OVER (PARTITION BY passenger_id, batch_start ORDER BY changed_at DESC, change_id DESC) = 1
    ), states AS (
        SELECT batch_start, passenger_id, IF(present, struct_pack(
            month := date_trunc('month', travel_date)::DATE, seats := coalesce(npass, 0)::BIGINT,
            content := to_json(row({BOOKING_FIELDS}))::VARCHAR), NULL) AS new
        FROM history),
    steps AS (
        SELECT *, lag(new) OVER (PARTITION BY passenger_id ORDER BY batch_start NULLS FIRST) AS old FROM states),
    moves AS (
        SELECT batch_start, unnest([old, new]) AS side, unnest([-1, 1]) AS sign,
               old IS NOT NULL AND new IS NOT NULL AND old.month IS NOT DISTINCT FROM new.month AS stays
        FROM steps WHERE old.content IS DISTINCT FROM new.content)
    SELECT batch_start, side.month AS travel_month, count(*) FILTER (sign > 0 AND NOT stays) AS n_added,
           count(*) FILTER (sign < 0 AND NOT stays) AS n_removed, count(*) FILTER (sign > 0 AND stays) AS n_changed,
           (sum(sum(sign)) OVER so_far)::BIGINT AS n_rows,
           (sum(sum(sign * side.seats)) OVER so_far)::BIGINT AS total_npass
    FROM moves WHERE side IS NOT NULL GROUP BY batch_start, side.month
    WINDOW so_far AS (PARTITION BY side.month ORDER BY batch_start NULLS FIRST) QUALIFY batch_start IS NOT NULL
"""
