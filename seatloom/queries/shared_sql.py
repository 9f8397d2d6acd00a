"""Building blocks of the DuckDB statements in the `*_sql` modules, with which the tests compare the queries.

The statements say what a query returns in the plainest way, without regard to scale.
"""

from collections.abc import Iterable

CLASSES = "('economy', 'business', 'first')"
BOOKING_FIELDS = "firstname, lastname, address, age, source, dest, travel_date, requested_class, booking_secs, npass"

AIRPORT_CODES = r"""
    SELECT DISTINCT regexp_replace(line, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS iata_code
    FROM airport_lines WHERE iata_code <> ''
"""

SEAT_PLAN = """
    SELECT seat_class, row_no || letter AS seat_number,
           row_number() OVER (ORDER BY cabin_no, row_no, letter) AS position,
           row_number() OVER (PARTITION BY seat_class ORDER BY row_no, letter) AS seat_rank
    FROM (VALUES (1, 'first', 10, 'ABCDE'), (2, 'business', 20, 'ABCDE'), (3, 'economy', 25, 'ABCDEF'))
         AS cabins(cabin_no, seat_class, n_rows, letters),
         unnest(range(1, n_rows + 1)) AS seat_rows(row_no), unnest(split(letters, '')) AS seat_letters(letter)
"""

UNSOLD_SEATS = """
    SELECT flight_id, seat_class, seat_number, min(seat_id) AS seat_id,
           row_number() OVER (PARTITION BY flight_id, seat_class ORDER BY min(seat_id)) AS seat_rank
    FROM seats ANTI JOIN reservations USING (flight_id, seat_class, seat_number)
    WHERE NOT is_reserved AND flight_id || seat_class || seat_number IS NOT NULL
    GROUP BY flight_id, seat_class, seat_number
"""

KNOWN_CHANGES = """
    SELECT DISTINCT * REPLACE (lower(change_kind) AS change_kind) FROM passenger_changes
    WHERE lower(change_kind) IN ('insert', 'update', 'delete')
"""

LATEST_CHANGES = f"""
    FROM ({KNOWN_CHANGES})
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

CHANGED_PASSENGERS = f"""
    WITH latest AS ({LATEST_CHANGES})
    SELECT passenger_id, {BOOKING_FIELDS}, change_id, changed_at FROM latest WHERE change_kind <> 'delete'
    UNION ALL SELECT *, NULL, NULL FROM passengers ANTI JOIN latest USING (passenger_id)
"""

TYPED_FEED = r"""
    SELECT record_id, sent_at,
           nullif(firstname[:50], '') AS firstname, nullif(lastname[:50], '') AS lastname,
           nullif(address[:255], '') AS address,
           IF(age SIMILAR TO '-?[0-9]{1,9}(\.0)?', TRY_CAST(age AS INT), NULL) AS age,
           nullif(source[:3], '') AS source, nullif(dest[:3], '') AS dest,
           IF(travel_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND travel_date >= '0001',
              TRY_CAST(travel_date AS DATE), NULL) AS travel_date,
           nullif(requested_class[:10], '') AS requested_class,
           IF(booking_time SIMILAR TO '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]',
              epoch(TRY_CAST(booking_time AS TIME))::INT, NULL) AS booking_secs,
           IF(npass SIMILAR TO '-?[0-9]{1,9}(\.0)?', TRY_CAST(npass AS INT), NULL) AS npass
    FROM (SELECT DISTINCT * FROM booking_feed
          WHERE concat(firstname, lastname, address, age, source, dest, travel_date, requested_class,
                       booking_time, npass) <> '')
"""

FEED_AS_PASSENGERS = f"(SELECT record_id AS passenger_id, * FROM ({TYPED_FEED}))"


def servable_bookings_sql(table: str = "passengers") -> str:
    """The bookings of `table` that allocation can serve."""
    return f"""
        SELECT * REPLACE (lower(requested_class) AS requested_class) FROM {table}
        WHERE source IS NOT NULL AND dest IS NOT NULL AND travel_date IS NOT NULL
          AND npass > 0 AND lower(requested_class) IN {CLASSES}
    """


def allocation_sql(queue: str) -> str:
    """The rows of `queue`, which state their flight's free seats as e, b and f, with the seats that they take."""
    return f"""
        WITH RECURSIVE queue AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY source, dest, travel_date
                                         ORDER BY booking_secs NULLS FIRST, passenger_id) AS turn
            FROM ({queue})
        ), served AS (
            SELECT source, dest, travel_date, 0::BIGINT AS turn, e::BIGINT AS e, b::BIGINT AS b, f::BIGINT AS f,
                   0::BIGINT AS te, 0::BIGINT AS tb, 0::BIGINT AS tf
            FROM queue WHERE turn = 1
            UNION ALL
            SELECT source, dest, travel_date, turn, e - xe, b - xb, f - xf, xe, xb, xf FROM (
                SELECT source, dest, travel_date, q.turn, s.e, s.b, s.f,
                       CASE WHEN requested_class = 'economy' AND s.e >= npass THEN 'e'
                            WHEN requested_class = 'business' AND s.b >= npass THEN 'b'
                            WHEN s.f >= npass THEN 'f' WHEN s.b >= npass THEN 'b' WHEN s.e >= npass THEN 'e'
                            ELSE 'split' END AS pick,
                       CASE pick WHEN 'e' THEN npass WHEN 'split' THEN s.e ELSE 0 END AS xe,
                       CASE pick WHEN 'b' THEN npass WHEN 'split' THEN least(s.b, npass - xe) ELSE 0 END AS xb,
                       CASE pick WHEN 'f' THEN npass WHEN 'split' THEN least(s.f, npass - xe - xb) ELSE 0 END AS xf
                FROM served s JOIN queue q USING (source, dest, travel_date)
                WHERE q.turn = s.turn + 1 AND s.e + s.b + s.f > 0)
        )
        SELECT queue.*, coalesce(te, 0)::INT AS take_economy, coalesce(tb, 0)::INT AS take_business,
               coalesce(tf, 0)::INT AS take_first
        FROM queue LEFT JOIN served USING (source, dest, travel_date, turn)
    """


def standard_allocation_sql(table: str = "passengers") -> str:
    """`allocation` of the servable bookings of `table` to empty standard cabins."""
    return allocation_sql(
        f"SELECT *, 150 AS e, 100 AS b, 50 AS f FROM ({servable_bookings_sql(table)})"
    )


def tickets(allocated: str) -> str:
    """One row per seat of an `allocation`, with its place in the serving order and its rank in the cabin."""
    return f"""
        SELECT *, row_number() OVER (ORDER BY travel_date, booking_secs NULLS FIRST, passenger_id, level, n)
                  AS ticket_no,
               row_number() OVER (PARTITION BY source, dest, travel_date, level ORDER BY turn, n) AS seat_rank
        FROM (SELECT *, unnest(range(n_seats)) AS n FROM (
            SELECT *, unnest([1, 2, 3]) AS level, unnest(['economy', 'business', 'first']) AS seat_class,
                   unnest([take_economy, take_business, take_first]) AS n_seats
            FROM ({allocated})))
    """


def union(statements: Iterable[str]) -> str:
    """The rows of all `statements`."""
    return " UNION ALL ".join(f"({statement})" for statement in statements)
