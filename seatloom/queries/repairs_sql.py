"""DuckDB reference SQL for the queries in `repairs`."""

from seatloom.queries.audits_sql import FIND_REPEATED_BOOKINGS
from seatloom.queries.shared_sql import UNSOLD_SEATS

MERGE_REPEATED_FLIGHTS = """
    WITH merged AS (
        SELECT flight_id, IF(origin || destination || travel_date IS NULL, flight_id,
                             max(flight_id) OVER (PARTITION BY origin, destination, travel_date)) AS survivor
        FROM flights
    ), children AS (
        SELECT flight_id, 'seat' AS kind FROM seats UNION ALL SELECT flight_id, 'reservation' FROM reservations
        UNION ALL SELECT flight_id, 'checkin' FROM checkins)
    SELECT survivor AS flight_id, count(DISTINCT merged.flight_id) - 1 AS n_merged,
           count(*) FILTER (kind = 'seat') AS n_seats, count(*) FILTER (kind = 'reservation') AS n_reservations,
           count(*) FILTER (kind = 'checkin') AS n_checkins,
           count(kind) FILTER (merged.flight_id <> survivor) AS n_repointed
    FROM merged LEFT JOIN children USING (flight_id) GROUP BY survivor
"""

MERGE_REPEATED_BOOKINGS = f"""
    WITH merged AS (
        SELECT passenger_id, coalesce(original_id, passenger_id) AS survivor
        FROM passengers LEFT JOIN ({FIND_REPEATED_BOOKINGS}) USING (passenger_id)
    ), children AS (
        SELECT passenger_id, 'reservation' AS kind FROM reservations
        UNION ALL SELECT passenger_id, 'checkin' FROM checkins)
    SELECT survivor AS passenger_id, count(DISTINCT merged.passenger_id) - 1 AS n_merged,
           count(*) FILTER (kind = 'reservation') AS n_reservations,
           count(*) FILTER (kind = 'checkin') AS n_checkins,
           count(kind) FILTER (merged.passenger_id <> survivor) AS n_repointed
    FROM merged LEFT JOIN children USING (passenger_id) GROUP BY survivor
"""

RESEAT_DOUBLE_SALES = f"""
    WITH displaced AS (
        SELECT *, row_number() OVER (PARTITION BY flight_id, seat_class ORDER BY reservation_id) AS seat_rank
        FROM (FROM reservations WHERE flight_id || seat_class || seat_number IS NOT NULL
              QUALIFY reservation_id > min(reservation_id) OVER (PARTITION BY flight_id, seat_class, seat_number)))
    SELECT reservation_id, passenger_id, flight_id, seat_class, displaced.seat_number,
           unsold.seat_number AS new_seat_number
    FROM displaced LEFT JOIN ({UNSOLD_SEATS}) unsold USING (flight_id, seat_class, seat_rank)
"""

RELINK_CHECKINS = """
    WITH lacking AS (
        SELECT *, row_number() OVER (PARTITION BY passenger_id, flight_id ORDER BY reservation_id) AS turn
        FROM reservations ANTI JOIN checkins USING (reservation_id, passenger_id, flight_id)
        WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
    ), stray AS (
        SELECT *, row_number() OVER (PARTITION BY passenger_id, flight_id ORDER BY reservation_id) AS turn
        FROM checkins ANTI JOIN reservations USING (reservation_id, passenger_id, flight_id))
    SELECT *, reservation_id AS former_id
    FROM checkins SEMI JOIN reservations USING (reservation_id, passenger_id, flight_id)
    UNION ALL
    SELECT lacking.reservation_id, passenger_id, flight_id, check_in IS TRUE, check_in_date, stray.reservation_id
    FROM lacking LEFT JOIN stray USING (passenger_id, flight_id, turn)
"""
