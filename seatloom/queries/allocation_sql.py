"""DuckDB SQL equivalents of the queries in `allocation`."""

from seatloom.queries.shared_sql import (
    CHANGED_PASSENGERS,
    LATEST_CHANGES,
    SEAT_PLAN,
    UNSOLD_SEATS,
    allocation_sql,
    servable_bookings_sql,
    standard_allocation_sql,
    tickets,
)

_FLIGHTS_IN_USE = """
    SELECT origin AS source, destination AS dest, * FROM flights
    QUALIFY flight_id = max(flight_id) OVER (PARTITION BY origin, destination, travel_date)
"""

BOOKING_QUEUE = """
    SELECT passenger_id, travel_date, booking_secs,
           row_number() OVER (ORDER BY travel_date NULLS FIRST, booking_secs NULLS FIRST, passenger_id)
           AS queue_pos,
           IF(source || dest || travel_date IS NULL, NULL, row_number() OVER (
               PARTITION BY source, dest, travel_date ORDER BY booking_secs NULLS FIRST, passenger_id))
           AS flight_pos
    FROM passengers
"""

ALLOCATE_BOOKINGS = f"""
    SELECT passenger_id, p.source, p.dest, p.travel_date,
           CASE WHEN p.npass IS NULL
                  OR coalesce(lower(p.requested_class), '') NOT IN ('economy', 'business', 'first')
                THEN 'invalid'
                WHEN p.npass <= 0 OR take_economy + take_business + take_first = 0 THEN 'cancelled'
                WHEN take_economy + take_business + take_first < p.npass THEN 'partial'
                WHEN take_first = p.npass THEN IF(a.requested_class = 'first', 'requested', 'upgraded')
                WHEN take_economy = p.npass THEN IF(a.requested_class = 'economy', 'requested', 'downgraded')
                WHEN take_business < p.npass THEN 'split'
                WHEN a.requested_class = 'business' THEN 'requested'
                WHEN a.requested_class = 'first' THEN 'downgraded' ELSE 'upgraded' END AS outcome,
           coalesce(take_economy, 0) AS take_economy, coalesce(take_business, 0) AS take_business,
           coalesce(take_first, 0) AS take_first
    FROM passengers p LEFT JOIN ({standard_allocation_sql()}) a USING (passenger_id)
    WHERE p.source || p.dest || p.travel_date IS NOT NULL
"""

ASSIGN_SEATS = f"""
    SELECT ticket_no AS reservation_id, passenger_id, source, dest, travel_date, seat_class, seat_number
    FROM ({tickets(standard_allocation_sql())}) JOIN ({SEAT_PLAN}) USING (seat_class, seat_rank)
"""

CLASS_CHANGE_MATRIX = f"""
    SELECT source, dest, requested_class, seat_class,
           CASE WHEN seat_class = requested_class THEN 'same'
                WHEN seat_class = 'first' OR requested_class = 'economy' THEN 'up' ELSE 'down' END AS direction,
           count(DISTINCT passenger_id) AS n_bookings, count(*) AS n_seats
    FROM ({tickets(standard_allocation_sql())}) GROUP BY ALL
"""

UNSEATED_BOOKINGS = f"""
    SELECT *, greatest(300 - demand_ahead, 0)::INT AS n_granted,
           IF(n_granted = 0, 'cancelled', 'partial') AS outcome
    FROM (SELECT passenger_id, source, dest, travel_date, npass,
                 (sum(npass) OVER (PARTITION BY source, dest, travel_date
                                   ORDER BY booking_secs NULLS FIRST, passenger_id) - npass)::BIGINT
                 AS demand_ahead
          FROM ({servable_bookings_sql()}))
    WHERE demand_ahead + npass > 300
"""

_STATED_QUEUE = f"""
    SELECT *, greatest(coalesce(economy_class_seats, 150), 0) AS e,
           greatest(coalesce(business_class_seats, 100), 0) AS b,
           greatest(coalesce(first_class_seats, 50), 0) AS f
    FROM ({servable_bookings_sql()}) JOIN ({_FLIGHTS_IN_USE}) USING (source, dest, travel_date)
"""

ALLOCATE_BY_CAPACITY = f"""
    SELECT flight_id, count(passenger_id) AS n_bookings, coalesce(sum(take_economy), 0)::BIGINT AS sold_economy,
           coalesce(sum(take_business), 0)::BIGINT AS sold_business,
           coalesce(sum(take_first), 0)::BIGINT AS sold_first,
           coalesce(sum(npass), 0)::BIGINT - sold_economy - sold_business - sold_first AS n_unseated
    FROM flights LEFT JOIN ({allocation_sql(_STATED_QUEUE)}) USING (flight_id) GROUP BY flight_id
"""

REALLOCATE_AFTER_CHANGES = f"""
    SELECT passenger_id,
           coalesce(o.take_economy, 0) AS old_economy, coalesce(o.take_business, 0) AS old_business,
           coalesce(o.take_first, 0) AS old_first, coalesce(n.take_economy, 0) AS new_economy,
           coalesce(n.take_business, 0) AS new_business, coalesce(n.take_first, 0) AS new_first,
           passenger_id NOT IN (SELECT passenger_id FROM ({LATEST_CHANGES})) AS knock_on
    FROM ({standard_allocation_sql()}) o
    FULL JOIN ({standard_allocation_sql(f"({CHANGED_PASSENGERS})")}) n USING (passenger_id)
    WHERE [old_economy, old_business, old_first] <> [new_economy, new_business, new_first]
"""

_WAITING_QUEUE = f"""
    FROM ({servable_bookings_sql("(FROM passengers ANTI JOIN reservations USING (passenger_id))")})
    JOIN ({_FLIGHTS_IN_USE}) USING (source, dest, travel_date)
    JOIN (SELECT flight_id, count_if(seat_class = 'economy') AS e, count_if(seat_class = 'business') AS b,
                 count_if(seat_class = 'first') AS f
          FROM unsold GROUP BY ALL) USING (flight_id)
"""

RESERVE_OPEN_SEATS = f"""
    WITH unsold AS ({UNSOLD_SEATS})
    SELECT ticket_no + (SELECT coalesce(max(reservation_id), 0) FROM reservations) AS reservation_id,
           passenger_id, flight_id, seat_class, seat_number, seat_id
    FROM ({tickets(allocation_sql(_WAITING_QUEUE))}) JOIN unsold USING (flight_id, seat_class, seat_rank)
"""

ASSIGN_CHECKINS = """
    SELECT reservation_id, passenger_id, flight_id, travel_date, draw % 2 = 1 AS check_in,
           IF(check_in, draw // 2 + 1, NULL)::INT AS hours_before, IF(check_in, travel_date, NULL) AS check_in_date,
           travel_date - to_hours(hours_before) AS check_in_ts
    FROM (SELECT *, ('0x' || md5('42:' || reservation_id)[:8])::BIGINT % 8 AS draw FROM reservations)
    JOIN flights USING (flight_id) WHERE passenger_id IS NOT NULL
"""
