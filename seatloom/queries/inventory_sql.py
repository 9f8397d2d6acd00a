"""DuckDB SQL equivalents of the queries in `inventory`."""

from seatloom.queries.shared_sql import SEAT_PLAN

DERIVE_FLIGHTS = """
    SELECT row_number() OVER (ORDER BY origin, destination, travel_date) AS flight_id, *,
           50 AS first_class_seats, 100 AS business_class_seats, 150 AS economy_class_seats
    FROM (SELECT DISTINCT source AS origin, dest AS destination, travel_date FROM passengers
          WHERE source || dest || travel_date IS NOT NULL)
"""

MATCH_FLIGHTS = """
    SELECT passenger_id, max(flight_id) AS flight_id, count(*) AS n_candidates
    FROM passengers p JOIN flights f ON source = origin AND dest = destination AND p.travel_date = f.travel_date
    GROUP BY passenger_id
"""

BUILD_SEAT_INVENTORY = f"""
    SELECT row_number() OVER (ORDER BY flight_id, position) AS seat_id, flight_id, origin, destination,
           travel_date, seat_class, seat_number, false AS is_reserved
    FROM (SELECT *, unnest(range(1, 301)) AS position FROM ({DERIVE_FLIGHTS})) JOIN ({SEAT_PLAN}) USING (position)
"""

FREE_SEAT_QUEUE = """
    SELECT seat_id, flight_id, seat_class, seat_number,
           row_number() OVER (PARTITION BY flight_id, seat_class ORDER BY seat_id) AS seat_rank,
           count(*) OVER (PARTITION BY flight_id, seat_class) AS n_free
    FROM seats WHERE NOT is_reserved
"""

OPEN_MISSING_SEATS = f"""
    SELECT row_number() OVER (ORDER BY flight_id, position) + (SELECT coalesce(max(seat_id), 0) FROM seats)
           AS seat_id, flight_id, seat_class, seat_number, false AS is_reserved
    FROM (SELECT flight_id, unnest(range(1, 301)) AS position FROM flights) JOIN ({SEAT_PLAN}) USING (position)
    ANTI JOIN seats USING (flight_id, seat_class, seat_number)
"""

_FLAGGED_SEATS = """
    SELECT seat_id, flight_id, seat_class, seat_number, IF(sold, true, s.is_reserved) AS is_reserved,
           sold IS TRUE AND s.is_reserved IS NOT TRUE AS changed
    FROM seats s LEFT JOIN (SELECT DISTINCT {key}, true AS sold FROM reservations) USING ({key})
"""

MARK_RESERVED_SEATS = _FLAGGED_SEATS.format(key="flight_id, seat_class, seat_number")

MARK_RESERVED_LABELS = _FLAGGED_SEATS.format(key="flight_id, seat_number")
