"""DuckDB reference SQL for the exact queries in `reports`."""

from seatloom.queries.shared_sql import servable_bookings_sql, union

PREVIEW_RESERVATIONS = """
    SELECT (row_number() OVER (ORDER BY reservation_id))::INT AS row_no, * FROM reservations QUALIFY row_no <= 10
"""

PREVIEW_RESERVED_SEATS = """
    SELECT (row_number() OVER ())::INT AS row_no, *
    FROM (FROM seat_export WHERE is_reserved ORDER BY ALL NULLS FIRST LIMIT 10)
"""

TABLE_ROW_COUNTS = union(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) FILTER ({predicate}) AS n_matching FROM {table}"
    for table, predicate in [
        ("passengers", "true"),
        ("flights", "true"),
        ("seats", "is_reserved"),
        ("reservations", "true"),
        ("checkins", "check_in"),
    ]
)

CABIN_LOAD_FACTORS = """
    SELECT flight_id, seat_class, stated_capacity, count(DISTINCT seat_number) AS n_seats,
           count(DISTINCT seat_number) FILTER (reservation_id IS NOT NULL) AS n_sold,
           n_sold / nullif(n_seats, 0) AS load_factor, stated_capacity - n_seats AS capacity_gap
    FROM (SELECT flight_id, unnest(['economy', 'business', 'first']) AS seat_class,
                 unnest([economy_class_seats, business_class_seats, first_class_seats]) AS stated_capacity
          FROM flights)
    LEFT JOIN seats USING (flight_id, seat_class)
    LEFT JOIN reservations USING (flight_id, seat_class, seat_number)
    GROUP BY flight_id, seat_class, stated_capacity
"""

FLIGHT_MANIFESTS = """
    SELECT flight_id,
           (row_number() OVER (
               PARTITION BY flight_id
               ORDER BY list_position(['first', 'business', 'economy'], seat_class) NULLS LAST,
                        TRY_CAST(regexp_extract(seat_number, '^([0-9]{1,2})[A-Z]$', 1) AS INT) NULLS LAST,
                        nullif(regexp_extract(seat_number, '^[0-9]{1,2}([A-Z])$', 1), ''),
                        reservation_id))::INT AS line_no,
           f.travel_date, reservation_id, passenger_id, seat_class, seat_number, firstname, lastname,
           check_in IS TRUE AS checked_in
    FROM reservations JOIN flights f USING (flight_id) JOIN passengers USING (passenger_id)
    LEFT JOIN checkins USING (reservation_id, passenger_id, flight_id)
"""

ROUTE_DEMAND_ROLLUP = f"""
    SELECT CASE grouping(source, dest) WHEN 0 THEN 'route' WHEN 1 THEN 'origin' ELSE 'total' END AS level,
           source, dest, count(*) AS n_flights, coalesce(sum(n), 0)::BIGINT AS n_bookings,
           coalesce(sum(demand), 0)::BIGINT AS seats_wanted, count(*) FILTER (demand > 300) AS n_oversold,
           coalesce(sum(demand - 300) FILTER (demand > 300), 0)::BIGINT AS seats_denied
    FROM (SELECT source, dest, travel_date, count(*) AS n, sum(npass) AS demand FROM ({servable_bookings_sql()}) GROUP BY ALL)
    GROUP BY ROLLUP (source, dest)
"""

TOP_ROUTES_BY_MONTH = """
    SELECT travel_month,
           (row_number() OVER (PARTITION BY travel_month ORDER BY seats_wanted DESC, source, dest))::INT
           AS route_rank, source, dest, seats_wanted,
           seats_wanted / sum(seats_wanted) OVER (PARTITION BY travel_month) AS share
    FROM (SELECT date_trunc('month', travel_date)::DATE AS travel_month, source, dest,
                 sum(npass)::BIGINT AS seats_wanted
          FROM passengers WHERE npass > 0 AND source || dest || travel_date IS NOT NULL GROUP BY ALL)
    QUALIFY route_rank <= 10
"""

CHECKIN_RATES = """
    SELECT origin, date_trunc('month', travel_date)::DATE AS travel_month, count(*) AS n_rows,
           count(*) FILTER (check_in) AS n_checked_in, n_checked_in / n_rows AS checkin_rate,
           count(*) FILTER (check_in AND check_in_date < travel_date) AS n_early,
           count(*) FILTER (check_in AND check_in_date > travel_date) AS n_late
    FROM checkins JOIN flights USING (flight_id) GROUP BY origin, travel_month
"""

ROUTE_HOPS = """
    WITH RECURSIVE legs AS (SELECT DISTINCT origin, destination FROM flights WHERE origin <> destination),
    trips (origin, destination, n_legs, first_stop) USING KEY (origin, destination) AS (
        SELECT origin, destination, 1, destination FROM legs
        UNION ALL
        SELECT trips.origin, legs.destination, min(n_legs) + 1, min(first_stop)
        FROM trips JOIN legs ON legs.origin = trips.destination AND legs.destination <> trips.origin
        WHERE NOT EXISTS (FROM recurring.trips known
                          WHERE known.origin = trips.origin AND known.destination = legs.destination)
        GROUP BY ALL)
    FROM trips
"""

APPROX_HEAVY_FLIGHTS = """
    SELECT source, dest, travel_date, count(*) AS approx_bookings
    FROM passengers WHERE source || dest || travel_date IS NOT NULL GROUP BY source, dest, travel_date
    QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
"""
