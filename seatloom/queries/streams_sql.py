"""DuckDB reference SQL for the final results of the queries in `streams`."""

from seatloom.operators.wide_table import DECLARED_DEPENDENCIES
from seatloom.queries.shared_sql import (
    CHANGED_PASSENGERS,
    FEED_AS_PASSENGERS,
    TYPED_FEED,
    servable_bookings_sql,
    standard_allocation_sql,
    union,
)

STREAM_LOAD_BOOKINGS = servable_bookings_sql(f"({TYPED_FEED})")

STREAM_FLIGHT_DEMAND = f"""
    SELECT source, dest, travel_date, count(*) AS n_bookings,
           sum(IF(requested_class = 'economy', npass, 0))::BIGINT AS want_economy,
           sum(IF(requested_class = 'business', npass, 0))::BIGINT AS want_business,
           sum(IF(requested_class = 'first', npass, 0))::BIGINT AS want_first,
           min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, sum(npass) > 300 AS oversold
    FROM ({STREAM_LOAD_BOOKINGS}) GROUP BY ALL
"""

STREAM_BOOKING_WINDOWS = f"""
    SELECT date_trunc('day', sent_at) - to_days(days_back) AS window_start, source, count(*) AS n_bookings,
           sum(IF(npass > 0, npass, 0))::BIGINT AS seats_wanted
    FROM (SELECT *, unnest(range(7)) AS days_back FROM ({TYPED_FEED})) WHERE source IS NOT NULL GROUP BY ALL
"""

STREAM_SEAT_ALLOCATION = f"""
    SELECT record_id, take_economy, take_business, take_first FROM ({standard_allocation_sql(FEED_AS_PASSENGERS)})
"""

STREAM_SELLOUT_ALERTS = f"""
    SELECT source, dest, travel_date, requested_class, record_id, sent_at,
           (sum(npass) OVER (PARTITION BY source, dest, travel_date, requested_class
                             ORDER BY sent_at, record_id))::BIGINT AS seats_wanted
    FROM ({STREAM_LOAD_BOOKINGS})
    QUALIFY CASE requested_class WHEN 'economy' THEN 150 WHEN 'business' THEN 100 ELSE 50 END
            BETWEEN seats_wanted - npass AND seats_wanted - 1
"""

STREAM_PASSENGER_CHANGES = f"SELECT * EXCLUDE (change_id) FROM ({CHANGED_PASSENGERS})"

STREAM_CHECKIN_PROGRESS = """
    SELECT flight_id, coalesce(n_sold, 0) AS n_reserved, count(matched) FILTER (check_in) AS n_checked_in,
           count(*) - count(matched) AS n_unmatched, n_reserved - n_checked_in AS n_outstanding
    FROM checkins JOIN flights USING (flight_id)
    LEFT JOIN (SELECT *, true AS matched FROM reservations) USING (reservation_id, passenger_id, flight_id)
    LEFT JOIN (SELECT flight_id, count(*) AS n_sold FROM reservations GROUP BY ALL) USING (flight_id)
    GROUP BY flight_id, n_sold
"""

STREAM_DEPENDENCY_MONITOR = union(
    f"""SELECT '{dependency.label}' AS lhs, {dependency.label} AS lhs_value, '{attribute}' AS attribute,
               count(DISTINCT [{attribute}]) AS n_values
        FROM seat_export WHERE lhs_value IS NOT NULL GROUP BY lhs_value HAVING n_values > 1"""
    for dependency in DECLARED_DEPENDENCIES
    for attribute in dependency.rhs
)
