"""DuckDB SQL equivalents of the queries in `intake` that do not require an XML or CSV reader."""

from seatloom.queries.shared_sql import (
    AIRPORT_CODES,
    BOOKING_FIELDS,
    CLASSES,
    TYPED_FEED,
    union,
)
from seatloom.schema import OPERATIONAL_TABLES

LOAD_AIRPORT_CODES = AIRPORT_CODES

_VALIDATION_RULES = {
    "source": "source SIMILAR TO '[A-Z]{3}'",
    "dest": "dest SIMILAR TO '[A-Z]{3}'",
    "travel_date": "TRY_CAST(travel_date AS DATE)::TEXT = travel_date AND length(travel_date) = 10",
    "booking_time": "booking_time SIMILAR TO '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'",
    "requested_class": f"lower(requested_class) IN {CLASSES}",
    "npass": r"npass SIMILAR TO '[0-9]{1,9}(\.0)?' AND TRY_CAST(npass AS INT) > 0",
}

VALIDATE_FEED = union(
    f"""SELECT DISTINCT record_id, '{column}' AS field_name, IF({column} <> '', 'malformed', 'missing') AS problem,
               {column} AS raw_value
        FROM booking_feed WHERE ({is_valid}) IS NOT TRUE"""
    for column, is_valid in _VALIDATION_RULES.items()
)

LOAD_PASSENGERS = f"""
    SELECT row_number() OVER (ORDER BY record_id) AS passenger_id, record_id, {BOOKING_FIELDS}
    FROM ({TYPED_FEED})
"""

APPEND_FEED_BOOKINGS = f"""
    WITH records AS (SELECT record_id, source AS origin, dest AS destination, travel_date FROM ({TYPED_FEED})),
    known AS (
        SELECT origin, destination, travel_date, max(flight_id) AS flight_id, false AS new_flight
        FROM flights GROUP BY ALL
        UNION ALL
        SELECT *, row_number() OVER (ORDER BY origin, destination, travel_date)
                  + (SELECT coalesce(max(flight_id), 0) FROM flights), true
        FROM (SELECT origin, destination, travel_date FROM records
              WHERE origin || destination || travel_date IS NOT NULL
              EXCEPT SELECT origin, destination, travel_date FROM flights))
    SELECT record_id,
           row_number() OVER (ORDER BY record_id) + (SELECT coalesce(max(passenger_id), 0) FROM passengers)
           AS passenger_id, flight_id, new_flight
    FROM records LEFT JOIN known USING (origin, destination, travel_date)
"""

_DEFAULTS = {
    "first_class_seats": "50",
    "business_class_seats": "100",
    "economy_class_seats": "150",
    "is_reserved": "false",
    "check_in": "false",
}


def _column_summary_sql(table: str, column_no: int, column: str) -> str:
    if column in _DEFAULTS:
        n_nulls = "0"
        n_at_default = (
            f"count(*) FILTER ({column} IS NULL OR {column} = {_DEFAULTS[column]})"
        )
    else:
        n_nulls = f"count(*) - count({column})"
        n_at_default = "NULL::BIGINT"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {column_no} AS column_no, count(*) AS n_rows,
               {n_nulls} AS n_nulls, {n_at_default} AS n_at_default
        FROM {table}
    """


CREATE_OPERATIONAL_TABLES = f"WITH airports AS ({AIRPORT_CODES}) " + union(
    _column_summary_sql(spec.name, column_no, column)
    for spec in OPERATIONAL_TABLES
    for column_no, column in enumerate(spec.columns, 1)
)
