"""DuckDB reference SQL for the queries in `normalization` that need no file parsing or schema discovery."""

from seatloom.queries.dependencies_sql import RELATION, TRANSITIVE_DEPENDENCIES
from seatloom.queries.shared_sql import CHANGED_PASSENGERS, union
from seatloom.schema import SEAT_EXPORT

_PERSON_COLUMNS = (
    "firstname, lastname, address, age, booking_secs, npass, requested_class"
)
_EXPORT_COLUMNS = ", ".join(SEAT_EXPORT.columns)
_EMPTY_TO_NULL_COLUMNS = ", ".join(
    (
        f"nullif({field.name}, '') AS {field.name}"
        if field.type == "string"
        else field.name
    )
    for field in SEAT_EXPORT.fields
)

EXPORT_WIDE_TABLE = f"""
    SELECT {_EMPTY_TO_NULL_COLUMNS} FROM (
        SELECT seats.*, origin, destination, flights.travel_date, reservation_id, p.passenger_id, {_PERSON_COLUMNS}
        FROM seats JOIN flights USING (flight_id)
        LEFT JOIN reservations r USING (flight_id, seat_class, seat_number)
        LEFT JOIN passengers p ON p.passenger_id = r.passenger_id)
"""

EXPORT_FROM_BUCKETS = EXPORT_WIDE_TABLE

NORMALIZE_EXPORT = f"""
    WITH wide AS (SELECT {_EMPTY_TO_NULL_COLUMNS} FROM seat_export)
    SELECT DISTINCT table_name, {_EXPORT_COLUMNS} FROM (
        SELECT 'flights_norm' AS table_name, flight_id, origin, destination, travel_date FROM wide
        UNION ALL BY NAME
        SELECT 'passengers_norm' AS table_name, passenger_id, {_PERSON_COLUMNS} FROM wide WHERE passenger_id IS NOT NULL
        UNION ALL BY NAME
        SELECT 'reservations_norm' AS table_name, reservation_id, passenger_id FROM wide
        WHERE reservation_id IS NOT NULL AND passenger_id IS NOT NULL
        UNION ALL BY NAME
        SELECT 'seats_norm' AS table_name, seat_id, flight_id, seat_class, seat_number, is_reserved FROM wide)
"""

NORMALIZATION_RUN = f"WITH wide AS ({EXPORT_WIDE_TABLE}) " + union(
    f"""SELECT '{entity}s_norm' AS table_name, count(DISTINCT {entity}_id) AS n_rows, min({entity}_id) AS min_key,
               max({entity}_id) AS max_key
        FROM wide WHERE {required_column} IS NOT NULL"""
    for entity, required_column in [
        ("flight", "flight_id"),
        ("seat", "seat_id"),
        ("passenger", "passenger_id"),
        ("reservation", "passenger_id"),
    ]
)

SQL_ROUTE_OCCUPANCY = """
    SELECT origin, destination, seat_class, count(DISTINCT flight_id) AS n_flights, count(*) AS n_seats,
           count(*) FILTER (is_reserved) AS n_reserved, n_reserved / n_seats AS occupancy
    FROM (SELECT DISTINCT flight_id, origin, destination, travel_date FROM seat_export)
    JOIN (SELECT DISTINCT seat_id, flight_id, seat_class, seat_number, is_reserved FROM seat_export)
    USING (flight_id) GROUP BY origin, destination, seat_class
"""

SPLIT_MULTIVALUED_ADDRESSES = """
    SELECT passenger_id, generate_subscripts(items, 1)::INT AS item_no, rtrim(unnest(items), ' ') AS item
    FROM (SELECT passenger_id, regexp_extract_all(address, '[^, ][^,]*') AS items FROM passengers)
"""


def _lossless_join_sql(proposal: str, lhs: str, rhs: str) -> str:
    return f"""
        SELECT '{proposal}' AS proposal, coalesce(sum(lefts), 0)::BIGINT AS n_left,
               coalesce(sum(rights), 0)::BIGINT AS n_right, coalesce(sum(lefts * rights), 0)::BIGINT AS n_joined,
               n_joined - coalesce(sum(n), 0)::BIGINT AS n_spurious, n_spurious = 0 AS lossless
        FROM (SELECT count(*) AS n, count(DISTINCT row({rhs})) AS lefts,
                     count(DISTINCT row(*COLUMNS(* EXCLUDE ({rhs})))) AS rights
              FROM relation GROUP BY ({lhs}))
    """


LOSSLESS_JOIN_CHECK = RELATION + union(
    [
        _lossless_join_sql("flight", "flight_id", "origin, destination, travel_date"),
        _lossless_join_sql("passenger", "passenger_id", _PERSON_COLUMNS),
        _lossless_join_sql("route", "origin", "destination"),
        _lossless_join_sql(
            "unlinked", "", f"reservation_id, passenger_id, {_PERSON_COLUMNS}"
        ),
    ]
)

REPAIR_DEPENDENCIES = f"""{RELATION}
    SELECT passenger_id, {_PERSON_COLUMNS}, count(*) OVER booking AS n_versions,
           (sum(n) OVER booking - n)::BIGINT AS n_outvoted
    FROM (SELECT passenger_id, {_PERSON_COLUMNS}, count(*) AS n FROM relation WHERE passenger_id IS NOT NULL GROUP BY ALL)
    WINDOW booking AS (PARTITION BY passenger_id)
    QUALIFY row_number() OVER (booking ORDER BY n DESC, {_PERSON_COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST) = 1
"""

_PROJECTED_COLUMNS = ", ".join(
    f"IF('{name}' IN members, {name}, NULL)" for name in SEAT_EXPORT.columns
)

DECOMPOSE_EXPORT = f"""
    WITH moved AS (FROM ({TRANSITIVE_DEPENDENCIES}) WHERE holds),
    parts AS (
        SELECT 'by_' || lhs AS table_name, list(attribute) || [lhs] AS members FROM moved GROUP BY lhs
        UNION ALL
        SELECT 'remainder', list(name) FROM unnest({SEAT_EXPORT.columns}) AS names(name)
        WHERE name NOT IN (SELECT attribute FROM moved))
    SELECT table_name,
           array_to_string([name FOR name IN {SEAT_EXPORT.columns} IF name IN members], ',') AS column_names,
           (SELECT count(DISTINCT row({_PROJECTED_COLUMNS})) FROM seat_export) AS n_rows, true AS lossless
    FROM parts
"""

DECOMPOSE_IN_ONE_PASS = union(
    f"""SELECT '{name}' AS table_name, replace('{key},{non_key_columns}', ' ', '') AS column_names,
               table_name = 'remainder' AS reachable, count(DISTINCT row({key}, {non_key_columns})) AS n_rows,
               count(DISTINCT row({key})) AS n_keys, n_keys = n_rows AS key_holds
        FROM seat_export"""
    for name, key, non_key_columns in [
        ("remainder", "seat_id", "seat_class, seat_number, is_reserved"),
        ("by_flight_id", "flight_id", "origin, destination, travel_date"),
        ("by_passenger_id", "passenger_id", _PERSON_COLUMNS),
        ("by_reservation_id", "reservation_id", "passenger_id"),
    ]
)


def _booking_tables_sql(bookings_table: str) -> str:
    return f"""
        SELECT 'reservations_norm' AS table_name, reservation_id AS row_key, reservation_id, passenger_id
        FROM held SEMI JOIN {bookings_table} USING (passenger_id)
        UNION ALL BY NAME
        SELECT 'passengers_norm' AS table_name, passenger_id AS row_key, passenger_id,
               nullif(left(firstname, 50), '') AS firstname, nullif(left(lastname, 50), '') AS lastname,
               nullif(left(address, 255), '') AS address, age, booking_secs, npass,
               nullif(left(requested_class, 20), '') AS requested_class
        FROM {bookings_table} SEMI JOIN held USING (passenger_id)
    """


REFRESH_NORMALIZED_TABLES = f"""
    WITH held AS (
        FROM reservations SEMI JOIN seats USING (flight_id, seat_class, seat_number) SEMI JOIN flights USING (flight_id)
    ), changed AS ({CHANGED_PASSENGERS}),
    earlier AS ({_booking_tables_sql("passengers")}), later AS ({_booking_tables_sql("changed")})
    SELECT table_name, row_key, IF(earlier.row_key IS NULL, 'insert', 'update') AS action,
           written.* EXCLUDE (table_name, row_key)
    FROM (FROM later EXCEPT FROM earlier) written LEFT JOIN earlier USING (table_name, row_key)
    UNION ALL
    SELECT table_name, row_key, 'delete', * EXCLUDE (table_name, row_key)
    FROM earlier ANTI JOIN later USING (table_name, row_key)
"""


def _altered_columns_sql(**max_lengths: int) -> str:
    length_checks = (
        f"IF(length({name}) NOT BETWEEN 1 AND {length}, '{name}', NULL)"
        for name, length in max_lengths.items()
    )
    return f"concat_ws(',', {', '.join(length_checks)})"


RECONCILE_NORMALIZED_TABLES = f"""
    WITH carried AS (FROM seats SEMI JOIN flights USING (flight_id)),
    matched AS (FROM reservations SEMI JOIN carried USING (flight_id, seat_class, seat_number)),
    judged (table_name, row_id, lost, altered) AS (
        SELECT 'seats', seat_id, IF(seat_id IN (SELECT seat_id FROM carried), NULL, 'no_flight'),
               {_altered_columns_sql(seat_class=20, seat_number=5)} FROM seats
        UNION ALL
        SELECT 'flights', flight_id, IF(flight_id IN (SELECT flight_id FROM carried), NULL, 'no_seat'),
               {_altered_columns_sql(origin=3, destination=3)} FROM flights
        UNION ALL
        SELECT 'reservations', reservation_id,
               CASE WHEN reservation_id NOT IN (SELECT reservation_id FROM matched) THEN 'no_seat'
                    WHEN passenger_id IN (SELECT passenger_id FROM passengers) THEN NULL ELSE 'no_passenger' END, ''
        FROM reservations
        UNION ALL
        SELECT 'passengers', passenger_id,
               CASE WHEN passenger_id IN (SELECT passenger_id FROM matched) THEN NULL
                    WHEN passenger_id IN (SELECT passenger_id FROM reservations) THEN 'no_seat'
                    ELSE 'no_reservation' END,
               {_altered_columns_sql(firstname=50, lastname=50, address=255, requested_class=20)} FROM passengers)
    SELECT table_name, row_id, coalesce(lost, 'altered') AS finding, IF(lost IS NULL, altered, NULL) AS column_names
    FROM judged WHERE lost IS NOT NULL OR altered <> ''
"""
