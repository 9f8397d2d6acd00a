"""DuckDB SQL equivalents of the queries in `audits`."""

from seatloom.queries.shared_sql import AIRPORT_CODES, BOOKING_FIELDS, union
from seatloom.schema import CHECKINS, FLIGHTS, PASSENGERS, RESERVATIONS, SEATS


def _constraint_check_sql(
    table: str, rule_name: str, columns: str, unique: bool = True
) -> str:
    has_null = " OR ".join(f"{column} IS NULL" for column in columns.split(", "))
    return f"""
        SELECT '{table}' AS table_name, '{rule_name}' AS rule_name,
               (SELECT count(*) FROM {table} WHERE {has_null}) AS n_null_rows, count(*) AS n_repeated_keys,
               coalesce(sum(n - 1), 0)::BIGINT AS n_extra_rows
        FROM (SELECT count(*) AS n FROM {table} WHERE NOT ({has_null}) GROUP BY {columns})
        WHERE n > 1 AND {unique}
    """


_CONSTRAINT_CHECKS = [
    _constraint_check_sql("passengers", "primary_key", "passenger_id"),
    _constraint_check_sql("flights", "primary_key", "flight_id"),
    _constraint_check_sql("seats", "primary_key", "seat_id"),
    _constraint_check_sql("reservations", "primary_key", "reservation_id"),
    _constraint_check_sql("checkins", "primary_key", "reservation_id"),
    _constraint_check_sql("seat_export", "primary_key", "seat_id"),
    _constraint_check_sql("booking_feed", "primary_key", "record_id"),
    _constraint_check_sql("flights", "natural_key", "origin, destination, travel_date"),
    _constraint_check_sql("seats", "natural_key", "flight_id, seat_class, seat_number"),
    _constraint_check_sql(
        "reservations", "natural_key", "flight_id, seat_class, seat_number"
    ),
    _constraint_check_sql(
        "checkins", "required", "passenger_id, flight_id, check_in", unique=False
    ),
]

CHECK_CONSTRAINTS = f"SELECT *, n_null_rows + n_repeated_keys + n_extra_rows = 0 AS passes FROM ({union(_CONSTRAINT_CHECKS)})"

FIND_ORPHANS = union(
    f"""SELECT '{child}' AS table_name, {key} AS row_id, '{parent}_id' AS column_name, {parent}_id AS missing_id
        FROM {child} ANTI JOIN {parent}s USING ({parent}_id) WHERE {parent}_id IS NOT NULL"""
    for child, key, parent in [
        ("seats", "seat_id", "flight"),
        ("reservations", "reservation_id", "flight"),
        ("reservations", "reservation_id", "passenger"),
        ("checkins", "reservation_id", "flight"),
        ("checkins", "reservation_id", "passenger"),
    ]
)

FIND_REPEATED_BOOKINGS = f"""
    SELECT passenger_id, min(passenger_id) OVER copies AS original_id, count(*) OVER copies AS n_copies
    FROM passengers WINDOW copies AS (PARTITION BY {BOOKING_FIELDS}) QUALIFY passenger_id > original_id
"""

UNKNOWN_AIRPORTS = f"""
    WITH listed AS ({AIRPORT_CODES})
    SELECT code, count(*) FILTER (is_source) AS n_as_source, count(*) FILTER (NOT is_source) AS n_as_dest,
           (SELECT iata_code FROM listed
            WHERE iata_code = translate(code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
           AS suggestion
    FROM (SELECT source AS code, true AS is_source FROM passengers UNION ALL SELECT dest, false FROM passengers)
    WHERE code IS NOT NULL AND code NOT IN (FROM listed) GROUP BY code
"""

SEAT_CONFLICTS = """
    WITH places AS (
        SELECT flight_id, seat_class, seat_number, coalesce(s.n, 0) AS n_seat_rows,
               coalesce(r.n, 0) AS n_reservations, flagged IS TRUE AS flagged
        FROM (SELECT flight_id, seat_class, seat_number, count(*) AS n, bool_or(is_reserved) AS flagged
              FROM seats GROUP BY ALL) s
        FULL JOIN (SELECT flight_id, seat_class, seat_number, count(*) AS n FROM reservations GROUP BY ALL) r
        USING (flight_id, seat_class, seat_number)
        WHERE flight_id || seat_class || seat_number IS NOT NULL)
    SELECT * EXCLUDE (flagged),
           CASE WHEN n_seat_rows = 0 THEN 'no_such_seat' WHEN n_reservations > 1 THEN 'sold_twice'
                WHEN n_reservations = 1 THEN IF(flagged, NULL, 'not_flagged')
                WHEN flagged AND sum(n_reservations) OVER (PARTITION BY flight_id, seat_number) > 0
                THEN 'flagged_by_label' WHEN flagged THEN 'flagged_unsold' END AS problem
    FROM places QUALIFY problem IS NOT NULL
"""

RECONCILE_CHECKINS = """
    SELECT passenger_id, flight_id, len(coalesce(r.ids, [])) AS n_reservations,
           len(coalesce(c.ids, [])) AS n_checkins, coalesce(len(list_intersect(r.ids, c.ids)), 0) AS n_linked,
           CASE WHEN n_checkins < n_reservations THEN 'missing' WHEN n_checkins > n_reservations THEN 'surplus'
                WHEN n_linked < n_checkins THEN 'misnumbered' ELSE 'ok' END AS status
    FROM (SELECT passenger_id, flight_id, list(reservation_id) AS ids FROM reservations GROUP BY ALL) r
    FULL JOIN (SELECT passenger_id, flight_id, list(reservation_id) AS ids FROM checkins GROUP BY ALL) c
    USING (passenger_id, flight_id)
    WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL
"""

BOOKING_FULFILMENT = """
    SELECT passenger_id, npass, count(reservation_id) AS n_seats, count(DISTINCT lower(seat_class)) AS n_classes,
           count(*) FILTER (lower(seat_class) = lower(requested_class)) AS n_in_requested,
           CASE WHEN coalesce(npass, 0) < 1 THEN 'invalid' WHEN n_seats = 0 THEN 'unseated'
                WHEN n_seats < npass THEN 'short' WHEN n_seats = npass THEN 'full' ELSE 'excess' END AS status
    FROM passengers LEFT JOIN reservations USING (passenger_id) GROUP BY passenger_id, npass
"""

_TABLES = (PASSENGERS, FLIGHTS, SEATS, RESERVATIONS, CHECKINS)
_COLUMNS = [(spec.name, field) for spec in _TABLES for field in spec.fields]

DISCOVER_FOREIGN_KEYS = f"""
    WITH described (tab, col, kind) AS (
        {union(f"SELECT '{table}', '{field.name}', '{field.type}'" for table, field in _COLUMNS)}
    ), cells (tab, col, cell) AS (
        {union(f"SELECT '{table}', '{field.name}', {field.name}::VARCHAR FROM {table}" for table, field in _COLUMNS)}
    ), parents AS (
        SELECT tab, col, kind, count(*) AS n FROM cells JOIN described USING (tab, col)
        GROUP BY ALL HAVING count(DISTINCT cell) = count(*))
    SELECT c.tab AS child_table, c.col AS child_column, p.tab AS parent_table, p.col AS parent_column,
           count(DISTINCT v.cell) AS n_values, n_values - count(DISTINCT k.cell) AS n_missing,
           count(v.cell) - count(k.cell) AS n_orphan_rows, count(DISTINCT k.cell) / p.n AS coverage,
           CASE WHEN n_values = 0 THEN 'empty' WHEN n_missing = 0 THEN 'exact'
                WHEN 100 * n_orphan_rows <= count(v.cell) THEN 'near' ELSE 'none' END AS verdict
    FROM described c JOIN parents p ON c.kind = p.kind AND c.tab <> p.tab
    LEFT JOIN cells v ON v.tab = c.tab AND v.col = c.col
    LEFT JOIN cells k ON k.tab = p.tab AND k.col = p.col AND k.cell = v.cell
    GROUP BY c.tab, c.col, p.tab, p.col, p.n
"""
