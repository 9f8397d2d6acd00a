"""DuckDB SQL equivalents of the queries in `dependencies` that do not require a search over column sets."""

from itertools import permutations

from seatloom.queries.shared_sql import union
from seatloom.schema import SEAT_EXPORT

RELATION = "WITH relation AS MATERIALIZED (SELECT DISTINCT * FROM seat_export) "

_SEAT_FD = ("seat_id", "flight_id,seat_class,seat_number,is_reserved,reservation_id")
_FLIGHT_FD = ("flight_id", "origin,destination,travel_date")
_PASSENGER_FD = (
    "passenger_id",
    "firstname,lastname,address,age,booking_secs,npass,requested_class",
)
_RESERVATION_FD = ("reservation_id", "passenger_id")
_ROUTE_FD = ("origin,destination,travel_date", "flight_id")
_DECLARED_FDS = [_SEAT_FD, _FLIGHT_FD, _PASSENGER_FD, _RESERVATION_FD]


def _dependency_stats_sql(dependencies: list[tuple[str, str]]) -> str:
    """Build SQL that returns one row of statistics per determinant and dependent attribute."""
    return union(
        f"""SELECT '{lhs}' AS lhs, '{attribute}' AS attribute, count(*) FILTER (n_values > 1) = 0 AS holds,
                   count(*) AS n_groups, coalesce(max(n), 0) AS max_group_rows,
                   coalesce(sum(n - n_values), 0)::BIGINT AS n_redundant
            FROM (SELECT count(*) AS n, count(DISTINCT [{attribute}]) AS n_values FROM relation GROUP BY {lhs})"""
        for lhs, rhs in dependencies
        for attribute in rhs.split(",")
    )


PROFILE_EXPORT = union(
    f"""SELECT '{field.name}' AS column_name, {column_no} AS column_no, '{field.type}' AS data_type,
               count(*) AS n_rows, 17 AS n_columns, n_rows - count({field.name}) AS n_nulls,
               count(DISTINCT {field.name}) AS n_distinct
        FROM seat_export"""
    for column_no, field in enumerate(SEAT_EXPORT.fields, 1)
)

MULTIVALUED_COLUMNS = union(
    f"""SELECT '{column}' AS column_name, count(n) AS n_values, count(*) FILTER (n > 1) AS n_multivalued,
               coalesce(max(n), 0)::INT AS max_items, n_multivalued = 0 AS is_atomic
        FROM (SELECT len(regexp_extract_all({column}, '[^, ][^,]*')) AS n FROM passengers)"""
    for column in [
        "firstname",
        "lastname",
        "address",
        "source",
        "dest",
        "requested_class",
    ]
)

_ASSUMED_FDS = [
    *_DECLARED_FDS,
    _ROUTE_FD,
    ("flight_id,seat_class,seat_number", "seat_id"),
    ("reservation_id", "seat_id"),
    ("origin", "destination"),
    ("passenger_id", "seat_class"),
]

VALIDATE_DEPENDENCIES = RELATION + union(
    f"""SELECT {fd_no} AS fd_no, count(*) AS n_groups, count(*) FILTER (bad) AS n_bad_groups,
               coalesce(sum(n) FILTER (bad), 0)::BIGINT AS n_bad_rows, n_bad_groups = 0 AS holds
        FROM (SELECT count(*) AS n, count(DISTINCT row({rhs})) > 1 AS bad FROM relation GROUP BY {lhs})"""
    for fd_no, (lhs, rhs) in enumerate(_ASSUMED_FDS, 1)
)

ATTRIBUTE_CLOSURES = f"""{RELATION}
    SELECT lhs, attribute,
           lhs IN (attribute, 'seat_id') OR attribute IN split(CASE lhs
               WHEN 'flight_id' THEN '{_FLIGHT_FD[1]}' ELSE 'passenger_id,{_PASSENGER_FD[1]}' END, ',') AS declared,
           holds AS in_data
    FROM ({_dependency_stats_sql([(lhs, ",".join(SEAT_EXPORT.columns)) for lhs, _ in _DECLARED_FDS])})
"""

_IMPLIED_KEYS = [
    "seat_id",
    "reservation_id",
    "flight_id,seat_class,seat_number",
    "flight_id,seat_number,passenger_id",
    "origin,travel_date,seat_class,seat_number",
    "origin,travel_date,seat_number,passenger_id",
]

VERIFY_DECLARED_KEYS = RELATION + union(
    f"""SELECT '{key}' AS key_columns, {key.count(",") + 1} AS n_columns, count(DISTINCT row({key})) AS n_values,
               count(*) - n_values AS n_extra_rows, n_extra_rows = 0 AS holds
        FROM relation"""
    for key in _IMPLIED_KEYS
)

PARTIAL_DEPENDENCIES = f"""{RELATION}
    SELECT lhs, attribute, holds, n_redundant FROM ({_dependency_stats_sql([_FLIGHT_FD, ("flight_id,seat_number", "is_reserved")])})
"""

TRANSITIVE_DEPENDENCIES = f"""{RELATION}
    SELECT lhs, attribute, holds, n_redundant FROM ({_dependency_stats_sql([_FLIGHT_FD, _PASSENGER_FD, _RESERVATION_FD])})
"""

BCNF_VIOLATIONS = f"""{RELATION}
    SELECT * EXCLUDE (holds) FROM ({_dependency_stats_sql([*_DECLARED_FDS, _ROUTE_FD, ("seat_id,reservation_id", "passenger_id")])})
    WHERE holds AND max_group_rows > 1
"""

NORMAL_FORM_REPORT = f"""{RELATION}, pairs AS ({_dependency_stats_sql(_DECLARED_FDS)}),
    forms (level, normal_form, n_suspect, n_confirmed) AS (
        VALUES (1, '1NF', 0, 0), (2, '2NF', 0, 0)
        UNION ALL SELECT 3, '3NF', count(*), count(*) FILTER (holds) FROM pairs WHERE lhs <> 'seat_id'
        UNION ALL SELECT 4, 'BCNF', count(*), count(*) FILTER (holds) FROM pairs WHERE max_group_rows > 1)
    SELECT normal_form, n_suspect::INT AS n_suspect, n_confirmed::INT AS n_confirmed,
           sum(n_confirmed) OVER (ORDER BY level) = 0 AS passes,
           (SELECT count(*) = count(DISTINCT seat_id) FROM relation) AS key_is_unique
    FROM forms
"""

_REMOVAL_COUNTS = union(
    f"""SELECT '{lhs}' AS lhs, '{attribute}' AS attribute, coalesce(sum(n_other), 0)::BIGINT AS n_to_remove
        FROM (SELECT sum(n) - max(n) AS n_other
              FROM (SELECT {lhs}, count(*) AS n FROM relation GROUP BY {lhs}, {attribute}) GROUP BY {lhs})"""
    for lhs, attribute in permutations(SEAT_EXPORT.columns, 2)
)

NEAR_DEPENDENCIES = f"""{RELATION}
    SELECT *, n_to_remove / (SELECT greatest(count(*), 1) FROM relation) AS error,
           CASE WHEN n_to_remove = 0 THEN 'exact'
                WHEN 100 * n_to_remove <= (SELECT count(*) FROM relation) THEN 'near' ELSE 'none' END AS verdict
    FROM ({_REMOVAL_COUNTS})
"""
