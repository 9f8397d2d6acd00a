"""Convert between the airline's wide table (seats joined with flights and bookings) and its four normalized tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import all_not_null
from seatloom.functions.text import empty_to_null
from seatloom.operators.dependencies import Dependency
from seatloom.operators.relational import HotKeys, lookup, skew_join, union_all
from seatloom.operators.screening import BloomFilter
from seatloom.schema import (
    PERSON_COLUMNS,
    SEAT_KEY,
    RESERVATIONS_NORM,
    SEAT_EXPORT,
    STORED_FLIGHT_KEY,
    TableSpec,
)
from seatloom.scratch import materialize

SEAT_DEPENDENCY = Dependency(("seat_id",), (*SEAT_KEY, "is_reserved", "reservation_id"))
FLIGHT_DEPENDENCY = Dependency(("flight_id",), tuple(STORED_FLIGHT_KEY))
PASSENGER_DEPENDENCY = Dependency(("passenger_id",), tuple(PERSON_COLUMNS))
RESERVATION_DEPENDENCY = Dependency(("reservation_id",), ("passenger_id",))

# The key and functional dependencies that the wide table inherits from its source tables' keys.
DECLARED_KEY = ("seat_id",)
DECLARED_DEPENDENCIES = (
    SEAT_DEPENDENCY,
    FLIGHT_DEPENDENCY,
    PASSENGER_DEPENDENCY,
    RESERVATION_DEPENDENCY,
)


def denormalize(
    seats: DataFrame, flights: DataFrame, reservations: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Build the wide table: each seat on a known flight gets one row per reservation, or one row if it has none.

    The booking columns, including `passenger_id`, are null unless the reservation has a matching booking.
    """
    holders = BloomFilter(reservations, "passenger_id").thin(
        passengers.select("passenger_id", *PERSON_COLUMNS)
    )
    holders = holders.withColumn("holder_id", F.col("passenger_id"))
    sales = reservations.withColumnRenamed("passenger_id", "holder_id")
    routes = flights.select("flight_id", *STORED_FLIGHT_KEY)
    # Join sold and unsold seats separately, so that unsold seats do not cause skew on the null booking id
    # and a seat with many reservations can be spread across tasks.
    seat_hot_keys = HotKeys(seats, SEAT_KEY, ["flight_id"])
    sold, unsold = split_seats_by_sale(seats, sales, seat_hot_keys)
    sold = materialize(sold)
    sold_hot_keys = HotKeys(sold, ["flight_id"], ["holder_id"])
    sold = lookup(sold, routes, ["flight_id"], keys_from=sold_hot_keys)
    sold = lookup(sold, holders, ["holder_id"], "left", keys_from=sold_hot_keys)
    unsold = lookup(unsold, routes, ["flight_id"], keys_from=seat_hot_keys)
    return union_all([sold, unsold]).select(SEAT_EXPORT.columns)


def split_seats_by_sale(
    seats: DataFrame, sales: DataFrame, seat_hot_keys: HotKeys | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return (seats joined to their sales, unsold seats). Tables bucketed by `SEAT_KEY` are not shuffled."""
    seat_hot_keys = seat_hot_keys or HotKeys(seats, SEAT_KEY)
    unsold = lookup(
        seats,
        sales.select(SEAT_KEY).distinct(),
        SEAT_KEY,
        "left_anti",
        keys_from=seat_hot_keys,
    )
    return skew_join(seats, sales, SEAT_KEY, seat_hot_keys), unsold


def nullify_empty_strings(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null, as a CSV round trip would."""
    return rows.withColumns(
        {
            name: empty_to_null(name)
            for name, sql_type in rows.dtypes
            if sql_type == "string"
        }
    )


def extract_normalized_rows(wide_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract one normalized table's distinct rows, dropping null keys and reservations without a passenger."""
    required_cols = spec.columns if spec == RESERVATIONS_NORM else [spec.key]
    return wide_df.select(spec.columns).filter(all_not_null(required_cols)).distinct()
