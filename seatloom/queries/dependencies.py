"""Keys, functional dependencies and normal forms of the wide table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seatloom.operators import dependencies, discovery, profiling, sketches
from seatloom.operators.dependencies import Dependency
from seatloom.operators.wide_table import (
    DECLARED_DEPENDENCIES,
    DECLARED_KEY,
    FLIGHT_DEPENDENCY,
    RESERVATION_DEPENDENCY,
)
from seatloom.schema import PASSENGERS, SEAT_KEY, SEAT_EXPORT
from seatloom.session import create_small_dataframe
from seatloom.sources.datasets import load

ONE_FLIGHT_A_DAY = Dependency.of("origin, destination, travel_date -> flight_id")
ONE_SEAT_A_PLACE = Dependency.of("flight_id, seat_class, seat_number -> seat_id")

# The declared dependencies, followed by some commonly assumed ones.
ASSUMED_DEPENDENCIES = (
    *DECLARED_DEPENDENCIES,
    ONE_FLIGHT_A_DAY,
    ONE_SEAT_A_PLACE,
    Dependency.of("reservation_id -> seat_id"),
    Dependency.of("origin -> destination"),
    Dependency.of("passenger_id -> seat_class"),
)
# Dependencies assumed when a seat is identified by its natural key instead of its id.
PLACE_DEPENDENCIES = (
    FLIGHT_DEPENDENCY,
    Dependency.of("flight_id, seat_number -> seat_class, is_reserved"),
    ONE_SEAT_A_PLACE,
    RESERVATION_DEPENDENCY,
)
# The declared dependencies plus two with other determinants, of which only the last can be a superkey.
BCNF_DEPENDENCIES = (
    *DECLARED_DEPENDENCIES,
    ONE_FLIGHT_A_DAY,
    Dependency.of("seat_id, reservation_id -> passenger_id"),
)


def profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the wide table: its shape and each column's type, null count and distinct count."""
    return profiling.profile(load(spark, data_dir, SEAT_EXPORT))


def multivalued_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 1NF: count the comma-separated lists in each string column of the bookings."""
    return profiling.profile_multivalued_columns(load(spark, data_dir, PASSENGERS))


def validate_dependencies(
    spark: SparkSession,
    data_dir: str,
    declared: Sequence[Dependency] = ASSUMED_DEPENDENCIES,
) -> DataFrame:
    """Count the determinant values and rows of the wide table that violate each dependency."""
    return dependencies.validate(_relation(spark, data_dir), declared)


def attribute_closures(
    spark: SparkSession,
    data_dir: str,
    declared: Sequence[Dependency] = DECLARED_DEPENDENCIES,
) -> DataFrame:
    """Compare each determinant's declared attribute closure with the closure observed in the data."""
    return dependencies.compare_closures(load(spark, data_dir, SEAT_EXPORT), declared)


def verify_declared_keys(
    spark: SparkSession,
    data_dir: str,
    declared: Sequence[Dependency] = ASSUMED_DEPENDENCIES,
) -> DataFrame:
    """Derive candidate keys from the dependencies alone and check whether each is unique in the data."""
    return dependencies.verify_implied_keys(_relation(spark, data_dir), declared)


def partial_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 2NF: find attributes that depend on part of the seat's natural key and count their redundant values."""
    return dependencies.partial_dependencies(
        _relation(spark, data_dir), SEAT_KEY, PLACE_DEPENDENCIES
    )


def transitive_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 3NF: find attributes that depend transitively on the declared key and count their redundant values."""
    return dependencies.transitive_dependencies(
        _relation(spark, data_dir), DECLARED_KEY, DECLARED_DEPENDENCIES
    )


def bcnf_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependencies that hold in the wide table but whose determinant is not a superkey."""
    return dependencies.find_bcnf_violations(
        _relation(spark, data_dir), BCNF_DEPENDENCIES
    )


def normal_form_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of 1NF, 2NF, 3NF and BCNF the wide table satisfies, and whether its declared key is unique."""
    return dependencies.normal_forms(
        _relation(spark, data_dir), DECLARED_KEY, DECLARED_DEPENDENCIES
    )


def approx_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column and column pair to find likely keys in a single pass."""
    return sketches.estimate_candidate_keys(load(spark, data_dir, SEAT_EXPORT))


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every minimal column set, of any size, that uniquely identifies a row of the wide table."""
    keys = discovery.discover_candidate_keys(_relation(spark, data_dir))
    return create_small_dataframe(
        spark,
        [(",".join(key), len(key)) for key in keys],
        "key_columns string, n_columns int",
    )


def discover_dependencies(
    spark: SparkSession, data_dir: str, max_lhs: int = 3
) -> DataFrame:
    """Find every minimal functional dependency of the wide table with up to `max_lhs` determinant columns."""
    minimal_fds = discovery.discover_minimal_dependencies(
        load(spark, data_dir, SEAT_EXPORT), max_lhs
    )
    rows = [
        (fd.label, attribute, len(fd.lhs)) for fd in minimal_fds for attribute in fd.rhs
    ]
    return create_small_dataframe(
        spark, rows, "lhs string, attribute string, lhs_size int"
    )


def near_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows to remove for each column to determine each other one; dirty rows can mask real dependencies."""
    return discovery.near_dependencies(_relation(spark, data_dir))


def _relation(spark: SparkSession, data_dir: str) -> DataFrame:
    return dependencies.as_relation(load(spark, data_dir, SEAT_EXPORT))
