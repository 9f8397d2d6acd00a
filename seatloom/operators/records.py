"""Cast the ten string fields of staged records to typed bookings and report data quality problems."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.cabins import STANDARD_LAYOUT, Layout
from seatloom.functions.columns import is_true
from seatloom.functions.parsing import parse_field
from seatloom.functions.text import empty_to_null
from seatloom.operators.ordering import number_rows
from seatloom.schema import BOOKING_FIELDS, RECORD_COLUMNS, Field

# Nine digits always fit in an int.
MAX_DIGITS = 9
PROBLEMS = Field(
    "problems", "array<struct<field_name: string, problem: string, raw_value: string>>"
)

_FIELDS = dict(zip(RECORD_COLUMNS, BOOKING_FIELDS, strict=True))


def typed_value(column: str) -> Column:
    """Parse a raw string column to match the passengers table schema."""
    return parse_field(F.col(column), _FIELDS[column], MAX_DIGITS).alias(
        _FIELDS[column].name
    )


def has_content() -> Column:
    """Return a predicate that is true unless all ten fields of a record are null or empty."""
    return F.concat_ws("", *RECORD_COLUMNS) != ""


def cast_records(records: DataFrame) -> DataFrame:
    """Cast the ten string fields to their types. Long strings are truncated and unparseable values become null."""
    passthrough_columns = [
        name for name in records.columns if name not in RECORD_COLUMNS
    ]
    return records.select(*passthrough_columns, *map(typed_value, RECORD_COLUMNS))


def assign_booking_ids(
    records: DataFrame, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Cast records to typed bookings and assign a sequential `passenger_id` starting at `after` + 1."""
    return cast_records(number_rows(records, "passenger_id", order_by, after=after))


def find_lossy_casts(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per value that `cast_records` truncates (`cut`) or fails to parse (`untyped`)."""

    def check_cast(column: str) -> Column:
        field = _FIELDS[column]
        if field.length:
            return _problem_struct(
                column, F.when(F.length(column) > field.length, "cut")
            )
        return _problem_struct(
            column,
            F.when((F.col(column) != "") & typed_value(column).isNull(), "untyped"),
        )

    return records.select(
        *keys, F.inline(F.array(*map(check_cast, RECORD_COLUMNS)))
    ).dropna(subset="problem")


def with_problems(records: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Validate the fields required for allocation and list any `missing` or `malformed` ones in `problems`."""
    airport_code_pattern = r"\A[A-Z]{3}\z"
    validation_rules = {
        "source": F.col("source").rlike(airport_code_pattern),
        "dest": F.col("dest").rlike(airport_code_pattern),
        "travel_date": typed_value("travel_date").isNotNull(),
        "booking_time": typed_value("booking_time").isNotNull(),
        "requested_class": F.lower("requested_class").isin(layout.classes),
        "npass": typed_value("npass") > 0,
    }
    results = [
        _problem_struct(
            column,
            F.when(empty_to_null(column).isNull(), "missing").when(
                ~is_true(is_valid), "malformed"
            ),
        )
        for column, is_valid in validation_rules.items()
    ]
    return records.withColumn(
        "problems",
        F.filter(F.array(*results), lambda item: item["problem"].isNotNull()),
    )


def _problem_struct(column: str, problem: Column) -> Column:
    return F.struct(
        F.lit(column).alias("field_name"),
        problem.alias("problem"),
        F.col(column).alias("raw_value"),
    )
