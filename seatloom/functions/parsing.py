r"""Strict parsing of strings into typed values. Invalid input becomes null instead of raising an error.

Spark's casts trim whitespace and accept many formats, so each value is validated against a regex first. The patterns
end in `\z` because `$` would also accept a trailing line break.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatloom.functions.text import empty_to_null
from seatloom.schema import Field

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_whole_number(
    text: Column, sql_type: str = "int", max_digits: int | None = None
) -> Column:
    """Parse ASCII digits with an optional minus sign, allowing the `.0` suffix that spreadsheets add to integers."""
    digits = F.regexp_extract(
        text, rf"\A(-?[0-9]{{1,{max_digits or ''}}})(?:\.0)?\z", 1
    )
    return empty_to_null(digits).try_cast(sql_type)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_time_of_day(text: Column) -> Column:
    """Parse a strict HH:mm:ss time, up to 23:59:59, into seconds since midnight."""
    hours, minutes, seconds = (
        F.substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(text.rlike(_TIME_PATTERN), hours * 3600 + minutes * 60 + seconds)


def parse_flag(text: Column) -> Column:
    """Parse "1" as true and "0" as false."""
    return F.when(text.isin("0", "1"), text == "1")


def parse_field(text: Column, field: Field, max_digits: int | None = None) -> Column:
    """Parse `text` into the type of `field`. Strings are truncated to the field length; empty strings become null."""
    if field.name == "booking_secs":
        return parse_time_of_day(text)
    if field.type in ("int", "bigint"):
        return parse_whole_number(text, field.type, max_digits)
    if field.type == "date":
        return parse_date(text)
    if field.type == "boolean":
        return parse_flag(text)
    if field.type == "string":
        return empty_to_null(
            F.substring(text, 1, field.length) if field.length else text
        )
    return empty_to_null(text).try_cast(field.type)
