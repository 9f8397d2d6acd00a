"""String cleaning and splitting functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = r"\p{IsWhite_Space}"


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return F.regexp_replace(
        text, rf"\A{_WHITESPACE}+|(?<!{_WHITESPACE}){_WHITESPACE}++\z", ""
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase a-z, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def list_items(text: Column | str, separator: str = ",") -> Column:
    """Split on a literal separator, trim ASCII spaces from each item and drop empty items."""
    items = F.split(text, rf"\Q{separator}\E")
    return F.array_remove(F.transform(items, lambda item: F.trim(item)), "")
