"""Schema-agnostic column helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark reads it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of `columns`, or 0 if there are none."""
    return reduce(operator.add, columns, F.lit(0))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where none of the named columns is null."""
    return all_of(F.isnotnull(quoted(name)) for name in column_names)


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(
        F.expr(condition) if isinstance(condition, str) else condition, F.lit(False)
    )
