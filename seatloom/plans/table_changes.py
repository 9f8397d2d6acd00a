"""Insert, update and delete operations for stored tables, with primary key enforcement.

Inserts only append files. Updates and deletes rewrite the affected partitions, so a failure leaves the table
unchanged. Conditions and values are Columns or SQL expressions, and a null condition is treated as false. They are
always evaluated in ANSI mode, and a value that cannot be cast losslessly to its column type fails the whole operation.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from seatloom.functions.columns import is_true, quoted
from seatloom.operators.relational import (
    first_per_key,
    require_columns,
    filter_by_keys,
    union_all,
)
from seatloom.schema import Field
from seatloom.scratch import materialize
from seatloom.session import with_settings
from seatloom.sources.tables import Table, conform_to_spec

type View = Callable[[DataFrame], DataFrame]

_ANSI_SETTINGS = {"spark.sql.ansi.enabled": "true"}
_APPROXIMATE_TYPES = ("float", "double")


class KeyViolation(ValueError):
    """Raised when a change would produce a null or duplicate primary key. The entire change is rejected."""


@dataclass(frozen=True)
class DeleteResult:
    """The keys that matched a delete condition, split into those deleted and those protected by a reference."""

    deleted: DataFrame
    protected: DataFrame


def as_stored(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged. With this identity View, expressions use the stored column types."""
    return rows


def get_max_key(table: Table) -> int:
    """Return the highest stored key, or 0 if there is none. New ids start after this value."""
    return table.read().agg(F.max(table.spec.key)).collect()[0][0] or 0


def read_rows_by_key(
    table: Table, keys: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Read the rows whose key is in `keys`, optionally selecting only `columns`. Shuffle size scales with `keys`."""
    keys = keys.select(table.spec.key)
    return filter_by_keys(
        table.read_near(keys).select(*map(quoted, columns or table.spec.columns)), keys
    )


def append_missing(
    table: Table, rows: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Append and return only the rows whose key is not already in the table.

    Input rows are deduplicated by key, keeping the first by `order_by` (all columns by default).
    """
    key = table.spec.key
    incoming = first_per_key(
        rows.filter(F.isnotnull(key)), [key], order_by or rows.columns
    )
    incoming = materialize(conform_to_spec(incoming, table.spec))
    new_rows = incoming.join(read_rows_by_key(table, incoming, [key]), key, "left_anti")
    table.append(new_rows)
    return new_rows


def insert_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Append all of `rows` and return them as stored, or raise KeyViolation without appending any."""
    rows, key = with_settings(rows, _ANSI_SETTINGS), table.spec.key
    new_rows = materialize(
        conform_to_spec(
            _apply_assignments(
                table, rows, {name: F.col(quoted(name)) for name in rows.columns}
            ),
            table.spec,
        )
    )
    _validate_primary_key(
        table, new_rows.select(key).union(read_rows_by_key(table, new_rows, [key]))
    )
    table.append(new_rows)
    return new_rows


def update_rows(
    table: Table,
    assignments: Mapping[str, Column | str],
    where: Column | str = "true",
    view: View = as_stored,
) -> DataFrame:
    """Apply `assignments` to the rows matching `where` and return their original keys.

    All assignments are evaluated against the pre-update row, with `view` applied.
    """
    predicate, key = is_true(where), table.spec.key
    matched = _apply_view(table, table.read(), view).filter(predicate)
    updated = _apply_assignments(table, matched, assignments)
    if key in assignments:
        conflicting_keys = read_rows_by_key(table, updated, [key]).join(
            matched.select(key), key, "left_anti"
        )
        _validate_primary_key(table, updated.select(key).union(conflicting_keys))

    def apply_update(rows: DataFrame) -> DataFrame:
        return _apply_assignments(
            table, _apply_view(table, rows, view), assignments, predicate
        )

    table.rewrite(
        conform_to_spec(matched, table.spec).union(
            conform_to_spec(updated, table.spec)
        ),
        apply_update,
    )
    return matched.select(key)


def delete_rows(
    table: Table,
    where: Column | str = "true",
    referenced_by: Sequence[DataFrame] = (),
    view: View = as_stored,
) -> DeleteResult:
    """Delete the rows matching `where`, except those whose key appears in any `referenced_by` table."""
    predicate, key = is_true(where), table.spec.key
    matched = _apply_view(table, table.read(), view).filter(predicate)
    protected = matched.limit(0)
    if referenced_by:
        keys = materialize(matched.select(key))
        references = union_all(
            filter_by_keys(child.select(key).distinct(), keys)
            for child in referenced_by
        )
        protected = materialize(matched.join(references, key, "left_semi"))
    deleted = matched.join(protected, key, "left_anti")
    table.rewrite(
        deleted,
        lambda rows: _apply_view(table, rows, view)
        .filter(~predicate)
        .unionByName(protected),
    )
    return DeleteResult(deleted.select(key), protected.select(key))


def apply_differences(
    table: Table, old_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Replace `old_rows` in the table with `new_rows` and return the diff computed by `find_differences`."""
    differences = materialize(find_differences(table, old_rows, new_rows))
    write_differences(table, differences)
    return differences


def find_differences(
    table: Table, old_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Compare `old_rows` and `new_rows` by primary key and return one record per changed key.

    Each record has an `action` (insert, update or delete) and `old` and `new` row structs, one of which may be null.
    """
    key = table.spec.key
    before, after = (
        conform_to_spec(rows, table.spec).select(key, F.struct("*"))
        for rows in (old_rows, new_rows)
    )
    changed = (
        before.toDF(key, "old")
        .join(after.toDF(key, "new"), key, "full")
        .filter("NOT (old <=> new)")
    )
    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return changed.withColumn("action", action)


def write_differences(table: Table, differences: DataFrame) -> None:
    """Apply materialized `differences`, rewriting only the affected partitions. This operation is idempotent."""
    upserts = differences.filter("action <> 'delete'").select("new.*")
    affected = differences.select(F.inline(F.array_compact(F.array("old", "new"))))
    table.rewrite(
        affected,
        lambda rows: rows.join(differences, table.spec.key, "left_anti").unionByName(
            upserts
        ),
    )


def _apply_view(table: Table, rows: DataFrame, view: View) -> DataFrame:
    return view(with_settings(rows, _ANSI_SETTINGS)).alias(table.spec.name)


def _apply_assignments(
    table: Table,
    rows: DataFrame,
    assignments: Mapping[str, Column | str],
    predicate: Column | None = None,
) -> DataFrame:
    require_columns(table.spec, assignments)

    def build_assignment(field: Field) -> Column:
        value = assignments[field.name]
        value = _strict_cast(
            rows, F.expr(value) if isinstance(value, str) else value, field
        )
        return (
            value
            if predicate is None
            else F.when(predicate, value).otherwise(
                F.col(quoted(field.name)).cast(field.type)
            )
        )

    return rows.withColumns(
        {
            field.name: build_assignment(field)
            for field in table.spec.fields
            if field.name in assignments
        }
    )


def _strict_cast(rows: DataFrame, value: Column, field: Field) -> Column:
    """Cast `value` to the field's type. Evaluation fails on overlong values, invalid casts and lossy numeric casts."""
    cast_value = value.try_cast(field.type)
    source_type = rows.select(value).schema[0].dataType
    is_valid = (
        cast_value.isNotNull()
        if field.length is None
        else F.length(cast_value) <= field.length
    )
    if isinstance(source_type, NumericType) and field.type not in _APPROXIMATE_TYPES:
        is_valid &= cast_value.try_cast(source_type) == value
    expected_type = (
        field.type
        if field.length is None
        else f"text of up to {field.length} characters"
    )
    message = F.concat(
        F.lit(f"{field.name} takes {expected_type}, not: "), value.cast("string")
    )
    return F.when(value.isNull() | is_valid, cast_value).otherwise(
        F.raise_error(message)
    )


def _validate_primary_key(table: Table, rows: DataFrame) -> None:
    key = table.spec.key
    violation = (
        rows.groupBy(F.col(key).alias("key"))
        .count()
        .filter("key IS NULL OR count > 1")
        .first()
    )
    if violation:
        reason = "be null" if violation.key is None else f"hold {violation.key} twice"
        raise KeyViolation(f"{table.spec.name}.{key} would {reason}")
