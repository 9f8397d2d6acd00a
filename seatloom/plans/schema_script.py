"""Export the normalized tables for a relational database as CSV files and a script that creates and loads them.

Types, lengths and keys are inferred from all rows to prevent load failures and truncation. The script uses standard
SQL plus the COPY statement supported by PostgreSQL and DuckDB.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.operators.wide_table import nullify_empty_strings
from seatloom.plans.normalization_job import split_export
from seatloom.schema import NORMALIZED_TABLES, Field
from seatloom.session import map_concurrently, create_small_dataframe
from seatloom.sources.folders import Folder
from seatloom.sources.tables import Table
from seatloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SCRIPT_FOLDER = "scripts"
SCRIPT_NAME = "normalized_schema.sql"
CODE_COLUMNS = ("origin", "destination")
_REPORT_SCHEMA = """
    table_name string, column_name string, column_no int,
    sql_type string, not_null boolean, primary_key boolean, parent_table string
"""


@dataclass(frozen=True)
class ScriptedColumn:
    table: str
    name: str
    number: int
    sql_type: str
    not_null: bool
    primary_key: bool
    parent: str | None = None

    def definition(self) -> str:
        constraints = {
            "NOT NULL": self.not_null,
            "PRIMARY KEY": self.primary_key,
            f"REFERENCES {self.parent}": self.parent,
        }
        return " ".join(
            [
                self.name,
                self.sql_type,
                *(clause for clause, applies in constraints.items() if applies),
            ]
        )


def write_schema_script(warehouse: Warehouse, wide_df: DataFrame) -> DataFrame:
    """Export the normalized tables of `wide_df` as CSV, write their SQL script, and return the column definitions.

    If a table's first column is not unique, a warning is logged and the table gets no primary key, so no foreign key
    references it. Completed CSV exports and an existing non-empty script are not overwritten.
    """
    spark = warehouse.spark
    exports = [warehouse.csv_table(spec) for spec in NORMALIZED_TABLES]
    split_export(warehouse, nullify_empty_strings(wide_df))
    columns = [
        column
        for profile in map_concurrently(spark, _profile_columns, exports)
        for column in profile
    ]
    # The tables are projections of the same rows, so a column named like a primary key is always a valid foreign key.
    table_by_key = {
        column.name: column.table for column in columns if column.primary_key
    }
    columns = [
        (
            column
            if column.primary_key
            else replace(column, parent=table_by_key.get(column.name))
        )
        for column in columns
    ]

    folder = Folder(spark, f"{warehouse.root}/{SCRIPT_FOLDER}")
    if folder.size_of(SCRIPT_NAME):
        logger.warning("Kept the existing script %s/%s", folder.uri, SCRIPT_NAME)
    else:
        statements = _generate_statements(
            columns,
            {export.spec.name: Folder(spark, export.location()) for export in exports},
        )
        folder.write_text(
            SCRIPT_NAME, "".join(f"{statement};\n" for statement in statements)
        )
    return create_small_dataframe(spark, map(astuple, columns), _REPORT_SCHEMA)


def _profile_columns(table: Table) -> list[ScriptedColumn]:
    """Profile each column's nullability and maximum size, and the first column's uniqueness, in a single scan."""
    spec = table.spec

    def max_size_expr(field: Field) -> Column:
        value = F.col(field.name)
        if field.type in ("int", "bigint"):
            return F.max(F.greatest(value, F.bitwise_not(value)))
        return F.max(F.length(value)) if field.type == "string" else F.lit(0)

    agg_exprs = (
        F.struct(F.count(field.name), F.coalesce(max_size_expr(field), F.lit(0)))
        for field in spec.fields
    )
    n_rows, n_keys, *column_stats = (
        table.read().agg(F.count("*"), F.count_distinct(spec.key), *agg_exprs).first()
    )
    if n_keys < n_rows:
        logger.warning(
            "%s.%s cannot be a primary key: %d values on %d rows",
            spec.name,
            spec.key,
            n_keys,
            n_rows,
        )

    def build_column(
        position: int, field: Field, n_non_null: int, max_size: int
    ) -> ScriptedColumn:
        is_key = position == 1 and n_keys == n_rows
        return ScriptedColumn(
            spec.name,
            field.name,
            position,
            _sql_type(field, max_size),
            n_non_null == n_rows,
            is_key,
        )

    return [
        build_column(position, field, *stats)
        for position, (field, stats) in enumerate(zip(spec.fields, column_stats), 1)
    ]


def _sql_type(field: Field, max_size: int) -> str:
    if field.type == "string":
        return f"{'CHAR' if field.name in CODE_COLUMNS else 'VARCHAR'}({max(field.length, max_size)})"
    if field.type in ("int", "bigint"):
        return "INT" if max_size < 2**31 else "BIGINT"
    return field.type.upper()


def _generate_statements(
    columns: Sequence[ScriptedColumn], folders: Mapping[str, Folder]
) -> Iterator[str]:
    columns_by_table = {
        name: [column for column in columns if column.table == name] for name in folders
    }
    parents = {
        name: [column.parent for column in cols if column.parent]
        for name, cols in columns_by_table.items()
    }
    creation_order = list(TopologicalSorter(parents).static_order())
    yield from (f"DROP TABLE IF EXISTS {name}" for name in reversed(creation_order))
    for name in creation_order:
        definitions = ",\n".join(
            f"    {column.definition()}" for column in columns_by_table[name]
        )
        yield f"\nCREATE TABLE {name} (\n{definitions}\n)"
        for file in folders[name].names("*.csv"):
            path = f"{folders[name].uri}/{file}".removeprefix("file:").replace(
                "'", "''"
            )
            yield f"""COPY {name} FROM '{path}' WITH (FORMAT csv, HEADER, DELIMITER ',', QUOTE '"', ESCAPE '"')"""
