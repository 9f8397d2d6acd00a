"""Ad-hoc Spark SQL over stored tables, including DML that Parquet tables do not support natively.

Spark parses every statement and evaluates it in ANSI mode. For DML, the target table, assignments and condition
are extracted from the parsed logical plan and passed to the corresponding operation in `table_changes`.
"""

import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.functions.columns import quoted
from seatloom.operators.profiling import content_sizes
from seatloom.plans.table_changes import (
    View,
    as_stored,
    delete_rows,
    insert_rows,
    update_rows,
)
from seatloom.schema import TableSpec
from seatloom.scratch import materialize, scratch_path
from seatloom.session import fork_session, create_small_dataframe
from seatloom.sources.tables import Table
from seatloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_COMMENT = r"--[^\n]*|/\*(?!\+).*?\*/"
# Staging types for inserted values. Without them, Spark would reject '2025-06-01' as a date and 0 as a boolean, and
# would silently truncate fractional numbers.
_IMPLICIT_CAST_TYPES = dict.fromkeys(
    ["date", "timestamp", "timestamp_ntz", "boolean"], "string"
)
_IMPLICIT_CAST_TYPES |= dict.fromkeys(
    ["tinyint", "smallint", "int", "bigint"], "decimal(38,18)"
)
_DML_PLAN_NODES = {"InsertIntoStatement", "UpdateTable", "DeleteFromTable"}
_READ_KEYWORDS = {
    "select",
    "with",
    "values",
    "table",
    "from",
    "show",
    "describe",
    "explain",
}


@dataclass(frozen=True)
class StatementResult:
    """The result of executing one SQL statement.

    `n_rows` is the number of rows returned or affected, and `table_rows` is the table's row count after execution.
    Queries set `rows` to their result and DML sets `table` to its target. A failure has an `error` and no counts.
    """

    kind: str
    n_rows: int | None = None
    table_rows: int | None = None
    rows: DataFrame | None = None
    error: str | None = None
    table: str | None = None


def ask(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register `tables` as temporary views under their names and run the SQL `query`."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def split_script(script: str) -> list[str]:
    """Split a SQL script into its semicolon-separated statements."""
    statements = re.findall(f"(?:{_QUOTED}|[^;])+", _strip_comments(script), re.DOTALL)
    return [statement for statement in map(str.strip, statements) if statement]


def run_statements(
    warehouse: Warehouse, specs: Sequence[TableSpec], statements: Iterable[str]
) -> list[StatementResult]:
    """Run `statements` in order against the tables in `specs`, committing each change before the next statement.

    A failed statement is logged and has no effect, and execution continues. Primary keys are enforced, but foreign
    keys are not. A statement may treat boolean columns as booleans or as the integers 0 and 1, but not as both.
    """
    # Use an isolated session so these temporary views and the caller's cannot shadow each other.
    isolated = Warehouse(
        fork_session(warehouse.spark), warehouse.root, warehouse.database
    )
    isolated.spark.conf.set("spark.sql.ansi.enabled", "true")
    isolated.spark.conf.set("spark.sql.storeAssignmentPolicy", "ANSI")
    tables = {spec.name.lower(): isolated.table(spec) for spec in specs}
    results = [
        _run_statement(isolated.spark, tables, _strip_comments(statement))
        for statement in statements
    ]
    for table in tables.values():
        if table.catalog_name and warehouse.spark.catalog.tableExists(
            table.catalog_name
        ):
            warehouse.spark.catalog.refreshTable(table.catalog_name)
    return results


def audit_changes(
    warehouse: Warehouse, specs: Sequence[TableSpec], statements: Iterable[str]
) -> DataFrame:
    """Run DML with `run_statements` and profile the target table after each statement, even if it fails.

    Each report row has `status` and `n_rows`, plus the table's row count (`table_rows`), null count (`n_nulls`) and
    total string length (`text_length`). The table metrics are null if the statement has no known target table.
    """
    specs_by_name = {spec.name.lower(): spec for spec in specs}
    report = []
    for statement_no, statement in enumerate(statements, 1):
        (result,) = run_statements(warehouse, specs, [statement])
        spec = specs_by_name.get(result.table)
        metrics = (
            content_sizes(warehouse.read(spec)).first() if spec else (None, None, None)
        )
        report.append(
            (statement_no, "error" if result.error else "ok", result.n_rows, *metrics)
        )
    count_fields = ", ".join(
        f"{name} bigint" for name in ("n_rows", "table_rows", "n_nulls", "text_length")
    )
    return create_small_dataframe(
        warehouse.spark, report, f"statement_no int, status string, {count_fields}"
    )


def build_statement_report(
    spark: SparkSession, results: Iterable[StatementResult]
) -> DataFrame:
    """Return one row per statement, numbered from 1, with its kind, status (ok or error) and row counts."""
    return create_small_dataframe(
        spark,
        [
            (
                statement_no,
                result.kind,
                "error" if result.error else "ok",
                result.n_rows,
                result.table_rows,
            )
            for statement_no, result in enumerate(results, 1)
        ],
        "statement_no int, kind string, status string, n_rows bigint, table_rows bigint",
    )


def flags_as_numbers(rows: DataFrame) -> DataFrame:
    """The View in which boolean columns are 0 and 1, for statements such as `... WHERE is_reserved = 1`."""
    boolean_columns = (name for name, sql_type in rows.dtypes if sql_type == "boolean")
    return rows.withColumns(
        {name: F.col(quoted(name)).cast("tinyint") for name in boolean_columns}
    )


def _run_statement(
    spark: SparkSession, tables: Mapping[str, Table], statement: str
) -> StatementResult:
    keyword, dml = re.match(r"[\s(]*(\w*)", statement)[1].lower(), None
    kind = "select" if keyword in _READ_KEYWORDS else keyword

    def execute(view: View) -> StatementResult:
        for name, table in tables.items():
            # Unlike a bare file scan, a projection is read-only, so writes cannot bypass the Table API.
            view(table.read()).select("*").createOrReplaceTempView(name)
        if dml is None:
            return _read(spark, tables, statement)
        return StatementResult(
            kind, dml.apply(view).count(), dml.table.read().count(), table=dml.name
        )

    try:
        dml = None if kind == "select" else _DmlStatement(spark, tables, statement)
        try:
            return execute(as_stored)
        except AnalysisException as error:
            if not (error.getCondition() or "").startswith("DATATYPE_MISMATCH"):
                raise
        return execute(flags_as_numbers)
    except (PySparkException, Py4JJavaError, ValueError) as error:
        message = _root_cause_message(error)
        logger.warning("Statement %.60r failed: %s", statement, message)
        return StatementResult(kind, error=message, table=dml and dml.name)


def _read(
    spark: SparkSession, tables: Mapping[str, Table], statement: str
) -> StatementResult:
    result = spark.sql(statement)
    # Files do not preserve row order or allow duplicate column names, which a join can produce.
    renamed = result.toDF(*(f"c{index}" for index in range(len(result.columns))))
    materialized = materialize(
        renamed.withColumn("position", F.monotonically_increasing_id())
    )
    rows = materialized.orderBy("position").drop("position").toDF(*result.columns)
    source_names = (
        name.lower() for name in re.findall(r"(?i)\bFROM\s+`?(\w+)", statement)
    )
    source = next((tables[name] for name in source_names if name in tables), None)
    return StatementResult(
        "select", materialized.count(), source and source.read().count(), rows
    )


class _DmlStatement:
    """A parsed INSERT INTO, UPDATE or DELETE FROM statement that targets one of `tables`."""

    def __init__(
        self, spark: SparkSession, tables: Mapping[str, Table], statement: str
    ):
        self._statement = statement
        self._tree = _parse_statement(spark, statement)
        node_name = self._tree.nodeName()
        # Reject table aliases, because Spark would parse the last word of `DELETE FROM seats WHERE` as an alias.
        is_simple_dml = (
            node_name in _DML_PLAN_NODES
            and self._tree.table().nodeName() == "UnresolvedRelation"
        )
        if (
            not is_simple_dml
            or node_name == "InsertIntoStatement"
            and self._tree.overwrite()
        ):
            raise ValueError(
                "Expected a query, or an INSERT INTO, UPDATE or DELETE FROM on one table"
            )
        self.name = self._tree.table().name().lower()
        if self.name not in tables:
            raise ValueError(f"No such table: {self.name}")
        self.table = tables[self.name]

    def apply(self, view: View) -> DataFrame:
        """Execute the statement and return one row per inserted, matched or deleted row."""
        plan, table = self._tree, self.table
        if plan.nodeName() == "InsertIntoStatement":
            return insert_rows(table, self._offered_rows())
        if plan.nodeName() == "DeleteFromTable":
            return delete_rows(table, self._column(plan.condition()), view=view).deleted
        canonical_names = {name.lower(): name for name in table.spec.columns}
        assignment_nodes = (
            plan.assignments().apply(index)
            for index in range(plan.assignments().size())
        )
        parsed = (
            (node.key().nameParts().mkString("."), self._column(node.value()))
            for node in assignment_nodes
        )
        assignments = {
            canonical_names.get(name.lower(), name): value for name, value in parsed
        }
        where = (
            self._column(plan.condition().get())
            if plan.condition().isDefined()
            else "true"
        )
        return update_rows(table, assignments, where, view)

    def _column(self, expression: JavaObject) -> Column:
        return Column(
            self.table.spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(
                expression
            )
        )

    def _offered_rows(self) -> DataFrame:
        """Run the insert against an empty staging table so that Spark applies the column list and default values."""
        spark = self.table.spark
        spec = self.table.spec
        name_span = self._tree.table().origin()
        columns = tuple(
            replace(field, type=_IMPLICIT_CAST_TYPES.get(field.type, field.type))
            for field in spec.fields
        )
        name = f"insert_{uuid.uuid4().hex}"
        staging_table = Table(
            spark,
            scratch_path(spark, "insert"),
            TableSpec(spec.name, columns),
            catalog_name=name,
        )
        staging_table.replace(staging_table.read())
        start = name_span.startIndex().get()
        end = name_span.stopIndex().get() + 1
        try:
            spark.sql(f"{self._statement[:start]} {name} {self._statement[end:]}")
        finally:
            spark.sql(f"DROP TABLE {name}")
        return staging_table.read()


def _parse_statement(spark: SparkSession, statement: str) -> JavaObject:
    """Parse with `spark` active, since casts and arithmetic capture the active session's ANSI mode at parse time."""
    session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        return spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def _root_cause_message(error: Exception) -> str:
    """Return the first line of the root cause, since a failed write only reports a generic task failure."""
    cause = getattr(error, "java_exception", None)
    while cause is not None and cause.getCause() is not None:
        cause = cause.getCause()
    return str(error if cause is None else cause).strip().partition("\n")[0]


def _strip_comments(text: str) -> str:
    return re.sub(
        f"({_QUOTED})|{_COMMENT}", lambda match: match[1] or " ", text, flags=re.DOTALL
    ).strip(" \t\r\n;")
