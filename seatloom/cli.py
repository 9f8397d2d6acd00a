"""Airline booking, seat allocation and table normalization on Apache Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from seatloom.operators import decomposition, dependencies, discovery, profiling
from seatloom.operators.dependencies import Dependency
from seatloom.plans import (
    booking_job,
    normalization_job,
    repair_job,
    restructuring,
    sql,
)
from seatloom.queries.catalog import all_queries
from seatloom.scratch import materialize, release_scratch
from seatloom.session import build_session
from seatloom.sources.csv_files import read_with_header
from seatloom.sources.partitioned import Partitioning
from seatloom.sources.tables import infer_table_spec
from seatloom.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("seatloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        return args.run(spark, args)
    finally:
        release_scratch(spark)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
    return 0


def _run_book(spark: SparkSession, args: argparse.Namespace) -> int:
    job = (
        booking_job.book_and_normalize
        if args.normalize
        else booking_job.run_booking_job
    )
    warehouse = job(
        spark,
        args.workbooks,
        args.airports,
        args.warehouse,
        args.database,
        overwrite=args.overwrite,
    )
    _show_table_sizes(warehouse, args)
    return 0


def _run_normalize(spark: SparkSession, args: argparse.Namespace) -> int:
    job = normalization_job.run_normalization_job
    _show_table_sizes(
        job(spark, args.data_dir, args.warehouse, args.database, args.overwrite), args
    )
    return 0


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> int:
    _show_table_sizes(
        repair_job.run_repair_job(spark, args.data_dir, args.warehouse, args.database),
        args,
    )
    return 0


def _run_partition(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse, args.database)
    specs = {spec.name: spec for spec in warehouse.stored_specs()}
    for spec in map(specs.__getitem__, args.tables):
        warehouse.store_partitioned(
            spec, warehouse.read(spec), args.by_month and Partitioning(args.by_month)
        )
    return 0


def _run_analyze(spark: SparkSession, args: argparse.Namespace) -> int:
    source_df = (
        read_with_header(spark, args.table)
        if args.csv
        else spark.read.parquet(args.table)
    )
    relation = materialize(dependencies.as_relation(source_df))
    _show("Columns", profiling.profile(source_df), args)
    if args.dependencies:
        declared_deps = [
            Dependency.of(text) for text in args.dependencies.split(";") if text.strip()
        ]
        _show("Dependencies", dependencies.validate(relation, declared_deps), args)
        _show(
            "Closures",
            dependencies.compare_closures(relation, declared_deps).filter(
                "declared OR in_data"
            ),
            args,
        )
        _show(
            "Candidate keys",
            dependencies.verify_implied_keys(relation, declared_deps),
            args,
        )
        key = args.key or dependencies.implied_keys(relation.columns, declared_deps)[0]
        _show(
            "Partial dependencies",
            dependencies.partial_dependencies(relation, key, declared_deps),
            args,
        )
        _show(
            "Transitive dependencies",
            dependencies.transitive_dependencies(relation, key, declared_deps),
            args,
        )
        _show(
            "Normal forms",
            dependencies.normal_forms(relation, key, declared_deps),
            args,
        )
        non_key_deps = dependencies.non_key_dependencies(
            relation.columns, declared_deps
        )
        design = decomposition.design_from_declared(relation, non_key_deps)
    else:
        print(
            "Candidate keys:",
            "; ".join(
                ", ".join(key) for key in discovery.discover_candidate_keys(relation)
            ),
        )
        design = decomposition.design_bcnf(relation)
    for table in design:
        print(f"{table.name}({', '.join(table.columns)})")
    if not args.warehouse:
        return 0
    warehouse = Warehouse(spark, args.warehouse, args.database)
    stored_design = restructuring.store_design(warehouse, relation, design)
    for name, df in stored_design.tables.items():
        print(
            *warehouse.table(infer_table_spec(name, df)).create_statements(),
            sep=";\n",
            end=";\n",
        )
    return 0 if stored_design.lossless else 1


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse, args.database)
    statements = sql.split_script(
        args.script.read_text() if args.script else sys.stdin.read()
    )
    results = sql.run_statements(warehouse, warehouse.stored_specs(), statements)
    for statement, result in zip(statements, results):
        if result.rows is not None:
            _show(statement, result.rows, args)
    _show("Statements", sql.build_statement_report(spark, results), args)
    return 1 if any(result.error for result in results) else 0


def _show(title: str, df: DataFrame, args: argparse.Namespace) -> None:
    print(title)
    df.show(args.show, truncate=False)


def _show_table_sizes(warehouse: Warehouse, args: argparse.Namespace) -> None:
    counts_df = profiling.row_counts(
        {spec.name: warehouse.read(spec) for spec in warehouse.stored_specs()}
    )
    _show(warehouse.root, counts_df.select("table_name", "n_rows"), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seatloom", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print per result"
    )
    parser.add_argument(
        "--database",
        help="also declare the tables that are written in this catalog database",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    query = commands.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir", help="a folder of <table>.parquet, or a warehouse")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    query.set_defaults(run=_run_query)

    book = commands.add_parser(
        "book", help="turn XML workbooks into bookings, flights, seats and check-ins"
    )
    book.add_argument("workbooks", help="a workbook, or a folder of them")
    book.add_argument("warehouse", help="the folder for the tables")
    book.add_argument("--airports", help="a text file with one airport code per line")
    book.add_argument(
        "--normalize", action="store_true", help="run the normalization job afterwards"
    )
    book.add_argument(
        "--overwrite",
        action="store_true",
        help="read the workbooks again and rebuild finished tables",
    )
    book.set_defaults(run=_run_book)

    normalize = commands.add_parser(
        "normalize", help="export the wide table and split it into four tables"
    )
    normalize.add_argument(
        "data_dir", help="a folder of <table>.parquet, or a warehouse"
    )
    normalize.add_argument("warehouse", help="the folder for the exports and tables")
    normalize.add_argument(
        "--overwrite", action="store_true", help="rebuild finished exports and tables"
    )
    normalize.set_defaults(run=_run_normalize)

    repair = commands.add_parser(
        "repair", help="turn a damaged dump into tables whose keys and references hold"
    )
    repair.add_argument("data_dir", help="a folder of <table>.parquet, or a warehouse")
    repair.add_argument(
        "warehouse", help="the folder for the repaired tables and the rows set aside"
    )
    repair.set_defaults(run=_run_repair)

    partition = commands.add_parser(
        "partition", help="store tables so that a change rewrites only what it touches"
    )
    partition.add_argument("warehouse")
    partition.add_argument("tables", nargs="+", metavar="table")
    partition.add_argument(
        "--by-month",
        metavar="COLUMN",
        help="by the month of this date, not in hashed buckets",
    )
    partition.set_defaults(run=_run_partition)

    analyze = commands.add_parser(
        "analyze", help="find the keys and normal forms of any table, and decompose it"
    )
    analyze.add_argument("table", help="a Parquet file or folder")
    analyze.add_argument(
        "--csv", action="store_true", help="the table is CSV with a header"
    )
    analyze.add_argument(
        "--dependencies",
        help="such as 'a, b -> c; c -> d'; discovered from the rows if omitted",
    )
    analyze.add_argument(
        "--key", nargs="+", metavar="COLUMN", help="the primary key; derived if omitted"
    )
    analyze.add_argument(
        "--warehouse", help="store the decomposed tables in this folder"
    )
    analyze.set_defaults(run=_run_analyze)

    script = commands.add_parser(
        "sql", help="run SELECT, INSERT, UPDATE and DELETE statements on a warehouse"
    )
    script.add_argument("warehouse")
    script.add_argument(
        "script",
        nargs="?",
        type=Path,
        help="a file of statements; standard input if omitted",
    )
    script.set_defaults(run=_sql)
    return parser
