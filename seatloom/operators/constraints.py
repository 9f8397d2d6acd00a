"""Checks for constraints that databases enforce on write but files cannot: unique, not-null and foreign key."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import all_not_null, quoted
from seatloom.operators.dependencies import as_delimited_text
from seatloom.operators.relational import (
    lookup,
    lookup_null_safe,
    require_columns,
    union_all,
)
from seatloom.operators.screening import BloomFilter
from seatloom.schema import TableSpec
from seatloom.scratch import materialize
from seatloom.session import map_concurrently, create_small_dataframe

_REFERENCE_REPORT_SCHEMA = """
    child_table string, child_column string, parent_table string, parent_column string,
    n_values bigint, n_missing bigint, n_orphan_rows bigint, coverage double, verdict string
"""


@dataclass(frozen=True)
class Rule:
    """A constraint that `columns` of `table` are non-null and, if `unique` is set, form a unique key."""

    table: str
    name: str
    columns: Sequence[str]
    unique: bool = True


def check_rules(tables: Mapping[str, DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """Return one row per rule with counts of rows with nulls, duplicate keys and extra rows, and a `passes` flag."""
    report = union_all(_check_rule(tables[rule.table], rule) for rule in rules).fillna(
        0
    )
    return report.withColumn(
        "passes", F.col("n_null_rows") + F.col("n_repeated_keys") == 0
    )


def _check_rule(df: DataFrame, rule: Rule) -> DataFrame:
    require_columns(df, rule.columns)
    is_non_null = all_not_null(rule.columns).alias("_filled")
    groups = df.groupBy(is_non_null, *(rule.columns if rule.unique else ())).agg(
        F.count("*").alias("_n")
    )
    is_duplicate = F.col("_filled") & (F.col("_n") > 1) & rule.unique
    return groups.agg(
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.name).alias("rule_name"),
        F.sum(F.when(~F.col("_filled"), F.col("_n"))).alias("n_null_rows"),
        F.count_if(is_duplicate).alias("n_repeated_keys"),
        F.sum(F.when(is_duplicate, F.col("_n") - 1)).alias("n_extra_rows"),
    )


def find_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Iterable[tuple[TableSpec, TableSpec]]
) -> DataFrame:
    """Return one row per child row and foreign key with no matching parent. Null foreign keys are ignored."""

    def check_foreign_key(child: TableSpec, parent: TableSpec) -> DataFrame:
        references = (
            tables[child.name]
            .select(child.key, parent.key)
            .filter(F.isnotnull(parent.key))
        )
        return lookup(
            references,
            tables[parent.name].select(parent.key),
            [parent.key],
            "left_anti",
        ).select(
            F.lit(child.name).alias("table_name"),
            F.col(child.key).alias("row_id"),
            F.lit(parent.key).alias("column_name"),
            F.col(parent.key).alias("missing_id"),
        )

    return union_all(check_foreign_key(child, parent) for child, parent in foreign_keys)


def find_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Find rows that match a row with a lower `key` on all other columns, reporting `original_id` and `n_copies`.

    A first pass over row hashes filters out unique rows, so only candidate duplicates are shuffled with all their
    columns and compared by value.
    """
    value_cols = [name for name in df.columns if name != key]
    hashed = df.withColumn("_hash", F.xxhash64(*value_cols))
    duplicate_hashes = materialize(hashed.groupBy("_hash").count().filter("count > 1"))
    prefiltered = BloomFilter(duplicate_hashes, "_hash").thin(hashed)
    candidates = materialize(
        lookup(prefiltered, duplicate_hashes, ["_hash"], "left_semi")
    )
    groups = candidates.groupBy(*value_cols).agg(
        F.min(key).alias("original_id"), F.count("*").alias("n_copies")
    )
    duplicates = lookup_null_safe(candidates, groups, value_cols).filter(
        F.col(key) > F.col("original_id")
    )
    return duplicates.select(key, "original_id", "n_copies")


def discover_references(
    tables: Mapping[str, DataFrame], tolerance_percent: int = 1
) -> DataFrame:
    """Discover foreign keys by testing every column against each key of the same type in another table.

    A key is a non-empty, non-null, unique column. Reports the child's distinct values, the values missing from the
    key, the orphan rows, and the fraction of key values referenced. The `verdict` is empty, exact, near (orphan rows
    within the tolerance) or none. All pairs are evaluated together: values are counted per column before the
    shuffle, then joined to the key columns that contain them.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [
        (table, name, sql_type)
        for table, df in tables.items()
        for name, sql_type in df.dtypes
    ]

    def find_non_null_columns(table: str) -> set[tuple[str, str]]:
        names = tables[table].columns
        n_rows, *non_null_counts = (
            tables[table]
            .agg(F.count("*"), *(F.count(quoted(name)) for name in names))
            .first()
        )
        return {
            (table, name)
            for name, count in zip(names, non_null_counts)
            if count == n_rows > 0
        }

    def are_comparable(left: int, right: int) -> bool:
        return (
            columns[left][0] != columns[right][0]
            and columns[left][2] == columns[right][2]
        )

    non_null_cols = set().union(*map_concurrently(spark, find_non_null_columns, tables))
    pairs = [
        pair for pair in permutations(range(len(columns)), 2) if are_comparable(*pair)
    ]
    pairs = [
        (child, parent)
        for child, parent in pairs
        if columns[parent][:2] in non_null_cols
    ]
    column_indices = sorted(set().union(*pairs))
    if not column_indices:
        return create_small_dataframe(spark, [], _REFERENCE_REPORT_SCHEMA)

    def select_values(index: int) -> DataFrame:
        table, name, _ = columns[index]
        return as_delimited_text(
            tables[table].select(quoted(name)).filter(F.isnotnull(quoted(name)))
        ).toDF("value")

    stacked = union_all(
        select_values(index).withColumn("column", F.lit(index))
        for index in column_indices
    )
    value_counts = materialize(
        stacked.groupBy("column", "value").agg(F.count("*").alias("n"))
    )
    stats = {
        index: counts
        for index, *counts in value_counts.groupBy("column")
        .agg(F.count("*"), F.sum("n"))
        .collect()
    }
    keys = {parent for _, parent in pairs if len(set(stats[parent])) == 1}
    key_values = value_counts.filter(
        F.col("column").isin(*keys) if keys else F.lit(False)
    ).toDF("parent", "value", "once")
    matches = (
        value_counts.join(key_values, "value")
        .groupBy("column", "parent")
        .agg(F.count("*"), F.sum("n"))
    )
    matches = {(child, parent): counts for child, parent, *counts in matches.collect()}

    def build_report_row(child: int, parent: int) -> tuple:
        (n_values, n_rows), (n_matched, n_matched_rows) = stats.get(
            child, (0, 0)
        ), matches.get((child, parent), (0, 0))
        n_orphans = n_rows - n_matched_rows
        within_tolerance = 100 * n_orphans <= tolerance_percent * n_rows
        verdicts = {
            "empty": not n_values,
            "exact": not n_orphans,
            "near": within_tolerance,
        }
        verdict = next((name for name, applies in verdicts.items() if applies), "none")
        metrics = (
            n_values,
            n_values - n_matched,
            n_orphans,
            n_matched / stats[parent][0],
        )
        return *columns[child][:2], *columns[parent][:2], *metrics, verdict

    return create_small_dataframe(
        spark,
        [build_report_row(*pair) for pair in pairs if pair[1] in keys],
        _REFERENCE_REPORT_SCHEMA,
    )
