"""Decompose a wide table into smaller tables and verify that the decomposition is lossless."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import all_not_null, quoted
from seatloom.operators.dependencies import (
    Dependency,
    closure,
    check_dependencies,
    implied_keys,
    minimal_key,
    stack_projections,
)
from seatloom.operators.discovery import discover_minimal_dependencies
from seatloom.operators.relational import (
    HotKeys,
    lookup,
    lookup_null_safe,
    require_columns,
    union_all,
)
from seatloom.scratch import materialize
from seatloom.session import map_concurrently, create_small_dataframe
from seatloom.task_sizes import limit_task_size

logger = logging.getLogger(__name__)

REMAINDER = "remainder"
# Rows are compared in hash buckets. This gives many buckets per task while a bucket ID still fits in two bytes.
N_SHUFFLE_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Part:
    """One table in a schema design: the distinct projection on `columns`, in which `key` should be unique.

    A design lists the root first and every other part after its `parent`. `link` holds the join keys as
    (parent column, child column) pairs.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    parent: str | None = None
    link: tuple[tuple[str, str], ...] = ()


def project(df: DataFrame, design: Sequence[Part]) -> dict[str, DataFrame]:
    """Return the distinct projection of `df` for each part of `design`, keyed by name."""
    require_columns(df, (name for part in design for name in part.columns))
    return {
        part.name: df.select(*map(quoted, part.columns)).distinct() for part in design
    }


def rejoin(tables: Mapping[str, DataFrame], design: Sequence[Part]) -> DataFrame:
    """Join the tables of `design` back together in reverse order, using null-safe many-to-one joins."""
    joined = dict(tables)
    for part in reversed(design[1:]):
        child_df = joined[part.name].withColumns(
            {
                parent_col: F.col(quoted(child_col))
                for parent_col, child_col in part.link
            }
        )
        join_keys = [parent_col for parent_col, _ in part.link]
        joined[part.parent] = lookup_null_safe(joined[part.parent], child_df, join_keys)
    return joined[design[0].name]


def have_same_rows(
    left: DataFrame, right: DataFrame, cluster_by: Sequence[str] = ()
) -> bool:
    """Check whether both tables contain the same set of rows, using a single shuffle.

    Rows with equal `cluster_by` values are co-located in the shuffle, so other values they share compress
    well. Rows with a hot key are still spread across all tasks to avoid skew.
    """
    columns = [quoted(name) for name in left.columns]
    combined = left.select(*columns, F.lit(0).alias("_side")).union(
        right.select(*columns, F.lit(1))
    )
    if cluster_by:
        is_hot = HotKeys(left, cluster_by).is_hot(cluster_by)
        bucket_hash = F.when(is_hot, F.hash(*columns)).otherwise(
            F.hash(*map(quoted, cluster_by))
        )
        combined = combined.withColumn(
            "_lane", F.pmod(bucket_hash, N_SHUFFLE_BUCKETS)
        ).repartition("_lane")
        columns = ["_lane", *columns]
    unmatched = (
        combined.groupBy(*columns)
        .agg((F.min("_side") == F.max("_side")).alias("_alone"))
        .filter("_alone")
    )
    return unmatched.count() == 0


def build_key_report(
    tables: Mapping[str, DataFrame], design: Sequence[Part]
) -> DataFrame:
    """Report the row count, distinct key count and key uniqueness of each table in `design`."""
    counts = union_all(
        tables[part.name].agg(
            F.lit(part.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct(*map(quoted, part.key))).alias("n_keys"),
        )
        for part in design
    )
    return counts.withColumn("key_holds", F.col("n_keys") == F.col("n_rows"))


def design_from_declared(
    df: DataFrame, dependencies: Sequence[Dependency]
) -> list[Part]:
    """Decompose on `dependencies` in the given order, moving only the columns for which each holds in `df`."""
    design = [Part(REMAINDER, tuple(df.columns), tuple(df.columns))]
    for result in check_dependencies(df, dependencies):
        confirmed = Dependency(result.dependency.lhs, result.determined)
        source = next(
            (part for part in design if _moved_columns(part, confirmed)), None
        )
        if source:
            _split_part(design, source, confirmed)
    return design


def design_in_one_pass(
    columns: Sequence[str], key: Sequence[str], dependencies: Sequence[Dependency]
) -> list[Part]:
    """Build a naive design: one table per determinant other than `key`, plus a remainder of `key` and unused columns.

    This common shortcut does not validate the dependencies and also removes determinants from the remainder, so
    it may be lossy. A part whose key is unreachable from the remainder has no `parent`.
    """
    candidate_keys = [
        set(candidate) for candidate in implied_keys(columns, dependencies)
    ]
    moved_by_lhs = defaultdict(set)
    for dep in dependencies:
        if set(dep.lhs) not in candidate_keys:
            moved_by_lhs[dep.lhs].update(dep.rhs)
        elif set(dep.lhs) != set(key):
            moved_by_lhs[dep.lhs].update(set(dep.rhs) - set(key))
    tables = {lhs: rhs.union(lhs) for lhs, rhs in moved_by_lhs.items() if rhs}
    remainder = set(columns).difference(*tables.values()).union(key)

    design = [Part(REMAINDER, tuple(sorted(remainder, key=columns.index)), tuple(key))]
    while tables:
        connected = [part for part in design if part.parent or part.name == REMAINDER]
        parent_links = (
            (lhs, part.name)
            for lhs in tables
            for part in connected
            if set(lhs) <= set(part.columns)
        )
        lhs, parent = next(parent_links, (next(iter(tables)), None))
        part_cols = tuple(sorted(tables.pop(lhs), key=columns.index))
        design.append(
            Part("_".join(["by", *lhs]), part_cols, lhs, parent, tuple(zip(lhs, lhs)))
        )
    return design


def design_bcnf(df: DataFrame) -> list[Part]:
    """Build a lossless Boyce-Codd normal form design from all functional dependencies that hold in `df`.

    Single-column determinants are split on first: they are the least likely to be coincidental, and they leave
    narrow tables in which searching for determinants of any size is cheap.
    """
    design = [Part(REMAINDER, tuple(df.columns), tuple(df.columns))]
    _split_until_bcnf(design, design[0], discover_minimal_dependencies(df, max_lhs=1))
    tables = project(df, design).values()
    discovered = map_concurrently(
        df.sparkSession,
        lambda table: discover_minimal_dependencies(materialize(table)),
        tables,
    )
    for part, dependencies in zip(list(design), discovered):
        _split_until_bcnf(design, part, dependencies)
    return design


def _moved_columns(part: Part, dependency: Dependency) -> set[str]:
    """Return the columns that splitting on `dependency` would move out of `part`."""
    if not set(dependency.lhs) <= set(part.columns):
        return set()
    return set(dependency.rhs) & set(part.columns) - set(dependency.lhs)


def _split_part(
    design: list[Part], source: Part, dependency: Dependency
) -> tuple[Part, Part]:
    """Move the dependent columns from `source` to a new part, updating `design` in place, and return both parts."""
    moved_cols, name = _moved_columns(source, dependency), "_".join(
        ["by", *dependency.lhs]
    )
    if any(part.name == name for part in design):
        name = f"{name}_{len(design)}"
    parent_cols = tuple(column for column in source.columns if column not in moved_cols)
    parent = replace(
        source,
        columns=parent_cols,
        key=source.key if moved_cols.isdisjoint(source.key) else parent_cols,
    )
    child_cols = tuple(
        column
        for column in source.columns
        if column in moved_cols or column in dependency.lhs
    )
    child = Part(
        name,
        child_cols,
        dependency.lhs,
        source.name,
        tuple(zip(dependency.lhs, dependency.lhs)),
    )
    design[design.index(source)] = parent
    design.append(child)
    return parent, child


def _split_until_bcnf(
    design: list[Part], part: Part, dependencies: Sequence[Dependency]
) -> None:
    """Recursively split `part` until every determinant is a superkey, and assign each resulting part a minimal key."""
    implied = (
        Dependency(dep.lhs, tuple(closure(dep.lhs, dependencies)))
        for dep in dependencies
    )
    violations = [
        dep
        for dep in implied
        if _moved_columns(part, dep) and not set(part.columns) <= set(dep.rhs)
    ]
    if violations:
        best_split = min(
            violations, key=lambda dep: (len(dep.lhs), -len(_moved_columns(part, dep)))
        )
        for subpart in _split_part(design, part, best_split):
            _split_until_bcnf(design, subpart, dependencies)
    else:
        design[design.index(part)] = replace(
            part, key=minimal_key(part.key, part.columns, dependencies)
        )


def check_splits(relation: DataFrame, proposals: Mapping[str, Dependency]) -> DataFrame:
    """Count the spurious rows each proposed split would produce, without materializing or joining the tables.

    A proposal moves its `rhs` to a separate table and keeps its `lhs` in both. The join cardinality is the sum
    of left rows times right rows over all join key values. It can overflow a bigint, so it is a decimal.
    """
    projections = [
        {"shared": split.lhs, "own": side_cols}
        for split in proposals.values()
        for side_cols in (
            split.rhs,
            [name for name in relation.columns if name not in split.lhs + split.rhs],
        )
    ]
    is_left = F.col("no") % 2 == 0
    n_pairs = F.col("n_left").cast("decimal(19, 0)") * F.col("n_right")
    sizes = (
        stack_projections(relation, projections)
        .groupBy("no", "shared", "own")
        .agg(F.count_if(is_left).alias("n"))
        .groupBy(F.shiftright("no", 1).alias("proposal"), "shared")
        .agg(
            F.count_if(is_left).alias("n_left"),
            F.count_if(~is_left).alias("n_right"),
            F.sum("n").alias("n"),
        )
        .groupBy("proposal")
        .agg(F.sum("n_left"), F.sum("n_right"), F.sum(n_pairs), F.sum("n"))
    )
    with limit_task_size(relation):
        counts_by_proposal = {index: counts for index, *counts in sizes.collect()}

    def build_report_row(index: int, name: str) -> tuple:
        n_left, n_right, n_joined, n_rows = map(
            int, counts_by_proposal.get(index, (0, 0, 0, 0))
        )
        return name, n_left, n_right, n_joined, n_joined - n_rows, n_joined == n_rows

    return create_small_dataframe(
        relation.sparkSession,
        [build_report_row(index, name) for index, name in enumerate(proposals)],
        "proposal string, n_left bigint, n_right bigint, "
        "n_joined decimal(38, 0), n_spurious decimal(38, 0), lossless boolean",
    )


def downcast_sizes(report: DataFrame) -> DataFrame:
    """Cast the sizes in a `check_splits` report to bigint if they all fit; otherwise keep the exact decimals."""
    size_cols = ["n_joined", "n_spurious"]
    if report.filter(F.isnull(F.col("n_joined").try_cast("bigint"))).isEmpty():
        return report.withColumns(
            {name: F.col(name).cast("bigint") for name in size_cols}
        )
    logger.warning(
        "A join size exceeds the bigint range, so %s are decimals",
        " and ".join(size_cols),
    )
    return report


def resolve_by_majority(relation: DataFrame, dependency: Dependency) -> DataFrame:
    """Enforce `dependency` by majority vote, returning the most frequent `rhs` for each `lhs` value without nulls.

    Ties go to the smallest `rhs`. Adds `n_versions` (distinct `rhs` values) and `n_outvoted` (rows with another `rhs`).
    """
    require_columns(relation, dependency.lhs + dependency.rhs)
    lhs, rhs = (
        [quoted(name) for name in side] for side in (dependency.lhs, dependency.rhs)
    )
    votes = (
        relation.filter(all_not_null(dependency.lhs))
        .groupBy(*lhs, *rhs)
        .agg(F.count("*").alias("_votes"))
    )
    resolved = votes.groupBy(*lhs).agg(
        F.min(F.struct(-F.col("_votes"), F.struct(*rhs).alias("version"))).alias(
            "_winner"
        ),
        F.count("*").alias("n_versions"),
        (F.sum("_votes") - F.max("_votes")).alias("n_outvoted"),
    )
    return resolved.select(*lhs, "_winner.version.*", "n_versions", "n_outvoted")


def find_minority_rows(
    relation: DataFrame, resolved: DataFrame, dependency: Dependency
) -> DataFrame:
    """Return the rows of `relation` whose `rhs` differs from the value chosen by `resolve_by_majority`."""
    rhs_struct = F.struct(*map(quoted, dependency.rhs))
    conflicts = resolved.filter("n_versions > 1").select(
        *map(quoted, dependency.lhs), rhs_struct.alias("_winner")
    )
    minority_rows = lookup(relation, conflicts, dependency.lhs).filter(
        rhs_struct != F.col("_winner")
    )
    return minority_rows.select(*map(quoted, relation.columns))
