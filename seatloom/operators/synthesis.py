"""Third normal form (3NF) synthesis, and dependency-preservation and lossless-join checks for any schema design.

Synthesis follows Bernstein, "Synthesizing third normal form relations from functional dependencies" (1976), but starts
from the dependencies that hold in the data. As in GROUP BY, nulls are equal and strings are compared exactly.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import quoted
from seatloom.operators.decomposition import REMAINDER, Part
from seatloom.operators.dependencies import (
    Dependency,
    closure,
    check_dependencies,
    group_by_determinant,
    minimal_key,
    stack_dependencies,
)
from seatloom.operators.discovery import prune_candidates
from seatloom.operators.relational import lookup_null_safe, skew_join, require_columns
from seatloom.scratch import materialize
from seatloom.session import map_concurrently, create_small_dataframe
from seatloom.task_sizes import limit_task_size

type Design = Sequence[Sequence[str]]

_WEIGHT = "_weight"
_REVIEW_SCHEMA = "design string, lhs string, attribute string, status string, n_bad_groups bigint, n_spurious decimal(38, 0)"


def discover_minimal_cover(
    rows: DataFrame, determinants: Iterable[Sequence[str]]
) -> list[Dependency]:
    """Return a `minimal_cover` of the dependencies that hold in `rows` for the given `determinants`.

    An initial scan prunes columns that adjacent rows already disprove, so the exact check shuffles only the rest.
    """
    candidates = [
        Dependency(tuple(lhs), tuple(name for name in rows.columns if name not in lhs))
        for lhs in determinants
    ]
    results = check_dependencies(rows, prune_candidates(rows, candidates))
    return minimal_cover(
        [Dependency(result.dependency.lhs, result.determined) for result in results]
    )


def minimal_cover(dependencies: Iterable[Dependency]) -> list[Dependency]:
    """Return equivalent, non-redundant dependencies with one right-hand column each. Later ones are dropped first."""
    cover = [Dependency(dep.lhs, (name,)) for dep in dependencies for name in dep.rhs]
    for i in reversed(range(len(cover))):
        cover[i] = Dependency(
            minimal_key(cover[i].lhs, cover[i].rhs, cover), cover[i].rhs
        )
    for i in reversed(range(len(cover))):
        if closure(cover[i].lhs, cover[:i] + cover[i + 1 :]).issuperset(cover[i].rhs):
            del cover[i]
    return cover


def design_3nf(columns: Sequence[str], cover: Sequence[Dependency]) -> list[Part]:
    """Synthesize a 3NF design: one table per determinant in `cover`, plus a key table if needed, minus subsumed tables.

    The first part determines all `columns`. The parts need not form a tree, so none has a parent.
    """

    def sort_columns(names: Iterable[str]) -> tuple[str, ...]:
        return tuple(sorted(names, key=columns.index))

    columns_by_key = defaultdict(set)
    for dep in cover:
        columns_by_key[sort_columns(dep.lhs)].update(dep.lhs, dep.rhs)
    parts = [
        Part("_".join(["by", *key]), sort_columns(names), key)
        for key, names in columns_by_key.items()
    ]
    if not any(closure(part.columns, cover).issuperset(columns) for part in parts):
        key = minimal_key(columns, columns, cover)
        parts.append(Part(REMAINDER, key, key))
    design = []
    for part in sorted(parts, key=lambda part: -len(part.columns)):
        if not any(set(part.columns) <= set(existing.columns) for existing in design):
            design.append(part)
    return sorted(design, key=lambda part: -len(closure(part.columns, cover)))


def group_dependencies_by_part(
    design: Sequence[Part], cover: Iterable[Dependency]
) -> dict[Part, list[Dependency]]:
    """Assign each dependency to the first part containing all its columns, merging those with the same determinant."""
    deps_by_part = defaultdict(lambda: defaultdict(tuple))
    for dep in cover:
        containing_part = next(
            part for part in design if {*dep.lhs, *dep.rhs} <= set(part.columns)
        )
        deps_by_part[containing_part][dep.lhs] += dep.rhs
    return {
        part: [Dependency(*sides) for sides in rhs_by_lhs.items()]
        for part, rhs_by_lhs in deps_by_part.items()
    }


def rejoin_by_cover(
    tables: Mapping[str, DataFrame], design: Sequence[Part], cover: Sequence[Dependency]
) -> DataFrame:
    """Natural-join the tables from `design_3nf`, ordered so that every join is many-to-one.

    Columns are added by following the dependencies. Any table that contributed only some of its columns is then
    joined again to filter the result.
    """
    joined, filter_parts = tables[design[0].name], list(design[1:])
    steps = [
        (part, dep)
        for part, deps in group_dependencies_by_part(design, cover).items()
        for dep in deps
    ]

    def is_ready(dep: Dependency) -> bool:
        return set(dep.lhs) <= set(joined.columns) and not set(dep.rhs) <= set(
            joined.columns
        )

    while step := next((step for step in steps if is_ready(step[1])), None):
        part, dep = step
        lookup_df = tables[part.name]
        if set(part.key) <= set(joined.columns):
            filter_parts.remove(part)
        else:
            lookup_df = lookup_df.select(*map(quoted, dep.lhs + dep.rhs)).distinct()
        joined = lookup_null_safe(
            joined,
            lookup_df,
            [name for name in lookup_df.columns if name in joined.columns],
        )
    for part in filter_parts:
        joined = lookup_null_safe(joined, tables[part.name], part.columns)
    return joined


def review_designs(
    rows: DataFrame, dependencies: Sequence[Dependency], designs: Mapping[str, Design]
) -> DataFrame:
    """Report whether each design, given as one column list per table, preserves what `dependencies` imply.

    Per determinant and attribute, `status` is direct if one table contains both, implied if it follows from
    dependencies enforceable within single tables, and otherwise lost. `n_bad_groups` counts the determinant values
    that violate it in `rows`, and `n_spurious` the spurious rows that joining the design's tables would produce.
    Raises ValueError for an unknown column.
    """
    require_columns(rows, (name for dep in dependencies for name in dep.lhs + dep.rhs))
    require_columns(
        rows,
        (name for design in designs.values() for table in design for name in table),
    )
    rhs_by_lhs = {
        dep.lhs: closure(dep.lhs, dependencies) - set(dep.lhs) for dep in dependencies
    }
    implied_deps = [
        Dependency(lhs, tuple(sorted(rhs, key=rows.columns.index)))
        for lhs, rhs in rhs_by_lhs.items()
        if rhs
    ]
    n_violations = _count_violating_groups(rows, implied_deps)

    def materialize_projection(columns: frozenset[str]) -> DataFrame:
        return materialize(
            rows.select(
                *(quoted(name) for name in rows.columns if name in columns)
            ).distinct()
        )

    spark = rows.sparkSession
    column_sets = list(
        {frozenset(table) for design in designs.values() for table in design}
    )
    design_cols = {name: frozenset().union(*design) for name, design in designs.items()}
    with limit_task_size(rows):
        tables = dict(
            zip(
                column_sets,
                map_concurrently(spark, materialize_projection, column_sets),
            )
        )
        n_expected = {
            cols: rows.select(*map(quoted, cols)).distinct().count()
            for cols in set(design_cols.values())
        }
        sizes = map_concurrently(
            spark,
            lambda design: join_size([tables[frozenset(t)] for t in design]),
            designs.values(),
        )

    def get_status(design: Design, lhs: Sequence[str], attribute: str) -> str:
        if any({*lhs, attribute} <= set(table) for table in design):
            return "direct"
        return (
            "implied"
            if attribute in enforced_closure(lhs, dependencies, design)
            else "lost"
        )

    report = [
        (
            name,
            dep.label,
            attribute,
            get_status(design, dep.lhs, attribute),
            n_violations[i, j],
            size - n_expected[design_cols[name]],
        )
        for (name, design), size in zip(designs.items(), sizes)
        for i, dep in enumerate(implied_deps)
        for j, attribute in enumerate(dep.rhs)
    ]
    return create_small_dataframe(spark, report, _REVIEW_SCHEMA)


def enforced_closure(
    columns: Iterable[str], dependencies: Sequence[Dependency], design: Design
) -> frozenset[str]:
    """Return the closure of `columns` under the projections of `dependencies` onto the tables of `design`."""
    current = frozenset(columns)
    expanded = current.union(
        *(
            closure(current.intersection(table), dependencies).intersection(table)
            for table in design
        )
    )
    return (
        current
        if expanded == current
        else enforced_closure(expanded, dependencies, design)
    )


def join_size(tables: Sequence[DataFrame]) -> int:
    """Count the rows in the null-safe natural join of `tables`, treating disconnected tables as a cross join.

    The full join is never computed. Each table is aggregated to counts over its shared columns and merged into a table
    that contains all of them. Only tables that form a cycle are joined many-to-many, and only as aggregated counts.
    """
    weighted = [
        table.withColumn(_WEIGHT, F.lit(1).cast("decimal(38, 0)")) for table in tables
    ]

    def get_shared_columns(i: int, other_indices: Iterable[int]) -> list[str]:
        other_cols = {
            name for j in other_indices if j != i for name in weighted[j].columns
        } - {_WEIGHT}
        return [name for name in weighted[i].columns if name in other_cols]

    def sum_weights(i: int) -> DataFrame:
        return (
            weighted[i]
            .groupBy(*map(quoted, get_shared_columns(i, range(len(weighted)))))
            .agg(F.sum(_WEIGHT).alias(_WEIGHT))
        )

    while pairs := [
        (src, dst)
        for src, dst in permutations(range(len(weighted)), 2)
        if get_shared_columns(src, [dst])
    ]:
        src, dst = min(
            pairs,
            key=lambda pair: len(sum_weights(pair[0]).columns)
            - len(get_shared_columns(pair[0], pair)),
        )
        key = get_shared_columns(src, [dst])
        key_struct = F.struct(*map(quoted, key))
        src_counts = (
            sum_weights(src)
            .withColumn("_key", key_struct)
            .drop(*key)
            .withColumnRenamed(_WEIGHT, "_factor")
        )
        joined = skew_join(
            materialize(sum_weights(dst)).withColumn("_key", key_struct),
            materialize(src_counts),
            ["_key"],
        )
        weighted[dst] = joined.withColumn(
            _WEIGHT, F.col(_WEIGHT) * F.col("_factor")
        ).drop("_key", "_factor")
        del weighted[src]
    return math.prod(int(sum_weights(i).first()[0] or 0) for i in range(len(weighted)))


def _count_violating_groups(
    rows: DataFrame, dependencies: Sequence[Dependency]
) -> dict[tuple[int, int], int]:
    """Count determinant values that map to multiple values, keyed by (dependency index, right-hand column index)."""
    if not dependencies:
        return {}
    violations = group_by_determinant(stack_dependencies(rows, dependencies)).select(
        "no", F.explode("varying")
    )
    with limit_task_size(rows):
        return defaultdict(
            int,
            {
                (i, j): n
                for i, j, n in violations.groupBy("no", "col").count().collect()
            },
        )
