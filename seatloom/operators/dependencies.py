"""Validate declared functional dependencies and normal forms against the data in any table.

Nulls compare equal, as in a GROUP BY, and strings are compared exactly. Counts assume a relation, i.e. a table
without duplicate rows; use `as_relation` to deduplicate. All dependencies are checked in one scan and one
shuffle, and partial aggregation reduces large groups before that shuffle. For large tables, left-hand side
(LHS) values are counted first so that singleton groups can be pruned.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, MapType, StructField

from seatloom.functions.columns import quoted
from seatloom.operators.relational import (
    fits_broadcast,
    require_columns,
    ensure_min_partitions,
)
from seatloom.operators.screening import BloomFilter
from seatloom.scratch import materialize, observe_metrics
from seatloom.session import create_small_dataframe
from seatloom.task_sizes import limit_task_size, required_partitions


@dataclass(frozen=True)
class Dependency:
    """A functional dependency: rows that agree on the `lhs` columns also agree on the `rhs` columns."""

    lhs: tuple[str, ...]
    rhs: tuple[str, ...] = ()

    @classmethod
    def of(cls, notation: str) -> "Dependency":
        """Parse a dependency of the form `a, b -> c, d`."""
        sides = [
            tuple(map(str.strip, side.split(","))) for side in notation.split("->")
        ]
        if len(sides) != 2 or not all(map(all, sides)):
            raise ValueError(
                f"Expected a dependency such as 'a, b -> c', got {notation!r}"
            )
        return cls(*sides)

    @property
    def label(self) -> str:
        return ",".join(self.lhs)


@dataclass(frozen=True)
class DependencyResult:
    """The result of checking a dependency. Each distinct LHS value is a group; bad groups violate the dependency."""

    dependency: Dependency
    determined: tuple[str, ...]
    n_rows: int = 0
    n_groups: int = 0
    max_group_rows: int = 0
    n_bad_groups: int = 0
    n_bad_rows: int = 0


def as_relation(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. Map columns, which Spark cannot compare, are converted to sorted arrays of entries."""
    map_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, MapType)
    ]
    comparable = rows.withColumns(
        {name: F.sort_array(F.map_entries(quoted(name))) for name in map_columns}
    )
    return comparable.distinct()


def closure(
    columns: Iterable[str], dependencies: Sequence[Dependency]
) -> frozenset[str]:
    """Return the attribute closure of `columns` under `dependencies`."""
    known = frozenset(columns)
    implied = known.union(*(fd.rhs for fd in dependencies if known.issuperset(fd.lhs)))
    return known if implied == known else closure(implied, dependencies)


def non_key_dependencies(
    columns: Sequence[str], dependencies: Sequence[Dependency]
) -> list[Dependency]:
    """Return the dependencies whose LHS is not a superkey of `columns`; these are the ones to decompose on."""
    return [
        fd
        for fd in dependencies
        if not closure(fd.lhs, dependencies).issuperset(columns)
    ]


def minimal_key(
    superkey: Sequence[str], columns: Sequence[str], dependencies: Sequence[Dependency]
) -> tuple[str, ...]:
    """Reduce `superkey` to a minimal key of `columns` by dropping redundant columns, from last to first."""
    key = tuple(superkey)
    for column in reversed(superkey):
        reduced_key = tuple(name for name in key if name != column)
        if closure(reduced_key, dependencies).issuperset(columns):
            key = reduced_key
    return key


def implied_keys(
    columns: Sequence[str], dependencies: Sequence[Dependency]
) -> list[tuple[str, ...]]:
    """Return all candidate keys implied by `dependencies` alone.

    Every key can be reached by replacing a dependency's RHS with its LHS in a known key, so there is no need to
    enumerate subsets (Lucchesi and Osborn, "Candidate keys for relations", 1978).
    """
    keys = [minimal_key(columns, columns, dependencies)]
    for key in keys:
        for fd in dependencies:
            superkey = [
                name
                for name in columns
                if name in fd.lhs or (name in key and name not in fd.rhs)
            ]
            if not any(set(known_key).issubset(superkey) for known_key in keys):
                keys.append(minimal_key(superkey, columns, dependencies))
    return keys


def as_delimited_text(rows: DataFrame, null_is_value: bool = True) -> DataFrame:
    """Encode the columns as strings `c0`, `c1`, ... that can be concatenated without ambiguity.

    Values are length-prefixed. Nulls are encoded as a dash if `null_is_value` is set, and stay null otherwise.
    """

    def encode_column(index: int, field: StructField) -> str:
        column = quoted(field.name)
        text = (
            f"string({column})"
            if isinstance(field.dataType, AtomicType)
            else f"to_json(array({column}))"
        )
        return f"coalesce(concat(octet_length({text}), ':', {text}), IF({null_is_value}, '-', NULL)) AS c{index}"

    return rows.selectExpr(
        *(encode_column(index, field) for index, field in enumerate(rows.schema))
    )


def stack_projections(
    rows: DataFrame,
    projections: Sequence[dict[str, Sequence[str]]],
    null_is_value: bool = True,
) -> DataFrame:
    """Emit each row once per projection, with its zero-based index `no`, so one aggregation covers them all.

    A projection maps output names to lists of columns. Each list is encoded as one string, and two strings are
    equal if and only if all their values are. If `null_is_value` is false, any null makes the whole string null.
    Run downstream queries inside `limit_task_size`.
    """
    referenced = dict.fromkeys(
        name for spec in projections for columns in spec.values() for name in columns
    )
    require_columns(rows, referenced)
    rows = rows.select(*map(quoted, referenced))
    widths = {
        alias: max(len(spec[alias]) for spec in projections) for alias in projections[0]
    }

    # Encode projections as rows of column indices rather than expressions, so the generated code stays small enough
    # for the JVM to compile for any number of projections. The index after the last column holds an empty string.
    def build_index_struct(index: int, spec: dict[str, Sequence[str]]) -> str:
        fields = (
            f"{rows.columns.index(name) if name else len(rows.columns)} AS {alias}_{i}"
            for alias, width in widths.items()
            for i, name in zip_longest(range(width), spec[alias])
        )
        return f"struct({', '.join([f'{index} AS no', *fields])})"

    index_structs = ", ".join(
        build_index_struct(index, spec) for index, spec in enumerate(projections)
    )
    concat_exprs = (
        f"concat({', '.join(f'get(cells, {alias}_{i})' for i in range(width))}) AS {alias}"
        for alias, width in widths.items()
    )
    rows = ensure_min_partitions(
        rows, required_partitions(rows, copies=len(projections))
    )
    cells = as_delimited_text(rows, null_is_value).selectExpr("array(*, '') AS cells")
    return cells.selectExpr("cells", f"inline(array({index_structs}))").selectExpr(
        "no", *concat_exprs
    )


def stack_dependencies(
    rows: DataFrame, dependencies: Sequence[Dependency]
) -> DataFrame:
    """Apply `stack_projections` with each LHS as `key` and its RHS columns as `v0`, `v1` and so on."""
    width = max(len(fd.rhs) for fd in dependencies)
    return stack_projections(
        rows,
        [
            {"key": fd.lhs} | {f"v{i}": fd.rhs[i : i + 1] for i in range(width)}
            for fd in dependencies
        ],
    )


def group_by_determinant(stacked: DataFrame) -> DataFrame:
    """Aggregate `stack_dependencies` output to one row per group: `no`, row count `n` and `varying` RHS positions."""
    positions = (
        f"IF(min(v{i}) <> max(v{i}), {i}, NULL)"
        for i in range(len(stacked.columns) - 2)
    )
    varying = F.expr(f"array_compact(array({', '.join(positions)}))").cast("array<int>")
    # The hash prefix only speeds up sorting; the key still defines the group. Without value columns there is no sort.
    sort_prefix = [F.xxhash64("no", "key")] if len(stacked.columns) > 2 else []
    groups = stacked.groupBy(*sort_prefix, "no", "key")
    return groups.agg(F.count("*").alias("n"), varying.alias("varying")).select(
        "no", "n", "varying"
    )


def check_dependencies(
    rows: DataFrame, dependencies: Sequence[Dependency]
) -> list[DependencyResult]:
    """Check all `dependencies` against all rows. Raises ValueError if one references an unknown column."""
    if not dependencies:
        return []
    # Merge dependencies with the same LHS so they share one copy of each row.
    rhs_by_lhs: dict[tuple[str, ...], tuple[str, ...]] = {}
    for fd in dependencies:
        rhs_by_lhs[fd.lhs] = tuple(
            dict.fromkeys((*rhs_by_lhs.get(fd.lhs, ()), *fd.rhs))
        )
    merged = [Dependency(*sides) for sides in rhs_by_lhs.items()]
    rhs_positions = [
        tuple(map(rhs_by_lhs[fd.lhs].index, fd.rhs)) for fd in dependencies
    ]
    unique_positions = list(dict.fromkeys(rhs_positions))

    def build_violation_counts_expr(positions: Sequence[int]) -> str:
        is_violation = " OR ".join(
            ["false", *(f"array_contains(varying, {i})" for i in positions)]
        )
        return f"array(count_if({is_violation}), sum(IF({is_violation}, n, 0)))"

    width = max(len(fd.rhs) for fd in merged)
    aggregates = (
        F.expr(
            f"array({', '.join(f'bool_or(array_contains(varying, {i}))' for i in range(width))})"
        ),
        F.expr(
            f"array({', '.join(map(build_violation_counts_expr, unique_positions))})"
        ),
        F.sum("n"),
        F.count("*"),
        F.max("n"),
    )
    with limit_task_size(rows, copies=len(merged)):
        stacked, n_rows = stack_dependencies(rows, merged), None
        if width and not fits_broadcast(rows):
            stacked, n_rows = _prune_singleton_groups(stacked, rows, merged)
        summary = group_by_determinant(stacked).groupBy("no").agg(*aggregates)
        stats_by_lhs = {merged[index].lhs: stats for index, *stats in summary.collect()}

    def build_result(fd: Dependency, positions: tuple[int, ...]) -> DependencyResult:
        default_stats = (
            [False] * width,
            [(0, 0)] * len(unique_positions),
            0,
            0,
            int(bool(n_rows)),
        )
        varies, violations, n_grouped, n_groups, max_rows = stats_by_lhs.get(
            fd.lhs, default_stats
        )
        n_pruned = 0 if n_rows is None else n_rows - n_grouped
        determined = tuple(name for name, i in zip(fd.rhs, positions) if not varies[i])
        counts = (
            n_grouped + n_pruned,
            n_groups + n_pruned,
            max_rows,
            *violations[unique_positions.index(positions)],
        )
        return DependencyResult(fd, determined, *counts)

    return list(map(build_result, dependencies, rhs_positions))


def _prune_singleton_groups(
    stacked: DataFrame, rows: DataFrame, fds: Sequence[Dependency]
) -> tuple[DataFrame, int]:
    """Return `stacked` without most singleton groups, which cannot be violations, and the row count of `rows`."""
    group_sizes = (
        stack_projections(rows, [{"key": fd.lhs} for fd in fds])
        .groupBy("no", "key")
        .count()
    )
    group_sizes, metrics = observe_metrics(group_sizes, n_stacked=F.sum("count"))
    group_hash = F.xxhash64("no", "key").alias("group")
    bloom = BloomFilter(
        materialize(group_sizes.filter("count > 1").select(group_hash)), "group"
    )
    return bloom.split(stacked.select("*", group_hash))[0].drop("group"), (
        metrics.get["n_stacked"] or 0
    ) // len(fds)


def validate(rows: DataFrame, dependencies: Sequence[Dependency]) -> DataFrame:
    """Report each dependency, numbered from 1, with its group count, violation counts and whether it `holds`."""
    return _build_validation_report(rows, check_dependencies(rows, dependencies))


def compare_closures(rows: DataFrame, dependencies: Sequence[Dependency]) -> DataFrame:
    """Report whether each LHS determines each column, both as `declared` and as observed `in_data`.

    Duplicate rows do not affect the result.
    """
    _require_dependency_columns(rows, (), dependencies)
    candidates = [
        Dependency(lhs, tuple(rows.columns))
        for lhs in dict.fromkeys(fd.lhs for fd in dependencies)
    ]
    return create_small_dataframe(
        rows.sparkSession,
        [
            (
                fd.label,
                name,
                name in closure(fd.lhs, dependencies),
                name in result.determined,
            )
            for fd, result in zip(candidates, check_dependencies(rows, candidates))
            for name in fd.rhs
        ],
        "lhs string, attribute string, declared boolean, in_data boolean",
    )


def verify_implied_keys(
    rows: DataFrame, dependencies: Sequence[Dependency]
) -> DataFrame:
    """Report each key from `implied_keys` with its distinct count, excess row count and whether it `holds`."""
    _require_dependency_columns(rows, (), dependencies)
    keys = [Dependency(key) for key in implied_keys(rows.columns, dependencies)]
    return create_small_dataframe(
        rows.sparkSession,
        [
            (
                key.label,
                len(key.lhs),
                result.n_groups,
                result.n_rows - result.n_groups,
                result.max_group_rows <= 1,
            )
            for key, result in zip(keys, check_dependencies(rows, keys))
        ],
        "key_columns string, n_columns int, n_values bigint, n_extra_rows bigint, holds boolean",
    )


def partial_dependencies(
    rows: DataFrame, key: Sequence[str], dependencies: Sequence[Dependency]
) -> DataFrame:
    """Report attributes declared to depend on a proper subset of `key` (2NF); see `measure_redundancy`."""
    _require_dependency_columns(rows, key, dependencies)
    return measure_redundancy(
        rows,
        [_exclude_from_rhs(key, fd) for fd in dependencies if _is_partial(fd, key)],
    )


def transitive_dependencies(
    rows: DataFrame, key: Sequence[str], dependencies: Sequence[Dependency]
) -> DataFrame:
    """Report attributes declared to depend on columns outside `key` (3NF); see `measure_redundancy`."""
    _require_dependency_columns(rows, key, dependencies)
    return measure_redundancy(
        rows,
        [_exclude_from_rhs(key, fd) for fd in dependencies if _is_transitive(fd, key)],
    )


def measure_redundancy(
    rows: DataFrame, dependencies: Sequence[Dependency]
) -> DataFrame:
    """Report whether each (LHS, attribute) pair `holds`, and the `n_redundant` values decomposition would remove."""
    pairs = list(
        dict.fromkeys((fd.lhs, name) for fd in dependencies for name in fd.rhs)
    )
    results = check_dependencies(rows, [fd for fd in dependencies if fd.rhs])
    results_by_lhs = {result.dependency.lhs: result for result in results}
    satisfied = {
        (result.dependency.lhs, name)
        for result in results
        for name in result.determined
    }
    # A satisfied pair has one combination per LHS value, so only violated pairs need a separate aggregation.
    violated = [pair for pair in pairs if pair not in satisfied]
    pair_results = dict(
        zip(
            violated,
            check_dependencies(
                rows, [Dependency((*lhs, name)) for lhs, name in violated]
            ),
        )
    )

    def build_report_row(lhs: tuple[str, ...], name: str) -> tuple:
        pair_result = pair_results.get((lhs, name), results_by_lhs[lhs])
        return (
            ",".join(lhs),
            name,
            (lhs, name) in satisfied,
            pair_result.n_rows - pair_result.n_groups,
        )

    return create_small_dataframe(
        rows.sparkSession,
        [build_report_row(*pair) for pair in pairs],
        "lhs string, attribute string, holds boolean, n_redundant bigint",
    )


def find_bcnf_violations(
    rows: DataFrame, dependencies: Sequence[Dependency]
) -> DataFrame:
    """Report Boyce-Codd normal form violations: (LHS, attribute) pairs that hold where the LHS is not a superkey."""
    return create_small_dataframe(
        rows.sparkSession,
        [
            (
                result.dependency.label,
                name,
                result.n_groups,
                result.max_group_rows,
                result.n_rows - result.n_groups,
            )
            for result in check_dependencies(rows, dependencies)
            if result.max_group_rows > 1
            for name in result.determined
            if name not in result.dependency.lhs
        ],
        "lhs string, attribute string, n_groups bigint, max_group_rows bigint, n_redundant bigint",
    )


def normal_forms(
    rows: DataFrame, key: Sequence[str], dependencies: Sequence[Dependency]
) -> DataFrame:
    """Check 1NF, 2NF, 3NF and BCNF, returning one row per normal form.

    `n_suspect` counts the declared (LHS, attribute) pairs that would violate the form, and `n_confirmed` counts
    those that hold in the data. For 1NF, both count array and map columns. A form `passes` if neither it nor
    any lower form has a confirmed violation.
    """
    return validate_with_normal_forms(rows, key, dependencies)[1]


def validate_with_normal_forms(
    rows: DataFrame, key: Sequence[str], dependencies: Sequence[Dependency]
) -> tuple[DataFrame, DataFrame]:
    """Compute the `validate` and `normal_forms` reports in a single pass over the data."""
    key_is_covered = any(set(fd.lhs) == set(key) for fd in dependencies)
    results = check_dependencies(
        rows,
        dependencies if key_is_covered else [*dependencies, Dependency(tuple(key))],
    )
    key_result = next(
        result for result in results if set(result.dependency.lhs) == set(key)
    )
    declared = results[: len(dependencies)]
    return _build_validation_report(rows, declared), _build_normal_form_report(
        rows, key_result, declared
    )


def _build_validation_report(
    rows: DataFrame, results: Sequence[DependencyResult]
) -> DataFrame:
    return create_small_dataframe(
        rows.sparkSession,
        [
            (
                fd_no,
                result.n_groups,
                result.n_bad_groups,
                result.n_bad_rows,
                result.n_bad_groups == 0,
            )
            for fd_no, result in enumerate(results, 1)
        ],
        "fd_no int, n_groups bigint, n_bad_groups bigint, n_bad_rows bigint, holds boolean",
    )


def _build_normal_form_report(
    rows: DataFrame, key_result: DependencyResult, results: Sequence[DependencyResult]
) -> DataFrame:
    key = key_result.dependency.lhs

    def count_violations(
        candidates: Iterable[DependencyResult], excluded: Sequence[str] = ()
    ) -> tuple[int, int]:
        confirmed_flags = [
            name in result.determined
            for result in candidates
            for name in _exclude_from_rhs(
                [*excluded, *result.dependency.lhs], result.dependency
            ).rhs
        ]
        return len(confirmed_flags), sum(confirmed_flags)

    n_nested = sum(
        isinstance(field.dataType, (ArrayType, MapType)) for field in rows.schema
    )
    counts_by_form = {
        "1NF": (n_nested, n_nested),
        "2NF": count_violations(
            (r for r in results if _is_partial(r.dependency, key)), excluded=key
        ),
        "3NF": count_violations(
            (r for r in results if _is_transitive(r.dependency, key)), excluded=key
        ),
        "BCNF": count_violations(r for r in results if r.max_group_rows > 1),
    }
    report, passes = [], True
    for form, (n_suspect, n_confirmed) in counts_by_form.items():
        passes = passes and n_confirmed == 0
        report.append(
            (form, n_suspect, n_confirmed, passes, key_result.max_group_rows <= 1)
        )
    schema = "normal_form string, n_suspect int, n_confirmed int, passes boolean, key_is_unique boolean"
    return create_small_dataframe(rows.sparkSession, report, schema)


def _is_partial(dependency: Dependency, key: Sequence[str]) -> bool:
    return set(dependency.lhs) < set(key)


def _is_transitive(dependency: Dependency, key: Sequence[str]) -> bool:
    return not set(dependency.lhs) <= set(key)


def _exclude_from_rhs(columns: Sequence[str], dependency: Dependency) -> Dependency:
    return Dependency(
        dependency.lhs, tuple(name for name in dependency.rhs if name not in columns)
    )


def _require_dependency_columns(
    rows: DataFrame, key: Sequence[str], dependencies: Sequence[Dependency]
) -> None:
    require_columns(
        rows, [*key, *(name for fd in dependencies for name in fd.lhs + fd.rhs)]
    )
