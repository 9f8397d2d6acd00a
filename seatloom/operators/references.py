"""Discover composite foreign keys (n-ary inclusion dependencies) from data, tolerating some orphan rows.

The level-wise search follows De Marchi, Lopes and Petit, "Unary and n-ary inclusion dependency discovery in
relational databases" (2009): an n-column pairing is tested only if all of its (n - 1)-column subsets passed. Within a
level, pairings with the same column types are tested together. Value combinations are pre-aggregated before their
single shuffle, so frequent values do not cause skew. The result is exact.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import batched, combinations, permutations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import all_not_null, quoted
from seatloom.operators.relational import union_all
from seatloom.session import map_concurrently, create_small_dataframe
from seatloom.task_sizes import limit_task_size

# Maximum pairings tested per pass over the tables; larger levels take several passes.
PAIRINGS_PER_PASS = 256

_PLAIN_TYPES = {
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "date",
    "timestamp_ntz",
    "string",
}
_REPORT = """
    child_table string, child_columns string, parent_table string, parent_columns string,
    n_checked bigint, n_orphan_rows bigint, n_repeated_keys bigint, is_maximal boolean
"""

type _Side = tuple[str, tuple[int, ...]]


class Pairing(NamedTuple):
    """A candidate foreign key. `pairs` holds (`child`, `parent`) column indices, sorted by child index."""

    child: str
    parent: str
    pairs: tuple[tuple[int, int], ...]

    def sides(self) -> list[_Side]:
        """Return (table name, column indices) for the child and the parent."""
        return list(zip((self.child, self.parent), zip(*self.pairs)))

    def smaller(self) -> Iterator["Pairing"]:
        """Yield each pairing obtained by dropping one column pair."""
        return (
            self._replace(pairs=pairs)
            for pairs in combinations(self.pairs, len(self.pairs) - 1)
        )


def discover_composite_references(
    tables: Mapping[str, DataFrame], tolerance_percent: int = 5
) -> DataFrame:
    """Find all sets of two or more columns that reference columns of the same types in another table.

    `n_checked` counts child rows with no nulls in those columns, and `n_orphan_rows` those with no matching parent row.
    A pairing passes if at least one row is checked, the orphan rate is within `tolerance_percent`, and all its subsets
    pass. `n_repeated_keys` counts duplicated parent keys, and `is_maximal` is true if no larger passing pairing
    contains this one. Column names are ignored, so coincidental matches are also reported.
    """
    candidates = [
        Pairing(child, parent, ((i, j),))
        for child, parent in permutations(tables, 2)
        for (i, child_col), (j, parent_col) in product(
            enumerate(tables[child].dtypes), enumerate(tables[parent].dtypes)
        )
        if child_col[1] == parent_col[1]
    ]
    accepted = {}
    while candidates:
        results = (
            item
            for batch in batched(candidates, PAIRINGS_PER_PASS)
            for item in _count_violations(tables, batch).items()
        )
        passing = {
            pairing: n
            for pairing, n in results
            if n[0] and 100 * n[1] <= tolerance_percent * n[0]
        }
        accepted, candidates = accepted | passing, _extend_pairings(passing)

    def format_pairing(pairing: Pairing) -> Iterator[str]:
        for table, indices in pairing.sides():
            yield from (table, ",".join(tables[table].columns[i] for i in indices))

    non_maximal = {subset for pairing in accepted for subset in pairing.smaller()}
    report = [
        (*format_pairing(p), *counts, p not in non_maximal)
        for p, counts in accepted.items()
        if len(p.pairs) > 1
    ]
    return create_small_dataframe(
        next(iter(tables.values())).sparkSession, report, _REPORT
    )


def _extend_pairings(passing: Collection[Pairing]) -> list[Pairing]:
    """Generate the next level's candidates: one-to-one pairings, one pair longer, whose subsets are all `passing`."""
    suffixes_by_prefix = defaultdict(list)
    for pairing in sorted(passing):
        suffixes_by_prefix[pairing._replace(pairs=pairing.pairs[:-1])].append(
            pairing.pairs[-1]
        )
    candidates = (
        prefix._replace(pairs=(*prefix.pairs, first, second))
        for prefix, suffixes in suffixes_by_prefix.items()
        for first, second in combinations(suffixes, 2)
        if first[0] != second[0] and first[1] != second[1]
    )
    return [
        pairing
        for pairing in candidates
        if all(subset in passing for subset in pairing.smaller())
    ]


def _count_violations(
    tables: Mapping[str, DataFrame], pairings: Sequence[Pairing]
) -> dict[Pairing, tuple[int, int, int]]:
    """Count the checked rows, orphan rows and duplicated parent keys for each pairing."""
    pairings_by_types = defaultdict(list)
    dtypes = {table: df.dtypes for table, df in tables.items()}
    for pairing in pairings:
        pairings_by_types[
            tuple(dtypes[pairing.child][i][1] for i, _ in pairing.pairs)
        ].append(pairing)
    spark = next(iter(tables.values())).sparkSession
    with limit_task_size(*tables.values()):
        results = map_concurrently(
            spark,
            lambda group: _count_same_type_violations(tables, group),
            pairings_by_types.values(),
        )
    return {pairing: counts for result in results for pairing, counts in result.items()}


def _count_same_type_violations(
    tables: Mapping[str, DataFrame], pairings: Sequence[Pairing]
) -> dict[Pairing, tuple[int, int, int]]:
    """Compute `_count_violations` for pairings that share the same column types."""
    sides = sorted({side for pairing in pairings for side in pairing.sides()})
    overlap_rows = _count_overlaps(tables, sides).collect()
    overlaps = defaultdict(
        lambda: (0, 0), {(sides[i], sides[j]): counts for i, j, *counts in overlap_rows}
    )

    def get_counts(child: _Side, parent: _Side) -> tuple[int, int, int]:
        n_checked = overlaps[child, child][0]
        return (
            n_checked,
            n_checked - overlaps[child, parent][0],
            overlaps[parent, parent][1],
        )

    return {pairing: get_counts(*pairing.sides()) for pairing in pairings}


def _count_overlaps(
    tables: Mapping[str, DataFrame], sides: Sequence[_Side]
) -> DataFrame:
    """For the values shared by each pair of sides (`no`, `other`), count the rows and duplicated values in `no`."""

    def stack_values(table: str) -> DataFrame:
        columns = [_grouping_expr(*column) for column in tables[table].dtypes]
        side_structs = (
            f"struct({side_idx} AS no, {', '.join(f'{columns[col_idx]} AS v{i}' for i, col_idx in enumerate(indices))})"
            for side_idx, (name, indices) in enumerate(sides)
            if name == table
        )
        return tables[table].selectExpr(f"inline(array({', '.join(side_structs)}))")

    def build_side_exprs(template: str) -> list[Column]:
        return [F.expr(template.format(side_idx)) for side_idx in range(len(sides))]

    stacked = union_all(map(stack_values, dict(sides)))
    value_cols = stacked.columns[1:]
    # Aggregate values that occur in the same set of sides first, so sides are paired once per set, not per value.
    return (
        stacked.filter(all_not_null(value_cols))
        .groupBy(value_cols)
        .agg(*build_side_exprs("count_if(no = {0}) AS n{0}"))
        .groupBy(build_side_exprs("n{0} > 0 AS held{0}"))
        .agg(
            F.array(
                build_side_exprs(
                    "struct({0} AS no, sum(n{0}) AS n, count_if(n{0} > 1) AS n_repeated)"
                )
            ).alias("sides")
        )
        .selectExpr("filter(sides, side -> side.n > 0) AS holders")
        .select(F.col("holders.no").alias("others"), F.inline("holders"))
        .select("no", "n", "n_repeated", F.explode("others").alias("other"))
        .groupBy("no", "other")
        .agg(F.sum("n"), F.sum("n_repeated"))
    )


def _grouping_expr(name: str, sql_type: str) -> str:
    """Return a SQL expression for exact grouping: the column itself if its type allows, otherwise its string form."""
    column = quoted(name)
    if sql_type in _PLAIN_TYPES:
        return column
    return (
        f"IF({column} IS NULL, NULL, to_json(array({column})))"
        if "<" in sql_type
        else f"string({column})"
    )
