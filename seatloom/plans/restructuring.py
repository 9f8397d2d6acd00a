"""Jobs that restructure a wide table: decompose it, repair dependency violations, or explode a list column."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame

from seatloom.functions.columns import quoted
from seatloom.operators.decomposition import (
    Part,
    resolve_by_majority,
    find_minority_rows,
    project,
    rejoin,
    have_same_rows,
)
from seatloom.operators.dependencies import Dependency, check_dependencies
from seatloom.operators.profiling import explode_multivalued_column
from seatloom.operators.synthesis import (
    group_dependencies_by_part,
    discover_minimal_cover,
    design_3nf,
    rejoin_by_cover,
)
from seatloom.scratch import materialize
from seatloom.session import map_concurrently, create_small_dataframe
from seatloom.sources.warehouse import Warehouse
from seatloom.task_sizes import limit_task_size


@dataclass(frozen=True)
class StoredDesign:
    """The stored tables of a decomposition and the result of its lossless-join check."""

    design: Sequence[Part]
    tables: dict[str, DataFrame]
    lossless: bool


def store_design(
    warehouse: Warehouse, wide_df: DataFrame, design: Sequence[Part]
) -> StoredDesign:
    """Write one typed table per part of `design`, then verify the stored tables against `wide_df`."""
    columns = dict.fromkeys(quoted(name) for part in design for name in part.columns)
    # The rejoined rows are ordered by the last join's key and repeat the values that join adds.
    last_join_key = [
        parent_column for part in design[1:2] for parent_column, _ in part.link
    ]
    with limit_task_size(wide_df):
        tables = warehouse.store_all(project(wide_df, design))
        return StoredDesign(
            design,
            tables,
            have_same_rows(
                wide_df.select(*columns), rejoin(tables, design), last_join_key
            ),
        )


def store_3nf(
    warehouse: Warehouse, wide_df: DataFrame, determinants: Sequence[Sequence[str]]
) -> StoredDesign:
    """Synthesize and store 3NF tables that preserve all functional dependencies on `determinants` in `wide_df`.

    Each preserved dependency is then checked within a single stored table, and the results are written to
    `kept_dependencies`. The stored tables are also rejoined and compared with `wide_df` in both directions.
    """
    cover = discover_minimal_cover(wide_df, determinants)
    design = design_3nf(wide_df.columns, cover)
    tables = warehouse.store_all(project(wide_df, design))
    deps_by_part = group_dependencies_by_part(design, cover)

    def verify_dependencies(part: Part) -> list[tuple]:
        results = zip(
            deps_by_part[part],
            check_dependencies(tables[part.name], deps_by_part[part]),
        )
        return [
            (part.name, dep.label, ",".join(dep.rhs), not result.n_bad_groups)
            for dep, result in results
        ]

    checks = chain.from_iterable(
        map_concurrently(warehouse.spark, verify_dependencies, deps_by_part)
    )
    report = create_small_dataframe(
        warehouse.spark,
        checks,
        "table_name string, lhs string, rhs string, holds boolean",
    )
    warehouse.store("kept_dependencies", report)
    return StoredDesign(
        design, tables, have_same_rows(wide_df, rejoin_by_cover(tables, design, cover))
    )


def repair_table(
    warehouse: Warehouse, name: str, df: DataFrame, dependency: Dependency
) -> DataFrame:
    """Store the result of `resolve_by_majority` as `name` and return it. Minority rows go to `<name>_outvoted`."""
    df = materialize(df)
    resolved = warehouse.store(name, resolve_by_majority(df, dependency))
    warehouse.store(f"{name}_outvoted", find_minority_rows(df, resolved, dependency))
    return resolved


def move_to_child_table(
    warehouse: Warehouse, name: str, df: DataFrame, key: str, column: str
) -> DataFrame:
    """Explode `column` into the child table `<name>_<column>` and return it. Store the other columns as `name`."""
    child_name = f"{name}_{column}"
    return warehouse.store_all(
        {name: df.drop(column), child_name: explode_multivalued_column(df, key, column)}
    )[child_name]
