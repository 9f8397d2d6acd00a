"""Skew-resistant row numbers, running totals and capacity limits.

A window function processes each group in a single task, or the whole table if the window is unpartitioned. This
module instead buckets rows into ranges of the sort key using sampled bounds. Windows run per range, and a group
that spans a bound carries its subtotal into the next range. Results do not depend on the choice of bounds.

`order_by` sorts ascending with nulls first and must be unique within a group. The input is read more than once,
so `materialize` it if it is expensive to compute.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatloom.functions.columns import quoted
from seatloom.operators.relational import (
    HOT_KEY_SAMPLE,
    MIN_SPLIT_BYTES,
    estimated_bytes,
)
from seatloom.session import shuffle_partitions

# Ranges are hash partitioned, so using several per partition balances the load across tasks.
RANGES_PER_PARTITION = 8
MAX_RANGES = 16_384
MIN_RANGE_ROWS = 256
SAMPLES_PER_RANGE = 16
# The row count is first estimated from the data size. Resample if it is off by more than the tolerance factor.
GUESSED_BYTES_PER_KEY = 8
GUESS_TOLERANCE = 4
# Only the largest groups get a cutoff. Any other group holds less than 1 / MAX_CUT_QUEUES of the rows.
MAX_CUT_QUEUES = 20_000


def number_rows(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Add the bigint column `name` with consecutive row numbers per group, starting at `after` + 1."""
    ranges = _RangeBuckets(df, partition_by, order_by)
    (offset,) = ranges.carry([F.count("*")])
    row_number = (
        F.row_number().over(ranges.window) + F.coalesce(offset, F.lit(0)) + after
    )
    return ranges.select({name: row_number})


def add_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a bigint column for each entry in `values` with its sum over the group's preceding rows, or 0."""
    return prefix_scan(df, values, {}, order_by, partition_by)


def add_last_preceding_value(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add column `name` with the last non-null `value` (numeric, boolean or string) in the group's preceding rows."""
    return prefix_scan(df, {}, {name: value}, order_by, partition_by)


def prefix_scan(
    df: DataFrame,
    totals: Mapping[str, Column],
    last_values: Mapping[str, Column],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Compute `add_running_totals` for `totals` and `add_last_preceding_value` for `last_values` in one shuffle."""
    ranges = _RangeBuckets(df, partition_by, order_by)
    sum_aggs = [F.sum(value) for value in totals.values()]
    last_aggs = [
        F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
        for value in last_values.values()
    ]
    carry_in = dict(zip([*totals, *last_values], ranges.carry(sum_aggs, last_aggs)))
    columns = {}
    for name, total in zip(totals, sum_aggs):
        columns[name] = F.coalesce(total.over(ranges.earlier), F.lit(0)) + F.coalesce(
            carry_in[name], F.lit(0)
        )
    for name, value in last_values.items():
        columns[name] = F.coalesce(
            F.last(value, ignorenulls=True).over(ranges.earlier), carry_in[name]
        )
    return ranges.select(columns)


def take_within_capacity(
    df: DataFrame,
    size: Column,
    room: Column,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    rescan: bool = False,
) -> DataFrame:
    """Add `demand_ahead`, the total `size` of the group's preceding rows, and keep rows where it is below `room`.

    Sizes must be positive. A row rejected within a subset of its group is also rejected within the full group,
    which allows two exact strategies for handling skewed groups:

    - By default, groups are salted and prefiltered, leaving at most `room` rows per salt. This takes two shuffles.
    - With `rescan`, for input that is cheap to reread, a sample gives an upper bound on where each of the largest
      groups reaches capacity. Rows past that cutoff are dropped during the scan, and the rest are shuffled once.
    """
    salt = F.pmod(F.xxhash64(*order_by), F.lit(shuffle_partitions(df.sparkSession)))

    def apply_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        demand_df = input_df.withColumn("demand_ahead", F.sum(size).over(window) - size)
        return demand_df.filter(F.col("demand_ahead") < room)

    if not rescan:
        return apply_limit(apply_limit(df, *partition_by, salt), *partition_by)
    if estimated_bytes(df) < MIN_SPLIT_BYTES:
        return apply_limit(df, *partition_by)

    sample = df.sample(HOT_KEY_SAMPLE, seed=0).withColumn("_lane", salt)
    sample = sample.withColumn(
        "_length", F.count("*").over(Window.partitionBy(*partition_by, "_lane"))
    )
    cutoff_rows = apply_limit(
        apply_limit(sample, *partition_by, "_lane"), *partition_by
    ).filter(F.col("demand_ahead") + size >= room)
    cutoffs = (
        cutoff_rows.orderBy(F.desc("_length"))
        .limit(MAX_CUT_QUEUES)
        .select(*partition_by, F.struct(*order_by).alias("_end"))
    )
    joined = df.join(
        F.broadcast(df.sparkSession.createDataFrame(cutoffs.toArrow(), cutoffs.schema)),
        list(partition_by),
        "left",
    )
    return apply_limit(
        joined.filter(F.isnull("_end") | (F.struct(*order_by) <= F.col("_end"))).drop(
            "_end"
        ),
        *partition_by,
    )


def _add(earlier: int | None, later: int | None) -> int:
    return (earlier or 0) + (later or 0)


def _last_non_null[Value](earlier: Value | None, later: Value | None) -> Value | None:
    return earlier if later is None else later


class _RangeBuckets:
    """A DataFrame whose rows are bucketed into contiguous ranges of the sort key."""

    def __init__(
        self, df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ):
        keys = df.select(*partition_by, *order_by)
        bounds = _compute_range_bounds(keys)
        self._within = partition_by
        self._n_ranges = len(bounds) + 1
        self._point_groups = _struct_array_literal(
            bounds, keys.dtypes[: len(partition_by)]
        )

        # Unroll the binary search into one projection per tree level so that it stays in generated code.
        bucketed = df.withColumns({"_key": F.struct(*keys.columns), "_range": F.lit(0)})
        stride = self._n_ranges
        while stride > 1:
            pivot = F.get(
                _struct_array_literal(bounds[stride // 2 - 1 :: stride], keys.dtypes),
                "_range",
            )
            bucketed = bucketed.withColumn(
                "_range", F.col("_range") * 2 + (pivot <= F.col("_key")).cast("int")
            )
            stride //= 2
        self._rows = bucketed.drop("_key")
        self.window = Window.partitionBy("_range", *partition_by).orderBy(*order_by)
        self.earlier = self.window.rowsBetween(Window.unboundedPreceding, -1)

    def carry(
        self, sums: Sequence[Column], last_aggs: Sequence[Column] = ()
    ) -> list[Column]:
        """Compute each aggregate in `sums` and `last_aggs` over the current group's rows in preceding ranges.

        Only a group that contains a range bound can span ranges, so at most two subtotals per range are collected.
        """
        aggregates = [*sums, *last_aggs]
        combiners = [_add] * len(sums) + [_last_non_null] * len(last_aggs)
        names = [f"_subtotal{index}" for index in range(len(aggregates))]
        subtotals = (
            self._crossing_rows()
            .groupBy("_range", *self._within)
            .agg(*(aggregate.alias(name) for aggregate, name in zip(aggregates, names)))
            .select(
                "_range",
                F.struct(*(F.col(name).cast("string") for name in self._within)),
                *names,
            )
        )
        carry_by_range = [[None] * len(names)] * self._n_ranges
        running_by_group = {}
        for range_id, group, *values in sorted(
            subtotals.collect(), key=lambda row: row[0]
        ):
            if group in running_by_group:
                carry_by_range[range_id] = running_by_group[group]
                values = [
                    combine(*pair)
                    for combine, *pair in zip(
                        combiners, running_by_group[group], values
                    )
                ]
            running_by_group[group] = values

        carry_in = F.get(
            _struct_array_literal(carry_by_range, subtotals.dtypes[2:]), "_range"
        )
        if self._within:
            carry_in = F.when(
                F.get(self._point_groups, F.col("_range") - 1)
                == F.struct(*self._within),
                carry_in,
            )
        return [carry_in[name] for name in names]

    def select(self, columns: dict[str, Column]) -> DataFrame:
        """Return the original rows with `columns` added."""
        return self._rows.withColumns(columns).drop("_range")

    def _crossing_rows(self) -> DataFrame:
        if not self._within:
            return self._rows
        single_row_df = self._rows.sparkSession.range(1, numPartitions=1)
        boundary_groups = single_row_df.select(
            F.explode(self._point_groups).alias("_group")
        )
        return self._rows.join(
            F.broadcast(boundary_groups),
            F.struct(*self._within) == F.col("_group"),
            "left_semi",
        )


def _compute_range_bounds(keys: DataFrame) -> list[Sequence[str | None]]:
    """Return sorted bounds, as strings, that split the rows into a power-of-two number of similarly sized ranges.

    A single scan samples and counts the rows. A second is needed only if the row count estimate is far off.
    """
    n_estimated = max(estimated_bytes(keys) // GUESSED_BYTES_PER_KEY, MIN_RANGE_ROWS)
    n_rows, bounds = _count_and_cut(keys, n_estimated)
    if max(n_estimated, n_rows) > GUESS_TOLERANCE * min(n_estimated, n_rows):
        _, bounds = _count_and_cut(keys, n_rows)
    return bounds


def _count_and_cut(
    keys: DataFrame, n_expected: int
) -> tuple[int, list[Sequence[str | None]]]:
    """Return the approximate row count (at least MIN_RANGE_ROWS) and range bounds sized for `n_expected` rows."""
    n_target = min(
        RANGES_PER_PARTITION * shuffle_partitions(keys.sparkSession),
        n_expected // MIN_RANGE_ROWS,
        MAX_RANGES,
    )
    n_ranges = 1 << (max(n_target, 2) - 1).bit_length()
    n_samples = SAMPLES_PER_RANGE * n_ranges
    sampled_key = F.when(
        F.rand(0) < n_samples / n_expected, F.struct(*keys.columns)
    ).alias("key")
    # Unsampled rows are counted under a null key. Nulls sort first, so truncating an oversized sample keeps that count.
    sample = (
        keys.select(sampled_key)
        .groupBy("key")
        .count()
        .orderBy("key")
        .limit((GUESS_TOLERANCE + 1) * n_samples)
    )
    sample = sample.agg(
        F.sum("count").alias("n_rows"),
        F.sort_array(F.collect_list("key")).alias("keys"),
    )

    def get_bound(index: Column) -> Column:
        key = F.get("keys", (index / n_ranges * F.size("keys")).cast("int"))
        return F.array(*(key[name].cast("string") for name in keys.columns))

    bounds = F.transform(F.sequence(F.lit(1), F.lit(n_ranges - 1)), get_bound)
    return tuple(
        sample.select(F.greatest("n_rows", F.lit(MIN_RANGE_ROWS)), bounds).collect()[0]
    )


def _struct_array_literal(
    rows: Sequence[Sequence], dtypes: Sequence[tuple[str, str]]
) -> Column:
    """Convert `rows` to a literal array of structs.

    The optimizer constant-folds `parse_json`, whereas `from_json` would run on every row. Thousands of
    separate literals would take most of a minute to plan.
    """
    rows_json = json.dumps(
        [{name: value for (name, _), value in zip(dtypes, row)} for row in rows]
    )
    fields_ddl = ", ".join(f"{quoted(name)}: {sql_type}" for name, sql_type in dtypes)
    return F.parse_json(F.lit(rows_json)).cast(f"array<struct<{fields_ddl}>>")
