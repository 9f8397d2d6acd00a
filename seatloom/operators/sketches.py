"""Approximate aggregations using mergeable sketches, for queries where an exact answer would shuffle every row."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import all_not_null, quoted, sql_string_literal
from seatloom.operators.relational import ensure_min_partitions
from seatloom.operators.reports import roll_up_routes

# HyperLogLog with 2^14 registers: a standard error of 0.8%.
HLL_BITS = 14
# A large scan produces too many sketches for one task, so they are pre-merged across this many tasks.
MERGE_TASKS = 512
COUNT_BUCKETS = 4_096
# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1_000


def estimate_route_travellers(bookings: DataFrame) -> DataFrame:
    """Count bookings and estimate distinct travellers (by name and address) per route, per origin and overall."""
    traveller_cols = ["firstname", "lastname", "address"]
    routes = (
        bookings.filter(all_not_null(["source", "dest", *traveller_cols]))
        .groupBy("source", "dest")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(F.xxhash64(*traveller_cols), HLL_BITS).alias("sketch"),
        )
    )
    estimate = F.least(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("n"))
    return roll_up_routes(routes, n_bookings=F.sum("n"), approx_travellers=estimate)


def approx_quantiles(
    rows: DataFrame, key: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact `n_rows` and the quantile `estimate`, always a value from the group, per `key` and `pct`."""
    estimates = F.percentile_approx(
        value_col, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    non_null_rows = rows.filter(all_not_null([key, value_col]))
    groups = non_null_rows.groupBy(key).agg(
        F.count("*").alias("n_rows"), estimates.alias("all")
    )
    per_percentile = F.inline(F.arrays_zip(F.lit(list(percentiles)), "all")).alias(
        "pct", "estimate"
    )
    return groups.select(key, "n_rows", per_percentile).select(
        key, "pct", "n_rows", "estimate"
    )


def find_heavy_hitters(
    rows: DataFrame, key: Sequence[str], min_share: float
) -> DataFrame:
    """Return the keys that account for at least `min_share` of the rows, with their counts as `n_rows`.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also meet the threshold,
    so the second pass counts only the keys in those few buckets and avoids shuffling the long tail.
    """
    bucket = F.pmod(F.xxhash64(*map(quoted, key)), F.lit(COUNT_BUCKETS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    total = max(sum(bucket_counts.values()), 1)
    candidates = rows.filter(
        bucket.isin(
            [
                bucket_id
                for bucket_id, n in bucket_counts.items()
                if n / total >= min_share
            ]
        )
    )
    return (
        candidates.groupBy(*key)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") / total >= min_share)
    )


def estimate_candidate_keys(
    rows: DataFrame, max_columns: int = 2, min_distinct_percent: int = 90
) -> DataFrame:
    """Estimate the cardinality of every set of up to `max_columns` columns in one pass, counting null as a value.

    A set is a `likely_key` if its estimate is at least `min_distinct_percent` of the row count.
    """
    names = rows.columns
    column_sets = [
        indices
        for size in range(1, max_columns + 1)
        for indices in combinations(range(len(names)), size)
    ]
    # Hashing skips nulls, so include a null flag to distinguish (null, a) from (a, null).
    hashed = ensure_min_partitions(rows).selectExpr(
        *(
            f"xxhash64(isnull({quoted(name)}), {quoted(name)}) AS h{index}"
            for index, name in enumerate(names)
        )
    )
    sketches = (
        f"hll_sketch_agg(xxhash64({', '.join(f'h{index}' for index in indices)}), {HLL_BITS})"
        for indices in column_sets
    )
    partial_aggs = hashed.groupBy(F.spark_partition_id() % MERGE_TASKS).agg(
        F.count("*").alias("n"), F.expr(f"array({', '.join(sketches)}) AS sketches")
    )
    estimates = (
        f"struct({sql_string_literal(','.join(names[index] for index in indices))} AS column_names,"
        f" hll_sketch_estimate(hll_union_agg(sketches[{set_idx}])) AS estimate)"
        for set_idx, indices in enumerate(column_sets)
    )
    totals = partial_aggs.selectExpr(
        "coalesce(sum(n), 0) AS n_rows", f"array({', '.join(estimates)}) AS estimates"
    )
    approx_distinct = F.least("estimate", "n_rows")
    return totals.select("n_rows", F.inline("estimates")).select(
        "column_names",
        "n_rows",
        approx_distinct.alias("approx_distinct"),
        (approx_distinct * 100 >= F.col("n_rows") * min_distinct_percent).alias(
            "likely_key"
        ),
    )
