"""Skew-resistant joins and aggregations."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatloom.functions.columns import quoted
from seatloom.schema import TableSpec
from seatloom.scratch import materialize, materialize_with_metrics
from seatloom.session import shuffle_partitions, with_settings

# Keys below this share of rows are left to adaptive query execution, which keeps the list of salted keys short.
MIN_HOT_SHARE = 0.001
# Sampling only affects partitioning; it never changes a result.
HOT_KEY_SAMPLE = 0.01
# Spark's minimum split size; scanning less than this per core leaves cores idle.
MIN_SPLIT_BYTES = 4 << 20
# A Bloom filter is sent to every task, so its size is bounded.
BLOOM_BITS_PER_KEY = 32
MIN_BLOOM_KEYS, MAX_BLOOM_BITS = 1 << 16, 1 << 29


def require_columns(rows: DataFrame | TableSpec, names: Iterable[str]) -> None:
    """Raise ValueError if any of `names` is not a column of `rows`."""
    missing = sorted(set(names) - set(rows.columns))
    if missing:
        raise ValueError(f"Not columns of the table: {', '.join(missing)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *rest = dfs
    for df in rest:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def flag_members(rows: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether the row's key is in `members`, a table of distinct keys."""
    return rows.join(
        members.withColumn(flag_col, F.lit(True)), members.columns, "left"
    ).fillna({flag_col: False})


def ensure_min_partitions(rows: DataFrame, min_partitions: int = 0) -> DataFrame:
    """Repartition an input of a few small files before expensive work: one per core, at least `min_partitions`."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    has_few_splits = (
        estimated_bytes(rows) < n_cores * MIN_SPLIT_BYTES
        and len(rows.inputFiles()) < n_cores
    )
    return rows.repartition(max(n_cores, min_partitions)) if has_few_splits else rows


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`. Unlike a window, this reduces large groups before the shuffle."""
    return _one_per_key(rows, key, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`; see `first_per_key`."""
    return _one_per_key(rows, key, order_by, F.max_by)


def _one_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_cols = [quoted(name) for name in rows.columns if name not in key]
    if not value_cols:
        return rows.distinct()
    key = [quoted(name) for name in key]
    agg_expr = agg_func(F.struct(*value_cols), F.struct(*map(quoted, order_by))).alias(
        "_picked"
    )
    return (
        rows.groupBy(*key)
        .agg(agg_expr)
        .select(*key, "_picked.*")
        .select(*map(quoted, rows.columns))
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate of `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`. It is derived from file sizes and does not trigger a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large stored table to the values in the single-column DataFrame `keys` and materialize the result."""
    return materialize(semi_join_keys(rows, keys), rows.sparkSession)


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Build the plan for `filter_by_keys`. Unless the keys are broadcast, a runtime Bloom filter prunes the scan."""
    (key,), columns = keys.columns, [quoted(name) for name in rows.columns]
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), key, "left_semi").select(columns)
    keys, metrics = materialize_with_metrics(keys.distinct(), n_keys=F.count("*"))
    n_keys = max(metrics["n_keys"], MIN_BLOOM_KEYS)
    n_bits = min(BLOOM_BITS_PER_KEY * n_keys, MAX_BLOOM_BITS)
    # By default Spark only injects the filter for a creation side of up to 10 MB and a scan of at least 10 GB.
    bloom_conf = {
        "enabled": n_keys < n_bits // 2,
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": 2**63 - 1,
        **dict.fromkeys(["expectedNumItems", "maxNumItems"], n_keys),
        **dict.fromkeys(["numBits", "maxNumBits"], n_bits),
    }
    rows = with_settings(
        rows,
        {
            f"spark.sql.optimizer.runtime.bloomFilter.{k}": v
            for k, v in bloom_conf.items()
        },
    )
    # Spark also requires a predicate on the creation side. This one is always true.
    return rows.join(keys.filter(F.xxhash64(quoted(key)) >= -(2**63)), key).select(
        columns
    )


class HotKeys:
    """Detects frequent values for each of a table's `keys`, using a single lazily evaluated sampling scan."""

    def __init__(self, rows: DataFrame, *keys: Sequence[str]):
        self._rows = rows
        self._keys = [list(key) for key in keys]

    def is_hot(self, key: Sequence[str]) -> Column:
        """Return a predicate matching the values of `key` that would fill a quarter of a partition.

        It also matches those values in a table that stores them in a wider or narrower type.
        """
        return self._hash(key).isin(self._hot_hashes[self._keys.index(list(key))])

    def has_hot(self, key: Sequence[str]) -> bool:
        """Return whether any value of `key` is hot."""
        return bool(self._hot_hashes[self._keys.index(list(key))])

    def _hash(self, key: Sequence[str]) -> Column:
        return F.xxhash64(
            *(
                F.col(quoted(name)).try_cast(self._rows.schema[name].dataType)
                for name in key
            )
        )

    @cached_property
    def _hot_hashes(self) -> list[list[int]]:
        min_share = max(
            0.25 / shuffle_partitions(self._rows.sparkSession), MIN_HOT_SHARE
        ) / len(self._keys)
        hashes = self._rows.sample(HOT_KEY_SAMPLE, seed=0).select(
            F.posexplode(F.array(*map(self._hash, self._keys)))
        )
        counts = hashes.groupingSets([["pos", "col"], []], "pos", "col").count()
        top_counts = (
            counts.orderBy(F.desc("count")).limit(int(1 / min_share) + 1).collect()
        )
        min_count = max(
            min_share * max((count for *_, count in top_counts), default=0), 2
        )
        return [
            [key_hash for pos, key_hash, n in top_counts if pos == i and n >= min_count]
            for i in range(len(self._keys))
        ]


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, to `lookup_df`, which has one or a few rows per key.

    `how` is inner, left, left_semi or left_anti. A small lookup table is broadcast. Otherwise rows with hot keys,
    including null, are salted across all partitions by a hash of their content, and only the lookup rows for those
    keys are replicated. Unlike a random salt, a hash is deterministic across task retries. Identical rows get the
    same salt, so add an id to `rows` or aggregate them first.

    Hot keys are detected by sampling `rows`. If it is expensive to compute, pass the source table of its keys as
    `keys_from`. Several joins on one table can share a `HotKeys` instance. Without hot keys this falls back to a
    plain join, which preserves the benefit of bucketed tables.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(key), how)
    hot_keys = _as_hot_keys(rows if keys_from is None else keys_from, key)
    if not hot_keys.has_hot(key):
        return rows.join(lookup_df, list(key), how)
    is_hot, never = hot_keys.is_hot(key), F.lit(False)
    return (
        _add_salt(rows, is_hot, never)
        .join(_add_salt(lookup_df, never, is_hot), [*key, "_salt"], how)
        .drop("_salt")
    )


def lookup_null_safe(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Perform an inner `lookup` with null-safe key equality, as in GROUP BY."""
    key_struct = F.struct(*map(quoted, key))
    return lookup(
        rows.withColumn("_key", key_struct),
        lookup_df.withColumn("_key", key_struct).drop(*key),
        ["_key"],
    ).drop("_key")


def with_group_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    aggregates: Mapping[str, Column],
    keys_from: HotKeys | None = None,
) -> DataFrame:
    """Add per-`key` aggregates to each row, treating null keys as equal.

    A window needs one shuffle, whereas aggregating and joining back needs two. Only rows with hot keys, which a
    window would send to a single task, are aggregated and joined back.
    """
    hot_keys = _as_hot_keys(keys_from or rows, key)
    group_cols = [quoted(name) for name in key]
    window_exprs = {
        name: expr.over(Window.partitionBy(*group_cols))
        for name, expr in aggregates.items()
    }
    if not hot_keys.has_hot(key):
        return rows.withColumns(window_exprs)
    hot_rows = rows.filter(hot_keys.is_hot(key))
    other_rows = rows.filter(~hot_keys.is_hot(key))
    hot_aggs = materialize(
        hot_rows.groupBy(*group_cols).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return other_rows.withColumns(window_exprs).unionByName(
        lookup_null_safe(hot_rows, hot_aggs, key)
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_keys: HotKeys | None = None,
) -> DataFrame:
    """Inner-join two DataFrames, either of which may be skewed on `key`; see `lookup`."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(key))
    left_keys = _as_hot_keys(left_keys or left, key)
    right_keys = HotKeys(right, key)
    if not left_keys.has_hot(key) and not right_keys.has_hot(key):
        return left.join(right, list(key))
    hot_left = left_keys.is_hot(key)
    hot_right = right_keys.is_hot(key) & ~hot_left
    return (
        _add_salt(left, hot_left, hot_right)
        .join(_add_salt(right, hot_right, hot_left), [*key, "_salt"])
        .drop("_salt")
    )


def _as_hot_keys(source: DataFrame | HotKeys, key: Sequence[str]) -> HotKeys:
    return source if isinstance(source, HotKeys) else HotKeys(source, key)


def _add_salt(
    rows: DataFrame, should_salt: Column, should_replicate: Column
) -> DataFrame:
    """Add `_salt`: hash-based where `should_salt`, one row per salt value where `should_replicate`, otherwise 0."""
    n_salts = shuffle_partitions(rows.sparkSession)
    salts = (
        F.when(
            should_salt,
            F.array(F.pmod(F.hash(*map(quoted, rows.columns)), F.lit(n_salts))),
        )
        .when(should_replicate, F.sequence(F.lit(0), F.lit(n_salts - 1)))
        .otherwise(F.array(F.lit(0)))
    )
    return rows.withColumn("_salt", F.explode(salts))
