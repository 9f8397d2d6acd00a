"""Exact aggregation of many small counts, shuffled and stored as packed blocks instead of one row per count.

Each count has an unsigned 64-bit key and a 16-bit tag. Keys with the same prefix (upper 32 bits) are always stored in
the same block, so any computation that depends on a single prefix can run block by block, without a join.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatloom.llm.batches import (
    byte_strings,
    take_unchecked,
    slices_by_size,
    utf8_bytes,
)
from seatloom.llm.bit_contexts import hash_context
from seatloom.llm.repeats import distinct
from seatloom.scratch import materialize

KEY_PREFIX_SHIFT = 32
# A task flushes its partial sums once it holds this many distinct (key, tag) pairs.
_COUNTS_PER_FLUSH = 1 << 20
_COUNTS_PER_MERGE = 1 << 19
_COUNTS_PER_BLOCK = 1 << 15
_COLUMN_DTYPES = {
    "keys": np.dtype("<u8"),
    "tags": np.dtype("<u2"),
    "times": np.dtype("<i8"),
}
_SCHEMA = ", ".join(f"{name} binary" for name in _COLUMN_DTYPES)

# Parallel arrays of keys, tags and the frequency of each (key, tag) pair.
type Counts = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CountBlocks:
    """Materialized counts, aggregated in `n_shards` shards and stored as one block per row of `rows`."""

    rows: DataFrame
    n_shards: int

    def map(
        self, func: Callable[[Iterator[Counts]], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply `func` to the blocks of each partition and return the resulting rows."""
        return self.rows.mapInArrow(
            lambda batches: func(
                block for batch in batches for block in _iter_blocks(batch)
            ),
            schema,
        )

    def recounted(self, count_fn: Callable[[Counts], Counts]) -> "CountBlocks":
        """Derive new counts from each block with `count_fn` and aggregate them."""
        return sum_counts(
            self.rows, lambda batch: map(count_fn, _iter_blocks(batch)), self.n_shards
        )


class _CountAccumulator:
    """Buffers counts and aggregates them whenever enough new entries have been added."""

    def __init__(self):
        self._parts = []
        self._n_held = 0
        self.n_summed = 0

    def add(self, counts: Counts) -> None:
        self._parts.append(counts)
        self._n_held += len(counts[0])
        if self._n_held - self.n_summed >= _COUNTS_PER_MERGE:
            self._sum()

    def drain(self) -> list[Counts]:
        """Return the aggregated counts, if any, and reset the accumulator."""
        if self._n_held > self.n_summed:
            self._sum()
        sums = self._parts[:1] if self.n_summed else []
        self._parts, self._n_held, self.n_summed = [], 0, 0
        return sums

    def _sum(self) -> None:
        columns, self._parts = [np.hstack(column) for column in zip(*self._parts)], []
        self._parts.append(sum_by_key_and_tag(*columns)[0])
        self._n_held = self.n_summed = len(self._parts[0][0])


def sum_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], Iterable[Counts]], n_shards: int
) -> CountBlocks:
    """Aggregate the counts that `count_fn` produces for all batches of `df`.

    The aggregated counts of each of the `n_shards` shards must fit in a task's memory.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulator = _CountAccumulator()
        for counts in (counts for batch in batches for counts in count_fn(batch)):
            accumulator.add(counts)
            if accumulator.n_summed >= _COUNTS_PER_FLUSH:
                yield from (
                    _pack_by_shard(sums, n_shards) for sums in accumulator.drain()
                )
        yield from (_pack_by_shard(sums, n_shards) for sums in accumulator.drain())

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        accumulator = _CountAccumulator()
        for batch in batches:
            accumulator.add(_unpack_counts(batch))
        yield from map(_pack_by_key_prefix, accumulator.drain())

    sums = (
        df.mapInArrow(pre_aggregate, f"shard long, {_SCHEMA}")
        .groupBy("shard")
        .applyInArrow(merge_shard, _SCHEMA)
    )
    return CountBlocks(materialize(sums, large_rows=True), n_shards)


def sum_by_key_and_tag(
    keys: np.ndarray, tags: np.ndarray, counts: np.ndarray
) -> tuple[Counts, np.ndarray]:
    """Return the sum for each distinct (key, tag) pair, and the group index of each input count."""
    group_ids, indices = distinct(keys, tags)
    return (
        take_unchecked(keys, indices),
        take_unchecked(tags, indices),
        np.bincount(group_ids, counts).astype(np.int64),
    ), group_ids


def _pack_by_shard(counts: Counts, n_shards: int) -> pa.RecordBatch:
    shard_ids = (
        hash_context(counts[0] >> KEY_PREFIX_SHIFT).view(np.uint64) >> 32
    ) * n_shards >> 32
    order = np.argsort(shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable")
    nonempty_shards = np.flatnonzero(sizes := np.bincount(shard_ids.view(np.int64)))
    return pa.record_batch(
        {"shard": nonempty_shards} | _pack_counts(counts, order, sizes[nonempty_shards])
    )


def _pack_by_key_prefix(counts: Counts) -> pa.RecordBatch:
    _, prefix_sizes = np.unique(counts[0] >> KEY_PREFIX_SHIFT, return_counts=True)
    block_sizes = np.array(
        [
            prefix_sizes[block].sum()
            for block in slices_by_size(prefix_sizes, _COUNTS_PER_BLOCK)
        ]
    )
    return pa.record_batch(_pack_counts(counts, np.argsort(counts[0]), block_sizes))


def _pack_counts(
    counts: Counts, order: np.ndarray, sizes: np.ndarray
) -> dict[str, pa.Array]:
    """Reorder `counts` by `order` and pack them into binary columns, with `sizes` giving the entries per row."""
    offsets = np.append(0, np.cumsum(sizes))
    columns = {}
    for (name, dtype), column in zip(_COLUMN_DTYPES.items(), counts):
        values = take_unchecked(column, order).astype(dtype, copy=False)
        columns[name] = byte_strings(values, dtype.itemsize * offsets).cast(pa.binary())
    return columns


def _unpack_counts(batch: pa.RecordBatch) -> Counts:
    return tuple(
        utf8_bytes(batch[name])[0].view(dtype) for name, dtype in _COLUMN_DTYPES.items()
    )


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[Counts]:
    return (_unpack_counts(batch.slice(row, 1)) for row in range(len(batch)))
