"""Stateful streaming operators that handle key skew.

Spark's streaming deduplication and group state shuffle every row by key. These operators pre-filter on the map side.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seatloom.session import shuffle_partitions

# Number of Arrow batches that a task pre-filters at a time.
BATCHES_PER_BLOCK = 25
ENTRY_COLUMNS = ["rank", "id", "size", "tag"]
_OUTPUT_TYPES = {
    "queue": "string",
    "is_head": "boolean",
    "n_unchanged": "long",
} | dict.fromkeys(ENTRY_COLUMNS, "array<long>")


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per `key`, in the batch where it first arrives. Keys never expire from state."""

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, BATCHES_PER_BLOCK)):
            keys = table.select(key).append_column(
                "_row", pa.array(np.arange(len(table)))
            )
            yield from table.take(
                keys.group_by(key, use_threads=False).aggregate([("_row", "min")])[-1]
            ).to_batches()

    return stream.mapInArrow(
        deduplicate_locally, stream.schema.toNullable()
    ).dropDuplicates(list(key))


def track_queue_heads(
    stream: DataFrame, queue: Column, room: Column, **entry_columns: Column
) -> DataFrame:
    """Track the head of each queue, identified by the string key `queue`.

    Entries are ordered by `rank` and `id`. An entry is in the head if the total size ahead of it is less than `room`.
    `entry_columns` supplies ENTRY_COLUMNS as non-null integers; `size` must be positive and `tag` is passed through.
    Entries may be duplicated or late. A new entry can only move others back, so overflow entries are not kept in state.

    Each batch emits the `entries` of every changed head, with `is_head` and `n_unchanged`, the length of the unchanged
    prefix. Overflow entries are emitted in separate rows, where `queue` may be null.
    """
    numeric_columns = {"room": room} | {
        name: entry_columns[name] for name in ENTRY_COLUMNS
    }
    entries = stream.select(
        queue.alias("queue"),
        *(column.cast("long").alias(name) for name, column in numeric_columns.items())
    )
    salt = F.pmod(F.xxhash64("id"), F.lit(4 * shuffle_partitions(stream.sparkSession)))
    is_candidate = F.col("room") > 0
    prefiltered = entries.mapInPandas(_prefilter_overflow, entries.schema.toNullable())
    salted = prefiltered.withColumns(
        {
            "queue": F.when(is_candidate, F.col("queue")),
            "lane": F.when(~is_candidate, salt),
        }
    )
    heads = salted.groupBy("queue", "lane").applyInPandasWithState(
        _update_queue_state,
        ", ".join(map(" ".join, _OUTPUT_TYPES.items())),
        "head binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return heads.select(
        "queue", "is_head", "n_unchanged", F.arrays_zip(*ENTRY_COLUMNS).alias("entries")
    )


def _prefilter_overflow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each block and set `room` to 0 for its overflow entries, which cannot fit the full queue either."""
    for block in batched(frames, BATCHES_PER_BLOCK):
        entries = (
            pd.concat(block, ignore_index=True)
            .drop_duplicates("id")
            .sort_values(["rank", "id"])
        )
        preceding_size = entries.groupby("queue")["size"].cumsum() - entries["size"]
        yield entries.assign(
            room=entries["room"].where(preceding_size < entries["room"], 0)
        )


def _update_queue_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    def build_output(
        entries: np.ndarray, is_head: bool, n_unchanged: int
    ) -> pd.DataFrame:
        return pd.DataFrame(
            [(key[0], is_head, n_unchanged, *entries.T.tolist())],
            columns=[*_OUTPUT_TYPES],
            dtype=object,
        )

    head = previous_head = np.frombuffer(
        state.get[0] if state.exists else b"", np.int64
    ).reshape(-1, len(ENTRY_COLUMNS))
    for frame in frames:
        queue = np.unique(
            np.vstack([head, np.column_stack([frame[name] for name in ENTRY_COLUMNS])]),
            axis=0,
        )
        sizes = queue[:, ENTRY_COLUMNS.index("size")]
        head, overflow = np.split(
            queue, [np.searchsorted(np.cumsum(sizes) - sizes, frame["room"].iloc[0])]
        )
        if len(overflow):
            yield build_output(overflow, False, 0)
    if not np.array_equal(head, previous_head):
        state.update((head.tobytes(),))
        is_unchanged = (head[: len(previous_head)] == previous_head[: len(head)]).all(
            axis=1
        )
        yield build_output(head, True, int(np.cumprod(is_unchanged).sum()))
