"""Exact next-symbol counts for each context, and lookup tables of the resulting predictions.

Only the highest-order context of each byte is counted from the texts, and contexts ending in the same four bytes are
co-located. Any context that covers those four bytes can then be counted from a single block. The others are low-order
(`narrow`): each covers at most two bytes besides a space or end marker, so their number is bounded by the alphabet
rather than the corpus.

A context's `predictions` hold one byte per node, up to the highest node observed, followed by a zero that covers
all higher nodes. Zero means even odds and no observations.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.llm.batches import byte_strings, take_unchecked, text_slices, utf8_bytes
from seatloom.llm.bit_contexts import (
    CONTEXTS,
    N_PAIRS,
    ByteCode,
    byte_stream,
    mask_history,
    hash_context,
)
from seatloom.llm.count_blocks import (
    KEY_PREFIX_SHIFT,
    CountBlocks,
    Counts,
    sum_counts,
    sum_by_key_and_tag,
)
from seatloom.llm.mixer import predictions_from
from seatloom.llm.repeats import REPEAT_BYTES, find_repeats
from seatloom.operators.relational import ensure_min_partitions
from seatloom.session import shuffle_partitions

# Table overhead per context, excluding its predictions: the key, the offset and up to two buckets.
ENTRY_BYTES = 20
_TEXT_BYTES_PER_SHARD = 1 << 21
_COUNT_COLUMNS = ("context", "pair", "n")
# 0x01 in each byte that a low-order context masks out: the oldest of the last four, and all earlier ones.
_LOW_ORDER_THRESHOLD = int.from_bytes([1] * (KEY_PREFIX_SHIFT // 8 + 1))


@dataclass(frozen=True)
class ContextTable:
    """Lookup table of context predictions, sorted by key. Missing contexts map to a final, neutral sentinel row."""

    keys: np.ndarray
    offsets: np.ndarray
    cells: np.ndarray
    # Maps a key's leading bits to the row where probing starts.
    buckets: np.ndarray
    shift: int

    @classmethod
    def of(cls, contexts: pa.Array, predictions: pa.Array) -> Self:
        keys, indices = np.unique(contexts.to_numpy(), return_index=True)
        cells, offsets = utf8_bytes(
            pa.concat_arrays(
                [predictions.take(indices), pa.array([b"\0"], predictions.type)]
            )
        )
        n_bits = max(len(keys).bit_length(), 1)
        lower_bounds = np.arange(-1 << n_bits - 1, 1 << n_bits - 1) << 64 - n_bits
        buckets = np.searchsorted(keys, lower_bounds).astype(np.int32)
        keys = np.append(keys, np.iinfo(np.int64).max)
        return cls(
            keys, offsets.astype(np.int32), cells.view(np.int8), buckets, 64 - n_bits
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row of each key, and the indices of the keys missing from the table."""
        rows = take_unchecked(
            self.buckets, (keys >> self.shift) + len(self.buckets) // 2
        ).astype(np.int64)
        mismatched = pending = np.flatnonzero(take_unchecked(self.keys, rows) != keys)
        while len(
            pending := pending[
                take_unchecked(self.keys, take_unchecked(rows, pending))
                < take_unchecked(keys, pending)
            ]
        ):
            rows[pending] += 1
        missing = mismatched[
            take_unchecked(self.keys, take_unchecked(rows, mismatched))
            != take_unchecked(keys, mismatched)
        ]
        rows[missing] = len(self.keys) - 1
        return rows, missing

    def predict(
        self, rows: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the prediction for each `nodes[i]` from the context at `rows[row_indices[i]]`."""
        starts = take_unchecked(self.offsets, rows).astype(np.int64)
        max_nodes = (take_unchecked(self.offsets[1:], rows) - starts - 1).astype(
            np.uint8
        )
        positions = take_unchecked(starts, row_indices)
        positions += np.minimum(nodes, take_unchecked(max_nodes, row_indices))
        return take_unchecked(self.cells, positions)


@dataclass(frozen=True)
class ContextCounts:
    """Pair counts for the highest-order (`widest`) and low-order (`narrow`) contexts, keyed by `mask_history`."""

    widest: CountBlocks
    narrow: CountBlocks

    def of_pairs(self) -> np.ndarray:
        """Return the total count of each of the N_PAIRS byte pairs."""
        totals = dict(
            self.widest.map(_count_pairs, "pair long, n long")
            .groupBy("pair")
            .sum("n")
            .collect()
        )
        return np.array([totals.get(pair, 0) for pair in range(N_PAIRS)])

    def predictions(self, code: ByteCode) -> DataFrame:
        """Return one row per context of every order: its `context` key, occurrence count `n` and `predictions`."""

        def build_batches(blocks: Iterator[Counts]) -> Iterator[pa.RecordBatch]:
            return (
                _build_prediction_batch(counts_to_table(counts), code)
                for counts in blocks
                if len(counts[0])
            )

        def build_high_order_batches(
            blocks: Iterator[Counts],
        ) -> Iterator[pa.RecordBatch]:
            return build_batches(
                _marginalize_counts(block, narrow=False) for block in blocks
            )

        schema = "context long, n long, predictions binary"
        return self.widest.map(build_high_order_batches, schema).union(
            self.narrow.map(build_batches, schema)
        )


def count_contexts(texts: DataFrame) -> ContextCounts:
    """Compute context counts over every byte of the `text` column."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        shuffle_partitions(texts.sparkSession), n_bytes // _TEXT_BYTES_PER_SHARD
    )
    widest = sum_counts(
        ensure_min_partitions(texts.select("text")), _count_batch_contexts, n_shards
    )
    return ContextCounts(
        widest, widest.recounted(partial(_marginalize_counts, narrow=True))
    )


def is_low_order(masked_history: np.ndarray, context_index: int) -> np.ndarray:
    """Check whether each `mask_history` value for `context_index` is low-order, so its counts may span blocks."""
    return (
        masked_history & 0xFF * _LOW_ORDER_THRESHOLD
        == (0xFF - context_index) * _LOW_ORDER_THRESHOLD
    )


def counts_to_table(counts: Counts) -> pa.Table:
    """Convert `counts` to an Arrow table with the columns `context`, `pair` and `n`."""
    return pa.table(list(counts), _COUNT_COLUMNS)


def held_out_predictions(
    counts: pa.Table, code: ByteCode, keys: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return leave-one-out predictions from `counts` for the decisions of `pairs`, per row of context `keys`."""
    contexts, _, cell_ids, bit_counts = _count_node_bits(counts, code)
    lengths, nodes, outcomes = code.decisions(pairs)
    held_out = np.column_stack([1 - outcomes, outcomes])
    lookup_ids = (
        np.repeat(np.searchsorted(contexts, row), lengths) << 8 | nodes for row in keys
    )
    return np.stack(
        [
            predictions_from(bit_counts[np.searchsorted(cell_ids, row)] - held_out)
            for row in lookup_ids
        ]
    )


def _count_batch_contexts(batch: pa.RecordBatch) -> Iterator[Counts]:
    return map(_count_widest_contexts, text_slices(batch["text"], REPEAT_BYTES))


def _count_widest_contexts(texts: pa.Array) -> Counts:
    repeats = find_repeats(byte_stream(texts)[0])
    is_observed = (counts := repeats.times()) > 0
    return (
        repeats.histories[is_observed],
        repeats.pairs()[is_observed].astype(np.uint16),
        counts[is_observed],
    )


def _count_pairs(blocks: Iterator[Counts]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(N_PAIRS, np.int64)
    for _, pairs, counts in blocks:
        np.add.at(totals, pairs, counts)
    yield pa.record_batch({"pair": np.flatnonzero(totals), "n": totals[totals > 0]})


def _marginalize_counts(widest: Counts, narrow: bool) -> Counts:
    """Roll up a block of `widest` counts into the low-order contexts if `narrow`, otherwise into the remaining ones."""
    (history, pairs, counts), partial_sums = widest, []
    for context_index in range(len(CONTEXTS)):
        selected = (
            is_low_order(
                masked_history := mask_history(history, context_index), context_index
            )
            == narrow
        )
        partial_sums.append(
            sum_by_key_and_tag(
                masked_history[selected], pairs[selected], counts[selected]
            )[0]
        )
    return tuple(map(np.hstack, zip(*partial_sums)))


def _count_node_bits(
    counts: pa.Table, code: ByteCode
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted keys, each row's key index, observed cell IDs (256 * key index + node) and their 0/1 counts."""
    contexts, pairs, weights = (counts[name].to_numpy() for name in _COUNT_COLUMNS)
    keys, key_indices = np.unique(contexts, return_inverse=True)
    lengths, nodes, outcomes = code.decisions(pairs)
    cell_ids, inverse = np.unique(
        np.repeat(key_indices, lengths) << 8 | nodes, return_inverse=True
    )
    return (
        keys,
        key_indices,
        cell_ids,
        np.bincount(
            2 * inverse + outcomes, np.repeat(weights, lengths), 2 * len(cell_ids)
        ).reshape(-1, 2),
    )


def _build_prediction_batch(counts: pa.Table, code: ByteCode) -> pa.RecordBatch:
    contexts, key_indices, cell_ids, bit_counts = _count_node_bits(counts, code)
    widths = np.zeros(len(contexts), np.int64)
    np.maximum.at(widths, cell_ids >> 8, (cell_ids & 255) + 2)
    offsets = np.append(0, np.cumsum(widths))
    cells = np.zeros(offsets[-1], np.int8)
    cells[offsets[cell_ids >> 8] + (cell_ids & 255)] = predictions_from(bit_counts)
    return pa.record_batch(
        {
            "context": hash_context(contexts),
            "n": np.bincount(key_indices, counts["n"].to_numpy()).astype(np.int64),
            "predictions": byte_strings(cells, offsets).cast(pa.binary()),
        }
    )
