"""Fits the mixer to every decision of every training text, from the counts alone.

The widest context of a byte implies its others, so what follows the widest contexts stands for all training bytes.
Each decision is predicted without its own count, or the mixer would learn to trust rare contexts blindly. Equal
decisions are merged with a weight, and each step of the fit sums over them in tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from seatloom.llm.batches import byte_strings, take_unchecked, concat_ranges
from seatloom.llm.bit_contexts import CONTEXTS, ByteCode, mask_history, hash_context
from seatloom.llm.context_counts import (
    ContextCounts,
    ContextTable,
    counts_to_table,
    held_out_predictions,
    is_low_order,
)
from seatloom.llm.count_blocks import (
    KEY_PREFIX_SHIFT,
    CountBlocks,
    Counts,
    sum_by_key_and_tag,
)
from seatloom.llm.mixer import Mixer, Sums, pack_decisions, unpack_decisions


def fit_mixer(counts: ContextCounts, code: ByteCode) -> Mixer:
    """The mixer for all bytes that `count_contexts` has counted."""
    decisions = count_held_out_decisions(counts, code)

    def total(sums: Sums) -> np.ndarray:
        def add_up(blocks: Iterator[Counts]) -> Iterator[pa.RecordBatch]:
            found = sum(
                sums(*unpack_decisions(_decisions_from_keys(keys)), times)
                for keys, _, times in blocks
            )
            if np.ndim(found):
                yield pa.record_batch({"sums": [found.ravel()]})

        return np.sum(
            [row.sums for row in decisions.map(add_up, "sums array<double>").collect()],
            axis=0,
        )

    return Mixer() if decisions.rows.isEmpty() else Mixer.fitted_by(total)


def count_held_out_decisions(counts: ContextCounts, code: ByteCode) -> CountBlocks:
    """How many times each distinct packed decision of the counted bytes was made. Each is a family of its own."""
    narrow = counts.narrow.map(
        partial(_low_order_predictions, code), "key long, predictions binary"
    ).toArrow()
    table = ContextTable.of(*(column.combine_chunks() for column in narrow.columns))
    shared = counts.narrow.rows.sparkSession.sparkContext.broadcast(table)
    return counts.widest.recounted(lambda block: _decisions(code, shared.value, *block))


def _decisions_from_keys(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64) >> KEY_PREFIX_SHIFT


def _low_order_keys(seen: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """A key for each narrow context with a pair. The pair is put among the bytes that are out of reach."""
    return hash_context(seen ^ pairs)


def _leave_one_out_predictions(code: ByteCode, counts: Counts) -> np.ndarray:
    """The held-out predictions for the decisions of each of `counts` in turn, which must be all of their contexts'."""
    return held_out_predictions(counts_to_table(counts), code, [counts[0]], counts[1])[
        0
    ]


def _low_order_predictions(
    code: ByteCode, blocks: Iterator[Counts]
) -> Iterator[pa.RecordBatch]:
    for seen, pairs, times in blocks:
        own = byte_strings(
            _leave_one_out_predictions(code, (seen, pairs, times)),
            np.append(0, np.cumsum(code.lengths[pairs])),
        )
        yield pa.record_batch(
            {"key": _low_order_keys(seen, pairs), "predictions": own.cast(pa.binary())}
        )


def _predict_block(
    code: ByteCode, narrow: ContextTable, block: Counts, number: int
) -> np.ndarray:
    """What the context with this `number` predicts for each decision in a `block` of the widest counts."""
    sums, kinds = sum_by_key_and_tag(mask_history(block[0], number), *block[1:])
    (seen, pairs, _), elsewhere = sums, is_low_order(sums[0], number)
    lengths = take_unchecked(code.lengths, pairs)
    rows, _ = narrow.find(_low_order_keys(seen[elsewhere], pairs[elsewhere]))
    cells = np.empty(lengths.sum(), np.int8)
    is_sent = elsewhere.repeat(lengths)
    cells[is_sent] = take_unchecked(
        narrow.cells,
        concat_ranges(take_unchecked(narrow.offsets, rows), lengths[elsewhere]),
    )
    cells[~is_sent] = _leave_one_out_predictions(
        code, tuple(column[~elsewhere] for column in sums)
    )
    return take_unchecked(
        cells,
        concat_ranges(
            take_unchecked(np.cumsum(lengths) - lengths, kinds),
            take_unchecked(lengths, kinds),
        ),
    )


def _decisions(
    code: ByteCode,
    narrow: ContextTable,
    widest: np.ndarray,
    pairs: np.ndarray,
    n: np.ndarray,
) -> Counts:
    lengths, _, outcomes = code.decisions(pairs)
    short, stem, *gated = (
        _predict_block(code, narrow, (widest, pairs, n), number)
        for number in range(len(CONTEXTS))
    )
    # No gate asks whether the stem is trusted, so decisions that differ only in that are merged.
    decisions = pack_decisions([short, stem & -2, *gated], outcomes)
    return (
        decisions.astype(np.uint64) << KEY_PREFIX_SHIFT,
        np.zeros(len(decisions), np.uint16),
        n.repeat(lengths),
    )
