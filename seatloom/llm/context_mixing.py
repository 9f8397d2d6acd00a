"""A byte-level context-mixing language model, trained and applied as Spark jobs.

Training counts the outcomes of each binary decision in each context across all documents. Every context has its own
counts, so the model grows with the corpus. Scoring broadcasts the most frequent contexts, joins each text to the
remaining contexts it needs, and mixes their predictions online from the first byte of the text to the last.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.llm.batches import (
    byte_lengths,
    to_list_array,
    take_unchecked,
    concat_ranges,
    slices_by_size,
    text_slices,
)
from seatloom.llm.bit_contexts import (
    CONTEXTS,
    HISTORY_BYTES,
    ByteCode,
    byte_stream,
    context_keys,
    mask_history,
    hash_context,
)
from seatloom.llm.context_counts import ENTRY_BYTES, ContextTable, count_contexts
from seatloom.llm.mixer import Mixer, pack_decisions
from seatloom.llm.mixer_fit import fit_mixer
from seatloom.llm.repeats import (
    REPEAT_BYTES,
    Repeats,
    WordIndex,
    distinct,
    find_repeats,
    index_words,
    in_pieces,
    find_repeats_from_words,
)
from seatloom.scratch import materialize

# Caps the broadcast table at 2 ** TABLE_BITS bytes. Does not affect scores.
TABLE_BITS = 26
# Approximate limits on the bytes and texts mixed in one batch. With more texts, a step no longer fits in the CPU cache.
_MIX_BATCH_BYTES = 1 << 20
_MIX_BATCH_TEXTS = 48
_LAST_CONTEXT_INDEX = len(CONTEXTS) - 1
# Maximum lookback of all contexts except the last.
_SHORT_CONTEXT_BYTES = max(order for order, _ in CONTEXTS[:_LAST_CONTEXT_INDEX])


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model. `common` is a broadcast ContextTable of the frequent contexts, and `rare` holds all others."""

    code: ByteCode
    common: Broadcast
    rare: DataFrame
    mixer: Mixer

    def with_cost(
        self,
        documents: DataFrame,
        extra_scorer: Callable[[WordIndex], dict] = lambda words: {},
        extra_fields: tuple[str, ...] = (),
    ) -> DataFrame:
        """Add a `cost` struct with the code length of `text` in `bits` and its `byte_stream` length in `n_bytes`.

        Null text is treated as empty and costs only its END marker. A text's cost is independent of the rest of its batch.
        `extra_scorer` lets another model reuse the word index: its columns, declared in `extra_fields`, extend the struct.
        """
        scorer = _Scorer(self.code, self.common, self.mixer)

        def score_chunk(texts: pa.Array, rare: ContextTable) -> pa.StructArray:
            words = index_words(byte_stream(texts)[0])
            extra_cols = extra_scorer(words)
            repeats = find_repeats_from_words(words)
            n_bytes = words.n_bytes()
            del words
            cost_cols = {
                "bits": scorer.bits_of(repeats, n_bytes, rare),
                "n_bytes": n_bytes,
            }
            return pa.record_batch(cost_cols | extra_cols).to_struct_array()

        def score_batch(texts: pa.Array, rare: pa.Array) -> pa.Array:
            costs = []
            for chunk in text_slices(texts, REPEAT_BYTES):
                table = ContextTable.of(*rare[: len(chunk)].flatten().flatten())
                rare = rare[len(chunk) :]
                # Texts are processed in lockstep, so batch those of similar length together.
                order = np.argsort(byte_lengths(chunk))
                costs.append(
                    score_chunk(chunk.take(order), table).take(np.argsort(order))
                )
            return pa.concat_arrays(costs)

        def find_missing_keys(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [scorer.lacking(chunk) for chunk in text_slices(texts, REPEAT_BYTES)]
            )

        cost_udf = F.arrow_udf(
            score_batch, ", ".join(["bits double", "n_bytes long", *extra_fields])
        )
        # Hash collisions are harmless: colliding rows just receive each other's contexts as well.
        keyed = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
        lookup_keys = keyed.select(
            "_row",
            F.arrow_udf(find_missing_keys, "array<long>")("text").alias("contexts"),
        )
        lookup_keys = lookup_keys.select(
            "_row", F.explode(F.array_distinct("contexts")).alias("context")
        )
        matched = (
            lookup_keys.join(self.rare, "context").repartition("_row").groupBy("_row")
        )
        matched = matched.agg(
            F.collect_set(F.struct("context", "predictions")).alias("_rare")
        )
        return (
            keyed.join(matched, "_row", "left")
            .withColumn("cost", cost_udf("text", "_rare"))
            .drop("_row", "_rare")
        )


@dataclass(frozen=True)
class _Scorer:
    """The part of the model that is serialized to executors."""

    code: ByteCode
    common: Broadcast
    mixer: Mixer

    def lacking(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's context keys that are missing from the broadcast table."""
        repeats = find_repeats(byte_stream(texts)[0])
        common = self.common.value
        # Lower-order contexts are at least as frequent, so they are broadcast whenever the highest-order one is.
        _, history_ids = common.find(hash_context(repeats.histories))
        keys = np.column_stack(context_keys(repeats.histories[history_ids])).ravel()
        _, missing = common.find(keys)
        n_missing = np.bincount(
            history_ids[missing // len(CONTEXTS)], minlength=len(repeats.histories)
        )
        return to_list_array(
            *next(repeats.spell(keys[missing], n_missing, [slice(0, len(texts))]))
        )

    def bits_of(
        self, repeats: Repeats, n_bytes: np.ndarray, rare: ContextTable
    ) -> np.ndarray:
        batch_slices = slices_by_size(
            np.maximum(n_bytes, _MIX_BATCH_BYTES // _MIX_BATCH_TEXTS), _MIX_BATCH_BYTES
        )
        batches = repeats.spell(
            *self._decisions(repeats.histories, repeats.pairs(), rare), batch_slices
        )
        return np.hstack([self.mixer.code_lengths(*batch) for batch in batches])

    def _decisions(
        self, history: np.ndarray, pairs: np.ndarray, rare: ContextTable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed decisions for the given bytes, and the number of decisions per byte.

        Many bytes differ only in their last context, so lookups for the other contexts are deduplicated.
        """
        group_ids, unique_indices = distinct(
            history >> 8 * (HISTORY_BYTES - _SHORT_CONTEXT_BYTES), pairs
        )
        short_decisions = np.hstack(
            [
                self._near(
                    take_unchecked(history, idx), take_unchecked(pairs, idx), rare
                )
                for idx in in_pieces(unique_indices)
            ]
        )
        lengths = take_unchecked(self.code.lengths.astype(np.int8), pairs)
        ends = np.cumsum(take_unchecked(lengths, unique_indices))
        packed = []
        for chunk_history, chunk_groups, sizes in zip(
            *map(in_pieces, (history, group_ids, lengths))
        ):
            sizes = sizes.astype(np.int64)
            packed.append(
                take_unchecked(
                    short_decisions,
                    concat_ranges(take_unchecked(ends, chunk_groups) - sizes, sizes),
                )
            )
            last_slots = packed[-1].view(np.int8)[_LAST_CONTEXT_INDEX :: len(CONTEXTS)]
            (last_slots[:],) = self._predict(
                chunk_history,
                [_LAST_CONTEXT_INDEX],
                sizes,
                last_slots.astype(np.uint8),
                rare,
            )
        return np.hstack(packed), lengths

    def _near(
        self, history: np.ndarray, pairs: np.ndarray, rare: ContextTable
    ) -> np.ndarray:
        """Pack the short-context decisions, with the node as a placeholder for the last context's prediction."""
        lengths, nodes, outcomes = self.code.decisions(pairs)
        predictions = self._predict(
            history, range(_LAST_CONTEXT_INDEX), lengths, nodes, rare
        )
        return pack_decisions([*predictions, nodes.view(np.int8)], outcomes)

    def _predict(
        self,
        history: np.ndarray,
        context_indices: Iterable[int],
        lengths: np.ndarray,
        nodes: np.ndarray,
        rare: ContextTable,
    ) -> list[np.ndarray]:
        """Return predictions for `nodes` from each of `context_indices`. `lengths` is the node count per byte."""
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.cumsum(lengths) - lengths
        common, predictions = self.common.value, []
        for context_index in context_indices:
            rows, missing = common.find(
                keys := hash_context(mask_history(history, context_index))
            )
            predictions.append(predicted := common.predict(rows, row_indices, nodes))
            if len(missing):
                rare_row_indices = np.repeat(np.arange(len(missing)), lengths[missing])
                positions = concat_ranges(starts[missing], lengths[missing])
                predicted[positions] = rare.predict(
                    rare.find(keys[missing])[0], rare_row_indices, nodes[positions]
                )
        return predictions


def train_context_mixing(
    documents: DataFrame, table_bits: int = TABLE_BITS
) -> ContextMixingModel:
    """Train a model on the full text of all `documents`. With no documents, every byte is equally likely.

    The most frequent contexts are broadcast, up to 2 ** `table_bits` bytes. The rest stay in a DataFrame, including
    all that occur only once. The mixer is a logistic classifier with 41 parameters, fitted on every byte.
    """
    spark = documents.sparkSession
    counts = count_contexts(documents)
    code = ByteCode.from_counts(counts.of_pairs())
    contexts = materialize(counts.predictions(code))
    mixer = fit_mixer(counts, code)

    # Bin contexts by log frequency and broadcast whole bins, most frequent first.
    entry_size = F.octet_length("predictions") + ENTRY_BYTES
    binned = contexts.withColumn("grade", F.floor(8 * F.log2("n")))
    remaining_bytes = 1 << table_bits
    broadcast_bins = []
    for bin_id, n_bytes in sorted(
        binned.filter("n > 1").groupBy("grade").agg(F.sum(entry_size)).collect(),
        reverse=True,
    ):
        if (remaining_bytes := remaining_bytes - n_bytes) >= 0:
            broadcast_bins.append(bin_id)
    is_common = (F.col("n") > 1) & F.col("grade").isin(broadcast_bins)
    common, rare = (
        binned.filter(condition).select("context", "predictions")
        for condition in (is_common, ~is_common)
    )
    table = ContextTable.of(
        *(column.combine_chunks() for column in common.toArrow().columns)
    )
    return ContextMixingModel(code, spark.sparkContext.broadcast(table), rare, mixer)
