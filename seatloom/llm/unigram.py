"""Exact unigram model with add-k smoothing and an unbounded vocabulary, used as a baseline for stronger models."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.llm.batches import (
    byte_lengths,
    byte_strings,
    to_list_array,
    flatten_nonempty,
    take_unchecked,
    concat_ranges,
    slices_by_size,
    text_slices,
    utf8_bytes,
)
from seatloom.llm.bit_contexts import HISTORY_BYTES, byte_stream
from seatloom.llm.repeats import WordIndex, index_words
from seatloom.operators.relational import ensure_min_partitions
from seatloom.scratch import materialize
from seatloom.session import shuffle_partitions

SMOOTHING = 0.1
# Size limit for broadcasting common words. The remaining words are joined, and none of them is a hot key.
COMMON_WORD_BYTES = 64 << 20
_ENTRY_BYTES = 16
_SLICE_BYTES = 4 << 20
_SHARDS_PER_PARTITION = 4
_COUNTS_PER_MERGE = 1 << 19
_TEXTS_PER_SHARD = 1 << 12
_COUNT_COLUMNS = ("word", "n_train", "n_all")
# Per-byte hash values, summed over a word's bytes to determine its shard.
_BYTE_HASHES = np.array([pow(7, byte + 99, 2**31 - 1) for byte in range(256)])
# Words are never empty, so the empty string is safe to use as the EOS token.
_END_TOKEN = ""
_COMMON_FIELDS = (
    "common struct<n_tokens: long, n_known: long, log_counts: double, rare: string>",
)

# Adds a `cost` struct column with the given fields, computed by applying a callback to the word index of the texts.
type Scan = Callable[
    [DataFrame, Callable[[WordIndex], dict], tuple[str, ...]], DataFrame
]


def score_unigrams(
    documents: DataFrame,
    is_training: Column,
    beside: Scan | None = None,
    common_word_bytes: int = COMMON_WORD_BYTES,
) -> DataFrame:
    """Score each document using token counts from the rows matching `is_training`, a predicate on ID and text.

    Text is split on ASCII whitespace, A-Z is lowercased and one EOS token is appended. The result has `doc_id`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and `base_score` (the log10 probability).

    `beside` is another model's scan function. If given, both models share its tokenization pass, and its `cost`
    column is included after `doc_id`.
    """
    texts = ensure_min_partitions(documents.select("doc_id", "text"))
    flagged = texts.select(
        "text", F.coalesce(is_training, F.lit(False)).alias("trains")
    )
    vocabulary = materialize(
        _build_vocabulary(
            flagged, max(documents.rdd.getNumPartitions(), 1) * _SHARDS_PER_PARTITION
        )
    )
    totals = vocabulary.agg(
        F.sum("n_train"), F.count_if(F.col("n_train") > 0), F.sum("n_all")
    ).first()
    train_tokens, n_distinct, total_tokens = (total or 0 for total in totals)

    # A word is common if its share of all tokens is at least its share of the byte budget. This caps broadcast size.
    is_common = (
        F.col("n_all") / max(total_tokens, 1)
        >= (F.octet_length("word") + _ENTRY_BYTES) / common_word_bytes
    )
    common = (
        vocabulary.filter(is_common | (F.col("word") == _END_TOKEN))
        .select("word", "n_train")
        .toArrow()
    )
    common = documents.sparkSession.sparkContext.broadcast(common.combine_chunks())

    scanned = (beside or _scan)(
        texts,
        lambda words: {"common": _score_common_tokens(words, common.value)},
        _COMMON_FIELDS,
    )
    scanned = materialize(
        scanned.select(
            "doc_id", "cost", F.monotonically_increasing_id().alias("row_id")
        )
    )
    rare_scores = _score_rare_words(
        scanned.select("row_id", "cost.common.rare"), vocabulary.filter(~is_common)
    )
    log_counts = F.col("cost.common.log_counts") + F.coalesce("logs", F.lit(0.0))
    log_total = F.log10(F.lit(train_tokens + SMOOTHING * (n_distinct + 1)))
    return scanned.join(rare_scores, "row_id", "left").select(
        "doc_id",
        *([F.col("cost").dropFields("common").alias("cost")] if beside else []),
        "cost.common.n_tokens",
        (F.col("cost.common.n_known") + F.coalesce("n_known", F.lit(0))).alias(
            "n_known"
        ),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("cost.common.n_tokens") * log_total).alias("base_score"),
    )


def _scan(
    texts: DataFrame, read: Callable[[WordIndex], dict], fields: tuple[str, ...]
) -> DataFrame:
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.record_batch(read(words)).to_struct_array()
                for words in _iter_word_indexes(texts)
            ]
        )

    return texts.withColumn("cost", F.arrow_udf(scan_batch, ", ".join(fields))("text"))


def _iter_word_indexes(texts: pa.Array) -> Iterator[WordIndex]:
    return (
        index_words(byte_stream(chunk)[0]) for chunk in text_slices(texts, _SLICE_BYTES)
    )


def _tokenize(words: WordIndex) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, the dictionary index of every token in order, and the token count of each text."""
    sizes = words.lengths - 1
    data = take_unchecked(
        words.stream[HISTORY_BYTES:], concat_ranges(words.starts, sizes)
    )
    offsets = np.hstack([0, sizes, 0]).cumsum()
    # The last dictionary entry is EOS. The stream of a text with no words already has it as its only word.
    has_words = words.n_bytes() > 1
    codes = np.insert(words.numbers, words.firsts[1:][has_words], len(sizes))
    return (
        byte_strings(data, offsets).cast(pa.binary()).view(pa.string()),
        codes,
        np.diff(words.firsts) + has_words,
    )


def _pack_by_word_shard(rows: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    """Hash-partition `rows` by `word` and pack each shard with `_pack_rows`."""
    data, offsets = utf8_bytes(rows["word"])
    return _pack_rows(
        rows,
        np.diff(np.append(0, np.cumsum(_BYTE_HASHES.take(data))).take(offsets))
        % n_shards,
    )


def _pack_rows(rows: pa.RecordBatch, shards: np.ndarray) -> pa.RecordBatch:
    """Pack `rows` into one row per `shard`, joining words with spaces and concatenating longs as raw bytes."""
    order = pc.array_sort_indices(shards).to_numpy()
    rows, shards = rows.take(order), shards[order]
    bounds = np.append(np.flatnonzero(np.diff(shards, prepend=-1)), len(shards))

    def pack_column(column: pa.Array) -> pa.Array:
        if column.type != pa.int64():
            return pc.binary_join(
                to_list_array(column.cast(pa.string()), np.diff(bounds)), " "
            )
        return byte_strings(column.to_numpy(), 8 * bounds).cast(pa.binary())

    return pa.record_batch(
        [shards[bounds[:-1]], *map(pack_column, rows.columns)],
        ["shard", *rows.column_names],
    )


def _unpack_rows(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """Unpack the output of `_pack_rows` into individual rows."""

    def unpack_column(column: pa.Array) -> pa.Array | np.ndarray:
        if column.type in (pa.string(), pa.large_string()):
            return pc.split_pattern(column, " ").flatten().cast(pa.string())
        return utf8_bytes(column)[0].view(np.int64)

    rows = pa.table(rows).drop_columns("shard")
    return pa.record_batch(
        [unpack_column(column.combine_chunks()) for column in rows.columns],
        rows.column_names,
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches into batches large enough to pack efficiently."""
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= _SLICE_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_vocabulary(texts: DataFrame, n_shards: int) -> DataFrame:
    """Compute `n_train` and `n_all` for each `word`. Partial counts are shuffled as one packed row per shard."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_by_word_shard(counts, n_shards) for counts in _count_tokens(batches)
        )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            partials.append(pa.table(_unpack_rows(batch)))
            if sum(map(len, partials[1:])) >= _COUNTS_PER_MERGE:
                partials = [_sum_word_counts(partials)]
        yield from _sum_word_counts(partials).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, "shard long, word string, n_train binary, n_all binary"
    )
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "word string, n_train long, n_all long"
    )


def _sum_word_counts(parts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(parts)
        .group_by("word", use_threads=False)
        .aggregate([("n_train", "sum"), ("n_all", "sum")])
    )
    return sums.select(["word", "n_train_sum", "n_all_sum"]).rename_columns(
        _COUNT_COLUMNS
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_training = batch["trains"].to_numpy(zero_copy_only=False)
        for words, codes, n_tokens in map(_tokenize, _iter_word_indexes(batch["text"])):
            n_train = np.bincount(
                codes[is_training[: len(n_tokens)].repeat(n_tokens)],
                minlength=len(words),
            )
            yield pa.record_batch(
                [words, n_train, np.bincount(codes, minlength=len(words))],
                _COUNT_COLUMNS,
            )
            is_training = is_training[len(n_tokens) :]


def _score_common_tokens(
    word_index: WordIndex, common_counts: pa.Table
) -> pa.StructArray:
    """Return the aggregated common-token scores of each text, along with its rare words as a space-separated string."""
    words, codes, n_tokens = _tokenize(word_index)
    counts = (
        common_counts["n_train"]
        .take(pc.index_in(words, common_counts["word"]))
        .fill_null(-1)
        .to_numpy()
    )
    log_counts = np.where(counts < 0, 0, np.log10(np.maximum(counts, 0) + SMOOTHING))
    rows = np.arange(n_texts := len(n_tokens)).repeat(n_tokens)
    rare, unknown = (
        np.flatnonzero(take_unchecked(mask, codes))
        for mask in (counts < 0, counts <= 0)
    )
    columns = {
        "n_tokens": n_tokens,
        "n_known": n_tokens - np.bincount(rows[unknown], minlength=n_texts),
        "log_counts": np.bincount(rows, take_unchecked(log_counts, codes)),
        "rare": pc.binary_join(
            to_list_array(
                words.take(codes[rare]), np.bincount(rows[rare], minlength=n_texts)
            ),
            " ",
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _score_rare_words(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join `rare` words to their counts and aggregate the scores by `row_id`. Both shuffles use packed rows."""
    n_bytes = (
        vocabulary.agg(
            F.sum(F.col("n_all") * (F.octet_length("word") + _ENTRY_BYTES))
        ).first()[0]
        or 0
    )
    # Each shard must fit in memory, so scale the shard count with the volume of rare-word occurrences.
    n_shards = max(shuffle_partitions(texts.sparkSession), n_bytes // _SLICE_BYTES)

    def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in slices_by_size(byte_lengths(batch["rare"]), _SLICE_BYTES)
        ):
            words, rows = flatten_nonempty(pc.split_pattern(chunk["rare"], " "))
            yield pa.record_batch({"word": words, "row_id": chunk["row_id"].take(rows)})

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_by_word_shard(rows, n_shards) for rows in _coalesce_batches(batches)
        )

    def join_counts(occurrences: pa.Table, counts: pa.Table) -> pa.Table:
        occurrences = _unpack_rows(occurrences)
        counts = _unpack_rows(counts)
        n_train = (
            counts["n_train"]
            .take(pc.index_in(occurrences["word"], counts["word"]))
            .fill_null(0)
        )
        joined = pa.record_batch({"row_id": occurrences["row_id"], "n_train": n_train})
        return pa.table(
            _pack_rows(joined, occurrences["row_id"].to_numpy() // _TEXTS_PER_SHARD)
        )

    def aggregate_scores(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_row_id = key[0].as_py() * _TEXTS_PER_SHARD
        sums = np.zeros((3, _TEXTS_PER_SHARD))
        for batch in map(_unpack_rows, batches):
            rows, n_train = (
                batch["row_id"].to_numpy() - first_row_id,
                batch["n_train"].to_numpy(),
            )
            terms = None, n_train > 0, np.log10(n_train + SMOOTHING)
            sums += [np.bincount(rows, weights, _TEXTS_PER_SHARD) for weights in terms]
        _, n_known, log_counts = sums[:, (rows := np.flatnonzero(sums[0]))]
        yield pa.record_batch(
            {
                "row_id": first_row_id + rows,
                "n_known": n_known.astype(np.int64),
                "logs": log_counts,
            }
        )

    occurrences = texts.mapInArrow(
        lambda batches: pack_batches(explode_words(batches)),
        "shard long, word string, row_id binary",
    )
    counts = vocabulary.filter("n_train > 0").select("word", "n_train")
    counts = counts.mapInArrow(pack_batches, "shard long, word string, n_train binary")
    cogrouped = occurrences.groupBy("shard").cogroup(counts.groupBy("shard"))
    joined = cogrouped.applyInArrow(
        join_counts, "shard long, row_id binary, n_train binary"
    )
    return joined.groupBy("shard").applyInArrow(
        aggregate_scores, "row_id long, n_known long, logs double"
    )
