"""Finds benchmark passages in training documents by winnowing, using only built-in functions.

Winnowing selects the lowest-hash k-gram from every window of consecutive word k-grams (Schleimer, Wilkerson and
Aiken, 2003). Two texts that share a long enough span therefore share a fingerprint inside it. Document and benchmark
fingerprints are joined, each hit is expanded to its candidate windows, and those are compared word by word. The
result is exact because hashes are only used to generate candidates.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.llm.documents import (
    document_key,
    drop_documents,
    let,
    extract_lowercase_words,
    null_to_empty,
    map_sliding_windows,
)
from seatloom.operators.relational import lookup, ensure_min_partitions
from seatloom.scratch import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Broadcast the benchmark windows up to this total size, which avoids shuffling any text.
MAX_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64
# A positional hash packs a k-gram's hash into the high bits and its position into the low bits,
# so the minimum is the leftmost lowest hash.
_POSITION_BITS = 31


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 4,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find where each document contains `window` consecutive words of a `benchmark` item (`item_id`, `text`).

    A shorter item matches only if it occurs in full. ASCII case and punctuation are ignored.
    `gram` (the length of a hashed k-gram) and `max_broadcast_bytes` only affect performance.

    Returns one row per row of `documents`, including duplicates and rows with a null id: `doc_id`, `n_words`,
    `n_hit` (words inside a match), the sorted distinct `item_ids`, and the merged `spans` as zero-based word
    positions, with `end` exclusive. Null and empty texts have no words and match nothing, on either side.
    An item with a null id still matches but is not listed in `item_ids`. An empty benchmark produces no matches.
    Texts are never truncated. Other columns are ignored, and empty `documents` gives an empty result.
    """
    matches = _find_window_matches(
        documents, benchmark, window, gram, max_broadcast_bytes
    )
    hits = matches.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hits = hits.select(
        "key", "item_ids", _merge_windows(F.col("windows")).alias("spans")
    )
    n_words = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    word_counts = ensure_min_partitions(documents.select("doc_id", "text")).select(
        document_key(), n_words.alias("n_words")
    )
    spans = F.coalesce("spans", F.array())
    return word_counts.join(hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        spans.alias("spans"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4
) -> DataFrame:
    """Drop the rows of `documents` in which `find_contamination` finds a match, preserving all columns."""
    # Use a constant item id so that a window shared by many items is deduplicated and matches only once.
    anonymized = benchmark.select(F.lit(0).alias("item_id"), "text")
    matches = _find_window_matches(
        documents, anonymized, window, gram, MAX_BROADCAST_BYTES
    )
    return drop_documents(documents, matches.select("key").distinct())


def winnow(words: Column, gram: int, guarantee: int) -> Column:
    """Return the winnowing fingerprints of `words`: the minimum positional hash in each window of `guarantee` words."""

    def widen_window(hashes: Column, step: int) -> Column:
        n_windows = F.greatest(F.size(hashes) - step, F.lit(0))
        return F.zip_with(
            F.slice(hashes, 1, n_windows),
            F.slice(hashes, step + 1, n_windows),
            lambda a, b: F.least(a, b),
        )

    # Compute each window's minimum from the minima of two overlapping windows of at least half its width.
    minima = _positional_hashes(words, gram)
    covered = 1
    width = guarantee - gram + 1
    while covered < width:
        step = min(covered, width - covered)
        minima = let(minima, partial(widen_window, step=step))
        covered = covered + step
    return F.array_distinct(minima)


def _find_window_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int, max_bytes: int
) -> DataFrame:
    """Return one row per occurrence of a benchmark window in a document: `key`, `start`, `end` and `item_id`."""
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be at least 1")
    windows = materialize(_benchmark_windows(benchmark, window, gram))
    tier_bytes = dict(
        windows.groupBy("guarantee")
        .agg(F.sum(F.octet_length("quote") + _ROW_OVERHEAD_BYTES))
        .collect()
    )

    def join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        if sum(tier_bytes.values()) <= max_bytes:
            return df.join(F.broadcast(lookup_df), join_key)
        return lookup(df, lookup_df, [join_key])

    # The distinct (offset, length) pairs per fingerprint are bounded, no matter how many items share it.
    placements = windows.groupBy("fingerprint").agg(
        F.collect_set(F.struct("offset", "length")).alias("placements")
    )
    hits = join(
        _document_fingerprints(documents, sorted(tier_bytes) or [window], window, gram),
        placements,
        "fingerprint",
    )
    candidates = (
        hits.select("*", F.inline("placements"))
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("start >= context_start")
        .selectExpr(
            "key",
            "start",
            "array_join(slice(context, start - context_start + 1, length), ' ') AS quote",
        )
    )
    matches = join(candidates, windows.select("quote", "length", "item_id"), "quote")
    return matches.selectExpr("key", "start", "start + length AS end", "item_id")


def _benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each item's distinct windows, with the fingerprint that winnowing selects in any text containing them.

    Short items need denser winnowing. To limit the number of passes, they are grouped into tiers, each with half the
    `guarantee` of the previous one.
    """

    def build_tier(guarantee: int) -> Column:
        min_hash = F.array_min(_positional_hashes(words, min(gram, guarantee)))
        return F.when(
            length >= guarantee,
            F.struct(F.lit(guarantee).alias("guarantee"), min_hash.alias("mark")),
        )

    words, length = F.col("words"), F.size("words")
    windows = map_sliding_windows(
        extract_lowercase_words("text", WORD_PATTERN),
        window,
        lambda tokens, _: F.array_compact(F.array(*tokens)),
        short=True,
    )
    tiers = [build_tier(window >> shift) for shift in range(window.bit_length())]
    return (
        benchmark.select("item_id", F.explode(windows).alias("words"))
        .select("*", F.inline(F.array(F.coalesce(*tiers))))
        .select(
            "item_id",
            "guarantee",
            F.array_join(words, " ").alias("quote"),
            length.alias("length"),
            _extract_hash(F.col("mark")).alias("fingerprint"),
            _extract_position(F.col("mark")).alias("offset"),
        )
        .distinct()
    )


def _document_fingerprints(
    documents: DataFrame, guarantees: list[int], window: int, gram: int
) -> DataFrame:
    """Return one row per fingerprint, with the surrounding words that a window could cover."""
    words = F.col("words")
    position = _extract_position(F.col("mark"))
    hashes = F.concat(
        *(winnow(words, min(gram, guarantee), guarantee) for guarantee in guarantees)
    )
    context_start = F.greatest(position - (window - 1), F.lit(0))
    return (
        ensure_min_partitions(documents.select("doc_id", "text"))
        .select(
            document_key(), extract_lowercase_words("text", WORD_PATTERN).alias("words")
        )
        .withColumn("marks", hashes)
        # With a plain explode, the optimizer would infer a filter that evaluates `marks` a second time.
        .select("key", "words", F.explode_outer("marks").alias("mark"))
        .select(
            "key",
            _extract_hash(F.col("mark")).alias("fingerprint"),
            position.alias("position"),
            context_start.alias("context_start"),
            F.slice(words, context_start + 1, 2 * window - 1).alias("context"),
        )
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent `windows` into maximal word spans."""

    def to_spans(positions: Column) -> Column:
        starts = F.filter(
            positions,
            lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1),
        )
        ends = F.filter(
            positions,
            lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1),
        )
        return F.zip_with(
            starts,
            ends,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    covered = F.flatten(
        F.transform(windows, lambda span: F.sequence(span.start, span.end - 1))
    )
    return let(F.array_distinct(covered), to_spans)


def _positional_hashes(words: Column, gram: int) -> Column:
    return map_sliding_windows(
        words,
        gram,
        lambda kgram, position: F.shiftleft(F.xxhash64(*kgram), _POSITION_BITS)
        + position,
    )


def _extract_hash(positional_hash: Column) -> Column:
    return F.shiftright(positional_hash, _POSITION_BITS)


def _extract_position(positional_hash: Column) -> Column:
    return positional_hash.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
