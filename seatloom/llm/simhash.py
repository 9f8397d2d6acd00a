"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import quoted
from seatloom.llm.batches import slices_by_size
from seatloom.llm.components import find_connected_components
from seatloom.llm.documents import (
    KEY_TYPE,
    document_key,
    drop_documents,
    extract_lowercase_words,
    map_sliding_windows,
)
from seatloom.llm.hamming import find_close_pairs
from seatloom.operators.relational import (
    fits_broadcast,
    flag_members,
    lookup,
    ensure_min_partitions,
)
from seatloom.scratch import materialize

# Spark regexes treat only ASCII whitespace as whitespace: space, and tab through carriage return.
WORD_PATTERN = r"\S+"
_HASHES_PER_VOTE = 1 << 16


def simhash(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """Return each row's `document_key` and `fingerprint`, the bits set in more than half of its shingle hashes.

    Shingles are `shingle` words long, ASCII-lowercased, hashed with XXH64 (seed 42) and weighted by frequency.
    A text with fewer words is a single shingle. Null texts and texts without words have fingerprint zero.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": _majority_bits(batch["hashes"])}
            )

    hashes = map_sliding_windows(
        extract_lowercase_words("text", WORD_PATTERN),
        shingle,
        lambda words, _: F.xxhash64(F.concat_ws(" ", *words)),
        short=True,
    )
    hashed = ensure_min_partitions(documents.select("doc_id", "text")).select(
        document_key(), hashes.alias("hashes")
    )
    return hashed.mapInArrow(compute_fingerprints, f"key {KEY_TYPE}, fingerprint long")


def find_near_duplicate_groups(
    documents: DataFrame, shingle: int = 3, max_distance: int = 2, n_segments: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are within Hamming distance `max_distance`, directly or transitively.

    Returns one row per input row, including duplicates: `doc_id`, `fingerprint` and `component_id`, the smallest
    id in the group. Texts without words form a group like any other. Rows with a null id still link other rows,
    and `component_id` is null if all ids in the group are null. Empty input produces an empty result.

    Fingerprints are deduplicated before the search, so groups can be arbitrarily large. Texts are hashed without
    truncation, and other columns are ignored regardless of name.
    """
    fingerprints, components = _cluster_fingerprints(
        documents, shingle, max_distance, n_segments
    )
    grouped = lookup(fingerprints, components, ["fingerprint"])
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, max_distance: int = 2, n_segments: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by content.

    Only the keys of dropped or duplicated rows are joined to the documents. As long as Spark can broadcast those
    keys, only the text of duplicated rows is shuffled.
    """
    fingerprints, components = _cluster_fingerprints(
        documents, shingle, max_distance, n_segments
    )
    canonical_keys = components.select(
        F.struct("first.doc_id", "first.text_hash").alias("key")
    ).distinct()
    key_counts = flag_members(
        fingerprints.groupBy("key").count(), canonical_keys, "stays"
    )
    affected_keys = materialize(key_counts.filter("NOT stays OR count > 1"))
    unique_docs = drop_documents(documents, affected_keys)
    duplicate_keys = affected_keys.filter("stays").select("key")
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(
            _deduplicate_by_key(documents, materialize(duplicate_keys))
        )
    )


def _deduplicate_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the first row per key in `keys`, ordered by its non-text columns. Duplicates are combined map-side."""
    tiebreak_columns = [quoted(name) for name in documents.columns if name != "text"]
    # To shuffle texts only once, the join must reuse the aggregation's partitioning. That requires identical key types
    # and an inner join, since the optimizer would push a semi-join below the aggregation.
    key = document_key().cast(KEY_TYPE).alias("key")
    packed = documents.select(
        key,
        F.struct("*").alias("row"),
        F.to_json(F.struct(*tiebreak_columns)).alias("tie"),
    )
    if fits_broadcast(keys):
        packed = packed.join(F.broadcast(keys), "key", "left_semi")
    deduplicated = packed.groupBy("key").agg(F.min_by("row", "tie").alias("row"))
    return deduplicated.join(keys, "key").select("row.*")


def _cluster_fingerprints(
    documents: DataFrame, shingle: int, max_distance: int, n_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `key` and `fingerprint`, and the `first` document in each distinct fingerprint's group."""
    fingerprints = materialize(simhash(documents, shingle))
    sort_key = F.struct(
        F.isnull("key.doc_id").alias("lacks_id"), "key.doc_id", "key.text_hash"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_close_pairs(
        distinct_fingerprints.select("fingerprint"), max_distance, n_segments
    )
    roots = find_connected_components(edges).toDF("fingerprint", "root")
    canonical_by_root = (
        distinct_fingerprints.join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("linked_first"))
    )
    linked = lookup(roots, materialize(canonical_by_root), ["root"])
    canonical_doc = F.coalesce("linked_first", "first").alias("first")
    return fingerprints, distinct_fingerprints.join(
        linked, "fingerprint", "left"
    ).select("fingerprint", canonical_doc)


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """For each list of hashes, return an integer with the bits that are set in more than half of them."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    lengths = pc.list_value_length(hashes).to_numpy()
    result = np.empty((len(hashes), 8), np.uint8)
    for chunk in slices_by_size(lengths + 256, _HASHES_PER_VOTE):
        hash_bytes = hashes[chunk].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        n_bins = 256 * len(lengths[chunk])
        bin_offsets = np.repeat(np.arange(0, n_bins, 256), lengths[chunk])
        for byte_idx in range(8):
            bit_counts = (
                np.bincount(
                    bin_offsets + hash_bytes[:, byte_idx], minlength=n_bins
                ).reshape(-1, 256)
                @ byte_to_bits
            )
            result[chunk, byte_idx] = np.packbits(
                2 * bit_counts > lengths[chunk, None], axis=1
            )[:, 0]
    return pa.array(result.view(np.int64)[:, 0])
