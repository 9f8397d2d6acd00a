"""Tokenize a corpus and write it as packed token ID matrices that a trainer can load without parsing."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.llm.batches import to_list_array, positions_within_groups, utf8_bytes
from seatloom.llm.best_fit import best_fit_decreasing
from seatloom.llm.documents import null_to_empty, explode_copies
from seatloom.llm.tokenizer import Tokenizer
from seatloom.scratch import materialize
from seatloom.session import shuffle_partitions

SEQUENCE_LENGTH = 2048
BYTES_PER_SHARD = 8 << 20
# Tokenization is expensive per byte, so it uses more tasks than a typical shuffle.
TASKS_PER_PARTITION = 4
# Upper bound on the number of heavily duplicated rows whose copies are salted across shards.
MAX_HOT_ROWS = 10_000
SEQUENCE_SCHEMA = """
    shard int, row_no long, n_tokens long, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>
"""
_ROW_OVERHEAD_BYTES = 64


def write_packed_ids(
    documents: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    bytes_per_shard: int = BYTES_PER_SHARD,
) -> DataFrame:
    """Write the output of `pack_token_ids` as Parquet to the new directory `path` and return the written data.

    Spark's writer commits the files, so task retries do not create duplicates. Extra input columns are ignored.
    """
    pack_token_ids(
        documents, tokenizer, sequence_length, bytes_per_shard
    ).write.parquet(path, compression="zstd")
    return documents.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def pack_token_ids(
    documents: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    bytes_per_shard: int = BYTES_PER_SHARD,
) -> DataFrame:
    """Tokenize `documents` and pack them into sequences of `sequence_length` using best-fit decreasing.

    Only documents longer than one sequence are split, into full sequences plus a remainder, and no tokens are
    dropped. Each `shard` is a matrix, and each output row holds row `row_no` of that matrix:

    - `input_ids` and `position_ids` are little-endian integers, decoded by `ids_to_matrix`. Positions restart at 0
      in every segment. After the first `n_tokens`, IDs are padded with the EOS ID and positions with 0.
    - `cu_seqlens` holds the segment boundaries, from 0 to `n_tokens`, as variable-length attention expects.
    - `doc_ids` and `doc_offsets` hold each segment's source document and its token offset in that document.

    Null or empty text produces only the EOS ID. Duplicate rows and rows with a null ID are all packed. Empty input
    produces empty output. Shards are assigned by content hash and ties are broken by ID and text, so the result does
    not depend on input order.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids = tokenizer.encoder(slice_bytes=bytes_per_shard * 3 // 2)(
            shard["text"].combine_chunks()
        )
        sequences = _pack_sequences(
            shard["doc_id"].combine_chunks(), token_ids, sequence_length, tokenizer
        )
        return sequences.add_column(
            0, "shard", pa.repeat(shard["shard"][0], sequences.num_rows)
        )

    return (
        _assign_shards(documents, bytes_per_shard)
        .groupBy("shard")
        .applyInArrow(pack_shard, SEQUENCE_SCHEMA)
    )


def ids_to_matrix(
    rows: pa.Array | pa.ChunkedArray, sequence_length: int = SEQUENCE_LENGTH
) -> np.ndarray:
    """Decode one or more `input_ids` or `position_ids` values into a matrix of unsigned integers."""
    data, offsets = utf8_bytes(pa.chunked_array(rows).combine_chunks())
    return data.view(f"<u{offsets[1] // sequence_length}").reshape(-1, sequence_length)


def _assign_shards(documents: DataFrame, bytes_per_shard: int) -> DataFrame:
    """Return `doc_id`, `text` and `shard`, keeping shards near `bytes_per_shard` even with heavily duplicated rows."""
    texts = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    row_hash = F.xxhash64("doc_id", "text")
    sizes = texts.groupBy(row_hash.alias("content")).agg(
        F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES).alias("n_bytes"),
        F.count("*").alias("n_copies"),
    )
    sizes = materialize(sizes)
    total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    skewed = sizes.filter(
        (F.col("n_copies") > 1)
        & (F.col("n_bytes") > max(bytes_per_shard, total_bytes / MAX_HOT_ROWS))
    )

    salted = texts.withColumn("copy_no", F.lit(0).cast("long"))
    if hot_keys := [row.content for row in skewed.collect()]:
        hot_counts = (
            texts.filter(row_hash.isin(hot_keys))
            .groupBy("doc_id", "text")
            .agg(F.count("*").alias("n_copies"))
        )
        salted = salted.filter(~row_hash.isin(hot_keys)).unionByName(
            explode_copies(materialize(hot_counts))
        )
    n_shards = max(math.ceil(total_bytes / bytes_per_shard), 1)
    shard = (
        F.pmod(F.xxhash64(row_hash, "copy_no"), F.lit(n_shards))
        .cast("int")
        .alias("shard")
    )
    # Assign shards to tasks round-robin. Hash partitioning would give some tasks several shards and others none.
    n_tasks = min(
        n_shards, TASKS_PER_PARTITION * shuffle_partitions(documents.sparkSession)
    )
    return salted.select("doc_id", "text", shard).repartitionById(n_tasks, "shard")


def _pack_sequences(
    doc_ids: pa.Array, token_ids: list[np.ndarray], seq_len: int, tokenizer: Tokenizer
) -> pa.Table:
    doc_lengths = np.array([len(ids) for ids in token_ids])
    n_chunks = -(-doc_lengths // seq_len)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    starts = positions_within_groups(n_chunks) * seq_len
    sizes = np.minimum(doc_lengths[doc_indices] - starts, seq_len)
    rows, offsets = best_fit_decreasing(sizes, seq_len)

    n_segments = np.bincount(rows)
    positions = np.arange(seq_len, dtype="<u2" if seq_len <= 1 << 16 else "<u4")
    input_ids = np.full((len(n_segments), seq_len), tokenizer.end_id, tokenizer.dtype)
    position_ids = np.zeros(input_ids.shape, positions.dtype)
    for doc_index, start, size, row, offset in np.column_stack(
        [doc_indices, starts, sizes, rows, offsets]
    ).tolist():
        input_ids[row, offset : offset + size] = token_ids[doc_index][
            start : start + size
        ]
        position_ids[row, offset : offset + size] = positions[:size]

    order = np.lexsort((offsets, rows))
    cu_seqlens = np.insert(
        (offsets + sizes)[order], np.cumsum(n_segments) - n_segments, 0
    )
    return pa.table(
        {
            "row_no": np.arange(len(n_segments)),
            "n_tokens": np.bincount(rows, sizes).astype(np.int64),
            "input_ids": pa.array([row.tobytes() for row in input_ids]),
            "position_ids": pa.array([row.tobytes() for row in position_ids]),
            "cu_seqlens": to_list_array(cu_seqlens.astype(np.int32), n_segments + 1),
            "doc_ids": to_list_array(doc_ids.take(doc_indices[order]), n_segments),
            "doc_offsets": to_list_array(starts[order], n_segments),
        }
    )
