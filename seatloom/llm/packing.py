"""Packs documents into training sequences of several allowed lengths.

Uses best-fit decreasing for bins of variable size and cost (Crainic, Perboli, Rei and Tadei, 2011). Each piece goes
to the best-fitting open sequence of any length. If none has room, a new one is opened at the length with the lowest
cost per token. Finally, every sequence is shrunk to the cheapest length that fits its contents.
"""

import math
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.llm.best_fit import best_fit_decreasing
from seatloom.llm.documents import explode_copies
from seatloom.llm.tokenizer import Tokenizer
from seatloom.operators.relational import ensure_min_partitions
from seatloom.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
# Best fit leaves little padding once it has a few thousand pieces, so larger shards would not improve the packing.
PIECES_PER_SHARD = 50_000
PLAN_SCHEMA = "doc_id long, doc_offset long, n_tokens long, sequence_id long, sequence_offset long, capacity long"


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_length: float = 65_536,
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: a fixed `overhead`, the length, and a quadratic attention term.

    `attention_length` is the length at which attention would cost as much as the rest of the model.
    """
    return {
        length: overhead + length + length**2 / attention_length for length in lengths
    }


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, costs: Mapping[int, float] | None = None
) -> DataFrame:
    """Count the tokens in each document and build a packing plan with `pack_lengths`.

    Every text has an end token, so a null or empty text takes one slot. Long texts are split rather than truncated.
    Other columns are ignored regardless of their names.
    """
    texts = ensure_min_partitions(documents.select("doc_id", "text"))
    return pack_lengths(
        texts.select("doc_id", tokenizer.count("text").alias("n_tokens")), costs
    )


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every token in `lengths` (`doc_id`, `n_tokens`) to a sequence. `costs` maps each length to its cost.

    Only documents that exceed the maximum length are split, into full pieces and a remainder. Returns one row per
    piece: `doc_id`, `doc_offset` and `n_tokens`, plus the assigned `sequence_id`, `sequence_offset` and `capacity`.
    Sequence ids are unique but not contiguous. Duplicate rows and rows with a null id are each packed. A null or
    non-positive length produces one row with 0 tokens and no sequence. Empty input returns an empty result.

    Pieces are hash-partitioned into shards of about `pieces_per_shard`, each packed by one task with ties broken by
    id, so the result does not depend on input order or partitioning.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive"
        )
    max_length = max(costs)
    total_tokens = F.col("total")
    doc_lengths = lengths.select(
        F.col("doc_id").cast("long"),
        F.greatest("n_tokens", F.lit(0)).cast("long").alias("total"),
    )
    copy_counts = materialize(
        doc_lengths.groupBy("doc_id", "total").agg(F.count("*").alias("n_copies"))
    )
    (n_pieces,) = copy_counts.agg(
        F.sum(F.col("n_copies") * F.ceil(total_tokens / max_length))
    ).first()
    n_shards = max(math.ceil((n_pieces or 0) / pieces_per_shard), 1)

    # Salt duplicate rows with a copy number, as they would otherwise all hash to the same shard.
    salted = explode_copies(copy_counts)
    pieces = (
        salted.filter(total_tokens > 0)
        .withColumn(
            "doc_offset",
            F.explode(F.sequence(F.lit(0), total_tokens - 1, F.lit(max_length))),
        )
        .select(
            "doc_id",
            "doc_offset",
            F.least(total_tokens - F.col("doc_offset"), F.lit(max_length)).alias(
                "n_tokens"
            ),
            F.pmod(
                F.xxhash64("doc_id", "total", "copy_no", "doc_offset"), F.lit(n_shards)
            ).alias("shard"),
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("doc_offset", "ascending")])
        bins, offsets, capacities = variable_best_fit(
            shard["n_tokens"].to_numpy(), costs
        )
        sequence_columns = {
            "sequence_id": bins * n_shards + shard["shard"].to_numpy(),
            "sequence_offset": offsets,
        }
        piece_columns = {
            name: shard[name] for name in ("doc_id", "doc_offset", "n_tokens")
        }
        return pa.table(
            piece_columns | sequence_columns | {"capacity": capacities[bins]}
        )

    empty_docs = salted.filter(total_tokens == 0).select(
        "doc_id", total_tokens.alias("doc_offset"), total_tokens.alias("n_tokens")
    )
    return (
        pieces.groupBy("shard")
        .applyInArrow(pack_shard, PLAN_SCHEMA)
        .unionByName(empty_docs, allowMissingColumns=True)
    )


def variable_best_fit(
    sizes: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's bin and offset, and each bin's final capacity. Cost ties go to the shorter length."""
    lengths = sorted(costs)

    def choose_capacity(size: int, remaining_tokens: int) -> int:
        """Return the length that fits `size` at the lowest cost per usable token, given `remaining_tokens`."""
        candidates = (length for length in lengths if length >= size)
        return min(
            candidates, key=lambda length: costs[length] / min(length, remaining_tokens)
        )

    bins, offsets = best_fit_decreasing(sizes, lengths[-1], choose_capacity)
    bin_loads = np.bincount(bins, sizes).astype(np.int64).tolist()
    return (
        bins,
        offsets,
        np.array([choose_capacity(load, load) for load in bin_loads], np.int64),
    )
