"""Mines training triplets for embedding models: an anchor, a positive, and negatives that score just below it.

Two exact searches scan all vectors, each pruned by segment summaries. The first finds each anchor's top rows with the
same label. Each of these positives defines a score band, in which the second finds the top rows with other labels.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatloom.llm.segment_filter import (
    HIGHEST,
    LOWEST,
    QUERIES_PER_TILE,
    ROWS_PER_TILE,
    BandTopK,
    Summaries,
    score_candidates,
)
from seatloom.llm.sweep import ROWS_PER_SHARD, Shards, vectors_to_matrix
from seatloom.scratch import materialize

_ANCHOR_KEYS = ["anchor_id", "anchor_hash"]
_BAND_KEYS = [*_ANCHOR_KEYS, "band"]
_RESULT_COLUMNS = [*_BAND_KEYS, "vec_id", "score"]
# Padding for anchors that have fewer bands than others. This band matches no rows.
_EMPTY_BAND = {"band": 0, "floor": HIGHEST, "last_id": LOWEST, "ceiling": LOWEST}


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 5,
    band_percent: tuple[int, int] = (80, 100),
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Mine hard negatives for each anchor's top positives.

    Returns `anchor_id`, `positive_id`, `rank` (one-based), `negative_id`, `positive_score` and `negative_score`.

    Both inputs have a `vec_id`, an integer `vector` and an integer `label`; other columns are ignored regardless of
    name. The score is the inner product with the anchor. Rows are ranked by descending score, then ascending id. The
    positives are the top `n_positives` rows with the anchor's label and a different id. Each gets the top
    `n_negatives` rows with other labels whose score is within `band_percent` of its own, bounds inclusive. A positive
    with a negative score therefore has no negatives, and an anchor without positives produces no rows.

    Rows with a null id, label, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded, and scores are clamped to the bigint range. Duplicate rows of `vectors` are ranked individually.
    Anchors are deduplicated, but distinct anchors that share an id are processed separately. If either input is
    empty, so is the result. `rows_per_shard` only affects performance.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("At least one positive and one negative must be asked for")
    shards = Shards(_filter_valid_vectors(vectors), rows_per_shard)
    anchors = (
        _filter_valid_vectors(anchors)
        .distinct()
        .withColumnRenamed("vec_id", "anchor_id")
    )
    anchors = materialize(
        anchors.withColumn("anchor_hash", F.xxhash64("vector", "label"))
    )

    unbounded_band = {
        "band": F.lit(0).cast("long"),
        "floor": F.lit(LOWEST),
        "ceiling": F.lit(HIGHEST),
    }
    search = _BandSearch(n_positives, same_label=True, width=shards.width)
    positives = _top_k_per_band(
        shards,
        anchors,
        anchors.select(_ANCHOR_KEYS).withColumns(unbounded_band),
        search,
    )
    positives = positives.select(
        *_ANCHOR_KEYS, F.col("rank").cast("long"), "vec_id", "score"
    )
    positives = materialize(
        positives.toDF(*_BAND_KEYS, "positive_id", "positive_score")
    )

    low, high = (
        F.col("positive_score").cast("decimal(19, 0)") * percent / 100
        for percent in band_percent
    )
    bands = positives.filter(
        (F.ceil(low) <= F.floor(high)) & (low <= HIGHEST) & (high >= LOWEST)
    )
    bands = bands.select(
        *_BAND_KEYS,
        _clamp_score(F.ceil(low)).alias("floor"),
        _clamp_score(F.floor(high)).alias("ceiling"),
    )
    negatives = _top_k_per_band(
        shards,
        anchors,
        bands,
        _BandSearch(n_negatives, same_label=False, width=shards.width),
    )
    return negatives.join(positives, _BAND_KEYS).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
        F.col("label").cast("long"),
    )
    return typed.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))


def _clamp_score(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(LOWEST)), F.lit(HIGHEST)).cast("long")


@dataclass(frozen=True)
class _BandSearch:
    """Finds the top `k` rows per band in one shard, among rows with either the anchor's label or any other label."""

    k: int
    same_label: bool
    width: int

    def __call__(
        self, shard: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Sort by id so that later duplicates of a vector lose the tie-break and are rejected immediately.
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        labels = shard["label"].to_numpy()
        summaries = Summaries.of(vectors_to_matrix(shard["vector"], self.width))
        for batch in batches:
            anchor_ids, anchor_hashes, anchor_labels = (
                batch[name].to_numpy() for name in (*_ANCHOR_KEYS, "label")
            )
            queries = Summaries.of(vectors_to_matrix(batch["vector"], self.width))
            band_numbers, *bounds = _band_matrices(batch["bands"])
            top_k = BandTopK(*bounds, self.k)
            for start in range(0, len(ids), ROWS_PER_TILE):
                tile = slice(start, start + ROWS_PER_TILE)
                label_match = anchor_labels[:, None] == labels[tile]
                allowed = (
                    label_match & (anchor_ids[:, None] != ids[tile])
                    if self.same_label
                    else ~label_match
                )
                query_idx, row_idx, scores = score_candidates(
                    queries, summaries[tile], allowed, *top_k.reach()
                )
                top_k.offer(query_idx, ids[tile][row_idx], scores)
            query_idx, band_idx, *results = top_k.found()
            columns = (
                anchor_ids[query_idx],
                anchor_hashes[query_idx],
                band_numbers[query_idx, band_idx],
                *results,
            )
            yield pa.record_batch(dict(zip(_RESULT_COLUMNS, columns)))


def _band_matrices(bands: pa.ListArray) -> Iterator[np.ndarray]:
    counts = pc.list_value_length(bands).to_numpy()
    valid_mask = np.arange(counts.max()) < counts[:, None]
    for name, fill_value in _EMPTY_BAND.items():
        matrix = np.full(valid_mask.shape, fill_value, np.int64)
        matrix[valid_mask] = bands.flatten().field(name).to_numpy()
        yield matrix


def _top_k_per_band(
    shards: Shards, anchors: DataFrame, bands: DataFrame, search: _BandSearch
) -> DataFrame:
    """Return the top k rows of each band, with their `rank`.

    Once a band has k rows, its k-th row becomes the lower bound for the next wave of shards.
    """
    rank_window = Window.partitionBy(_BAND_KEYS).orderBy(F.desc("score"), "vec_id")
    ranked = None
    for wave in shards.waves():
        narrowed = bands.withColumn("last_id", F.lit(HIGHEST))
        if ranked is not None:
            ranked = materialize(ranked)
            narrowed = narrowed.join(
                ranked.filter(F.col("rank") == search.k), _BAND_KEYS, "left"
            ).withColumns(
                {
                    "floor": F.coalesce("score", "floor"),
                    "last_id": F.coalesce("vec_id", "last_id"),
                }
            )
        queries = narrowed.groupBy(_ANCHOR_KEYS).agg(
            F.collect_list(F.struct(*_EMPTY_BAND)).alias("bands")
        )
        schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
        candidates = shards.sweep(
            wave, queries.join(anchors, _ANCHOR_KEYS), search, schema, QUERIES_PER_TILE
        )
        candidates = (
            candidates
            if ranked is None
            else candidates.union(ranked.select(_RESULT_COLUMNS))
        )
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= search.k
        )
    return ranked
