"""Exact top-k inner-product search of a set of queries against all vectors.

Each task builds a ball tree for its shard once and reuses it for every block of queries (see `sweep`).
A query's kth best score from earlier waves of shards is the initial threshold for later waves, so they
prune more and return only rows that can still enter the top k.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatloom.llm.ball_tree import LOWEST, TopSearch, build_tree
from seatloom.llm.sweep import (
    QUERIES_PER_BLOCK,
    ROWS_PER_SHARD,
    Shards,
    vectors_to_matrix,
)
from seatloom.scratch import materialize

LEAF_SIZE = 128
_RESULT_COLUMNS = ("query_id", "query_hash", "vec_id", "score")


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize components to floor(scale * x) so scores are exact. Return null if any is null or not finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Ties go to the smaller `vec_id`, and a query never matches
    rows with its own id. Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded,
    and scores are clamped to the bigint range. Duplicate rows in `vectors` are ranked individually. Queries are
    deduplicated, and different queries that share an id are ranked separately. The result is empty if either input
    is. Other columns are ignored regardless of name. The three size parameters affect only performance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shards = Shards(_filter_valid_vectors(vectors), rows_per_shard)
    query_keys = ["query_id", "query_hash"]
    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .toDF("query_id", "vector")
        .withColumn("query_hash", F.xxhash64("vector"))
    )
    queries = materialize(queries)
    search = partial(_search_shard, k=k, leaf_size=leaf_size, width=shards.width)
    schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    rank_window = Window.partitionBy(query_keys).orderBy(F.desc("score"), "vec_id")

    ranked = None
    for wave in shards.waves():
        wave_queries = queries.withColumn("floor", F.lit(LOWEST))
        if ranked is not None:
            ranked = materialize(ranked)
            thresholds = ranked.filter(F.col("rank") == k).select(*query_keys, "score")
            wave_queries = wave_queries.join(thresholds, query_keys, "left").withColumn(
                "floor", F.coalesce("score", "floor")
            )
        candidates = shards.sweep(wave, wave_queries, search, schema, queries_per_block)
        candidates = (
            candidates if ranked is None else candidates.union(ranked.drop("rank"))
        )
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _search_shard(
    shard: pa.Table,
    blocks: Iterable[pa.RecordBatch],
    k: int,
    leaf_size: int,
    width: int,
) -> Iterator[pa.RecordBatch]:
    ids = shard["vec_id"].to_numpy()
    vectors = vectors_to_matrix(shard["vector"], width)
    tree = build_tree(vectors.astype(np.float64), np.arange(len(ids)), leaf_size)
    for block in blocks:
        query_ids, hashes, thresholds = (
            block[name].to_numpy() for name in ("query_id", "query_hash", "floor")
        )
        top_k = TopSearch(
            ids,
            vectors,
            query_ids,
            vectors_to_matrix(block["vector"], width),
            thresholds,
            k,
        ).search(tree)
        query_idx, rank = np.nonzero(top_k.rows >= 0)
        columns = (
            query_ids[query_idx],
            hashes[query_idx],
            ids[top_k.rows[query_idx, rank]],
            top_k.scores[query_idx, rank],
        )
        yield pa.record_batch(dict(zip(_RESULT_COLUMNS, columns)))
