"""Compare a set of queries with all vectors without shuffling query-vector pairs.

Vectors are partitioned into shards of bounded size and shuffled once. Each task indexes its shard, then streams blocks
of queries from a table in scratch storage. Shards are processed in waves that grow eightfold, so each wave starts
from the score thresholds set by earlier waves and returns only a few rows per query.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.scratch import materialize
from seatloom.sources.task_files import locate

ROWS_PER_SHARD = 32_768
QUERIES_PER_BLOCK = 4_096
WAVE_GROWTH = 8
_MIN_ROWS_PER_TASK = 512

type ShardSearch = Callable[
    [pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


class Shards:
    """Rows with a `vector` column, materialized once and split into shards of up to roughly `rows_per_shard` rows."""

    def __init__(self, vectors: DataFrame, rows_per_shard: int = ROWS_PER_SHARD):
        materialized = materialize(vectors)
        n_rows, width = materialized.agg(F.count("*"), F.max(F.size("vector"))).first()
        n_cores = materialized.sparkSession.sparkContext.defaultParallelism
        self.width = max(width or 0, 1)
        self._n_shards = max(
            math.ceil(n_rows / rows_per_shard),
            min(n_cores + 1, n_rows // _MIN_ROWS_PER_TASK),
            1,
        )
        # Hashing the file position spreads even identical rows across shards and is stable across task retries.
        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        self._rows = materialized.withColumn(
            "shard", F.pmod(position_hash, F.lit(self._n_shards)).cast("int")
        )

    def waves(self) -> list[range]:
        """Return the range of shard ids in each wave."""
        starts = [0]
        while starts[-1] < self._n_shards:
            starts.append(min(WAVE_GROWTH * starts[-1] + 1, self._n_shards))
        return [range(*bounds) for bounds in pairwise(starts)]

    def sweep(
        self,
        wave: range,
        queries: DataFrame,
        search: ShardSearch,
        schema: str,
        block_rows: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Run `search(shard, query_blocks)` on each non-empty shard in `wave` and return the combined results."""
        files = [
            unquote(uri) for uri in materialize(queries.hint("rebalance")).inputFiles()
        ]

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if nonempty_batches := [batch for batch in batches if batch.num_rows]:
                yield from search(
                    pa.Table.from_batches(nonempty_batches),
                    _read_batches(files, block_rows),
                )

        partitioned = self._rows.filter(
            F.col("shard").between(wave[0], wave[-1])
        ).repartitionById(len(wave), "shard")
        return partitioned.drop("shard").mapInArrow(search_partition, schema)


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded or truncated to `width`."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _read_batches(files: list[str], block_rows: int) -> Iterator[pa.RecordBatch]:
    for file_system, path in map(locate, files):
        with pq.ParquetFile(path, filesystem=file_system) as parquet_file:
            yield from parquet_file.iter_batches(block_rows, use_threads=False)
