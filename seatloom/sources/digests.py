"""Content digests for files too large for one task: hash the blocks in parallel, then hash the block hashes."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.session import shuffle_partitions
from seatloom.sources.task_files import read_range


def compute_file_digests(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Compute a hex `digest` for each `path` of `length` bytes: the SHA-256 of its blocks' concatenated hex SHA-256s.

    Digests are comparable only if they were computed with the same `block_bytes`.
    """

    def hash_blocks(paths: pa.Array, offsets: pa.Array) -> pa.Array:
        blocks = (
            read_range(path, offset, block_bytes)
            for path, offset in zip(paths.to_pylist(), offsets.to_pylist())
        )
        return pa.array([sha256(block).hexdigest() for block in blocks], pa.string())

    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(block_bytes)
    )
    blocks_df = files_df.select("path", F.explode(offsets).alias("start"))
    blocks_df = blocks_df.repartition(
        shuffle_partitions(files_df.sparkSession), "path", "start"
    )
    hashed_df = blocks_df.withColumn(
        "hash", F.arrow_udf(hash_blocks, "string")("path", "start")
    )
    ordered_hashes = F.sort_array(F.collect_list(F.struct("start", "hash")))["hash"]
    return hashed_df.groupBy("path").agg(
        F.sha2(F.array_join(ordered_hashes, ""), 256).alias("digest")
    )
