"""Count tokens per document in flat, unindexed token files.

Files are split into blocks so that even a single large file is read in parallel. Each task scans its blocks for the
end-of-document id. A prefix scan then gives each block the number of documents that ended before it and the offset of
the last end, which handles documents that span any number of blocks.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.llm.batches import to_list_array
from seatloom.operators.ordering import prefix_scan
from seatloom.scratch import materialize
from seatloom.session import shuffle_partitions

IDS_PER_BLOCK = 4 << 20


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str | np.dtype = "<u2",
    ids_per_block: int = IDS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document under `path`: `file`, `doc_no` (zero-based), `token_offset` and `n_tokens`.

    Each file is a flat array of `dtype` ids with an uncounted `separator` after each document. Consecutive separators
    delimit a document with 0 tokens. Ids after a file's last separator form a document with `terminated` set to
    false. Empty files and directories produce no rows, and trailing bytes after the last complete id are ignored.

    Spark's built-in readers cannot read a byte range of a binary file, so tasks open `path` with Arrow's file systems:
    a shared mount, HDFS, S3, GCS or Azure.
    """
    dtype = np.dtype(dtype)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    blocks = (
        files.selectExpr("path AS file", f"length DIV {dtype.itemsize} AS n_ids")
        .filter("n_ids > 0")
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), F.col("n_ids") - 1, F.lit(ids_per_block))),
        )
        .repartition(shuffle_partitions(spark), "file", "first")
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, (file, n_ids, offset) in enumerate(
                zip(*batch.to_pydict().values())
            ):
                ids = _read_ids(file, dtype, offset, min(ids_per_block, n_ids - offset))
                ends = offset + np.flatnonzero(ids == separator)
                if offset + len(ids) == n_ids and ids[-1] != separator:
                    ends = np.append(ends, n_ids)
                yield batch.slice(index, 1).append_column(
                    "ends", to_list_array(ends, [len(ends)])
                )

    ends = F.col("ends")
    blocks_with_ends = blocks.mapInArrow(
        find_document_ends, "file string, n_ids long, first long, ends array<long>"
    ).filter(F.size(ends) > 0)
    blocks_with_ends = materialize(
        blocks_with_ends.withColumns(
            {"n_ends": F.size(ends), "last_end": F.element_at(ends, -1)}
        )
    )
    blocks_with_offsets = prefix_scan(
        blocks_with_ends,
        {"n_before": F.col("n_ends")},
        {"end_before": F.col("last_end")},
        ["first"],
        ["file"],
    )

    previous_ends = F.concat(
        F.array(F.coalesce("end_before", F.lit(-1))),
        F.slice(ends, 1, F.col("n_ends") - 1),
    )
    spans = F.arrays_zip(previous_ends.alias("previous"), ends.alias("end"))
    return blocks_with_offsets.select(
        "file", "n_ids", "n_before", F.posexplode(spans).alias("place", "span")
    ).selectExpr(
        "file",
        "n_before + place AS doc_no",
        "span.previous + 1 AS token_offset",
        "span.end - span.previous - 1 AS n_tokens",
        "span.end < n_ids AS terminated",
    )


def _read_ids(file: str, dtype: np.dtype, offset: int, count: int) -> np.ndarray:
    file_system, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", file), safe=":/@")
    )
    with file_system.open_input_file(path) as input_file:
        return np.frombuffer(
            input_file.read_at(count * dtype.itemsize, offset * dtype.itemsize),
            dtype,
            count,
        )
