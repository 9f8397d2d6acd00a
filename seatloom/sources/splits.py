"""Read files of any size by input split, for formats where parsing a record depends on the preceding content.

Spark's text source splits a file at a delimiter and assigns each split to a task, which does not know the parser state
at the start of its split. Readers built on this module evaluate each split for every possible initial state, then
scan the small per-split summaries to select the correct one.
"""

import re
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from seatloom.sources.file_names import require_distinct_ids

SPLIT_KEY = ["path", "split"]
# The text source strips a byte order mark and does not report whether the file ends with a delimiter. Both can be
# inferred by comparing the number of bytes read with the file size.
BYTE_ORDER_MARK_BYTES = 3


def read_delimited_text(
    spark: SparkSession, path: str | list[str], delimiter: str
) -> DataFrame:
    """Read one row per delimited `piece` of text, with its file's `path`, `file_size` and `modified` time.

    `split` is the input split's byte offset and `split_size` its length. A task receives a split's rows in order.
    The `path` argument is a file, folder or glob pattern, or a list of literal file paths.
    """
    if isinstance(path, str):
        text_df = spark.read.text(path, lineSep=delimiter)
        require_distinct_ids(spark, path, text_df.inputFiles())
    else:
        text_df = spark.read.text(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in path],
            lineSep=delimiter,
        )
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size",
        "_metadata.file_modification_time::timestamp_ntz AS modified",
        "_metadata.file_block_start AS split",
        "_metadata.file_block_length AS split_size",
        "value AS piece",
    )


def by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[pa.RecordBatch]]:
    """Slice a task's batches from `read_delimited_text` at input split boundaries and group them by split."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_boundary = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in SPLIT_KEY)
        )
        starts = (index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist())
        return (
            batch[start:end] for start, end in pairwise([0, *starts, batch.num_rows])
        )

    slices = (
        batch_slice
        for batch in batches
        if batch.num_rows
        for batch_slice in slice_by_split(batch)
    )
    return (
        group
        for _, group in groupby(
            slices, lambda batch: [batch[name][0].as_py() for name in SPLIT_KEY]
        )
    )
