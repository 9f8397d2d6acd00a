"""Restore received files from their archive tables for reprocessing.

Each function writes to `folder`, which defaults to a new scratch directory, and returns its path. Tasks write whole
files through Arrow, so the file system must be accessible to Arrow on the executors.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatloom.scratch import scratch_path
from seatloom.sources.file_names import compose_name
from seatloom.sources.folders import Folder
from seatloom.sources.task_files import whole_file
from seatloom.task_sizes import limit_batch_size

_OTHER_ENCODING = (
    r"""\A(<\?xml\s[^>]*?encoding\s*=\s*["'])(?!(?i:utf-8)["'])[A-Za-z][\w.-]*"""
)


def restore_workbooks(workbooks: DataFrame, folder: str | None = None) -> str:
    """Write each row of a workbook archive as one XML file in `folder`."""
    file_name = compose_name(F.col("file_id"), "xml", F.col("received_at"))
    # The archive holds decoded text and the output is UTF-8, regardless of the original encoding declaration.
    content = F.regexp_replace("content", _OTHER_ENCODING, "$1UTF-8")
    # Spark skips zero-byte files. Write a newline instead, so the file is still reported as malformed.
    content = F.when(F.col("content") == "", "\n").otherwise(content)
    return _write_files(workbooks.select(file_name, content), folder)


def restore_csv_files(
    files_df: DataFrame, folder: str | None = None, by_target: bool = False
) -> str:
    """Write each row of a CSV archive as one file in `folder`, or in a subdirectory named after its `target`."""
    file_name = compose_name(F.col("file_id"), "csv")
    if by_target:
        safe_target = F.when(
            F.col("target").rlike(r"\A\w{1,128}\z"), F.col("target")
        ).otherwise("other-targets")
        file_name = F.concat_ws("/", safe_target, file_name)
    # The archive holds decoded text, so a leading U+FEFF is data. Prepend a byte order mark to preserve it on read.
    return _write_files(
        files_df.select(file_name, F.regexp_replace("content", "\\A\ufeff", "$0$0")),
        folder,
    )


def restore_lines(lines_df: DataFrame, folder: str | None = None) -> str:
    """Write the `line` column of an archived text file to `folder`."""
    folder = folder or scratch_path(lines_df.sparkSession, "lines")
    lines_df.select("line").write.text(folder)
    return folder


def _write_files(files_df: DataFrame, folder: str | None) -> str:
    """Write one file per (name, text) row. Spark's built-in writers cannot name files or preserve exact bytes."""
    folder = folder or scratch_path(files_df.sparkSession, "files")
    output_dir = Folder(files_df.sparkSession, folder)
    output_dir.create()
    counts_df = files_df.toDF("name", "text").mapInArrow(
        partial(_write_batches, output_dir.uri), "n_files bigint"
    )
    with limit_batch_size(files_df.sparkSession):
        counts_df.write.format("noop").mode("append").save()
    return folder


def _write_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["name"].to_pylist(), batch["text"]):
            with whole_file(f"{uri}/{file_name}") as stream:
                stream.write(content.as_buffer())
        yield pa.record_batch({"n_files": [batch.num_rows]})
