"""Read Spreadsheet XML workbooks.

Spark's XML source matches tags literally, recovers rows from malformed files and reads each file in a single task.
Workbooks need namespace-aware matching, rejection of truncated files and parallel reads of large files. File sections
are therefore parsed with the standard library's XML parser, and Spark handles the rest.
"""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.schema import RECORD_COLUMNS
from seatloom.scratch import materialize, materialize_with_metrics
from seatloom.sources.digests import compute_file_digests
from seatloom.sources.file_names import file_id, decode_path, extract_received_at
from seatloom.sources.folders import WATCH_OPTIONS
from seatloom.sources.xml_records import XmlRecords
from seatloom.task_sizes import limit_batch_size

# Incoming files up to this size are hashed and parsed in one task. Changing it changes the digests of larger files.
BLOCK_BYTES = 16 << 20

_NAMESPACE = "{urn:schemas-microsoft-com:office:spreadsheet}"
_ROW, _CELL, _DATA = (_NAMESPACE + tag for tag in ("Row", "Cell", "Data"))
_CELLS = pa.list_(pa.string())
_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"

# Workbook header names for the booking record fields, in RECORD_COLUMNS order.
HEADER_NAMES = [
    "firstname",
    "lastname",
    "address",
    "age",
    "source",
    "dest",
    "travelDate",
    "class",
    "bookingTime",
    "npass",
]
RECORD_WIDTH = len(HEADER_NAMES)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read XML files of any size at `path` as chunks of consecutive `rows` across all worksheets.

    Each row is an array of cell text, with null for empty cells. Each chunk has its row offset, `n_before`, and its
    file's `file_id`, `received_at`, `path` and `header` row. A malformed file produces one chunk with null `rows`.
    """
    chunks_df = _read_row_chunks(spark, path)
    return chunks_df.select(
        file_id(spark, path),
        extract_received_at(),
        decode_path(),
        "n_before",
        "header",
        "rows",
    )


def stream_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one row per uncompressed file arriving anywhere under `folder`. Pass each batch to `read_workbook_batch`.

    Files up to BLOCK_BYTES include their `digest` and `rows`. Larger files are not opened and have metadata only.
    """
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE)
        .options(**WATCH_OPTIONS)
        .load(folder)
    )
    # Marked nondeterministic only so that the optimizer does not copy it into filters and parse twice.
    parse_udf = F.arrow_udf(
        _parse_workbooks, "array<array<string>>"
    ).asNondeterministic()
    metadata = (
        file_id(spark, folder, "_metadata.file_path"),
        extract_received_at("_metadata.file_path", "modificationTime"),
        F.col("_metadata.file_path").alias("uri"),
        "path",
        "length",
    )
    is_small = F.col("length") <= BLOCK_BYTES
    parsed = F.sha2("content", 256).alias("digest"), parse_udf("content").alias("rows")
    small = files_df.filter(is_small).select(*metadata, *parsed)
    large = files_df.filter(~is_small).select(*metadata)
    return small.unionByName(large, allowMissingColumns=True)


def read_workbook_batch(df: DataFrame) -> DataFrame:
    """Read a `stream_workbooks` micro-batch like `read_workbooks`, adding the file's `digest` to each chunk."""
    is_large = F.isnull("digest")
    # Micro-batches are limited in bytes, so this collects at most a few thousand large file paths.
    files_df, metrics = materialize_with_metrics(
        df, large=F.collect_set(F.when(is_large, F.col("path")))
    )
    result_df = files_df.filter(~is_large).withColumns(
        {"n_before": F.lit(0).cast("long"), "header": F.get("rows", 0)}
    )
    if metrics["large"]:
        large_files_df = files_df.filter(is_large).drop("digest", "rows")
        large_files_df = materialize(
            large_files_df.join(
                compute_file_digests(large_files_df, BLOCK_BYTES), "path"
            )
        )
        chunks_df = (
            _read_row_chunks(df.sparkSession, sorted(metrics["large"]))
            .drop("modified")
            .withColumnRenamed("path", "uri")
        )
        result_df = result_df.unionByName(
            chunks_df.join(F.broadcast(large_files_df), "uri")
        )
    return result_df.drop("uri", "length")


def malformed_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return the `file_id` and `path` of each file that failed to parse."""
    return workbooks.filter(F.isnull("rows")).select("file_id", "path")


def workbook_rows(workbooks: DataFrame, *keep: str) -> DataFrame:
    """Explode workbooks into rows with `file_id`, a 1-based `row_no`, `cells` and the columns listed in `keep`."""
    rows_df = workbooks.select(
        "file_id", "n_before", *keep, F.posexplode("rows").alias("index", "cells")
    )
    return rows_df.select(
        "file_id",
        (F.col("n_before") + F.col("index") + 1).alias("row_no"),
        "cells",
        *keep,
    )


def workbook_cells(workbooks: DataFrame) -> DataFrame:
    """Explode workbooks into cells with 1-based `row_no` and `cell_no`. A row with no cells gets `cell_no` 0."""
    cells = workbook_rows(workbooks).select(
        "*", F.posexplode_outer("cells").alias("index", "cell_text")
    )
    return cells.select(
        "file_id",
        "row_no",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("cell_no"),
        "cell_text",
    )


def is_short(cells: Column) -> Column:
    """Check whether a row has too few cells to be a booking."""
    return F.size(cells) < RECORD_WIDTH


def is_booking(cells: Column) -> Column:
    """Check whether a row has all the cells of a booking, with at least one of them non-empty."""
    return ~is_short(cells) & (F.array_join(F.slice(cells, 1, RECORD_WIDTH), "") != "")


def booking_records(workbooks: DataFrame, *keep: str) -> DataFrame:
    """Extract the bookings below each file's header row as `file_id`, `row_no` and ten string fields.

    Fields are matched by name against the first ten header cells; fields missing from the header are null. The
    workbook columns listed in `keep` are passed through.
    """
    header = F.slice("header", 1, RECORD_WIDTH)
    positions = F.transform(
        F.lit(HEADER_NAMES), lambda name: F.array_position(header, name).cast("int") - 1
    )
    bookings_df = _booking_rows(
        workbooks.withColumn("positions", positions), "positions", *keep
    )
    fields = (
        F.get("cells", F.col("positions")[index]).alias(name)
        for index, name in enumerate(RECORD_COLUMNS)
    )
    return bookings_df.select("file_id", "row_no", *fields, *keep)


def positional_records(workbooks: DataFrame) -> DataFrame:
    """Return the same rows as `booking_records`, with `n_cells` and `field_1` to `field_10`, ignoring the header."""
    fields = (
        F.get("cells", index).alias(f"field_{index + 1}")
        for index in range(RECORD_WIDTH)
    )
    return _booking_rows(workbooks).select(
        "file_id", "row_no", F.size("cells").alias("n_cells"), *fields
    )


def _read_row_chunks(spark: SparkSession, path: str | list[str]) -> DataFrame:
    with limit_batch_size(spark):
        chunks_df = XmlRecords("Row", _parse_rows, _CELLS).read(spark, path)
    return chunks_df.withColumnsRenamed({"first": "header", "records": "rows"})


def _booking_rows(workbooks: DataFrame, *keep: str) -> DataFrame:
    return workbook_rows(workbooks, *keep).filter(
        (F.col("row_no") > 1) & is_booking(F.col("cells"))
    )


def _parse_workbooks(documents: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_rows(document.as_buffer()) for document in documents], pa.list_(_CELLS)
    )


def _parse_rows(document: pa.Buffer | bytes) -> list[list[str | None]] | None:
    """Parse rows incrementally, freeing their elements because a full tree takes many times the file size in memory."""
    rows, open_rows = [], []
    try:
        for event, element in ElementTree.iterparse(
            pa.BufferReader(document), ("start", "end")
        ):
            if element.tag != _ROW:
                continue
            if event == "start":
                rows.append([])
                open_rows.append(rows[-1])
            else:
                open_rows.pop().extend(
                    cell.findtext(_DATA) or None for cell in element.findall(_CELL)
                )
                element.clear()
    except (ElementTree.ParseError, LookupError, ValueError):
        return None
    return rows
