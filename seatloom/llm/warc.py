"""Write web pages to WARC archives with deduplicated payloads, and read the archives back.

Tasks access the archives through Arrow filesystems; see `seatloom.sources.task_files`.
"""

import io
import uuid
from collections.abc import Iterator
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.llm.documents import null_to_empty
from seatloom.llm.warc_records import (
    Record,
    decode_records,
    compute_digest,
    encode_record,
)
from seatloom.operators.relational import lookup, ensure_min_partitions
from seatloom.scratch import materialize
from seatloom.sources.folders import Folder
from seatloom.sources.task_files import locate, read_range, whole_file

# Roll over to a new archive at either limit. The record limit bounds the size of an archive's sorted index run.
BYTES_PER_ARCHIVE = 128 << 20
RECORDS_PER_ARCHIVE = 100_000
PAGE_ID_FIELD = "WARC-Page-ID"
NO_URL = "about:blank"
NO_DATE = "1970-01-01T00:00:00.000000Z"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_FETCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    bytes_per_archive: int = BYTES_PER_ARCHIVE,
) -> None:
    """Write one record per row (`page_id`, `url`, `html` and optional `fetched_at`) to the new directory `path`.

    The payload is the UTF-8 encoded HTML, with no size limit; null is treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the largest `page_id` becomes the response record and the rest
    become revisit records that refer to it. Null IDs sort lowest, and ties are broken by largest URL, then latest
    timestamp. Rows that match on all four columns produce duplicate records. Extra columns are ignored, and empty
    input produces an empty directory.

    Null or empty URLs default to NO_URL, and invalid URL characters are percent-encoded. Missing timestamps default to
    NO_DATE. Only digests are aggregated; pages are shuffled only if the lookup table of duplicate payloads is too
    large to broadcast.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    url = (
        F.coalesce(F.nullif("url", F.lit("")), F.lit(NO_URL))
        .cast("binary")
        .alias("url")
    )
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        url,
        _warc_date(pages).alias("date"),
    )
    captures = ensure_min_partitions(
        pages.select(
            capture.alias("capture"),
            null_to_empty("html").cast("binary").alias("payload"),
        )
    )
    # SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = (
        duplicates.agg(F.max("capture").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    captures = lookup(captures, materialize(duplicates), ["content"], "left")
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["capture"], batch["original"], batch["payload"])
        )
        records = (_encode_capture(*(value.as_py() for value in row)) for row in rows)
        prefix = f"{uri}/part-{TaskContext.get().partitionId():06d}"
        yield pa.record_batch(
            {"n_archives": [_write_archives(records, prefix, bytes_per_archive)]}
        )

    # Sort within partitions so that a retried task writes identical files.
    sorted_captures = captures.sortWithinPartitions(
        "capture.page_id", "capture", "content"
    ).drop("content")
    sorted_captures.mapInArrow(write_partition, "n_archives long").write.format(
        "noop"
    ).mode("append").save()


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file` path of every `.warc.gz` under `path`, distributed across partitions by file size."""
    return spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    ).select(F.col("path").alias("file"))


def read_archive_records(file: str) -> Iterator[Record]:
    """Yield the records of one archive within a task. Raise an error naming the file if it is corrupt or truncated."""
    filesystem, path = locate(file)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        try:
            yield from decode_records(stream)
        except ValueError as error:
            raise ValueError(f"{file}: {error}") from error


def fetch_payloads(captures: DataFrame) -> DataFrame:
    """Add a `payload` column to the output of `resolve_revisits`, reading only the referenced records.

    The column is null if the payload is not stored.
    """

    def read_payload(location: dict | None) -> bytes | None:
        return (
            location
            and next(decode_records(io.BytesIO(read_range(*location.values())))).payload
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, n_bytes = [], 0
            for end, location in enumerate(batch["stored_at"].to_pylist(), 1):
                payloads.append(read_payload(location))
                n_bytes += len(payloads[-1] or b"")
                if n_bytes >= _FETCH_BYTES or end == batch.num_rows:
                    yield batch[end - len(payloads) : end].append_column(
                        "payload", pa.array(payloads, pa.binary())
                    )
                    payloads, n_bytes = [], 0

    captures = captures.drop("payload")
    return captures.mapInArrow(
        fetch_partition,
        captures.withColumn("payload", F.lit(None).cast("binary")).schema,
    )


def _warc_date(pages: DataFrame) -> Column:
    """Format `fetched_at` in UTC. Timezone-naive timestamps are treated as UTC regardless of the session time zone."""
    if "fetched_at" not in pages.columns:
        return F.lit(NO_DATE)
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    options = {
        "timestampFormat": timestamp_format,
        "timestampNTZFormat": timestamp_format,
        "timeZone": "UTC",
    }
    return F.when(F.isnull("fetched_at"), NO_DATE).otherwise(
        F.to_csv(F.struct("fetched_at"), options)
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_capture(capture: dict, original: dict | None, payload: bytes) -> bytes:
    digest = compute_digest(payload)
    http_header = _HTTP_HEADER % len(payload)
    is_response = original in (None, capture)
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _record_id(*capture.values(), digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], _URL_PUNCTUATION),
        PAGE_ID_FIELD: capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_response:
        return encode_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(*original.values(), digest),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URL_PUNCTUATION),
        "WARC-Refers-To-Date": original["date"],
    }
    return encode_record(fields | revisit_fields, http_header)


def _write_archives(
    records: Iterator[bytes], prefix: str, bytes_per_archive: int
) -> int:
    for archive_no in count():
        first_record = next(records, None)
        if first_record is None:
            return archive_no
        with whole_file(f"{prefix}-{archive_no:04d}.warc.gz") as archive:
            for n_records, record in enumerate(chain([first_record], records), 1):
                archive.write(record)
                if (
                    archive.tell() >= bytes_per_archive
                    or n_records == RECORDS_PER_ARCHIVE
                ):
                    break
