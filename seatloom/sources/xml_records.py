"""Parallel record reader for XML files of any size. Malformed files yield no records.

Spark's text source splits the files using the record tag name as a delimiter. Each task groups its pieces into chunks
and decodes small files directly. Chunks of larger files are materialized, and only their outlines are shuffled to plan
the sections (see `xml_cuts`), which are then decoded in parallel. Text is shuffled only where a record spans two
chunks. A single record must fit in task memory, as must an entire UTF-16 file.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seatloom.scratch import materialize, observe_metrics
from seatloom.sources.splits import BYTE_ORDER_MARK_BYTES, by_split, read_delimited_text
from seatloom.sources.xml_cuts import (
    Chunk,
    ChunkOutline,
    split_into_sections,
    describe_chunk,
)

CHUNK_BYTES = 1 << 20

_TAGS = pa.list_(pa.binary())
_NUMBERS = pa.list_(pa.int64())
_OUTLINE = pa.struct(
    zip(ChunkOutline._fields, [pa.int64(), _TAGS, _NUMBERS, _TAGS, pa.binary()])
)
_CHUNK = dict(
    zip(
        Chunk._fields,
        [_NUMBERS, pa.int32(), pa.binary(), pa.binary(), pa.list_(_OUTLINE)],
    )
)
_FILE = {"path": pa.string(), "modified": pa.timestamp("us"), "file_size": pa.int64()}
_FRAGMENTS = pa.schema(
    {
        "path": pa.string(),
        "section": pa.int64(),
        "is_alone": pa.bool_(),
        "place": _NUMBERS,
    }
    | {
        "begin": pa.int32(),
        "end": pa.int32(),
        "before": pa.binary(),
        "after": pa.binary(),
    }
)


@dataclass(frozen=True)
class XmlRecords:
    """Reads `tag` elements as records. `decode` returns a document's records, or None if it is malformed."""

    tag: str
    decode: Callable[[bytes], list | None]
    record_type: pa.DataType

    def read(self, spark: SparkSession, path: str | list[str]) -> DataFrame:
        """Return arrays of consecutive `records` with their offset in the file, `n_before`.

        Each row also has the file's `path`, `modified` time and `first` record.
        Every file yields at least one row. A malformed file yields exactly one, with null `records`.
        """
        schema = pa.schema(
            _FILE
            | _CHUNK
            | {
                "is_whole": pa.bool_(),
                "text": pa.binary(),
                "records": pa.list_(self.record_type),
            }
        )

        def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = chain.from_iterable(map(self._chunks, by_split(batches)))
            return (
                pa.RecordBatch.from_pylist(group, schema)
                for group in _filled(chunks, itemgetter("size"))
            )

        pieces = read_delimited_text(spark, path, f"{self.tag}>").withColumn(
            "piece", F.col("piece").cast("binary")
        )
        chunks = pieces.mapInArrow(
            build_chunks, from_arrow_schema(schema, prefer_timestamp_ntz=True)
        )
        chunks, metrics = observe_metrics(chunks, n_cut=F.count_if(~F.col("is_whole")))
        chunks = materialize(chunks, large_rows=True)
        unsplit = chunks.where("is_whole").selectExpr(
            "path", "modified", "0L AS n_before", "get(records, 0) AS first", "records"
        )
        return (
            unsplit.unionByName(self._read_sections(chunks.where("NOT is_whole")))
            if metrics.get["n_cut"]
            else unsplit
        )

    def _chunks(self, split: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        separator = f"{self.tag}>".encode()
        first_batch = next(split)
        metadata = first_batch.drop_columns("piece")[:1].to_pylist()[0]
        pieces = (
            piece + separator
            for batch in chain([first_batch], split)
            for piece in batch["piece"].to_pylist()
        )
        texts = map(b"".join, _filled(pieces, len))
        lookahead = list(islice(texts, 2))
        if len(lookahead) == 1 and metadata["split_size"] == metadata["file_size"]:
            size = len(lookahead[0]) - self._n_added(
                len(lookahead[0]), metadata["file_size"]
            )
            yield metadata | {
                "is_whole": True,
                "size": size,
                "records": self.decode(lookahead[0][:size]),
            }
            return
        for chunk_index, text in enumerate(chain(lookahead, texts)):
            chunk = describe_chunk(
                (metadata["split"], chunk_index), text, self.tag.encode()
            )
            yield metadata | chunk._asdict() | {"is_whole": False, "text": text}

    def _n_added(self, n_read: int, file_size: int) -> int:
        """Return the size of the extra separator appended to the last piece, or 0 if the file itself ends in one."""
        return (
            0 if file_size - n_read in (0, BYTE_ORDER_MARK_BYTES) else len(self.tag) + 1
        )

    def _plan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def deserialize_chunks(rows: Iterator[dict], file_size: int) -> Iterator[Chunk]:
            chunk, n_read = None, 0
            for row in rows:
                yield from [chunk] if chunk else []
                row["outlines"] = [
                    outline and ChunkOutline(**outline) for outline in row["outlines"]
                ]
                chunk = Chunk(*map(row.get, Chunk._fields))
                n_read = n_read + row["size"]
            yield chunk._replace(size=chunk.size - self._n_added(n_read, file_size))

        rows = (row for batch in batches for row in batch.to_pylist())
        for (path, file_size), file_rows in groupby(
            rows, itemgetter("path", "file_size")
        ):
            for index, section in enumerate(
                split_into_sections(
                    deserialize_chunks(file_rows, file_size), self.tag.encode()
                )
            ):
                metadata = {
                    "path": path,
                    "section": index,
                    "is_alone": len(section) == 1,
                }
                yield pa.RecordBatch.from_pylist(
                    [metadata | fragment._asdict() for fragment in section], _FRAGMENTS
                )

    def _read_sections(self, chunks: DataFrame) -> DataFrame:
        def decode_sections(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[i : i + 1] for batch in batches for i in range(batch.num_rows)
            ):
                records = pa.array(
                    [self.decode(b"".join(row["texts"][0].as_py()))],
                    pa.list_(self.record_type),
                )
                yield row.drop_columns("texts").append_column("records", records)

        outlines = (
            chunks.select(*_FILE, *_CHUNK)
            .repartition("path")
            .sortWithinPartitions("path", "place")
        )
        fragments = materialize(
            outlines.mapInArrow(self._plan, from_arrow_schema(_FRAGMENTS))
        )
        fragments = chunks.join(fragments, ["path", "place"]).withColumn(
            "text",
            F.expr("concat(before, substring(text, begin + 1, end - begin), after)"),
        )
        section_key = ["path", "modified", "section"]
        single_fragment = fragments.where("is_alone").select(
            *section_key, F.array("text").alias("texts")
        )
        sorted_texts = F.sort_array(F.collect_list(F.struct("place", "text"))).text
        texts = single_fragment.union(
            fragments.where("NOT is_alone").groupBy(section_key).agg(sorted_texts)
        )
        schema = texts.select(section_key).schema.add(
            "records", chunks.schema["records"].dataType
        )
        summary = {"n": F.array_size("records"), "first": F.get("records", 0)}
        return _stitch_sections(
            materialize(
                texts.mapInArrow(decode_sections, schema).withColumns(summary),
                large_rows=True,
            )
        )


def _filled[Item](
    items: Iterator[Item], size: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Group consecutive `items` into lists, yielding each as soon as its total size reaches CHUNK_BYTES."""
    buffer, n_bytes = [], 0
    for item in items:
        buffer.append(item)
        if (n_bytes := n_bytes + size(item)) >= CHUNK_BYTES:
            yield buffer
            buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def _stitch_sections(sections: DataFrame) -> DataFrame:
    """Add each section's record offset and its file's first record.

    A file with any malformed section is reduced to a single row with null `records`.
    """
    section_window = Window.partitionBy("path").orderBy("section")
    file_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    metadata = sections.select(
        "path",
        "section",
        (F.sum("n").over(section_window) - F.col("n")).alias("n_before"),
        F.first("first", ignorenulls=True).over(file_window).alias("first"),
        F.bool_and(F.isnotnull("n")).over(file_window).alias("is_sound"),
    )
    joined = (
        sections.drop("first")
        .join(materialize(metadata), ["path", "section"])
        .where("is_sound OR section = 0")
    )
    return joined.selectExpr(
        "path",
        "modified",
        "n_before",
        "first",
        "IF(is_sound, records, NULL) AS records",
    )
