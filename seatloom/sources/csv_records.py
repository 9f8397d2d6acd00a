"""Parse CSV files of any size in parallel, with support for multiline quoted fields.

Outside quotes, commas delimit fields, LF or CRLF ends a record, and empty lines are skipped. Quoting opens only at the
start of a field, and closes at the next undoubled quote or at end of file. Backslash is not an escape character.

Spark's CSV reader assigns such a file to a single task, requires the same column count in all files, and cannot
distinguish a quoted carriage return from one in a line ending. This module reads each split line by line instead. A
line starts either inside or outside quotes, so each task numbers its records for both start states, and a window over
the file's splits resolves which one applies. Only the lines of multiline records are shuffled. Each record must fit in
a task's memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatloom.scratch import materialize
from seatloom.sources.file_names import file_id
from seatloom.sources.splits import (
    BYTE_ORDER_MARK_BYTES,
    SPLIT_KEY,
    by_split,
    read_delimited_text,
)

# A field is an optional leading quoted section followed by anything up to a comma.
_FIELD = r'(?:"[^"]*+"?)*+[^,]*+'
_CLOSED_QUOTES = r'(?:"[^"]*+")*+'
_ENDS_IN_QUOTES = rf'\A(?:{_CLOSED_QUOTES}(?!")[^,]*+,)*+{_CLOSED_QUOTES}"'

_START_STATES = ("if_outside", "if_inside")
_SCAN_STATE_TYPE = "struct<n_records: long, continues: boolean, is_open: boolean>"
_SCANNED_LINE_SCHEMA = (
    "path string, split long, file_size long, piece string, n_bytes int, line_no long"
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records at `path` as `file_id`, 0-based `record_no`, 1-based `line_no` and unquoted `fields`."""
    line = F.col("piece")
    has_quote = line.contains('"')
    is_blank = line.isin("", "\r")
    line_metadata = {
        "n_bytes": F.octet_length(line) + 1,
        "is_blank": is_blank,
        "if_outside": has_quote & line.rlike(_ENDS_IN_QUOTES),
        "if_inside": ~has_quote | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES),
    }
    lines_df = (
        read_delimited_text(spark, path, "\n")
        .select(*SPLIT_KEY, "file_size", line)
        .withColumns(line_metadata)
    )
    lines_df = materialize(
        lines_df.mapInArrow(
            _scan_splits,
            ", ".join(
                [
                    _SCANNED_LINE_SCHEMA,
                    *(f"{name} {_SCAN_STATE_TYPE}" for name in _START_STATES),
                ]
            ),
        )
    )

    state = F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    line_no = F.col("lines_before") + F.col("line_no")
    text = (
        F.when(line_no == F.col("unended_line"), line)
        .when(state.is_open, F.concat(line, F.lit("\n")))
        .when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
    )
    is_multiline = state.continues | state.is_open
    resolved_df = lines_df.join(
        materialize(_resolve_split_boundaries(lines_df, path)), SPLIT_KEY
    ).filter(is_multiline | ~is_blank)
    resolved_df = resolved_df.select(
        "file_id",
        (F.col("records_before") + state.n_records - 1).alias("record_no"),
        line_no.alias("line_no"),
        text.alias("text"),
        is_multiline.alias("is_part"),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text"))).text
    multiline_df = (
        resolved_df.filter("is_part")
        .groupBy("file_id", "record_no")
        .agg(F.min("line_no"), F.array_join(sorted_lines, ""))
    )
    records_df = resolved_df.filter("NOT is_part").drop("is_part").union(multiline_df)
    return records_df.select(
        "file_id", "record_no", "line_no", _fields(F.col("text")).alias("fields")
    )


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each split, tracking the quote state and record count for both possible start states."""
    for split in by_split(batches):
        n_lines = 0
        end_states = dict(zip(_START_STATES, [(0, False), (0, True)]))
        for batch in split:
            is_blank, open_if_outside, open_if_inside = (
                np.array(batch[name]) for name in ("is_blank", *_START_STATES)
            )
            # Each line preserves the quote state, toggles it, or resets it to a fixed value.
            toggled = np.cumsum(open_if_outside & ~open_if_inside) % 2 == 1
            last_reset = np.maximum.accumulate(
                np.where(
                    open_if_outside == open_if_inside, np.arange(len(is_blank)), -1
                )
            )
            output = batch.drop_columns(["is_blank", *_START_STATES])
            output = output.append_column(
                "line_no", pa.array(n_lines + 1 + np.arange(len(is_blank)))
            )
            for name, (record_offset, was_open) in end_states.items():
                is_open = (
                    np.where(
                        last_reset < 0,
                        was_open,
                        (open_if_outside ^ toggled)[last_reset],
                    )
                    ^ toggled
                )
                is_continuation = np.append(was_open, is_open[:-1])
                n_records = record_offset + np.cumsum(~is_continuation & ~is_blank)
                state = pa.record_batch(
                    {
                        "n_records": n_records,
                        "continues": is_continuation,
                        "is_open": is_open,
                    }
                )
                output, end_states[name] = output.append_column(
                    name, state.to_struct_array()
                ), (n_records[-1], is_open[-1])
            n_lines += len(is_blank)
            yield output


def _resolve_split_boundaries(lines_df: DataFrame, root: str) -> DataFrame:
    """Return each split's start state, line and record offsets, and its file's last line number if that has no LF."""
    splits_df = lines_df.groupBy(*SPLIT_KEY, "file_size").agg(
        F.count("*").alias("n_lines"),
        F.sum("n_bytes").alias("n_bytes"),
        *(
            F.max(f"{name}.n_records").alias(f"records_{name}")
            for name in _START_STATES
        ),
        *(
            F.max_by(f"{name}.is_open", "line_no").alias(f"open_{name}")
            for name in _START_STATES
        ),
    )
    split_window = Window.partitionBy("path").orderBy("split")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(col: Column | str) -> Column:
        return F.coalesce(F.sum(col).over(preceding_window), F.lit(0))

    open_if_outside = F.col("open_if_outside")
    open_if_inside = F.col("open_if_inside")
    toggled = F.col("flipped")
    reset_state = F.last(
        F.when(open_if_outside == open_if_inside, open_if_outside != toggled),
        ignorenulls=True,
    ).over(preceding_window)
    splits_df = splits_df.withColumn(
        "flipped",
        F.count_if(open_if_outside & ~open_if_inside).over(preceding_window) % 2 == 1,
    )
    splits_df = splits_df.withColumn(
        "starts_inside", F.coalesce(reset_state, F.lit(False)) != toggled
    )
    is_unterminated = (F.sum("n_bytes").over(file_window) - F.col("file_size")).isin(
        1, 1 - BYTE_ORDER_MARK_BYTES
    )
    return splits_df.select(
        *SPLIT_KEY,
        file_id(lines_df.sparkSession, root),
        "starts_inside",
        sum_preceding("n_lines").alias("lines_before"),
        sum_preceding(
            F.expr("IF(starts_inside, records_if_inside, records_if_outside)")
        ).alias("records_before"),
        F.when(is_unterminated, F.sum("n_lines").over(file_window)).alias(
            "unended_line"
        ),
    )


def _fields(record: Column) -> Column:
    # Close any unterminated quote so that the appended delimiter falls outside it.
    terminated = F.concat(
        record, F.when(record.rlike(_ENDS_IN_QUOTES), '",').otherwise(",")
    )
    unquoted = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD}),"), 1), _unquote
    )
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, r'(?s)\A"((?:[^"]++|"")*+)"(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
