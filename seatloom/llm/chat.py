"""Formats conversations as training text with a loss mask, and parses them back.

Uses only built-in functions, except to compute digests of conversations that are too large for one row.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256
from itertools import groupby, permutations
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatloom.llm.chat_layouts import LAYOUTS, Layout, normalize_turns, turn
from seatloom.llm.documents import null_to_empty
from seatloom.operators.ordering import add_running_totals
from seatloom.operators.relational import lookup
from seatloom.scratch import materialize

TURNS_PER_PART = 256
# When sizing a part, every BYTES_PER_TURN bytes of a turn's text count as one extra turn.
BYTES_PER_TURN = 8 << 10
# Longer texts are serialized in chunks, because Spark's JSON parser rejects very long strings.
CHARS_PER_PIECE = 1_000_000
# Conversations with more text than this are hashed incrementally, part by part.
MAX_ROW_BYTES = 32 << 20
PART_COLUMNS = ("conv_id", "part", "is_whole")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `start` role `middle` text `end`. Each marker starts with `<` and has no other `<` or `&`.

    Inside roles and texts, the `<` of a marker becomes `&lt;`, and the `&` of `&lt;` or `&amp;` becomes `&amp;`.
    This prevents turn injection, leaves all other text unchanged, and is fully reversible.
    """

    start: str = "<turn>"
    middle: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self):
        if not all(re.fullmatch("<[^<&]+", marker) for marker in astuple(self)):
            raise ValueError("A marker must begin with < and hold no other < or &")
        if any(
            marker.startswith(other) for marker, other in permutations(astuple(self), 2)
        ):
            raise ValueError("No marker may begin with another")

    def escape(self, text: Column) -> Column:
        suffix_pattern = "|".join(re.escape(marker[1:]) for marker in astuple(self))
        return F.regexp_replace(
            F.regexp_replace(text, "&(?=lt;|amp;)", "&amp;"),
            f"<(?={suffix_pattern})",
            "&lt;",
        )

    def unescape(self, text: Column) -> Column:
        return F.replace(
            F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of turns."""

        def parse_turn(rendered: Column) -> Column:
            role = F.substring_index(
                F.substring_index(rendered, self.middle, 1), self.start, -1
            )
            return turn(
                self.unescape(role),
                self.unescape(F.substring_index(rendered, self.middle, -1)),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def masked_texts(self, formatted: Column | str, loss_spans: Column | str) -> Column:
        """Return the unescaped text of each span in the loss mask."""
        return F.transform(
            loss_spans,
            lambda s: self.unescape(
                F.substring(formatted, s.start + 1, s.end - s.start)
            ),
        )


def format_chats(
    records: DataFrame,
    keep: Sequence[str] = ("conv_id",),
    layouts: Mapping[str, Layout] = LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Format each row's JSON `record`, in any of `layouts`, without shuffling or dropping rows.

    Returns the `keep` columns, `paths`, `fingerprint`, `layout` and `problem` from `normalize_turns`, the `formatted`
    text, and its `loss_spans`: the zero-based, end-exclusive code point range of each `trained_role` text. A null role
    or text is treated as empty, and a record without turns yields an empty string. `formatted` and `loss_spans` are
    null if the record has a `problem`, such as a string too long for the parser, which `to_messages_json` avoids.
    All other columns are dropped regardless of name, and empty input produces empty output.
    """

    def render_turn(t: Column) -> Column:
        return F.concat(
            F.lit(template.start),
            t.role,
            F.lit(template.middle),
            t.text,
            F.lit(template.end),
        )

    def accumulate_spans(acc: Column, t: Column) -> Column:
        start = acc.at + len(template.start) + F.length(t.role) + len(template.middle)
        end = start + F.length(t.text)
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(t.role == trained_role, appended).otherwise(acc.spans)
        return F.struct((end + len(template.end)).alias("at"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    escaped = F.transform(
        "turns", lambda t: turn(template.escape(t.role), template.escape(t.text))
    )
    return (
        normalize_turns(records, keep, layouts)
        .withColumn("turns", escaped)
        .withColumn("formatted", F.array_join(F.transform("turns", render_turn), ""))
        .withColumn("loss_spans", F.aggregate("turns", initial, accumulate_spans).spans)
        .drop("turns")
    )


def group_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Group `conv_id`, `turn`, `role` and `text` rows into PART_COLUMNS and up to `turns_per_part` ordered `turns`.

    Conversations with many turns or long texts are split into parts, whose formatted texts concatenate in part order.
    Every row is a turn, including duplicates. Null turn numbers sort first, and ties are broken by role, then by text
    hash. Rows with a null `conv_id` form one conversation. A null role or text is treated as empty. `is_whole` marks
    a part that is known to be the only one in its conversation.
    """
    sort_cols = ["turn", "role", "text_hash"]
    df = df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    df = df.withColumns(
        {
            "text_hash": F.xxhash64("text"),
            "part": F.floor(F.col("turn") / turns_per_part),
        }
    )
    weight = 1 + F.floor(F.octet_length("text") / BYTES_PER_TURN)
    sizes = (
        df.groupBy("conv_id", "part")
        .agg(F.sum(weight).alias("size"))
        .groupBy("conv_id")
    )
    sizes = sizes.agg(
        F.count("*").alias("n_parts"), (F.max("size") > turns_per_part).alias("crowded")
    )
    long_convs = materialize(sizes.where("n_parts > 1 OR crowded"))
    # Splitting by turn number is cheap. Fall back to cumulative weights if ties or long texts make a part too large.
    if not long_convs.where("crowded").isEmpty():
        with_totals = add_running_totals(df, {"place": weight}, sort_cols, ["conv_id"])
        df = with_totals.withColumn("part", F.floor(F.col("place") / turns_per_part))
    ordered = F.sort_array(F.collect_list(F.struct(*sort_cols, "text")))
    turns = F.transform(ordered, lambda row: turn(row.role, row.text))
    parts = lookup(
        df.groupBy("conv_id", "part").agg(turns.alias("turns")),
        long_convs,
        ["conv_id"],
        "left",
        keys_from=df,
    )
    return parts.withColumn(
        "is_whole", F.isnotnull("conv_id") & F.isnull("crowded")
    ).select(*PART_COLUMNS, "turns")


def to_messages_json(turns: Column | str) -> Column:
    """Serialize turns as JSON in the `messages` layout, splitting each text into chunks of up to CHARS_PER_PIECE."""

    def to_message(t: Column) -> Column:
        chunks = F.regexp_extract_all(
            t.text, F.lit(f"(?s).{{1,{CHARS_PER_PIECE}}}+"), 0
        )
        content = F.transform(chunks, lambda chunk: F.struct(chunk.alias("text")))
        return F.struct(t.role.alias("role"), content.alias("content"))

    return F.to_json(F.struct(F.transform(turns, to_message).alias("messages")))


def build_message_records(
    df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Convert the parts from `group_turns` into input for `format_chats`: PART_COLUMNS and a JSON `record`."""
    return group_turns(df, turns_per_part).select(
        *PART_COLUMNS, to_messages_json("turns").alias("record")
    )


def audit_chats(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_row_bytes: int = MAX_ROW_BYTES,
) -> DataFrame:
    """Parse formatted parts, which must include PART_COLUMNS, and return each conversation's sizes and digests.

    `turns_sha256` covers the role, a newline, the text and a newline for each turn, and `loss_sha256` covers all text
    in the loss mask. Compare them with the source to verify that formatting is lossless. Single-part conversations are
    hashed in place, others of up to `max_row_bytes` are aggregated into one row, and larger ones are streamed part by
    part. A part that could not be formatted fails the job, since its turns would be missing from the results.
    """
    turns = F.col("turns")
    newline = F.lit("\n")
    is_whole = F.col("is_whole")
    turn_texts = F.transform(
        turns, lambda t: F.concat(t.role, newline, t.text, newline)
    )
    error_message = F.format_string(
        "Part %s of conversation %s is not formatted: %s", "part", "conv_id", "problem"
    )
    text = F.coalesce("formatted", F.raise_error(error_message))
    parsed_cols = {
        "turns": template.parse(text),
        "masked": template.masked_texts("formatted", "loss_spans"),
    }
    parts = formatted.withColumns(parsed_cols).select(
        *PART_COLUMNS,
        F.size(turns).alias("n_turns"),
        F.length("formatted").alias("n_chars"),
        _concat_or_digest(turn_texts, is_whole).alias("spoken"),
        _concat_or_digest(F.col("masked"), is_whole).alias("trained"),
        F.length(F.array_join("masked", "")).alias("loss_chars"),
    )
    parts = materialize(parts)
    n_bytes = F.sum(
        F.octet_length("spoken").cast("long") + F.octet_length("trained")
    ).alias("n_bytes")
    sizes = (
        parts.where(~is_whole).groupBy(F.col("conv_id").alias("large_id")).agg(n_bytes)
    )
    large_convs = materialize(sizes.where(F.col("n_bytes") > max_row_bytes))
    if large_convs.isEmpty():
        return _digest_aggregated(parts)
    is_large = F.col("conv_id").eqNullSafe(F.col("large_id"))
    aggregated = _digest_aggregated(parts.join(large_convs, is_large, "left_anti"))
    return aggregated.unionByName(
        _digest_streaming(
            parts.join(large_convs, is_large, "left_semi"), aggregated.schema
        )
    )


def _concat_or_digest(texts: Column, as_digest: Column) -> Column:
    return F.when(as_digest, F.sha2(F.array_join(texts, ""), 256)).otherwise(
        F.array_join(texts, "")
    )


def _digest_aggregated(parts: DataFrame) -> DataFrame:
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "spoken", "trained")))
    return parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        _concat_or_digest(sorted_parts["spoken"], ~F.bool_and("is_whole")).alias(
            "turns_sha256"
        ),
        F.sum("loss_chars").alias("loss_chars"),
        _concat_or_digest(sorted_parts["trained"], ~F.bool_and("is_whole")).alias(
            "loss_sha256"
        ),
        F.sum("n_chars").alias("formatted_chars"),
    )


def _digest_streaming(parts: DataFrame, schema: StructType) -> DataFrame:
    """Like `_digest_aggregated`, but with one batch in memory at a time. Spark's sha2 cannot hash incrementally."""
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            turns_hash = sha256()
            loss_hash = sha256()
            n_turns = 0
            loss_chars = 0
            n_chars = 0
            for row in rows:
                turns_hash.update((row["spoken"] or "").encode())
                loss_hash.update((row["trained"] or "").encode())
                n_turns += row["n_turns"] or 0
                loss_chars += row["loss_chars"] or 0
                n_chars += row["n_chars"] or 0
            values = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                n_chars,
            )
            yield pa.record_batch([[value] for value in values], schema=arrow_schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "spoken", "trained"
    )
    return sorted_parts.mapInArrow(digest_partition, schema)
