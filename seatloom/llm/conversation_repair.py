"""Detects faulty turns in each conversation and repairs them with a provably minimum-cost edit sequence.

Built-in functions detect the faults and encode each conversation as a short pattern. Only that pattern is passed to
the branch-and-bound search, so the text stays in the JVM. A typical conversation is shuffled once. A long one is split
into parts that are solved in parallel for every pair of states, and the same search then picks the boundary states.
"""

import math
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from seatloom.llm import turn_edits
from seatloom.llm.branch_and_bound import (
    Transition,
    Search,
    Step,
    compose_steps,
    replay_path,
)
from seatloom.llm.documents import null_to_empty
from seatloom.llm.turn_edits import CLOSED, EMPTY, EditCosts, best_repair, part_moves
from seatloom.operators.ordering import prefix_scan
from seatloom.operators.relational import lookup
from seatloom.scratch import materialize

ROWS_PER_PART = 128
# When sizing parts, a row's weight increases by one for every BYTES_PER_ROW bytes of text.
BYTES_PER_ROW = 1 << 16
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal")

_WHITESPACE = r"\x20\x09-\x0D"
_SORT_COLUMNS = ["turn", "role", "opening", "digest"]
# Rows with the same turn and role are sorted by a text prefix of this length, then by the digest of the full text.
_PREFIX_CHARS = 256
_PART_KEYS = ["conversation", "part"]
_TRANSITIONS_SCHEMA = "array<struct<entry: int, exit: int, cost: long, label: string>>"
_REPAIR_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<row: int, role: string>>>"
)


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Repair conversations given as rows of `conv_id` (bigint), `turn`, `role` and `text`. Other columns are ignored.

    Each row gets the first fault that applies: `blank` (only ASCII whitespace), `duplicate` (same role and text as an
    earlier row) or `truncated` (does not end in . ! or ?). Blank and duplicate rows are deleted. The rest are kept,
    relabeled or deleted, and empty turns are inserted, so that the role initials match (s?(ua)+)? at minimum cost.

    Returns one row per `conv_id` and `part`, with `is_whole` set if the conversation was not split. Each row holds the
    repaired `turns`, their `cost`, the `audit` (K, R, D or I per edit; the smallest audit wins on equal cost) and the
    counts of faults, `gaps` in the turn numbers and `illegal` pairs of adjacent roles. Summing and concatenating the
    parts in order gives the same result for any `rows_per_part`.

    A null role or text is treated as empty, and text length is unlimited. Null turns sort first, ties are broken by
    role and then text, and repeated rows count as duplicates. Rows with a null id form one conversation. Empty input
    gives an empty result.
    """
    if rows_per_part < 2:
        raise ValueError("A part must be able to hold two rows")
    # Use a non-null string as the join key so that rows with a null id still match.
    conversation = null_to_empty(F.col("conv_id").cast("long").cast("string")).alias(
        "conversation"
    )
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    df = df.select(conversation, F.col("turn").cast("long"), role, text)
    df = df.withColumn(
        "weight",
        F.least(
            1 + F.floor(F.octet_length("text") / BYTES_PER_ROW), F.lit(rows_per_part)
        ),
    )
    sizes = df.groupBy("conversation").agg(F.sum("weight").alias("size"))
    oversized = materialize(sizes.where(F.col("size") > rows_per_part))
    (max_size,) = oversized.agg(F.max("size")).first()

    if max_size is None:
        parts = _build_single_parts(df)
    else:
        split_parts = materialize(
            _split_into_parts(lookup(df, oversized, ["conversation"]), rows_per_part)
        )
        transitions = _make_rowwise_udf(
            lambda pattern: part_moves(pattern, costs), _TRANSITIONS_SCHEMA
        )("pattern").alias("moves")
        boundaries = _find_boundary_states(
            split_parts.select(*_PART_KEYS, transitions),
            math.ceil(max_size / rows_per_part),
            rows_per_part,
        )
        parts = _build_single_parts(
            lookup(df, oversized, ["conversation"], "left_anti")
        ).unionByName(split_parts.join(boundaries, _PART_KEYS))

    def build_repaired_turn(turn: Column) -> Column:
        source = F.get("rows", turn.row)
        return F.struct(
            F.coalesce(turn.role, source.role).alias("role"),
            null_to_empty(source.text).alias("text"),
        )

    repair_udf = _make_rowwise_udf(
        lambda pattern, *states: best_repair(pattern, costs, *states), _REPAIR_SCHEMA
    )
    return parts.withColumn("repair", repair_udf("pattern", "entry", "exit")).select(
        F.col("conversation").try_cast("long").alias("conv_id"),
        "part",
        "is_whole",
        *COUNT_COLUMNS,
        "repair.cost",
        "repair.audit",
        F.transform("repair.turns", build_repaired_turn).alias("turns"),
    )


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Summarize `repair_conversations` output per conversation: counts, `cost`, full `audit` and `repaired_sha256`.

    The digest covers the repaired turns, formatted as `role:text` and joined by newlines. Spark's sha2 cannot hash
    incrementally, so the parts of a long conversation are streamed through hashlib one at a time. `gaps` is null if it
    overflows bigint. `parts` is read twice, so materialize it first if it is expensive to compute.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
    )
    columns = ["conv_id", *COUNT_COLUMNS, "cost", "audit"]
    unsplit = parts.where("is_whole").select(
        *columns, F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256")
    )
    schema = to_arrow_schema(unsplit.schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            totals, audits, digest, separator = (
                dict.fromkeys([*COUNT_COLUMNS, "cost"], 0),
                [],
                sha256(),
                b"",
            )
            for part in conv_parts:
                totals = {name: total + part[name] for name, total in totals.items()}
                audits.append(part["audit"])
                for line in part["lines"]:
                    digest.update(separator + line)
                    separator = b"\n"
            values = conv_id, *totals.values(), "".join(audits), digest.hexdigest()
            yield pa.record_batch([[value] for value in values], schema=schema)

    split_parts = parts.where("NOT is_whole").select(
        *columns, "part", lines.cast("array<binary>").alias("lines")
    )
    merged = (
        split_parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(merge_parts, unsplit.schema)
    )
    return unsplit.union(merged).withColumn("gaps", F.col("gaps").try_cast("long"))


def _make_rowwise_udf(func: Callable, ddl: str) -> Callable[..., Column]:
    """Wrap the scalar function `func` in an Arrow UDF that applies it row by row."""
    arrow_type = to_arrow_type(DataType.fromDDL(ddl))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    return F.arrow_udf(apply, ddl)


def _with_sort_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "opening": F.substring("text", 1, _PREFIX_CHARS),
            "digest": F.sha2("text", 256),
        }
    )


def _build_single_parts(df: DataFrame) -> DataFrame:
    """Build one part per conversation, for conversations small enough to fit in a single task."""
    turn_window = Window.partitionBy("conversation").orderBy(_SORT_COLUMNS)
    indexed = _with_sort_keys(df).withColumns(
        {
            "place": F.row_number().over(turn_window).cast("long"),
            "previous_turn": F.lag("turn").over(turn_window),
            "previous_initial": F.lag(F.substring("role", 1, 1)).over(turn_window),
        }
    )
    indexed = indexed.withColumn(
        "first_place",
        F.min("place").over(Window.partitionBy("conversation", "role", "digest")),
    )
    parts = _aggregate_parts(
        indexed.withColumns({"part": F.lit(0).cast("long"), "is_last": F.lit(True)})
    )
    return parts.withColumns(
        {"is_whole": F.lit(True), "entry": F.lit(EMPTY), "exit": F.lit(CLOSED)}
    )


def _split_into_parts(df: DataFrame, rows_per_part: int) -> DataFrame:
    """Split conversations of any `size` into parts.

    No single task has to hold a whole conversation or all duplicates of a row.
    """
    df = materialize(
        _with_sort_keys(df).withColumn("copy", F.monotonically_increasing_id())
    )
    lag_columns = {
        "previous_turn": F.col("turn"),
        "previous_initial": F.substring("role", 1, 1),
    }
    indexed = prefix_scan(
        df,
        {"place": F.col("weight")},
        lag_columns,
        [*_SORT_COLUMNS, "copy"],
        ["conversation"],
    )
    dedup_keys = ["conversation", "role", "digest"]
    sort_key = F.struct("turn", "copy")
    duplicates = (
        df.groupBy(dedup_keys)
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    indexed = lookup(
        indexed, materialize(duplicates), dedup_keys, "left", keys_from=df
    ).withColumns(
        {
            "first_place": F.when(
                F.isnull("first") | (F.col("first") == sort_key), F.col("place")
            ),
            "part": F.floor(F.col("place") / rows_per_part),
            "is_last": F.col("place") + F.col("weight") == F.col("size"),
        }
    )
    return _aggregate_parts(indexed).withColumn("is_whole", F.lit(False))


def _aggregate_parts(indexed: DataFrame) -> DataFrame:
    """Aggregate each part into its COUNT_COLUMNS, its sorted `rows` and their `pattern`."""
    text = F.col("text")
    initial = F.substring("role", 1, 1)
    fault = F.col("fault")
    first_fault = (
        F.when(~text.rlike(f"[^{_WHITESPACE}]"), "blank")
        .when(~F.col("place").eqNullSafe(F.col("first_place")), "duplicate")
        .when(~text.rlike(rf"[.!?][{_WHITESPACE}]*+\z"), "truncated")
    )
    symbols = F.when(fault.isNull(), turn_edits.SOUND).when(
        fault == "truncated", turn_edits.TRUNCATED
    )
    role_index = F.coalesce(
        F.nullif(
            F.array_position(F.lit([*turn_edits.ROLE_INITIALS]), initial), F.lit(0)
        ),
        F.lit(-1),
    )
    symbol = F.substring(
        symbols.otherwise(turn_edits.UNUSABLE), role_index.cast("int"), 1
    ).alias("symbol")
    gap_size = F.col("turn").cast("decimal(19, 0)") - F.col("previous_turn") - 1
    parts = (
        indexed.withColumn("fault", first_fault)
        .groupBy(_PART_KEYS)
        .agg(
            F.sum(F.greatest(gap_size, F.lit(0))).alias("gaps"),
            *(F.count_if(fault == name).alias(name) for name in FAULT_TYPES),
            F.count_if(
                ~F.concat("previous_initial", initial).isin("su", "ua", "au")
            ).alias("illegal"),
            F.sort_array(
                F.collect_list(F.struct("place", symbol, "role", "text"))
            ).alias("rows"),
            F.when(F.bool_or("is_last"), turn_edits.END_SYMBOL)
            .otherwise("")
            .alias("end"),
        )
    )
    return parts.withColumn(
        "pattern", F.concat(F.array_join("rows.symbol", ""), "end")
    ).drop("end")


def _find_boundary_states(parts: DataFrame, max_parts: int, width: int) -> DataFrame:
    """Find each part's `entry` and `exit` state on the minimum-cost path through its conversation's `moves`.

    A task handles at most `width` parts. Longer conversations are solved recursively, treating each group of
    consecutive parts as a single part.
    """

    def to_steps(group: list[list[dict]]) -> list[Step]:
        return [
            tuple(Transition(**fields) for fields in transitions)
            for transitions in group
        ]

    def find_best_path(
        group: list[list[dict]], start: int, goal: int
    ) -> list[Transition]:
        return replay_path(
            to_steps(group), start, Search(to_steps(group), goal).cheapest(start).audit
        )

    members = F.sort_array(F.collect_list(F.struct("part", "moves"))).alias("members")
    groups = parts.groupBy(
        "conversation", F.floor(F.col("part") / width).alias("run")
    ).agg(members)
    groups = groups.withColumnRenamed("run", "part")
    if max_parts <= width:
        groups = groups.withColumns({"entry": F.lit(EMPTY), "exit": F.lit(CLOSED)})
    else:
        groups = materialize(groups)
        composed = _make_rowwise_udf(
            lambda group: compose_steps(to_steps(group), turn_edits.STATES),
            _TRANSITIONS_SCHEMA,
        )("members.moves")
        boundaries = _find_boundary_states(
            groups.select(*_PART_KEYS, composed.alias("moves")),
            math.ceil(max_parts / width),
            width,
        )
        groups = groups.join(boundaries, _PART_KEYS)
    paths = groups.withColumn(
        "move",
        _make_rowwise_udf(find_best_path, _TRANSITIONS_SCHEMA)(
            "members.moves", "entry", "exit"
        ),
    )
    paths = paths.select(
        "conversation",
        F.inline(F.arrays_zip(F.col("members.part").alias("part"), "move")),
    )
    return paths.select(*_PART_KEYS, "move.entry", "move.exit")
