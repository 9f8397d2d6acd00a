"""Converts JSON records in different chat and instruction layouts into turns, using only built-in functions.

A record's nested field paths are sorted and hashed. This schema fingerprint selects one of the declared layouts,
which locates the roles and texts. Paths that no layout references are excluded from the fingerprint, so extra
metadata is ignored, while a record that mixes two layouts is flagged rather than matched to either.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import quoted
from seatloom.llm.documents import let, null_to_empty

# The longest string that Spark's JSON parser accepts. Shorter records cannot exceed any of its size limits.
MAX_JSON_STRING = 20_000_000


def turn(role: Column | str, text: Column | str) -> Column:
    """Build a normalized turn struct. A null role or text becomes an empty string."""
    return F.struct(
        null_to_empty(role).alias("role"), null_to_empty(text).alias("text")
    )


@dataclass(frozen=True)
class SingleTurnField:
    """Maps the `text` field to one turn of `role`. A non-empty `addition` field is appended after a blank line."""

    role: str
    text: str
    addition: str | None = None
    optional: bool = False

    def shapes(self) -> list[set[str]]:
        """Return the path sets that this field spec accepts."""
        with_addition = (
            [{f".{self.text}", f".{self.addition}"}] if self.addition else []
        )
        return [{f".{self.text}"}, *with_addition, *[set()] * self.optional]

    def turns(self, record: Column) -> Column:
        text = _get_string_field(record, self.text)
        if self.addition:
            addition = _get_string_field(record, self.addition)
            text = F.concat_ws("\n\n", text, F.when(addition != "", addition))
        single_turn = F.array(turn(F.lit(self.role), text))
        return (
            F.filter(single_turn, lambda t: t.text != "")
            if self.optional
            else single_turn
        )


@dataclass(frozen=True)
class MessageListField:
    """Maps each element of the `items` list to a turn. Its `text` is a string or a list of parts that have a `text`."""

    items: str
    role: str
    text: str
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> list[set[str]]:
        """Return the path sets that this field spec accepts."""
        list_path = f".{self.items}"
        message_paths = {
            list_path,
            f"{list_path}[]",
            f"{list_path}[].{self.role}",
            f"{list_path}[].{self.text}",
        }
        return [
            {list_path},
            message_paths,
            message_paths | {f"{list_path}[].{self.text}[].text"},
        ]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_string_field(message, self.role)
            renamed = [
                F.when(role == old, F.lit(new))
                for old, new in self.renamed_roles.items()
            ]
            parts = F.transform(
                _get_array_field(message, self.text),
                lambda part: _get_string_field(part, "text"),
            )
            return turn(
                F.coalesce(*renamed, role),
                F.coalesce(
                    F.array_join(parts, ""), _get_string_field(message, self.text)
                ),
            )

        return F.transform(_get_array_field(record, self.items), to_turn)


@dataclass(frozen=True)
class IgnoredField:
    """A field used by another layout that this layout allows but ignores."""

    name: str

    def shapes(self) -> list[set[str]]:
        """Return the path sets that this field spec accepts."""
        return [set(), {f".{self.name}"}]

    def turns(self, record: Column) -> Column:
        return F.array()


type Layout = Sequence[SingleTurnField | MessageListField | IgnoredField]

_SYSTEM_FIELD = SingleTurnField("system", "system", optional=True)
LAYOUTS: dict[str, Layout] = {
    "messages": (
        _SYSTEM_FIELD,
        MessageListField("messages", "role", "content"),
        IgnoredField("prompt"),
    ),
    "conversations": (
        _SYSTEM_FIELD,
        MessageListField(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "instruction_output": (
        _SYSTEM_FIELD,
        SingleTurnField("user", "instruction", "input"),
        SingleTurnField("assistant", "output"),
    ),
    "instruction_response": (
        _SYSTEM_FIELD,
        SingleTurnField("user", "instruction", "context"),
        SingleTurnField("assistant", "response"),
    ),
    "prompt_completion": (
        _SYSTEM_FIELD,
        SingleTurnField("user", "prompt"),
        SingleTurnField("assistant", "completion"),
    ),
    "prompt_response": (
        _SYSTEM_FIELD,
        SingleTurnField("user", "prompt"),
        SingleTurnField("assistant", "response"),
    ),
    "question_answer": (
        _SYSTEM_FIELD,
        SingleTurnField("user", "question", "context"),
        SingleTurnField("assistant", "answer"),
    ),
}


def normalize_turns(
    records: DataFrame,
    keep: Sequence[str] = ("conv_id",),
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Parse each JSON `record`, returning the `keep` columns, `paths`, `fingerprint`, `layout`, `problem` and `turns`.

    No rows are dropped. `turns` is null when `problem` is set: missing, malformed, too_large (for the parser to
    validate) or unknown_layout. Group the unknown_layout rows by `paths` to find undeclared layouts.
    """
    by_paths = _index_layouts_by_paths(layouts)
    known_paths = sorted(set().union(*by_paths))
    layout_map = F.create_map(
        *(
            c
            for paths, name in by_paths.items()
            for c in (_schema_fingerprint(F.lit([*paths])), F.lit(name))
        )
    )
    record, layout = F.col("_parsed"), F.col("layout")
    turns = (
        F.when(
            layout == name, F.concat(*(spec.turns(record) for spec in layouts[name]))
        )
        for name in layouts
    )
    keep = [quoted(name) for name in keep]
    parse_error = F.when(F.isnull("record"), "missing").when(
        F.octet_length("record") > MAX_JSON_STRING, "too_large"
    )
    problem = F.when(record.isNull(), F.coalesce("problem", F.lit("malformed"))).when(
        layout.isNull(), "unknown_layout"
    )
    return (
        records.select(
            *keep,
            F.try_parse_json("record").alias("_parsed"),
            parse_error.alias("problem"),
        )
        .withColumn(
            "paths",
            F.sort_array(
                field_paths(record, max(path.count(".") for path in known_paths))
            ),
        )
        .withColumn(
            "fingerprint",
            _schema_fingerprint(F.array_intersect("paths", F.lit(known_paths))),
        )
        .withColumn("layout", layout_map[F.col("fingerprint")])
        .select(
            *keep,
            "paths",
            "fingerprint",
            "layout",
            problem.alias("problem"),
            F.coalesce(*turns).alias("turns"),
        )
    )


def field_paths(value: Column, depth: int) -> Column:
    """Return the distinct paths in a variant, up to `depth` fields deep, such as `.a`, `.a[]` and `.a[].b`."""

    def get_entry_paths(entry: Column) -> Column:
        suffixes = (
            F.array_prepend(field_paths(entry.value, depth - 1), "")
            if depth > 1
            else F.array(F.lit(""))
        )
        return F.transform(
            suffixes, lambda suffix: F.concat(F.lit("."), entry.key, suffix)
        )

    def get_object_paths(item: Column) -> Column:
        entries = F.map_entries(F.try_variant_get(item, "$", "map<string, variant>"))
        return F.coalesce(F.flatten(F.transform(entries, get_entry_paths)), F.array())

    def collect_paths(items: Column) -> Column:
        paths = F.array_distinct(
            F.flatten(F.transform(F.coalesce(items, F.array(value)), get_object_paths))
        )
        prefix = F.when(F.size(items) > 0, "[]")
        return F.array_compact(
            F.array_append(
                F.transform(paths, lambda path: F.concat_ws("", prefix, path)), prefix
            )
        )

    return let(F.try_variant_get(value, "$", "array<variant>"), collect_paths)


def _index_layouts_by_paths(layouts: Mapping[str, Layout]) -> dict[frozenset[str], str]:
    index = {}
    for name, specs in layouts.items():
        for path_sets in product(*(spec.shapes() for spec in specs)):
            if (
                existing := index.setdefault(frozenset().union(*path_sets), name)
            ) != name:
                raise ValueError(
                    f"The layouts {existing} and {name} cannot be told apart"
                )
    return index


def _schema_fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.sort_array(paths))


def _get_string_field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "string")


def _get_array_field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "array<variant>")
