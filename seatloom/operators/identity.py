"""Entity resolution for households and travellers. There is no person id, so bookings are linked by attributes."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import sum_columns, all_not_null
from seatloom.functions.text import ascii_lower, empty_to_null
from seatloom.operators.graphs import connected_components
from seatloom.operators.relational import (
    HotKeys,
    lookup,
    ensure_min_partitions,
    union_all,
    with_group_aggregates,
)
from seatloom.scratch import materialize
from seatloom.task_sizes import limit_task_size

# User-entered placeholders for missing values, in normalized form.
PLACEHOLDERS = ["", "na", "none", "null", "unknown"]
PLAUSIBLE_AGES = (1, 120)
# Shorter names, such as Jon and Jan, differ by one letter too often to treat the difference as a typo.
MIN_FUZZY_LENGTH = 5

_MATCH_ATTRIBUTES = ["firstname", "lastname", "address", "age"]


def link_households(bookings: DataFrame) -> DataFrame:
    """Assign each booking a `household_id` (the household's lowest booking id) and the household's booking count.

    Bookings are linked by the same last name and address, or by the same full name and age, ignoring ASCII
    case and surrounding spaces. Each connected component is a household.
    """
    first, last, address = (
        empty_to_null(ascii_lower(F.trim(name)))
        for name in ("firstname", "lastname", "address")
    )
    # `concat` returns null if any input is null. The length prefix distinguishes "ab" + "c" from "a" + "bc".
    last_key = F.concat(F.length(last), F.lit(":"), last)
    keys = F.array(
        F.concat(F.lit("at "), last_key, address),
        F.concat(F.col("age"), F.lit(" "), last_key, first),
    )
    edges = ensure_min_partitions(bookings).select(
        F.col("passenger_id").alias("node"), F.explode(keys).alias("key")
    )
    components = connected_components(edges.filter(F.isnotnull("key")))
    return _assign_group_ids(
        bookings, components.withColumnRenamed("node", "passenger_id"), "household_id"
    )


def match_travellers(bookings: DataFrame) -> DataFrame:
    """Assign each booking a `traveller_id` (the person's lowest booking id) and the person's booking count.

    Text is compared ignoring case, accents, punctuation and whitespace. Placeholders, implausible ages and agency
    ("c/o") addresses are treated as missing. Two bookings belong to the same person if any of these apply:

    - They have the same names and age, at any address.
    - They have the same address and differ only by one year of age or by one typo in one name. For names
      shorter than five letters, only a transposition of adjacent letters counts as a typo.
    - One is missing a name or the age, and nobody else matches its remaining fields.

    Every rule is an equality on derived match keys, which avoids pairwise comparison of bookings.
    """
    normalized = materialize(_normalize_attributes(ensure_min_partitions(bookings)))
    with limit_task_size(normalized):
        # Bookings with identical attributes form one node. Only the canonical booking (lowest id) keeps the text.
        nodes = with_group_aggregates(
            normalized,
            [*_MATCH_ATTRIBUTES, "anonymous_id"],
            {"node": F.min("passenger_id")},
        )
        is_canonical = F.col("passenger_id").eqNullSafe(F.col("node"))
        nodes = materialize(
            nodes.withColumns(
                {name: F.when(is_canonical, F.col(name)) for name in _MATCH_ATTRIBUTES}
            )
        )
        components = connected_components(
            materialize(
                _build_match_keys(
                    nodes.filter(is_canonical).select("node", *_MATCH_ATTRIBUTES)
                )
            )
        )
        members = lookup(
            nodes.select("passenger_id", "node"), components, ["node"], "left"
        )
        members = materialize(
            members.select("passenger_id", F.coalesce("group", "node").alias("group"))
        )
    return _assign_group_ids(bookings, members, "traveller_id")


def _build_match_keys(profiles: DataFrame) -> DataFrame:
    """Generate the match keys for each `node`. Keys are numeric, so downstream stages do not shuffle strings."""
    full_name = ["firstname", "lastname"]
    exact_match_cols = [*full_name, "age"]
    fuzzy_rules = [
        ("firstname", ["lastname", "address", "age"], _typo_variant_hashes),
        ("lastname", ["firstname", "address", "age"], _typo_variant_hashes),
        ("age", [*full_name, "address"], _age_variants),
        ("age", full_name, _exact_age),
    ]
    hot_keys = HotKeys(
        profiles, exact_match_cols, *(block_cols for _, block_cols, _ in fuzzy_rules)
    )
    exact_matches = _with_block_stats(
        profiles, hot_keys, exact_match_cols, size=F.count("*")
    ).filter("size > 1")
    matches = [
        exact_matches.withColumn("suffix", F.lit(0)),
        *(_build_fuzzy_links(profiles, hot_keys, *r) for r in fuzzy_rules),
    ]
    return union_all(
        rule_matches.select(
            "node", F.array(F.lit(rule_id), "lowest", "highest", "suffix").alias("key")
        )
        for rule_id, rule_matches in enumerate(matches)
    )


def _assign_group_ids(
    bookings: DataFrame, members: DataFrame, id_col: str
) -> DataFrame:
    """Assign each booking its group's lowest id and size. Bookings missing from `members` form singleton groups."""
    groups = members.groupBy("group").agg(
        F.min("passenger_id").alias(id_col), F.count("*").alias("n_bookings")
    )
    joined = bookings.select("passenger_id").join(
        lookup(members, groups, ["group"]), "passenger_id", "left"
    )
    return joined.select(
        "passenger_id", F.coalesce(id_col, "passenger_id").alias(id_col), "n_bookings"
    ).fillna(1)


def _normalize_text(text: pa.Array) -> pa.Array:
    decomposed = pc.utf8_lower(pc.utf8_normalize(text, "NFKD"))
    return pc.replace_substring_regex(
        decomposed, r"[\x{0300}-\x{036f}]|[^\pL\pM\pN]", ""
    )


def _normalize_attributes(bookings: DataFrame) -> DataFrame:
    """Normalize names, address and age to strings. `anonymous_id` prevents merging bookings with too many nulls."""
    normalize = F.arrow_udf(_normalize_text, "string")
    home_address = F.when(~F.col("address").rlike(r"(?i)\A\s*c/o\b"), F.col("address"))
    texts = {
        "firstname": normalize("firstname"),
        "lastname": normalize("lastname"),
        "address": normalize(home_address),
    }
    normalized = bookings.select(
        "passenger_id",
        *(
            F.when(~text.isin(PLACEHOLDERS), text).alias(name)
            for name, text in texts.items()
        ),
        F.when(
            F.col("age").between(*PLAUSIBLE_AGES), F.col("age").cast("string")
        ).alias("age"),
    )
    n_non_null = sum_columns(
        F.isnotnull(name).cast("int") for name in _MATCH_ATTRIBUTES
    )
    return normalized.withColumn(
        "anonymous_id",
        F.when(n_non_null < len(_MATCH_ATTRIBUTES) - 1, F.col("passenger_id")),
    )


def _typo_variant_hashes(name: Column) -> Column:
    """Hash variants of the name so that names one typo apart share at least one hash.

    The variants are the name itself and each single-letter deletion. For short names, each pair of adjacent
    letters is marked and sorted instead, which matches only transpositions.
    """

    def build_variant(pos: Column) -> Column:
        pair = F.substring(name, pos, 2)
        swap_variant = F.overlay(
            name, F.concat(F.lit("~"), F.least(pair, F.reverse(pair))), pos, 2
        )
        return F.when(F.length(name) < MIN_FUZZY_LENGTH, swap_variant).otherwise(
            F.overlay(name, F.lit(""), pos, 1)
        )

    hashes = F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda pos: F.xxhash64(build_variant(pos))
    )
    return F.array_distinct(F.array_append(hashes, F.xxhash64(name)))


def _age_variants(age: Column) -> Column:
    return F.array(age.cast("bigint"), age.cast("bigint") + 1)


def _exact_age(age: Column) -> Column:
    return F.array(age.cast("bigint"))


def _with_block_stats(
    profiles: DataFrame, hot_keys: HotKeys, block_cols: Sequence[str], **aggs: Column
) -> DataFrame:
    """Keep profiles with no nulls in `block_cols` and add each block's `lowest` and `highest` node and `aggs`."""
    aggs |= {"lowest": F.min("node"), "highest": F.max("node")}
    return with_group_aggregates(
        profiles.filter(all_not_null(block_cols)), block_cols, aggs, hot_keys
    )


def _build_fuzzy_links(
    profiles: DataFrame,
    hot_keys: HotKeys,
    column: str,
    block_cols: Sequence[str],
    variants: Callable[[Column], Column],
) -> DataFrame:
    """Return profiles that match on `block_cols` but differ on `column`, with one row per match key `suffix`.

    If a block has exactly one distinct non-null value of `column`, profiles where it is null are linked to that
    value. If it has several, only values that share a variant are linked.
    """
    aggs = {
        "lowest_value": F.min(column),
        "highest_value": F.max(column),
        "has_gap": F.max(F.isnull(column)),
    }
    is_constant = F.col("lowest_value") == F.col("highest_value")
    members = _with_block_stats(profiles, hot_keys, block_cols, **aggs).filter(
        ~is_constant | (is_constant & F.col("has_gap"))
    )
    suffixes = F.when(is_constant, F.array(F.lit(0))).when(
        F.isnotnull(column), variants(F.col(column))
    )
    return members.withColumn("suffix", F.explode(suffixes))
