"""Discover the candidate keys and functional dependencies of a table from its data.

Enumerating every column set is infeasible, so the search is driven by counterexamples, following Papenbrock and
Naumann, "A Hybrid Approach to Functional Dependency Discovery" (2016). Rows that agree on exactly the columns S
(an agree set) show that no subset of S is a key or determines a column outside S. Agree sets are first sampled
cheaply from adjacent rows. The minimal remaining candidates are then validated against the full table, and each
violation yields a new agree set, until all remaining candidates are validated. The result is exact.

Candidates that share most of their columns are validated on a stripped table (Huhtala et al., "TANE", 1999): a row
that is unique on the shared columns cannot violate any of them, so only the other rows are shuffled.

Column sets are represented as bitmasks. Only column sets, never data rows, are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, combinations, count, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import quoted
from seatloom.operators.dependencies import (
    Dependency,
    as_delimited_text,
    group_by_determinant,
    stack_dependencies,
    stack_projections,
)
from seatloom.operators.relational import HotKeys, lookup, ensure_min_partitions
from seatloom.scratch import materialize, materialize_with_metrics
from seatloom.session import map_concurrently, create_small_dataframe
from seatloom.task_sizes import limit_task_size

# Maximum candidates validated per pass over the table; the rest are deferred to the next pass.
CLAIMS_PER_PASS = 48
# Maximum suspect groups compared by value per candidate and pass. A candidate stays pending while it has any.
WITNESSES_PER_CLAIM = 256
# Maximum agree sets sampled from adjacent rows. A higher limit can save passes but does not change the result.
MAX_INITIAL_AGREEMENTS = 5_000
# Thresholds for stems (shared column subsets): minimum keys containing a stem, and maximum fraction of rows retained.
MIN_KEYS_PER_STEM = 2
MAX_STRIPPED_SHARE = 0.75
# Number of Arrow batches per block. Rows are compared within a block.
BATCHES_PER_BLOCK = 10
# Table rows per shard when aggregating the value combinations of a column pair.
ROWS_PER_SHARD = 500_000
_SHARD_PRIME = 1_000_003


def discover_candidate_keys(relation: DataFrame) -> list[tuple[str, ...]]:
    """Return all minimal, non-empty unique column combinations. `relation` must not contain duplicate rows."""
    relation = materialize(relation)
    full_mask = (1 << len(relation.columns)) - 1

    def generate_candidates(agree_sets: set[int]) -> dict[int, int]:
        keys = _minimal_uncovered_sets(
            agree_sets - {full_mask}, full_mask, len(relation.columns)
        )
        return {key: full_mask & ~key for key in keys}

    with limit_task_size(relation):
        return [
            fd.lhs
            for fd in _search_candidates(
                relation, generate_candidates, claims_are_keys=True
            )
        ]


def discover_minimal_dependencies(
    rows: DataFrame, max_lhs: int | None = None
) -> list[Dependency]:
    """Return all minimal, non-trivial functional dependencies with one to `max_lhs` LHS columns, grouped by LHS."""
    n_columns = len(rows.columns)

    def generate_candidates(agree_sets: set[int]) -> dict[int, int]:
        candidates = defaultdict(int)
        for column in _split_mask((1 << n_columns) - 1):
            counterexamples = (
                agree_set for agree_set in agree_sets if not agree_set & column
            )
            for lhs in _minimal_uncovered_sets(
                counterexamples, (1 << n_columns) - 1 - column, max_lhs or n_columns
            ):
                candidates[lhs] |= column
        return candidates

    with limit_task_size(rows):
        return _search_candidates(rows, generate_candidates, claims_are_keys=False)


def prune_candidates(rows: DataFrame, claims: Iterable[Dependency]) -> list[Dependency]:
    """Drop the RHS columns of `claims` that adjacent rows rule out. The remaining candidates still need validation."""
    with limit_task_size(rows):
        agree_sets = [
            set(_mask_to_columns(rows, mask)) for mask in _collect_agree_sets(rows)
        ]

    def prune_rhs(fd: Dependency) -> Dependency:
        remaining = set(fd.rhs).intersection(
            *(agree_set for agree_set in agree_sets if agree_set.issuperset(fd.lhs))
        )
        return Dependency(fd.lhs, tuple(name for name in fd.rhs if name in remaining))

    return [prune_rhs(fd) for fd in claims]


def near_dependencies(relation: DataFrame, tolerance_percent: int = 1) -> DataFrame:
    """For each ordered column pair, count the minimum rows to remove so that `lhs` determines `attribute`.

    `error` is that count as a fraction of all rows. The `verdict` is exact, near (within the tolerance) or none.
    """
    with limit_task_size(relation):
        text_df = materialize(as_delimited_text(ensure_min_partitions(relation)))
        names, n_rows = relation.columns, text_df.count()
        duplicate_counts = _count_agreeing_duplicates(text_df, n_rows)

    def build_report_row(lhs: int, rhs: int) -> tuple:
        n_to_remove = duplicate_counts[lhs, lhs] - duplicate_counts[lhs, rhs]
        within_tolerance = 100 * n_to_remove <= tolerance_percent * n_rows
        verdict = (
            "exact" if n_to_remove == 0 else "near" if within_tolerance else "none"
        )
        return (
            names[lhs],
            names[rhs],
            n_to_remove,
            n_to_remove / max(n_rows, 1),
            verdict,
        )

    return create_small_dataframe(
        relation.sparkSession,
        [build_report_row(*pair) for pair in permutations(range(len(names)), 2)],
        "lhs string, attribute string, n_to_remove bigint, error double, verdict string",
    )


def _count_agreeing_duplicates(
    text_df: DataFrame, n_rows: int
) -> dict[tuple[int, int], int]:
    """For each pair of column indices, sum (count of the most frequent RHS value - 1) over all LHS values.

    Pairing a column with itself gives the upper bound. Only repeated combinations matter, and one count covers
    both directions. Values that occur once are therefore dropped before pairing, and the rest are
    dictionary-encoded. Combinations are pre-aggregated per block of rows and shuffled as arrays.
    """
    cells = text_df.select(F.posexplode(F.array("*")).alias("i", "value"))
    value_counts = (
        cells.groupBy("i", "value").agg(F.count("*").alias("n")).filter("n > 1")
    )
    value_counts = materialize(
        value_counts.withColumn("code", F.monotonically_increasing_id())
    )

    def get_codes(i: int) -> DataFrame:
        return materialize(
            value_counts.filter(F.col("i") == i).selectExpr(
                f"value AS c{i}", f"code AS code{i}"
            )
        )

    encoded = text_df
    hot_keys = HotKeys(text_df, *([name] for name in text_df.columns))
    for name, codes in zip(
        text_df.columns,
        map_concurrently(text_df.sparkSession, get_codes, range(len(text_df.columns))),
    ):
        encoded = lookup(encoded, codes, [name], "left", hot_keys).drop(name)
    partial_counts = encoded.mapInArrow(
        partial(_count_combinations, n_rows // ROWS_PER_SHARD + 1),
        "i long, j long, shard long, combinations array<struct<left: long, right: long, n: long>>",
    )
    duplicate_counts = (
        partial_counts.groupBy("i", "j", "shard")
        .applyInArrow(_max_combination_counts, "lhs long, rhs long, code long, n long")
        .groupBy("lhs", "rhs", "code")
        .agg(F.max("n").alias("n"))
        .union(value_counts.select("i", "i", "code", "n"))
        .groupBy("lhs", "rhs")
        .agg(F.sum(F.col("n") - 1))
    )
    return defaultdict(
        int, {(lhs, rhs): total for lhs, rhs, total in duplicate_counts.collect()}
    )


def _count_combinations(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count code co-occurrences per block and column pair. Combinations are sharded by a hash of both codes."""
    for block in batched(batches, BATCHES_PER_BLOCK):
        columns = [
            column.fill_null(-1).to_numpy()
            for column in pa.Table.from_batches(block).columns
        ]
        codes, indices = zip(
            *(np.unique(column, return_inverse=True) for column in columns)
        )
        has_code = [column >= 0 for column in columns]
        for i, j in combinations(range(len(columns)), 2):
            packed, counts = np.unique(
                (indices[i] << 32 | indices[j])[has_code[i] & has_code[j]],
                return_counts=True,
            )
            left = codes[i][packed >> 32]
            right = codes[j][packed & 0xFFFFFFFF]
            shard_ids = (left * _SHARD_PRIME + right) % n_shards
            order, (shards, sizes) = np.argsort(shard_ids, kind="stable"), np.unique(
                shard_ids, return_counts=True
            )
            entries = pa.StructArray.from_arrays(
                [left[order], right[order], counts[order]], ["left", "right", "n"]
            )
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), entries
            )
            pair = {"i": np.full(len(shards), i), "j": np.full(len(shards), j)}
            yield pa.record_batch(pair | {"shard": shards, "combinations": lists})


def _max_combination_counts(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
    """For each code in either column, return the count of its most frequent combination in the shard, if above one."""
    i, j, _ = (part.as_py() for part in key)
    entries = pa.Table.from_struct_array(pc.list_flatten(shard["combinations"]))
    totals = entries.group_by(["left", "right"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    repeated = totals.filter(pc.greater(totals["n_sum"], 1))

    def get_max_counts(side: str, lhs: int, rhs: int) -> pa.Table:
        max_counts = repeated.group_by(side, use_threads=False).aggregate(
            [("n_sum", "max")]
        )
        pair = {
            "lhs": np.full(len(max_counts), lhs),
            "rhs": np.full(len(max_counts), rhs),
        }
        return pa.table(pair | {"code": max_counts[side], "n": max_counts["n_sum_max"]})

    return pa.concat_tables(
        [get_max_counts("left", i, j), get_max_counts("right", j, i)]
    )


def _search_candidates(
    rows: DataFrame,
    generate_candidates: Callable[[set[int]], dict[int, int]],
    claims_are_keys: bool,
) -> list[Dependency]:
    """Alternate between generating candidates (LHS mask to RHS mask) and validating those still pending."""

    def decode(lhs: int, rhs: int) -> Dependency:
        return Dependency(_mask_to_columns(rows, lhs), _mask_to_columns(rows, rhs))

    agree_sets = _collect_agree_sets(rows)
    validated = defaultdict(int)
    stripped = _StrippedRelation(rows)
    for pass_no in count():
        candidates = sorted(
            generate_candidates(agree_sets).items(),
            key=lambda masks: (masks[0].bit_count(), masks[0]),
        )
        pending = [
            (lhs, rhs & ~validated[lhs])
            for lhs, rhs in candidates
            if rhs & ~validated[lhs]
        ][:CLAIMS_PER_PASS]
        if not pending:
            return [decode(*masks) for masks in candidates]
        rows_to_check = rows
        if claims_are_keys and (covered := stripped.cover(pending)):
            rows_to_check, pending = stripped.rows, covered
        # Reseed the hash on every pass so that a collision cannot keep a valid candidate pending.
        group = F.xxhash64(F.lit(pass_no), "no", "key")
        fds = [decode(*masks) for masks in pending]
        suspects = _suspects(rows_to_check, fds, claims_are_keys, group)
        if suspects:
            agree_sets |= _find_counterexamples(
                rows_to_check, fds, group, [*chain.from_iterable(suspects.values())]
            )
        for index, (lhs, rhs) in enumerate(pending):
            if index not in suspects:
                validated[lhs] |= rhs


class _StrippedRelation:
    """The `rows` of a relation that are non-unique on at least one stem (a column subset shared by candidate keys)."""

    def __init__(self, relation: DataFrame):
        self.rows = self._relation = relation
        self._stems: list[int] = []
        self._tried: set[int] = set()

    def cover(self, claims: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Return the `claims` that can be validated on `rows`, first trying new stems if there are none."""
        if not self._covered(claims) and (
            stems := self._shared_stems([lhs for lhs, _ in claims])
        ):
            self._strip(stems)
        return self._covered(claims)

    def _covered(self, claims: list[tuple[int, int]]) -> list[tuple[int, int]]:
        return [
            masks
            for masks in claims
            if any(not stem & ~masks[0] for stem in self._stems)
        ]

    def _shared_stems(self, keys: list[int]) -> list[int]:
        """Greedily pick stems (a key minus one column) that cover the most keys. Covering one key saves no work."""
        stems = []
        candidates = sorted(
            {key - bit for key in keys for bit in _split_mask(key)} - self._tried - {0}
        )
        while candidates:
            stem = max(
                candidates,
                key=lambda stem: (
                    sum(not stem & ~key for key in keys),
                    stem.bit_count(),
                ),
            )
            uncovered_keys = [key for key in keys if stem & ~key]
            if len(keys) - len(uncovered_keys) < MIN_KEYS_PER_STEM:
                break
            stems, keys = [*stems, stem], uncovered_keys
        self._tried.update(stems)
        return stems

    def _strip(self, stems: list[int]) -> None:
        """Keep rows that are non-unique on a selective stem. Grouping is by hash; collisions only keep extra rows."""
        relation = self._relation
        hashes = F.array(
            *(
                F.xxhash64(*map(quoted, _mask_to_columns(relation, stem)))
                for stem in stems
            )
        )
        exploded = relation.select("*", F.posexplode(hashes).alias("_stem", "_group"))
        duplicates = (
            exploded.groupBy("_stem", "_group")
            .agg(F.count("*").alias("n"))
            .filter("n > 1")
        )
        sizes = {
            f"n{i}": F.sum(F.when(F.col("_stem") == i, F.col("n")))
            for i in range(len(stems))
        }
        duplicates, sizes = materialize_with_metrics(duplicates, **sizes)
        max_rows_per_stem = MAX_STRIPPED_SHARE * relation.count() / len(stems)
        if selected := [
            i for i in range(len(stems)) if (sizes[f"n{i}"] or 0) <= max_rows_per_stem
        ]:
            rows = lookup(
                exploded.filter(F.col("_stem").isin(selected)),
                duplicates,
                ["_stem", "_group"],
                "left_semi",
            )
            self.rows, self._stems = materialize(
                rows.drop("_stem", "_group").distinct()
            ), [stems[i] for i in selected]


def _mask_to_columns(rows: DataFrame, mask: int) -> tuple[str, ...]:
    return tuple(name for i, name in enumerate(rows.columns) if mask >> i & 1)


def _split_mask(mask: int) -> list[int]:
    return [1 << bit for bit in range(mask.bit_length()) if mask >> bit & 1]


def _minimal_uncovered_sets(
    agree_sets: Iterable[int], universe: int, max_size: int
) -> list[int]:
    """Return the minimal non-empty subsets of `universe`, up to `max_size`, not contained in any agree set."""
    candidates = _split_mask(universe)
    for agree_set in sorted(agree_sets, key=int.bit_count, reverse=True):
        covered = [columns for columns in candidates if not columns & ~agree_set]
        if covered:
            candidates = [columns for columns in candidates if columns & ~agree_set]
            extension_bits = _split_mask(universe & ~agree_set)
            extended = {
                columns | bit
                for columns in covered
                if columns.bit_count() < max_size
                for bit in extension_bits
            }
            candidates += [
                columns
                for columns in extended
                if all(existing & ~columns for existing in candidates)
            ]
    return candidates


def _collect_agree_sets(rows: DataFrame) -> set[int]:
    agree_sets = (
        as_delimited_text(rows)
        .mapInArrow(_compare_adjacent_rows, "agreed array<int>")
        .distinct()
    )
    largest_sets = agree_sets.orderBy(F.size("agreed").desc()).limit(
        MAX_INITIAL_AGREEMENTS
    )
    return {
        sum(1 << position for position in row.agreed) for row in largest_sets.collect()
    }


def _compare_adjacent_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sort each block of rows by each column in turn and emit the agree sets of adjacent rows."""
    for block in batched(batches, BATCHES_PER_BLOCK):
        columns = pa.Table.from_batches(block).columns
        codes = np.column_stack(
            [column.dictionary_encode().combine_chunks().indices for column in columns]
        )
        patterns = set()
        for position in range(len(columns)):
            codes = codes[np.argsort(codes[:, position], kind="stable")]
            matches = codes[1:] == codes[:-1]
            patterns.update(matches.view(f"V{len(columns)}").ravel().tolist())
        agree_sets = [
            [position for position, equal in enumerate(pattern) if equal]
            for pattern in patterns
        ]
        yield pa.record_batch({"agreed": pa.array(agree_sets, pa.list_(pa.int32()))})


def _suspects(
    rows: DataFrame, claims: list[Dependency], claims_are_keys: bool, group: Column
) -> dict[int, list[int]]:
    """Return the hashes of up to WITNESSES_PER_CLAIM potentially violating groups per candidate, keyed by its index.

    Only the candidate's own columns are shuffled. `group` is a hash, and collisions can only cause false positives,
    so a candidate with no suspect groups is valid.
    """
    projections = [
        {"key": fd.lhs, "value": () if claims_are_keys else fd.rhs} for fd in claims
    ]
    is_suspect = (
        F.count("*") > 1 if claims_are_keys else F.min("value") != F.max("value")
    )
    groups = (
        stack_projections(rows, projections)
        .groupBy("no", group.alias("group"))
        .agg(is_suspect.alias("mixed"))
    )
    sampled = (
        groups.filter("mixed")
        .groupBy("no", F.pmod("group", F.lit(WITNESSES_PER_CLAIM)))
        .agg(F.min("group"))
    )
    suspects = defaultdict(list)
    for index, _, group_hash in sampled.collect():
        suspects[index].append(group_hash)
    return suspects


def _find_counterexamples(
    rows: DataFrame, claims: list[Dependency], group: Column, suspects: list[int]
) -> set[int]:
    """For each candidate and each column that varies within the `suspects` groups, return the largest agree set.

    The scan is filtered to those few groups, so only their rows are compared by value across all columns.
    """
    stacked = stack_dependencies(
        rows, [Dependency(fd.lhs, tuple(rows.columns)) for fd in claims]
    )
    suspects_df = create_small_dataframe(
        rows.sparkSession, zip(suspects), "witness bigint"
    )
    groups = group_by_determinant(
        stacked.join(F.broadcast(suspects_df), group == F.col("witness"), "left_semi")
    )
    violations = groups.select("no", "varying", F.explode("varying").alias("position"))
    min_diff_sets = violations.groupBy("no", "position").agg(
        F.min_by("varying", F.size("varying")).alias("varying")
    )
    full_mask = (1 << len(rows.columns)) - 1
    return {
        full_mask - sum(1 << position for position in row.varying)
        for row in min_diff_sets.collect()
    }
