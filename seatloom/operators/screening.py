"""Joins and aggregations that use a Bloom filter to shuffle only candidate rows.

A size-bounded Bloom filter pre-filters rows during the scan. Candidates are then compared by value, so false
positives from a saturated filter cost time but never change the result.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import quoted
from seatloom.operators.relational import first_per_key, fits_broadcast, union_all
from seatloom.scratch import materialize

# Each key sets three bits in one 64-bit word. At this many keys per word, the false positive rate is about 1 in 30.
KEYS_PER_WORD = 8
MIN_WORDS, MAX_WORDS = 1 << 12, 1 << 20


class BloomFilter:
    """A Bloom filter over the `key` column of `table`, which should be materialized.

    Implemented as a broadcast table of 64-bit words, because Spark's runtime filters cannot return rejected rows.
    """

    def __init__(self, table: DataFrame, key: str):
        self._table = table
        self._key = key

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches, treating null as a key value."""
        if rows.schema[self._key].dataType != self._table.schema[self._key].dataType:
            return rows, rows.limit(0)
        word_idx, mask = self._position
        probed = rows.withColumn("_word", word_idx).join(
            F.broadcast(self._words), "_word", "left"
        )
        may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        columns = [quoted(name) for name in rows.columns]
        return probed.filter(may_match).select(columns), probed.filter(
            ~may_match
        ).select(columns)

    def thin(self, rows: DataFrame) -> DataFrame:
        """Pre-filter `rows` when worthwhile. All matching rows are kept, but non-matching rows may remain."""
        return self.split(rows)[0] if self._pays_for(rows) else rows

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to the table on the key. `how` is inner, left, left_semi or left_anti."""
        if fits_broadcast(self._table) or not self._pays_for(rows):
            return rows.join(self._table, self._key, how)
        candidates, unmatched = self.split(rows)
        joined = candidates.join(self._table, self._key, how)
        return (
            union_all([joined, unmatched]) if how in ("left", "left_anti") else joined
        )

    def _pays_for(self, rows: DataFrame) -> bool:
        return not fits_broadcast(rows) and 4 * self._n_keys < 3 * rows.count()

    @cached_property
    def _n_keys(self) -> int:
        return self._table.count()

    @cached_property
    def _position(self) -> tuple[Column, Column]:
        n_words = min(max(self._n_keys // KEYS_PER_WORD, MIN_WORDS), MAX_WORDS)
        hash_sql = f"xxhash64({quoted(self._key)})"
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return F.expr(f"pmod(shiftright({hash_sql}, 18), {n_words})"), F.expr(mask_sql)

    @cached_property
    def _words(self) -> DataFrame:
        word_idx, mask = self._position
        return materialize(
            self._table.groupBy(word_idx.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )


def deduplicate_mostly_unique(
    rows: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Apply `first_per_key` to materialized rows with few duplicates. For unique rows, only the key is shuffled."""
    if fits_broadcast(rows):
        return first_per_key(rows, [key], order_by)
    duplicate_keys = (
        rows.groupBy(quoted(key))
        .agg(F.count("*").alias("_n"))
        .filter("_n > 1")
        .drop("_n")
    )
    possible_duplicates, unique_rows = BloomFilter(
        materialize(duplicate_keys), key
    ).split(rows)
    return unique_rows.unionByName(first_per_key(possible_duplicates, [key], order_by))
