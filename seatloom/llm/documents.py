"""Column expressions and joins shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.scratch import materialize
from seatloom.session import shuffle_partitions

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
_COPIES_PER_CHUNK = 1 << 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Build a composite `key` that distinguishes documents even when ids are null or duplicated.

    Rows with the same id and text share a key.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def drop_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of `documents` whose `document_key` is in `keys`, preserving all columns."""
    keys = materialize(keys.select("key"))
    return documents.join(keys, document_key() == keys["key"], "left_anti")


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `n_copies` times, with a zero-based `copy_no`. Large expansions are split across tasks."""
    last_copy_no = F.col("n_copies") - 1
    chunk_starts = F.explode(
        F.sequence(F.lit(_COPIES_PER_CHUNK), last_copy_no, F.lit(_COPIES_PER_CHUNK))
    )
    extra_chunks = df.filter(last_copy_no >= _COPIES_PER_CHUNK).withColumn(
        "copy_no", chunk_starts
    )
    extra_chunks = extra_chunks.repartition(
        shuffle_partitions(df.sparkSession), "copy_no"
    )
    chunks = df.withColumn("copy_no", F.lit(0)).union(extra_chunks)
    copy_numbers = F.sequence(
        "copy_no", F.least(F.col("copy_no") + _COPIES_PER_CHUNK - 1, last_copy_no)
    )
    return chunks.withColumn("copy_no", F.explode(copy_numbers)).drop("n_copies")


def is_held_out(n_folds: int) -> Column:
    """Flag documents held out from training: one in every `n_folds`, plus those with a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null `text` with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_lowercase_words(text: Column | str, pattern: str) -> Column:
    """Extract all matches of `pattern`, lowercasing ASCII letters only. Null text gives an empty array."""

    def lowercase_ascii(word: Column) -> Column:
        # `lower` is several times faster than `translate`, but would also change non-ASCII letters.
        translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
        return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
            translated
        )

    return F.transform(
        F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0), lowercase_ascii
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be evaluated for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    values: Column,
    width: int,
    func: Callable[[list[Column], Column], Column],
    short: bool = False,
) -> Column:
    """Apply `func(window, position)` to every sliding window of `width` values, in time linear in the array length.

    If `short` is set, a non-empty array shorter than `width` gives one null-padded window. Shifted copies are zipped
    because a `slice` inside a lambda would copy the whole array for every window.
    """

    def build_windows(array: Column) -> Column:
        n_windows = F.greatest(F.size(array) - (width - 1), F.lit(int(short)))
        return F.arrays_zip(
            *(F.slice(array, shift + 1, n_windows) for shift in range(width))
        )

    return F.transform(
        let(values, build_windows),
        lambda window, pos: func([window[str(shift)] for shift in range(width)], pos),
    )
