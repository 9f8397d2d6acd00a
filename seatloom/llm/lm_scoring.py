"""Scores the predictability of each document with a context-mixing model and a unigram model."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.llm.context_mixing import TABLE_BITS, train_context_mixing
from seatloom.llm.unigram import score_unigrams


def score_language(
    documents: DataFrame, is_training: Column, table_bits: int = TABLE_BITS
) -> DataFrame:
    """Train both models on all rows matching `is_training`, a predicate on id and text, and score every full text.

    Both models read a text as its words, with ASCII letters lower-cased, plus an end marker. Returns one row per input
    row, with the columns of `score_unigrams` and the mixing model's `score` (log10 probability), `n_bytes` (bytes
    modelled) and `bits_per_byte`. Low `bits_per_byte` indicates boilerplate; high values indicate noise or other scripts.

    A null or empty text consists of the end marker only. Duplicate rows each count in training and get identical scores.
    Rows where `is_training` is null are excluded from training. Without training data, each byte initially costs 8 bits.
    The mixer's online updates persist to the end of each text, regardless of length. Other columns are ignored. Empty
    input returns an empty result.
    """
    documents = documents.select("doc_id", "text")
    model = train_context_mixing(documents.filter(is_training), table_bits)
    scores = score_unigrams(documents, is_training, beside=model.with_cost)
    bits = F.col("cost.bits")
    n_bytes = F.col("cost.n_bytes")
    score_columns = {
        "score": -bits * math.log10(2),
        "n_bytes": n_bytes,
        "bits_per_byte": bits / n_bytes,
    }
    return scores.withColumns(score_columns).drop("cost")
