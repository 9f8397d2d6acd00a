"""Test that the language models shuffle their counts in packed rows. All words are synthetic random strings."""

import random
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from seatloom.llm.context_mixing import train_context_mixing
from seatloom.llm.unigram import score_unigrams
from tests.llm.made_up import documents
from tests.llm.test_lm_scoring import assert_unigram_scores
from tests.support import get_shuffle_row_counts

N_TEXTS, N_WORDS = 20, 40_000


@pytest.fixture
def varied() -> list[tuple[int, str]]:
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(N_WORDS)]
    return [(doc_id, " ".join(words[doc_id::N_TEXTS])) for doc_id in range(N_TEXTS)]


@pytest.fixture
def shuffled(monkeypatch, no_broadcast) -> list[int]:
    """Record the row count of each shuffle in the plan of every DataFrame that is written."""
    row_counts = []
    original_write = DataFrame.write.fget

    def spy_write(df: DataFrame):
        row_counts.extend(get_shuffle_row_counts(df))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(spy_write))
    return row_counts


def test_training_does_not_shuffle_one_row_per_context(spark, varied, shuffled):
    model = train_context_mixing(documents(spark, varied))
    assert model.rare.count() > N_WORDS
    assert 0 < sum(shuffled) < N_WORDS / 20


def test_scoring_does_not_shuffle_one_row_per_rare_word(spark, varied, shuffled):
    scores_df = score_unigrams(
        documents(spark, varied), F.col("doc_id") % 2 == 0, common_word_bytes=1
    )
    assert 0 < sum(shuffled) + sum(get_shuffle_row_counts(scores_df)) < N_WORDS / 20
    assert_unigram_scores(scores_df, varied, lambda doc_id: doc_id % 2 == 0)
