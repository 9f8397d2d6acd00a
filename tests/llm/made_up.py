"""Small test corpora. All text is synthetic."""

import os
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.session import create_small_dataframe

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "ßé", "dan", "per", "gul")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row tie score words marks start fingerprint n_tokens shard cost common found turns part a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences in a synthetic language where short words are frequent."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(
        word.capitalize() if i % 9 == 0 else word + "." * (i % 9 == 8)
        for i, word in enumerate(words)
    )


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "One"),
    (904, "two WORDS"),
    (
        905,
        "ÉCOLE école İ K ΣΑΣ 漢字 🙂🙂 no break\x1cjoined nul\x00inside <|endoftext|>",
    ),
    (None, generate_text(1, 30)),
    (None, generate_text(2, 30)),
    (None, None),
    (906, generate_text(3, 40)),
    (906, generate_text(3, 40)),
    (906, generate_text(4, 40)),
    (-(2**63), generate_text(5, 12)),
    (2**63 - 1, generate_text(6, 12)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "InArrow", "InPandas"))
