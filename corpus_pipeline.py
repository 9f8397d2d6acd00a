"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. The three filter stages
return rows of `docs` unchanged, with all their columns. Nulls, empty texts, duplicate rows and empty tables are
handled as documented by each operator: null text is treated as empty, and deduplication keeps one copy of duplicate
rows. No stage truncates its input text, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession

from seatloom.llm.decontamination import drop_contaminated
from seatloom.llm.documents import read_table
from seatloom.llm.packing import pack_documents
from seatloom.llm.quality import drop_low_quality
from seatloom.llm.queries import quality_model
from seatloom.llm.simhash import drop_near_duplicates
from seatloom.llm.tokenizer import Tokenizer
from seatloom.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the `labels` table. Keep all if there are no labels."""
    return drop_low_quality(docs, quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash of 3-word shingles, Hamming distance <= 2), keeping the smallest id per group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-word n-gram from the `benchmark` table, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of the remaining documents into training sequences, returning one row per document chunk."""
    return pack_documents(docs, Tokenizer(spark))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
