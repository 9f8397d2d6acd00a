"""Predefined `query(spark, data_dir)` functions that apply the corpus operators to whole tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.llm.additive_model import AdditiveModel
from seatloom.llm.decontamination import find_contamination
from seatloom.llm.documents import is_held_out, read_table
from seatloom.llm.licenses import scan_licenses
from seatloom.llm.lm_scoring import score_language
from seatloom.llm.packing import pack_documents
from seatloom.llm.quality import score_quality, train_quality_model
from seatloom.llm.search import quantize, top_inner_products
from seatloom.llm.simhash import find_near_duplicate_groups
from seatloom.llm.token_output import write_packed_ids
from seatloom.llm.tokenizer import Tokenizer
from seatloom.llm.warc import write_warc
from seatloom.llm.warc_index import index_warc, resolve_revisits
from seatloom.scratch import scratch_path

QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
QUERY_ID_STEP = 100


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece when the corpus is packed into sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), Tokenizer(spark))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into rows of 2,048 token ids, write them to scratch storage and read them back."""
    return write_packed_ids(
        read_table(spark, data_dir, "documents"),
        Tokenizer(spark),
        scratch_path(spark, "packed"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th id, find the top 10 other embeddings by inner product, with values quantised to units of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), k=10
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-mixing and unigram models. The `held_out` 10% is excluded from training."""
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scores = score_language(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-gram matches with the benchmark, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives in scratch storage and read each back with its position in the merged capture index."""
    warc_dir = scratch_path(spark, "warc")
    write_warc(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html"), warc_dir
    )
    return resolve_revisits(index_warc(spark, warc_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. Labels of the `held_out` 20% are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_quality(documents, quality_model(spark, documents, data_dir))
    return scores.select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> AdditiveModel:
    """Train the quality classifier on the `labels` table in `data_dir`, holding out 20% for evaluation."""
    return train_quality_model(
        documents,
        read_table(spark, data_dir, "labels").filter(~is_held_out(QUALITY_FOLDS)),
    )
