"""A quality classifier: an additive model over text features, fitted on labels and applied in one scan."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from seatloom.llm.batches import to_list_array
from seatloom.llm.documents import document_key
from seatloom.llm.text_features import FEATURES, extract_text_features
from seatloom.operators.relational import ensure_min_partitions

MAX_TRAIN_ROWS = 50_000
# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
THRESHOLD = 0.3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_train_rows: int = MAX_TRAIN_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a classifier on `labels` (`doc_id`, and `quality` as 0 or 1), using at most `max_train_rows` documents.

    Features come from the text only. If more documents are labelled, they are sampled by a hash of the id. Labels with
    a null id, a null quality or no matching document are ignored. Multiple labels for one id are averaged, and
    duplicate rows of `documents` count once. Without any labels, the model scores every text 0.5.
    """
    targets = (
        labels.filter(F.isnotnull("quality"))
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("target"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_train_rows)
    )
    labelled = ensure_min_partitions(documents.select("doc_id", "text")).join(
        F.broadcast(targets), "doc_id"
    )
    sample = (
        labelled.select(
            document_key(),
            "target",
            F.arrow_udf(_extract_feature_lists, "array<double>")("text").alias(
                "values"
            ),
        )
        .distinct()
        .orderBy(F.xxhash64("key"))
        .limit(max_train_rows)
        .toArrow()
    )
    features = (
        sample["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, sample["target"].to_numpy(), boosting)


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability that a text would be labelled high quality. Null is scored as an empty string."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts)))

    return F.arrow_udf(score, "double")(text)


def score_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score` >= `threshold`) for every input row, regardless of its id.

    Texts are never truncated, and null is scored as an empty string. Other columns are ignored. Empty input returns
    an empty result.
    """
    scored = ensure_min_partitions(documents.select("doc_id", "text")).select(
        "doc_id", quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `documents` to rows scoring at least `threshold`, keeping all columns. Does not shuffle."""
    return documents.filter(quality_score(model) >= threshold)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
    )
