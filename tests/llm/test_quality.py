import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatloom.llm import queries
from seatloom.llm.additive_model import BoostingConfig, fit_additive_model
from seatloom.llm.documents import read_table
from seatloom.llm.quality import drop_low_quality, score_quality, train_quality_model
from seatloom.llm.text_features import FEATURES, extract_text_features
from seatloom.session import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples


def generate_document_text(doc_id):
    """Generate synthetic prose, deliberately corrupted in one of three ways for every fourth `doc_id`."""
    text = generate_text(doc_id, 40 + doc_id % 200)
    corrupted_variants = [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        f"{text.split()[0]} " * 80,
    ]
    return text if doc_id % 4 else corrupted_variants[doc_id % 3]


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, quality int")
    )


def test_extracts_expected_features_from_short_text():
    actual = dict(
        zip(FEATURES, extract_text_features(pa.array(["A b a b\nA b a b\n#1!"]))[0])
    )
    expected = {
        "upper_case": 2 / 19,
        "digits": 1 / 19,
        "symbols": 1 / 19,
        "top_word": 4 / 9,
        "repeated_lines": 1 / 3,
    }
    expected |= {
        "repeated_word_pairs": 5 / 9,
        "mean_word_length": 11 / 9,
        "log_words": np.log(10),
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_features_are_finite_and_independent_of_batching():
    texts = pa.array(
        [text for _, text in EDGE_CASE_DOCUMENTS] + [generate_text(1, 400_000), "last"]
    )
    batch_features = extract_text_features(texts)
    assert np.isfinite(batch_features).all()
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(texts[i : i + 1]) for i in range(len(texts))]),
    )


def test_additive_model_matches_boosted_trees_fitted_on_raw_rows():
    rng = np.random.default_rng(3)
    config = BoostingConfig(n_cycles=5, n_pairs=0)
    features = rng.integers(0, 6, (400, 3)).astype(float)
    targets = (rng.random(400) < (features[:, 0] % 3 + features[:, 1]) / 8).astype(
        float
    )
    log_odds = np.full(400, np.log((targets.sum() + 1) / (401 - targets.sum())))

    def fit_tree(column, probs, node_mask, depth):
        def compute_newton_term(mask, power):
            return (targets - probs)[mask].sum() ** power / (
                (probs * (1 - probs))[mask].sum() + config.l2
            )

        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for threshold in range(5)
            if depth
        ]
        gains = [
            compute_newton_term(left, 2)
            + compute_newton_term(right, 2)
            - compute_newton_term(node_mask, 2)
            for left, right in splits
        ]
        if max(gains, default=0) <= config.min_gain:
            return node_mask * compute_newton_term(node_mask, 1)
        return sum(
            fit_tree(column, probs, child_mask, depth - 1)
            for child_mask in splits[np.argmax(gains)]
        )

    for column in [*features.T] * config.n_cycles:
        probs = 1 / (1 + np.exp(-log_odds))
        log_odds += config.learning_rate * fit_tree(
            column, probs, np.ones(400, bool), config.tree_depth
        )
    assert fit_additive_model(features, targets, config).probability(
        features
    ) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_pairwise_interaction_learns_xor_but_main_effects_do_not():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    targets = (features[:, 1] > 0) != (features[:, 3] > 0)

    def fit_and_evaluate(n_pairs):
        model = fit_additive_model(
            features[:3000],
            targets[:3000] * 1.0,
            BoostingConfig(n_pairs=n_pairs, n_pair_cycles=60),
        )
        return model, np.mean(
            (model.probability(features[3000:]) > 0.5) == targets[3000:]
        )

    (interaction_model, accuracy), (_, baseline_accuracy) = fit_and_evaluate(
        1
    ), fit_and_evaluate(0)
    assert (
        interaction_model.terms[-1].features == (1, 3)
        and accuracy > 0.9
        and baseline_accuracy < 0.6
    )


def test_classifies_unseen_documents_and_scores_edge_cases(spark):
    docs_df = documents(
        spark,
        [(i, generate_document_text(i)) for i in range(600)] + EDGE_CASE_DOCUMENTS,
    )
    label_rows = [(i, int(i % 4 > 0)) for i in range(400)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 0),
        (5000, 0),
        (900, 0),
    ]
    model = train_quality_model(docs_df, labels(spark, label_rows), max_train_rows=300)
    scores = collect_tuples(score_quality(docs_df, model))
    assert len(scores) == 600 + len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert all(
        predicted == (doc_id % 4 > 0)
        for doc_id, _, predicted in scores
        if doc_id in range(400, 600)
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, _, predicted in scores if predicted],
    )
    retrained_model = train_quality_model(
        docs_df.repartition(3), labels(spark, label_rows[::-1]), max_train_rows=300
    )
    assert_rows_equal(score_quality(docs_df, retrained_model), scores)


def test_handles_no_labels_single_class_and_empty_input(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    assert_rows_equal(
        score_quality(docs_df, train_quality_model(docs_df, labels(spark, []))),
        [(1, 0.5, 1), (2, 0.5, 1)],
    )
    assert (
        drop_low_quality(
            docs_df, train_quality_model(docs_df, labels(spark, [(1, 1)]))
        ).count()
        == 2
    )
    assert score_quality(
        docs_df.limit(0), train_quality_model(docs_df.limit(0), labels(spark, [(1, 1)]))
    ).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, delivered):
    scores_df = queries.quality_scores(spark, delivered(0.1)).filter("held_out")
    labeled_df = scores_df.join(read_table(spark, delivered(0.1), "labels"), "doc_id")
    assert (
        labeled_df.agg(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        ).first()[0]
        > 0.98
    )
