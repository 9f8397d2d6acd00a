import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import hypothesis
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatloom.llm import mixer, queries
from seatloom.llm.bit_contexts import (
    CONTEXTS,
    N_PAIRS,
    ByteCode,
    byte_pairs,
    byte_stream,
    context_keys,
    histories,
    hash_context,
)
from seatloom.llm.context_counts import held_out_predictions
from seatloom.llm.context_mixing import train_context_mixing
from seatloom.llm.lm_scoring import score_language
from seatloom.llm.repeats import distinct, find_repeats
from seatloom.llm.unigram import score_unigrams
from tests.llm.made_up import ASCII_LOWER, EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import collect_tuples

CORPUS = [(i, generate_text(100 + i, 300)) for i in range(60)]


def tokenize_text(text):
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER)),
        None,
    ]


def assert_unigram_scores(actual, rows, is_train):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_train(doc_id)
        for token in tokenize_text(text)
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize_text(text)]
        score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                counts.total(),
                score,
            )
        )
    actual = collect_tuples(
        actual.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    )
    sorted_tables = [
        sorted(table, key=lambda row: (str(row[0]), *row[1:]))
        for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_tables, strict=True):
        assert actual_row[:4] == expected_row[:4] and actual_row[4] == pytest.approx(
            expected_row[4], abs=1e-6
        )


@pytest.mark.parametrize("common_word_bytes", [1, 2000, 1 << 26])
def test_unigram_scores_are_independent_of_broadcast_size(spark, common_word_bytes):
    rows = CORPUS + EDGE_CASE_DOCUMENTS
    scores_df = score_unigrams(
        documents(spark, rows),
        F.col("doc_id") % 2 == 0,
        common_word_bytes=common_word_bytes,
    )
    assert_unigram_scores(
        scores_df, rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )


def test_mixer_matches_sequential_reference():
    rng = np.random.default_rng(0)
    model = mixer.Mixer(step=16)
    lengths = np.array([5, 100, 16, 33])
    predictions = rng.integers(-40, 40, (4, lengths.sum())).astype(np.int8)
    outcomes = rng.integers(0, 2, lengths.sum()).astype(np.int8)
    expected = []
    for text_positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        weights = np.full((4, 4), 0.25)
        corrections = np.zeros(mixer.N_MAP_CELLS)
        bits = 0.0
        weight_deltas = np.zeros_like(weights)
        correction_deltas = np.zeros_like(corrections)
        for i, pos in enumerate(text_positions):
            if i % model.step == 0:
                for values, deltas in (weights, weight_deltas), (
                    corrections,
                    correction_deltas,
                ):
                    values += deltas.clip(-model.max_change, model.max_change)
                    deltas[:] = 0
            inputs = predictions[:, pos] // 2 / 8
            gate = int(predictions[:, pos] % 2 @ [0, 0, 1, 2])
            log_odds = weights[:, gate] @ inputs
            cell = math.floor(log_odds + mixer.MAX_LOG_ODDS + 0.5 + 1e-6)
            prob_one = 1 / (1 + math.exp(-log_odds - corrections[cell]))
            bits -= math.log2(prob_one if outcomes[pos] else 1 - prob_one)
            weight_deltas[:, gate] += (
                model.weight_rate * (outcomes[pos] - prob_one) * inputs
            )
            correction_deltas[cell] += model.map_rate * (outcomes[pos] - prob_one)
        expected.append(bits)
    actual = model.code_lengths(mixer.pack_decisions(predictions, outcomes), lengths)
    assert actual == pytest.approx(expected, rel=1e-4)


def test_fitted_mixer_selects_correct_predictor_for_each_gate():
    rng = np.random.default_rng(1)
    predictions = rng.integers(-60, 60, (4, 40_000)).astype(np.int8)
    true_log_odds = (predictions >> 1)[
        2 * (predictions[3] & 1) + (predictions[2] & 1), np.arange(40_000)
    ] / 8
    outcomes = (rng.random(40_000) < 1 / (1 + np.exp(-true_log_odds))).astype(np.int8)
    fitted_mixer = mixer.Mixer.fitted(predictions, outcomes, np.ones(40_000))
    lengths = np.full(1_000, 40)
    assert fitted_mixer.weights == pytest.approx(np.eye(4), abs=0.06)
    decisions = mixer.pack_decisions(predictions, outcomes)
    bits = [
        model.code_lengths(decisions, lengths).sum()
        for model in (fitted_mixer, mixer.Mixer())
    ]
    assert bits[0] < 0.7 * bits[1]


def test_byte_code_is_complete_and_short_for_frequent_bytes():
    pairs = byte_pairs(byte_stream(pa.array([generate_text(1, 9000)]))[0])
    code = ByteCode.from_counts(np.bincount(pairs, minlength=N_PAIRS))
    assert ((0.5**code.lengths).reshape(256, 256).sum(axis=1) == 1).all()
    assert code.lengths[pairs].mean() <= 3 and code.lengths.max() <= 16


# Synthetic texts over a small alphabet, so that words share prefixes and suffixes.
REPETITIVE_TEXTS = st.lists(
    st.lists(
        st.sampled_from(
            ["a", "B", "abab", "ababab", "é", "\0", "\x08", "\x0e", " ", "\n", "\t\r"]
        )
    ).map("".join),
    min_size=1,
)


@given(REPETITIVE_TEXTS)
@hypothesis.settings(deadline=None, max_examples=300)
def test_deduplicated_repeats_reconstruct_every_byte_and_context(texts):
    stream, lengths = byte_stream(pa.array(texts))
    normalized = [" ".join(tokenize_text(text)[:-1]).encode() + b"\n" for text in texts]
    assert stream[8:].tobytes() == b"".join(normalized) and lengths.tolist() == [
        *map(len, normalized)
    ]
    repeats = find_repeats(stream)
    history_ids = np.arange(len(repeats.histories))
    ((inverse_indices, counts),) = repeats.spell(
        history_ids, np.ones_like(history_ids), [slice(0, len(texts))]
    )
    assert np.array_equal(counts, lengths) and np.array_equal(
        repeats.pairs()[inverse_indices], byte_pairs(stream)
    )
    assert np.array_equal(
        context_keys(repeats.histories[inverse_indices]),
        keys := context_keys(histories(stream)),
    )
    assert (hash_context(repeats.histories[inverse_indices]) == keys).any(axis=0).all()
    assert np.array_equal(
        repeats.times(), np.bincount(inverse_indices, minlength=len(history_ids))
    )


@pytest.mark.parametrize("n_pairs", [0, 1, 2, 50_000])
def test_distinct_assigns_one_id_per_unique_pair(n_pairs):
    rng = np.random.default_rng(n_pairs)
    keys = rng.integers(-900, 900, n_pairs) << 53
    tags = rng.integers(0, 40, n_pairs).astype(np.int32)
    pair_ids, unique_indices = distinct(keys, tags)
    assert np.array_equal(keys[unique_indices][pair_ids], keys) and np.array_equal(
        tags[unique_indices][pair_ids], tags
    )
    assert len(unique_indices) == len({*zip(keys, tags)})


@pytest.mark.parametrize("n_partitions", ["2", "16"])
def test_distributed_counts_match_sequential_reference(spark, settings, n_partitions):
    rows = CORPUS[:10] + EDGE_CASE_DOCUMENTS
    with settings({"spark.sql.shuffle.partitions": n_partitions}):
        model = train_context_mixing(documents(spark, rows), table_bits=16)
    counts = defaultdict(lambda: np.zeros((256, 2)))
    for _, text in rows:
        stream, _ = byte_stream(pa.array([text or ""]))
        lengths, nodes, outcomes = model.code.decisions(byte_pairs(stream))
        for keys in context_keys(histories(stream)):
            events = Counter(
                zip(
                    np.repeat(keys, lengths).tolist(), nodes.tolist(), outcomes.tolist()
                )
            )
            for (key, node, outcome), count in events.items():
                counts[key][node, outcome] += count
    common = model.common.value
    actual = [
        *zip(common.keys[:-1].tolist(), np.split(common.cells, common.offsets[1:])),
        *model.rare.collect(),
    ]
    expected = [
        (key, mixer.predictions_from(outcome_counts).tobytes())
        for key, outcome_counts in counts.items()
    ]
    assert sorted(
        (key, bytes(cells).ljust(256, b"\0")) for key, cells in actual
    ) == sorted(expected)
    assert (
        0
        < sum(
            array.nbytes
            for array in (common.keys, common.offsets, common.cells, common.buckets)
        )
        <= 1 << 16
    )


def expected_byte_decisions(text, code):
    """Return the unhashed contexts and the (node, outcome) decisions for each byte of `text`."""
    stream, _ = byte_stream(pa.array([text or ""]))
    data, result = stream.tobytes(), []
    for pos, pair in enumerate(byte_pairs(stream), 8):
        contexts = []
        for context_index, (order, within_word) in enumerate(CONTEXTS):
            history = data[pos - order : pos]
            contexts.append(
                (
                    context_index,
                    history[
                        max(
                            0, history.rfind(b"\n"), history.rfind(b" ") * within_word
                        ) :
                    ],
                )
            )
        result.append(
            (
                contexts,
                [
                    *zip(
                        *(
                            array.tolist()
                            for array in code.decisions(np.array([pair]))[1:]
                        )
                    )
                ],
            )
        )
    return result


@pytest.mark.parametrize("table_bits", [4, 16, 23])
def test_scores_match_exact_counts_regardless_of_broadcast_size(spark, table_bits):
    corrupted = "a\0 a\0\0b \0\0\0\0\0\0\0\0\0 é🙂 zq#7"  # synthetic test data
    train_rows = [*CORPUS[:6], CORPUS[0], (6, corrupted), (7, None)]
    rows = [
        *train_rows,
        (100, generate_text(999, 2000)),
        (101, corrupted[::-1]),
        (None, ""),
    ]
    pairs = byte_pairs(byte_stream(pa.array([text or "" for _, text in train_rows]))[0])
    code = ByteCode.from_counts(np.bincount(pairs, minlength=N_PAIRS))
    counts = Counter()
    for _, text in train_rows:
        counts.update(
            (ctx, *step)
            for contexts, path in expected_byte_decisions(text, code)
            for ctx in contexts
            for step in path
        )

    def predict_decisions(text, holdout_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return predictions and outcomes for `text`, subtracting `holdout_count` from each observed outcome's count."""
        steps = [
            (contexts, *step)
            for contexts, path in expected_byte_decisions(text, code)
            for step in path
        ]
        outcome_counts = [
            [counts[ctx, node, b] - holdout_count * (b == bit) for b in (0, 1)]
            for contexts, node, bit in steps
            for ctx in contexts
        ]
        return mixer.predictions_from(np.array(outcome_counts)).reshape(
            -1, len(CONTEXTS)
        ).T, np.array([step[2] for step in steps])

    predictions, outcomes = map(
        np.hstack,
        zip(*(predict_decisions(text, holdout_count=1) for _, text in train_rows)),
    )
    fitted_mixer = mixer.Mixer.fitted(predictions, outcomes, np.ones(len(outcomes)))
    expected = {}
    for doc_id, text in rows:
        predictions, outcomes = predict_decisions(text, holdout_count=0)
        (bits,) = fitted_mixer.code_lengths(
            mixer.pack_decisions(predictions, outcomes), np.array([len(outcomes)])
        )
        expected[doc_id] = bits / len(expected_byte_decisions(text, code))
    scored_rows = score_language(
        documents(spark, rows), F.col("doc_id") < 100, table_bits
    ).collect()
    assert len(scored_rows) == len(rows)
    assert [row.bits_per_byte for row in scored_rows] == pytest.approx(
        [expected[row.doc_id] for row in scored_rows], rel=1e-6
    )


def test_mixer_is_fitted_on_every_byte_of_large_corpus(spark, no_broadcast):
    rows = CORPUS + EDGE_CASE_DOCUMENTS
    model = train_context_mixing(documents(spark, rows))
    stream, _ = byte_stream(pa.array([text or "" for _, text in rows]))
    keys = context_keys(histories(stream))
    pairs = byte_pairs(stream)
    occurrences = {
        "context": np.hstack(keys),
        "pair": np.tile(pairs, len(keys)),
        "n": np.ones(len(keys) * len(pairs)),
    }
    predictions = held_out_predictions(pa.table(occurrences), model.code, keys, pairs)
    _, _, outcomes = model.code.decisions(pairs)
    expected = mixer.Mixer.fitted(predictions, outcomes, np.ones(len(outcomes)))
    assert len(pairs) > 1 << 16
    assert model.mixer.weights == pytest.approx(expected.weights, abs=1e-8)
    assert model.mixer.corrections == pytest.approx(expected.corrections, abs=1e-8)


def test_short_text_probabilities_sum_to_nearly_one(spark):
    letters = "abc"
    model = train_context_mixing(
        documents(spark, [(1, letter) for letter in letters * 2000]), table_bits=16
    )
    texts = [
        "",
        *string.ascii_lowercase,
        *(first + second for first in letters for second in letters),
    ]
    costs_df = model.with_cost(documents(spark, list(enumerate(texts)))).select(
        "cost.bits"
    )
    assert 0.97 < sum(2**-bits for (bits,) in collect_tuples(costs_df)) <= 1


def test_unseen_prose_compresses_better_than_noise_and_edge_cases_are_scored(spark):
    noise = "".join(
        random.Random(0).choices(string.printable, k=2000)
    )  # synthetic corrupted text
    rows = (
        CORPUS
        + EDGE_CASE_DOCUMENTS
        + [
            (100, generate_text(999, 300)),
            (101, noise),
            (102, generate_text(998, 120_000)),
        ]
    )
    scored_rows = score_language(
        documents(spark, rows), F.col("doc_id").between(0, 59), table_bits=18
    ).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        -math.inf < row.score < 0 for row in scored_rows
    )
    assert (
        by_id[102].bits_per_byte < 2.2
        and by_id[100].bits_per_byte < 2.2
        and by_id[101].bits_per_byte > 7
    )
    assert by_id[102].n_bytes == len(generate_text(998, 120_000).encode()) + 1
    assert (
        by_id[900][1:] == by_id[901][1:] == by_id[902][1:] and by_id[900].n_bytes == 1
    )
    assert len({row.score for row in scored_rows if row.doc_id == 906}) == 2


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_language(
        documents(spark, [(1, "ab")]), F.lit(False), table_bits=16
    ).collect()
    assert (
        row.n_tokens,
        row.n_known,
        row.train_tokens,
        row.base_score,
        row.bits_per_byte,
    ) == (2, 0, 0, 0, 8)
    assert score_language(documents(spark, []), F.lit(True), table_bits=16).isEmpty()


def test_query_matches_brute_force_and_compresses_held_out_texts(spark, delivered):
    table = pq.read_table(f"{delivered(0.01)}/documents.parquet").to_pydict()
    scores_df = queries.language_model_scores(spark, delivered(0.01))
    assert_unigram_scores(
        scores_df,
        [*zip(table["doc_id"], table["text"])],
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10,
    )
    assert scores_df.filter("held_out").agg(F.median("bits_per_byte")).first()[0] < 2.6
