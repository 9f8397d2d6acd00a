import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from seatloom.llm import queries, queries_sql
from seatloom.llm.decontamination import drop_contaminated, find_contamination, winnow
from seatloom.session import create_small_dataframe
from tests.llm.made_up import (
    ASCII_LOWER,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, collect_tuples


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def expected_contamination(rows, items, window):
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = split_words(text), set(), set()
        for item_id, item_text in items:
            item_words = split_words(item_text)
            ngram_size = min(window, len(item_words))
            item_ngrams = {
                tuple(item_words[i : i + ngram_size])
                for i in range(len(item_words) - ngram_size + 1)
            } - {()}
            for start in range(len(words)):
                if tuple(words[start : start + ngram_size]) in item_ngrams:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids.add(item_id)
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(
                enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
            )
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), spans


def assert_matches_reference(spark, rows, items, window=10, **options):
    actual_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window, **options
    )
    assert sorted(map(repr, collect_tuples(actual_df))) == sorted(
        map(repr, expected_contamination(rows, items, window))
    )


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_bytes": 0}, {"window": 7, "gram": 2}]
)
def test_matches_reference_with_varied_item_lengths_and_small_vocabulary(
    spark, options
):
    rng = random.Random(0)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    rows = (
        [(i, make_random_text(rng.randrange(120))) for i in range(60)]
        + [(60, "a " * 40)]
        + EDGE_CASE_DOCUMENTS
    )
    items = [(i, make_random_text(4 + i % 14)) for i in range(70)] + [
        (70, "one"),
        (71, "Two, words"),
        (72, "ÉCOLE école İ"),
    ]
    items += [
        (73, None),
        (74, "..."),
        (None, generate_text(1, 30)),
        (75, generate_text(3, 40)),
        (75, generate_text(3, 40)),
        (76, "A " * 12),
    ]
    assert_matches_reference(spark, rows, items, **options)


def test_flags_ten_word_overlap_but_not_nine_at_any_offset(spark):
    item_words = generate_text(10, 40).split()
    filler = [f"w{i}" for i in range(12)]
    rows = [
        (
            100 * n_words + start,
            " ".join(
                filler[: start % 12]
                + item_words[start : start + n_words]
                + filler[: start % 5]
            ),
        )
        for n_words in (9, 10, 15)
        for start in range(25)
    ]
    assert_matches_reference(spark, rows, [(1, " ".join(item_words))])


def test_detects_overlap_at_end_of_very_long_document(spark):
    assert_matches_reference(
        spark,
        [(1, generate_text(7, 200_000) + " " + generate_text(8, 20))],
        [(5, generate_text(8, 20))],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert_matches_reference(spark, EDGE_CASE_DOCUMENTS, [])
    assert_matches_reference(spark, [], [(1, "one")])


def test_winnowing_keeps_about_a_quarter_of_ngrams(spark):
    words_df = documents(spark, [(1, generate_text(9, 5000))]).select(
        F.split("text", " ").alias("words")
    )
    assert (
        1100 < words_df.select(F.size(winnow(F.col("words"), 4, 10))).first()[0] < 1400
    )


def test_drop_contaminated_filters_by_text_with_duplicate_or_null_ids(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    benchmark_df = benchmark(
        spark, [(1, generate_text(3, 40)), (2, generate_text(1, 30))]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and not uses_python_udf(
        find_contamination(docs_df, benchmark_df)
    )
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [
            r
            for r in EDGE_CASE_DOCUMENTS
            if r[1] not in (generate_text(3, 40), generate_text(1, 30))
        ],
    )


def test_query_matches_sql(spark, delivered):
    data_dir = delivered(0.001)
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        queries_sql.BENCHMARK_CONTAMINATION_SQL,
        data_dir,
    )
