from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from seatloom.llm.documents import read_table
from seatloom.llm.tokenizer import Tokenizer
from seatloom.scratch import materialize
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_quality import generate_document_text


def write_tables(data_dir, documents, labels, benchmark):
    def write_parquet(name, rows, **column_types):
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")

    write_parquet(
        "documents",
        documents,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        n_chars=pa.int64(),
    )
    write_parquet("labels", labels, doc_id=pa.int64(), quality=pa.int32())
    write_parquet("benchmark", benchmark, item_id=pa.int64(), text=pa.string())
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [(i, generate_document_text(i)) for i in range(300)]
    rows += [
        (301, generate_document_text(1)),
        (302, generate_document_text(2).replace("K", "k")),
    ]
    rows += [(303, f"{generate_text(303, 90)} {generate_text(777, 12)}")]
    data_dir = write_tables(
        tmp_path,
        rows,
        [(i, int(i % 4 > 0)) for i in range(250)],
        [(1, generate_text(777, 30))],
    )
    docs_df, removed_ids = (
        with_conflicting_columns(read_table(spark, data_dir, "documents")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.columns == docs_df.columns or stage is corpus_pipeline.pack
        removed_ids.append(
            {
                row.doc_id
                for row in docs_df.select("doc_id")
                .subtract(output_df.select("doc_id"))
                .collect()
            }
        )
        docs_df = output_df
    assert removed_ids == [set(range(0, 300, 4)), {301, 302}, {303}, set()]


def test_handles_edge_cases_without_labels_or_benchmark(spark, tmp_path):
    plan_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, EDGE_CASE_DOCUMENTS, [], [])
    )
    assert (
        plan_df.count() == len(set(EDGE_CASE_DOCUMENTS)) - 3
    )  # the four texts without words deduplicate to one row


def test_very_long_texts_are_scanned_and_packed_without_truncation(spark, tmp_path):
    texts = [
        generate_text(1, 150_000),
        generate_text(1, 150_000),
        f"{generate_text(2, 150_000)} {generate_text(777, 12)}",
    ]
    plan_df = corpus_pipeline.run(
        spark,
        write_tables(tmp_path, enumerate(texts), [], [(1, generate_text(777, 30))]),
    )
    chunks = sorted(plan_df.select("doc_id", "doc_offset", "n_tokens").collect())
    (token_ids,) = Tokenizer(spark).encoder()(pa.array(texts[:1]))
    assert {chunk.doc_id for chunk in chunks} == {0} and len(chunks) > 10
    assert [*(chunk.doc_offset for chunk in chunks), len(token_ids)] == [
        0,
        *accumulate(chunk.n_tokens for chunk in chunks),
    ]


def test_all_stages_handle_invalid_utf8(spark, tmp_path):
    data_dir = write_tables(tmp_path, [], [], [(1, "absent")])
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, string(X'4F6B20FFC3206F6B') AS text"
    )  # synthetic corrupted text
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
    assert docs_df.count() == 1


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).isEmpty()
