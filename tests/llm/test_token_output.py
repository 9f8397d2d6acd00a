import base64
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seatloom.llm import queries
from seatloom.llm.token_output import ids_to_matrix, pack_token_ids, write_packed_ids
from seatloom.llm.tokenizer import DEFAULT_VOCABULARY, Tokenizer
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, generate_text, vocabulary
from tests.support import collect_tuples


def extract_validated_segments(table, sequence_length, end_id):
    """Yield (doc_id, offset, token ids) for each segment after validating its bounds, positions and padding."""
    matrices = ids_to_matrix(table["input_ids"], sequence_length), ids_to_matrix(
        table["position_ids"], sequence_length
    )
    for row, ids, positions in zip(table.to_pylist(), *matrices):
        bounds = row["cu_seqlens"]
        assert bounds[0] == 0 and bounds[-1] == row["n_tokens"] <= sequence_length
        assert (ids[bounds[-1] :] == end_id).all() and not positions[bounds[-1] :].any()
        for (start, stop), doc_id, offset in zip(
            pairwise(bounds), row["doc_ids"], row["doc_offsets"], strict=True
        ):
            assert positions[start:stop].tolist() == list(range(stop - start))
            yield doc_id, offset, tuple(ids[start:stop].tolist())


@pytest.mark.parametrize(
    "name",
    [
        DEFAULT_VOCABULARY,
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
    ],
)
def test_output_files_contain_every_token_exactly_once(spark, tmp_path, name):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(i, generate_text(i, 3 * i)) for i in range(40)]
        + [(50, generate_text(50, 20_000))]
    )
    tokenizer = Tokenizer(spark, vocabulary(name))
    path = str(tmp_path / "packed")
    write_packed_ids(
        documents(spark, rows),
        tokenizer,
        path,
        sequence_length=64,
        bytes_per_shard=50_000,
    )
    encoded = [
        ids.tolist()
        for ids in tokenizer.encoder()(pa.array([text for _, text in rows]))
    ]
    assert all(ids.index(tokenizer.end_id) == len(ids) - 1 for ids in encoded)
    expected = [
        (doc_id, offset, tuple(ids[offset : offset + 64]))
        for (doc_id, _), ids in zip(rows, encoded)
        for offset in range(0, len(ids), 64)
    ]
    assert Counter(
        extract_validated_segments(pq.read_table(path), 64, tokenizer.end_id)
    ) == Counter(expected)


def test_packing_spreads_duplicates_across_shards_and_ignores_input_order(spark):
    documents_df = documents(
        spark,
        [(1, generate_text(1, 20))] * 300
        + [(i, generate_text(i, 20)) for i in range(2, 100)],
    )
    packed = [
        collect_tuples(pack_token_ids(df, Tokenizer(spark), 128, 20_000))
        for df in (documents_df, documents_df.repartition(3))
    ]
    assert sorted(packed[0]) == sorted(packed[1])
    duplicates_per_shard = Counter(
        shard
        for shard, *_, doc_ids, _ in packed[0]
        for doc_id in doc_ids
        if doc_id == 1
    )
    assert (
        duplicates_per_shard.total() == 300 and max(duplicates_per_shard.values()) < 120
    )


def test_empty_input_writes_no_rows_and_unknown_vocabulary_raises(spark, tmp_path):
    assert write_packed_ids(
        documents(spark, []), Tokenizer(spark), str(tmp_path / "packed")
    ).isEmpty()
    with pytest.raises(ValueError):
        Tokenizer(spark, "words.txt")


def test_query_output_decodes_to_original_texts(spark, delivered):
    lines = Path(vocabulary(DEFAULT_VOCABULARY)).read_bytes().splitlines()
    id_to_token = {
        int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)
    }
    packed = queries.packed_token_ids(spark, delivered(0.01)).toArrow()
    texts = defaultdict(bytes)
    for doc_id, _, ids in sorted(
        extract_validated_segments(packed, 2048, len(id_to_token))
    ):
        texts[doc_id] += b"".join(
            id_to_token.get(token_id, b"<end>") for token_id in ids
        )
    original = pq.read_table(f"{delivered(0.01)}/documents.parquet").to_pylist()
    assert texts == {row["doc_id"]: row["text"].encode() + b"<end>" for row in original}
    assert packed["n_tokens"].to_numpy().mean() > 0.99 * 2048
