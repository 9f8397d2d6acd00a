import numpy as np
import pytest

from seatloom.llm.token_counts import count_tokens
from tests.support import assert_rows_equal

SEPARATOR = 0x0100


def expected_document_spans(ids):
    start = 0
    for position, token in enumerate(ids):
        if token == SEPARATOR:
            yield start, position - start, True
            start = position + 1
    if start < len(ids):
        yield start, len(ids) - start, False


@pytest.mark.parametrize(
    "dtype, ids_per_block", [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 1 << 20)]
)
def test_token_counts_are_independent_of_block_size(
    spark, tmp_path, dtype, ids_per_block
):
    files = {
        "random.bin": np.random.default_rng(0)
        .choice([SEPARATOR, 1, 2, 65_535], 900, p=[0.4, 0.2, 0.2, 0.2])
        .tolist(),
        "one long%20document.bin": [5] * 500 + [SEPARATOR],
        "more/random.bin": [SEPARATOR, SEPARATOR, 7, SEPARATOR, 8, 9],
        "no separator.bin": [3] * 20,
        "separator bytes across two ids.bin": [0x0001, 0x0001, 0x0001, SEPARATOR],
        "empty.bin": [],
    }
    (tmp_path / "more").mkdir()
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, dtype).tobytes())
    (tmp_path / "stray byte.bin").write_bytes(b"\x01")
    expected = [
        (f"file:{tmp_path}/{name}", i, *row)
        for name in files
        for i, row in enumerate(expected_document_spans(files[name]))
    ]
    assert_rows_equal(
        count_tokens(spark, str(tmp_path), SEPARATOR, dtype, ids_per_block), expected
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR).isEmpty()
