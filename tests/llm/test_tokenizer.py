"""Check that word-by-word encoding matches whole-text encoding by `tokenizers`. All texts are synthetic."""

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from seatloom.llm.tokenizer import Tokenizer
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, generate_text, vocabulary

WHITESPACE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u2028",
    "\u3000",
]
NON_WHITESPACE_FRAGMENTS = [
    "the",
    "s",
    "'",
    "'ll",
    "7",
    ".",
    "à",
    "漢",
    "🙂",
    "\x00",
    "<|endoftext|>",
]
# The last three are deliberately invalid UTF-8.
FRAGMENTS = [
    *(
        fragment.encode()
        for fragment in WHITESPACE_FRAGMENTS + NON_WHITESPACE_FRAGMENTS
    ),
    b"\xff",
    b"\xe2\x80",
    b"\xc2",
]


@pytest.fixture(scope="module")
def assert_same_ids(spark):
    tokenizer = Tokenizer(spark)
    reference = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    encode = tokenizer.encoder(slice_bytes=1 << 20)

    def assert_matches_reference(texts: list[bytes | None]) -> None:
        expected = [
            [
                *reference.encode((text or b"").decode(errors="replace")).ids,
                tokenizer.end_id,
            ]
            for text in texts
        ]
        assert [
            ids.tolist()
            for ids in encode(pa.array(texts, pa.binary()).view(pa.string()))
        ] == expected

    return assert_matches_reference


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(b"".join),
        max_size=6,
    )
)
@example([])
@example([None, b""])
def test_encodes_mixed_whitespace_and_invalid_utf8(assert_same_ids, texts):
    assert_same_ids(texts)


def test_encodes_edge_cases_around_text_exceeding_slice_size(assert_same_ids):
    edge_cases = [text and text.encode() for _, text in EDGE_CASE_DOCUMENTS]
    assert_same_ids(
        [
            *edge_cases,
            f"{generate_text(1, 5_000)}\n".encode() * 70,
            b"x" * 500,
            *edge_cases,
        ]
    )
