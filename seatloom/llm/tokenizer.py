"""Pretrained tokenizers, loaded from a vocabulary file and broadcast to executors."""

import base64
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from seatloom.llm.batches import text_slices, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# Pre-tokenization regex for byte-level BPE. Rank files do not include it.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SLICE_BYTES = 4 << 20
# Lookup table of bytes that can end a UTF-8 whitespace character. Unicode has no whitespace above U+3000.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)

type Encode = Callable[[list[str]], Iterable[Sequence[int]]]


class Tokenizer:
    """Tokenizer loaded from a `.tiktoken` rank file, a Hugging Face `.json` file or a SentencePiece `.model` file.

    `path` defaults to a byte-level BPE vocabulary in TOKENIZER_DIR and is read only on the driver.
    Every document ends with the EOS ID `end_id`. Input text can never produce this ID, because special tokens in the
    input are encoded as plain text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        vocab_file = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        loaders = {
            ".tiktoken": _load_tiktoken,
            ".json": _load_huggingface,
            ".model": _load_sentencepiece,
        }
        if vocab_file.suffix not in loaders:
            raise ValueError(
                f"A vocabulary file ends in one of {', '.join(loaders)}: {vocab_file}"
            )
        self._load = loaders[vocab_file.suffix]
        content = vocab_file.read_bytes()
        _, self.end_id, vocab_size = self._load(content)
        self.dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._content = spark.sparkContext.broadcast(content)

    def encoder(
        self, slice_bytes: int = SLICE_BYTES
    ) -> Callable[[pa.Array], list[np.ndarray]]:
        """Return a function that encodes each text as token IDs followed by the EOS ID. Create one per task.

        Nulls are treated as empty strings, and invalid UTF-8 is decoded as the replacement character. Texts are
        encoded `slice_bytes` at a time. Larger slices use more memory but are faster, as more of their words repeat.
        """
        encode, _, _ = self._load(self._content.value)
        eos = np.array([self.end_id], self.dtype)

        def iter_token_ids(texts: pa.Array) -> Iterator[np.ndarray]:
            for chunk in text_slices(texts, slice_bytes):
                for ids in encode(
                    [
                        str(text.as_buffer() or b"", "utf-8", errors="replace")
                        for text in chunk
                    ]
                ):
                    yield np.append(np.asarray(ids, self.dtype), eos)

        return lambda texts: [*iter_token_ids(texts)]

    def count(self, text: Column | str = "text") -> Column:
        """Return a column with the token count of `text`, including the EOS token."""

        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for texts in batches:
                yield pa.array(map(len, encode(texts)), pa.int64())

        return F.arrow_udf(count_tokens, "long")(text)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 `data` where a space or line feed follows non-whitespace text.

    The mask has an extra entry for the end offset. BYTE_BPE_PATTERN always splits at the marked offsets, and its
    matches on one side do not depend on the other.
    """
    prev_offsets = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[prev_offsets + 1] = ~_IS_WHITESPACE_LAST_BYTE[data[prev_offsets]]
    return is_word_end


def _encode_by_word(
    encode: Callable[[str], np.ndarray], token_bytes: np.ndarray, texts: list[str]
) -> list[np.ndarray]:
    """Return the same IDs as calling `encode` on each text, but encode each distinct word only once.

    `token_bytes` holds the byte length of each token, indexed by ID.
    """
    data, offsets = utf8_bytes(pa.array(texts, pa.large_string()))
    is_boundary = _word_end_mask(data)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    words = words.dictionary_encode()

    # One call per word would cost more than it saves, so concatenate distinct words wherever BPE cannot merge them.
    word_data, starts = utf8_bytes(words.dictionary)
    spans = pairwise(starts[~_word_end_mask(word_data)[starts]])
    ids = np.concatenate(
        [
            encode(""),
            *(encode(str(word_data[start:stop], "utf-8")) for start, stop in spans),
        ]
    )
    token_offsets = np.searchsorted(np.cumsum(token_bytes[ids]), starts, side="right")
    encoded = pa.LargeListArray.from_arrays(token_offsets, ids).take(words.indices)
    return np.split(
        encoded.values.to_numpy(),
        encoded.offsets.to_numpy()[np.searchsorted(bounds, offsets[1:-1])],
    )


def _load_tiktoken(content: bytes) -> tuple[Encode, int, int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "vocabulary", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_bytes = np.array([len(token) for token in sorted(ranks, key=ranks.get)])
    encode = partial(encoding.encode_to_numpy, disallowed_special=())
    return partial(_encode_by_word, encode, token_bytes), len(ranks), len(ranks) + 1


def _load_huggingface(content: bytes) -> tuple[Encode, int, int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    end_id = tokenizer.token_to_id(END_OF_TEXT)
    vocab_size = tokenizer.get_vocab_size()
    # Some vocabularies reuse their EOS token as the unknown token, in which case EOS needs a new ID.
    if end_id is None or getattr(tokenizer.model, "unk_token", None) == END_OF_TEXT:
        end_id, vocab_size = vocab_size, vocab_size + 1
    return (
        lambda texts: (
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ),
        end_id,
        vocab_size,
    )


def _load_sentencepiece(content: bytes) -> tuple[Encode, int, int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return partial(map, processor.encode), processor.eos_id(), processor.vocab_size()
