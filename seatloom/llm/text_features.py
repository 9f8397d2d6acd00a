"""Language-agnostic text features based on character, word and repetition statistics."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatloom.llm.batches import (
    byte_lengths,
    flatten_nonempty,
    split_words,
    text_slices,
    utf8_bytes,
)

# Each byte class is measured as a fraction of the text's bytes.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "outside_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "vocabulary_growth",
    "top_word",
    "repeated_word_pairs",
    "log_line_length",
    "repeated_lines",
)
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of finite `FEATURES` per text, computed on the full text. Nulls are treated as empty strings."""
    matrices = [np.empty((0, len(FEATURES)))]
    for chunk in text_slices(texts):
        features = _byte_features(chunk) | _word_features(chunk) | _line_features(chunk)
        matrices.append(np.column_stack([features[name] for name in FEATURES]))
    return np.concatenate(matrices)


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    counts = np.stack(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in pairwise(offsets)
        ]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    frequencies = counts / sizes[:, None]
    entropy = -(frequencies * np.log2(np.where(counts > 0, frequencies, 1))).sum(axis=1)
    return {
        name: counts[:, list(byte_class)].sum(axis=1) / sizes
        for name, byte_class in BYTE_CLASSES.items()
    } | {"byte_entropy": entropy}


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words, row_idx = split_words(texts)
    (codes, n_codes), lengths = _dictionary_encode(words), byte_lengths(words)
    n_words = np.bincount(row_idx, minlength=len(texts))
    n_distinct, max_counts = _distinct_and_max_counts(
        row_idx, codes, n_codes, len(texts)
    )
    is_same_row = row_idx[1:] == row_idx[:-1]
    bigrams = (codes[:-1] * n_codes + codes[1:])[is_same_row]
    n_distinct_bigrams, _ = _distinct_and_max_counts(
        row_idx[1:][is_same_row], bigrams, n_codes**2, len(texts)
    )
    per_word = 1 / np.maximum(n_words, 1)
    return {
        "log_words": np.log1p(n_words),
        "mean_word_length": np.bincount(row_idx, lengths, len(texts)) * per_word,
        "short_words": np.bincount(row_idx, lengths <= SHORT_WORD_BYTES, len(texts))
        * per_word,
        "long_words": np.bincount(row_idx, lengths >= LONG_WORD_BYTES, len(texts))
        * per_word,
        "vocabulary_growth": np.log1p(n_distinct) / np.log1p(np.maximum(n_words, 1)),
        "top_word": max_counts * per_word,
        "repeated_word_pairs": (np.maximum(n_words - 1, 0) - n_distinct_bigrams)
        * per_word,
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, row_idx = flatten_nonempty(pc.split_pattern(texts, "\n"))
    n_lines = np.bincount(row_idx, minlength=len(texts))
    n_distinct, _ = _distinct_and_max_counts(
        row_idx, *_dictionary_encode(lines), len(texts)
    )
    per_line = 1 / np.maximum(n_lines, 1)
    return {
        "log_line_length": np.log1p(byte_lengths(texts) * per_line),
        "repeated_lines": (n_lines - n_distinct) * per_line,
    }


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, int]:
    """Return the dictionary code of each value and an exclusive upper bound on the codes."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), max(len(encoded.dictionary), 1)


def _distinct_and_max_counts(
    row_idx: np.ndarray, codes: np.ndarray, n_codes: int, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of distinct codes and the count of its most frequent code."""
    keys, counts = np.unique(row_idx * n_codes + codes, return_counts=True)
    key_rows = keys // n_codes
    max_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(max_counts, key_rows, counts)
    return np.bincount(key_rows, minlength=n_rows), max_counts
