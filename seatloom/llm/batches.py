"""Arrow helpers for operators that process text on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices, each totalling less than `target_size` plus the size of its first item."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // target_size, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield `texts` in slices of about `target_bytes` to bound memory usage. Nulls become empty strings."""
    for batch_slice in slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    ):
        yield texts[batch_slice].fill_null("")
        # Arrow's memory pool would otherwise retain the slice's memory, leaving it unavailable to NumPy.
        pa.default_memory_pool().release_unused()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0] if offsets[0] else offsets


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from `data` and 64-bit `offsets`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def flatten_nonempty(string_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten `string_lists`, returning the non-empty strings and their parent row indices."""
    flat = string_lists.flatten()
    is_nonempty = byte_lengths(flat) > 0
    return (
        flat.filter(is_nonempty),
        pc.list_parent_indices(string_lists).to_numpy()[is_nonempty],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and their row indices."""
    return flatten_nonempty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` for indices known to be valid. Bounds checking would cost more than the lookup."""
    return values.take(indices, mode="wrap")


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the group lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def concat_ranges(
    starts: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair from `starts` and `lengths`."""
    ends = np.cumsum(lengths, dtype=dtype)
    indices = np.repeat(starts + lengths - ends, lengths)
    indices += np.arange(len(indices), dtype=dtype)
    return indices
