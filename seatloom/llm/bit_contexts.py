"""Encode texts as binary decisions and compute the context keys used to predict them."""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatloom.llm.batches import take_unchecked, concat_ranges, utf8_bytes

END, SPACE = b"\n "
_TAB, _CARRIAGE_RETURN = b"\t\r"
HISTORY_BYTES = 8
N_PAIRS = 1 << 16
# For each context: its order (bytes of history), and whether it stops at a word boundary.
CONTEXTS = ((2, False), (5, True), (4, False), (HISTORY_BYTES, True))
# The odd multiplier used in Fibonacci hashing: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ByteCode:
    """One Huffman tree over bytes per preceding byte. Prose needs about three decisions per byte instead of eight.

    The path to the second byte of pair `p` is the `lengths[p]` entries of `nodes` and `bits` starting at `starts[p]`.
    Nodes are numbered by descending visit frequency, so most contexts need only the first few. Every context includes
    the preceding byte, so a node always represents the same decision within a context.
    """

    lengths: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray) -> "ByteCode":
        """Build the Huffman trees from the counts of all N_PAIRS `byte_pairs`."""
        paths = [
            path
            for next_byte_counts in counts.reshape(256, 256)
            for path in _huffman_paths(next_byte_counts)
        ]
        lengths = np.array([len(path) // 2 for path in paths])
        nodes, bits = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, 2).T
        return ByteCode(
            lengths, np.cumsum(lengths) - lengths, nodes.copy(), bits.astype(np.int8)
        )

    def decisions(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code length for each of the given `byte_pairs`, and the node and bit of each decision."""
        lengths = take_unchecked(self.lengths, pairs)
        indices = concat_ranges(take_unchecked(self.starts, pairs), lengths)
        return (
            lengths,
            take_unchecked(self.nodes, indices),
            take_unchecked(self.bits, indices),
        )


def _huffman_paths(counts: np.ndarray) -> list[bytes]:
    """Return each byte's path from the root as alternating nodes and bits. Counts are smoothed to keep paths short."""
    heap = sorted(zip((counts + 1 + counts.sum() // 16_384).tolist(), range(256)))
    internal_nodes = []
    while len(heap) > 1:
        (left_weight, left), (right_weight, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        heapq.heappush(heap, (left_weight + right_weight, 256 + len(internal_nodes)))
        internal_nodes.append((left, right))
    root = heap[0][1]
    paths = {root: b""}
    for node, children in enumerate(reversed(internal_nodes)):
        paths.update(
            (child, paths[root - node] + bytes([node, bit]))
            for bit, child in enumerate(children)
        )
    return [paths[byte] for byte in range(256)]


def byte_pairs(
    stream: np.ndarray, indices: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Return `256 * previous + current` for each byte after a `byte_stream`'s padding, or only those at `indices`."""
    return (
        stream[HISTORY_BYTES - 1 : -1][indices].astype(np.int64) << 8
        | stream[HISTORY_BYTES:][indices]
    )


def byte_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated normalized texts, left-padded with HISTORY_BYTES END bytes, and their byte lengths.

    Each text is normalized by lowercasing A-Z, joining its words with single spaces and appending one END.
    """
    data, offsets = utf8_bytes(
        pc.ascii_lower(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", chr(SPACE))
        )
    )
    in_word = (data != SPACE) & (data - _TAB > _CARRIAGE_RETURN - _TAB)
    # Keep each word plus one trailing byte, which becomes END after the last word of a text.
    keep_mask = in_word | np.roll(in_word, 1)
    lengths = np.diff(offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets))
    keep_mask[offsets[:-1][lengths == 0]], lengths = True, np.maximum(lengths, 1)
    stream = np.append(
        np.full(HISTORY_BYTES, END, np.uint8),
        np.maximum(data, (~in_word).view(np.uint8) * SPACE)[keep_mask],
    )
    stream[HISTORY_BYTES - 1 + np.cumsum(lengths)] = END
    return stream, lengths


def histories(stream: np.ndarray) -> np.ndarray:
    """For each byte after a `byte_stream`'s padding, return the previous HISTORY_BYTES as a little-endian uint64."""
    return np.ndarray(len(stream) - HISTORY_BYTES, "<u8", stream, strides=1)


def mask_history(history: np.ndarray, context_idx: int) -> np.ndarray:
    """Mask the given `histories` to the window of `CONTEXTS[context_idx]`.

    Bytes outside the window are replaced by a sentinel that never occurs in UTF-8 and is unique to the context. No
    context extends past an END into another text.
    """
    (order, within_word), history = CONTEXTS[context_idx], np.ascontiguousarray(history)
    is_boundary = history.view(np.uint8) == END
    if within_word:
        is_boundary |= history.view(np.uint8) == SPACE
    mask = is_boundary.view("<u8") >> 8
    for shift in 8, 16, 32:
        mask |= mask >> shift
    mask |= np.uint64(int.from_bytes([1] * (HISTORY_BYTES - order)))
    return (history | mask * 0xFF) - mask * context_idx


def hash_context(masked_history: np.ndarray) -> np.ndarray:
    """Hash the output of `mask_history` into context keys. The hash is invertible, so there are no collisions."""
    keys = masked_history * HASH_MULTIPLIER
    keys ^= keys >> 32
    keys *= HASH_MULTIPLIER
    return keys.view(np.int64)


def context_keys(history: np.ndarray) -> list[np.ndarray]:
    """Return the context keys of the given `histories`, as one array per entry in CONTEXTS."""
    return [
        hash_context(mask_history(history, context_idx))
        for context_idx in range(len(CONTEXTS))
    ]
