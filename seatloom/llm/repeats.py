"""Deduplicate byte n-grams (a byte and its contexts) across texts so that each is processed only once.

Each word is split into a boundary, the leading bytes whose contexts extend into the previous word, and a suffix, whose
contexts depend only on the word itself. Only distinct boundaries and suffixes are compared byte by byte. Per-n-gram
results are then copied to the boundaries and suffixes, and from there to the texts, as whole byte strings.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seatloom.llm.batches import byte_strings, take_unchecked, concat_ranges, utf8_bytes
from seatloom.llm.bit_contexts import (
    CONTEXTS,
    END,
    HISTORY_BYTES,
    HASH_MULTIPLIER,
    SPACE,
    histories,
    mask_history,
)

# Bytes of text deduplicated per batch. Larger batches find more duplicates but need about 20x their size in memory.
REPEAT_BYTES = 6 << 20
# Small enough for the working arrays to fit in the CPU cache.
NGRAMS_PER_PIECE = 1 << 14

_WIDEST_IN_WORD_INDEX = CONTEXTS.index(
    max(context for context in CONTEXTS if context[1])
)
_WIDEST_CROSS_WORD_INDEX = CONTEXTS.index(
    max(context for context in CONTEXTS if not context[1])
)
_CROSS_WORD_ORDER = CONTEXTS[_WIDEST_CROSS_WORD_INDEX][0]
_BOUNDARY_BYTES = _CROSS_WORD_ORDER - 1
# Longer words rarely repeat, so they are not deduplicated.
_COMPARED_BYTES = 64
_BYTE_PLACE_VALUES = np.array(
    [256**exponent for exponent in range(HISTORY_BYTES)], np.uint64
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row r is `parts[bounds[r]:bounds[r + 1]]`."""

    parts: np.ndarray
    bounds: np.ndarray

    def join(
        self, values: pa.Array, groups: Iterable[slice]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each group of rows, look up its parts in `values` and yield the concatenated bytes and row offsets."""
        parts, bounds, is_nonempty = (
            self.parts,
            self.bounds,
            np.diff(utf8_bytes(values)[1]) > 0,
        )
        if not is_nonempty.all():
            nonempty_idx = np.flatnonzero(take_unchecked(is_nonempty, parts))
            parts, bounds = take_unchecked(parts, nonempty_idx), np.searchsorted(
                nonempty_idx, bounds
            )
        take = _make_take_fn(values)
        for group_bounds in (bounds[rows.start : rows.stop + 1] for rows in groups):
            data, offsets = utf8_bytes(take(parts[group_bounds[0] : group_bounds[-1]]))
            yield data, take_unchecked(offsets, group_bounds - group_bounds[0])


@dataclass(frozen=True)
class Repeats:
    """Deduplicated texts: `texts` holds sequences of `pieces` (boundaries or suffixes), which are sequences of n-grams.

    An n-gram is a byte in `following` and its entry in `histories`, masked by `mask_history` to its widest context.
    """

    histories: np.ndarray
    following: np.ndarray
    pieces: RaggedArray
    texts: RaggedArray

    def pairs(self) -> np.ndarray:
        """Return the last two bytes of each n-gram, packed into an integer."""
        return (self.histories >> 56).astype(np.int32) << 8 | self.following

    def times(self) -> np.ndarray:
        """Return the occurrence count of each n-gram, which may be zero."""
        piece_counts = np.bincount(
            self.texts.parts, minlength=len(self.pieces.bounds) - 1
        ).astype(np.float64)
        return np.bincount(
            self.pieces.parts, np.repeat(piece_counts, np.diff(self.pieces.bounds))
        ).astype(np.int64)

    def spell(
        self, items: np.ndarray, sizes: np.ndarray, groups: Iterable[slice]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Given `sizes` consecutive `items` per n-gram, yield each text group's items in order and counts per text."""
        dtype = items.dtype
        values = byte_strings(items, items.itemsize * np.append(0, np.cumsum(sizes)))
        (piece_buffers,) = self.pieces.join(values, [slice(0, len(self.pieces.bounds))])
        text_buffers = self.texts.join(byte_strings(*piece_buffers), groups)
        return (
            (data.view(dtype), np.diff(offsets) // dtype.itemsize)
            for data, offsets in text_buffers
        )


@dataclass(frozen=True)
class WordIndex:
    """Index of a `byte_stream`. `offsets` delimits words, including their trailing byte, and `firsts` delimits texts.

    `numbers` holds word ids, which only equal words share. `starts` and `lengths` locate one occurrence of each id.
    """

    stream: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def n_bytes(self) -> np.ndarray:
        """Return the number of bytes each text occupies in the stream."""
        return np.diff(take_unchecked(self.offsets, self.firsts))


def index_words(stream: np.ndarray) -> WordIndex:
    """Index the words in a `byte_stream` containing at least one text."""
    prev_bytes = stream[HISTORY_BYTES - 1 :]
    offsets = np.flatnonzero((prev_bytes == SPACE) | (prev_bytes == END))
    first_word_idx = np.flatnonzero(take_unchecked(prev_bytes, offsets) == END)
    return WordIndex(
        stream,
        offsets,
        first_word_idx,
        *_deduplicate_words(stream, offsets, first_word_idx[:-1]),
    )


def find_repeats(stream: np.ndarray) -> Repeats:
    """Deduplicate the n-grams in a `byte_stream` containing at least one text."""
    return find_repeats_from_words(index_words(stream))


def find_repeats_from_words(words: WordIndex) -> Repeats:
    """Like `find_repeats`, but reuse an existing word index."""
    stream = words.stream
    body = words.stream[HISTORY_BYTES:]
    first_word_idx = words.firsts
    boundary_ids, boundary_sizes, boundary_ngrams, boundary_positions = (
        _index_boundaries(stream, words.offsets)
    )
    suffix_ids, suffix_sizes, suffix_ngrams, suffix_positions = _index_suffixes(
        stream, words.numbers, words.starts, words.lengths
    )

    context_groups = (boundary_positions, _WIDEST_CROSS_WORD_INDEX), (
        suffix_positions,
        _WIDEST_IN_WORD_INDEX,
    )
    masked_histories = [
        mask_history(histories(stream)[chunk], context_idx)
        for positions, context_idx in context_groups
        for chunk in in_pieces(positions)
    ]
    pieces = RaggedArray(
        np.append(boundary_ngrams, suffix_ngrams + len(boundary_positions)),
        np.hstack([0, boundary_sizes, suffix_sizes]).cumsum(),
    )
    texts = RaggedArray(
        np.column_stack([boundary_ids, suffix_ids + len(boundary_sizes)]).ravel(),
        2 * first_word_idx,
    )
    return Repeats(
        np.hstack(masked_histories),
        take_unchecked(body, np.append(boundary_positions, suffix_positions)),
        pieces,
        texts,
    )


def in_pieces(values: np.ndarray) -> list[np.ndarray]:
    """Split `values` into chunks of at most NGRAMS_PER_PIECE elements."""
    return np.split(values, range(NGRAMS_PER_PIECE, len(values), NGRAMS_PER_PIECE))


def distinct(keys: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode (64-bit key, small tag) pairs, returning zero-based codes and one input index per code.

    All pairs are inserted into a hash table at once. Those that collide with a different pair are rehashed and retried.
    """
    representatives = None
    pending = None
    hashes = keys.view(np.uint64) * HASH_MULTIPLIER
    hashes += tags.view(f"u{tags.itemsize}")
    while representatives is None or len(pending):
        n_bits = max(len(keys).bit_length(), 1)
        hashes ^= hashes >> 32
        hashes *= HASH_MULTIPLIER
        slots = (hashes >> 64 - n_bits).view(np.int64)
        table = np.empty(1 << n_bits, np.int32)
        table[slots] = np.arange(len(keys), dtype=np.int32)
        slots[:] = take_unchecked(table, slots)
        collisions = np.flatnonzero(
            (take_unchecked(keys, slots) != keys)
            | (take_unchecked(tags, slots) != tags)
        )
        if representatives is None:
            representatives, pending = slots, collisions
        else:
            representatives[pending], pending = pending.take(slots), pending.take(
                collisions
            )
        keys = keys.take(collisions)
        tags = tags.take(collisions)
        hashes = hashes.take(collisions)
    unique_idx = np.flatnonzero(representatives == np.arange(len(representatives)))
    codes = np.empty(len(representatives), np.int32)
    codes[unique_idx] = np.arange(len(unique_idx), dtype=np.int32)
    return take_unchecked(codes, representatives), unique_idx


def _make_take_fn(values: pa.Array) -> Callable[[np.ndarray], pa.Array]:
    """Return a `values.take` that uses binary views if Arrow can address the data. They are faster to take and copy."""
    if values.nbytes >= 1 << 31:
        return values.take
    _, view_buffer, *data = values.cast(pa.binary_view()).buffers()
    views, data = np.frombuffer(view_buffer, "V16", len(values)), [
        buffer for buffer in data if buffer is not None
    ]
    return lambda indices: pa.Array.from_buffers(
        pa.binary_view(),
        len(indices),
        [None, pa.py_buffer(take_unchecked(views, indices)), *data],
    )


def _index_boundaries(
    stream: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each word's boundary id, the boundary sizes, their bytes' n-gram ids and one position per n-gram."""
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _BOUNDARY_BYTES).astype(np.uint8)
    with_history = _sliding_int64_view(stream, "<u8")[
        HISTORY_BYTES - _CROSS_WORD_ORDER :
    ][starts]
    with_history <<= 8 * (HISTORY_BYTES - _CROSS_WORD_ORDER - sizes)
    boundary_ids, unique_idx = distinct(with_history, sizes)
    sizes = take_unchecked(sizes, unique_idx).astype(np.int64)
    positions = concat_ranges(take_unchecked(starts, unique_idx), sizes)
    ngram_ids, unique_idx = distinct(
        histories(stream)[positions] >> 8 * (HISTORY_BYTES - _CROSS_WORD_ORDER),
        take_unchecked(stream[HISTORY_BYTES:], positions),
    )
    return boundary_ids, sizes, ngram_ids, take_unchecked(positions, unique_idx)


def _deduplicate_words(
    stream: np.ndarray, offsets: np.ndarray, first_word_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return an id for each word delimited by `offsets`, and the start and length of one occurrence per id.

    Only equal words share an id. They are compared eight bytes at a time, which is faster than hashing strings.
    The first word of a text follows END rather than SPACE, so it can share an id only with other first words.
    """
    windows = _sliding_int64_view(stream, "<u8")[HISTORY_BYTES:]
    starts = offsets[:-1]
    lengths = np.diff(offsets)

    def refine_ids(
        prefix_ids: np.ndarray, positions: np.ndarray, n_remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # A size of 9 distinguishes a word that continues from one that ends in this window.
        sizes = np.minimum(n_remaining, 9).astype(np.uint8)
        keys = windows[positions]
        keys <<= 8 * (8 - sizes + (sizes > 8))
        return distinct(keys, prefix_ids << 4 | sizes)

    is_first = np.zeros(len(starts), np.uint8)
    is_first[first_word_idx] = 1
    word_ids, unique_idx = refine_ids(is_first, starts, lengths)
    word_ids = word_ids.astype(np.int64)
    pending = np.flatnonzero(lengths > 8)
    n_compared = 8
    while len(pending):
        n_remaining = take_unchecked(lengths, pending) - n_compared
        if n_compared < _COMPARED_BYTES:
            codes, representatives = refine_ids(
                take_unchecked(word_ids, pending),
                take_unchecked(starts, pending) + n_compared,
                n_remaining,
            )
        else:
            codes = representatives = np.arange(len(pending))
            n_remaining[:] = 0
        word_ids[pending] = np.add(codes, len(unique_idx), dtype=np.int64)
        unique_idx = np.append(unique_idx, take_unchecked(pending, representatives))
        pending = pending[n_remaining > 8]
        n_compared = n_compared + 8
    # Drop ids that only represent a prefix of longer words.
    is_used = take_unchecked(word_ids, unique_idx) == np.arange(len(unique_idx))
    return (
        take_unchecked(np.cumsum(is_used) - 1, word_ids),
        take_unchecked(starts, unique_idx[is_used]),
        take_unchecked(lengths, unique_idx[is_used]),
    )


def _index_suffixes(
    stream: np.ndarray, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Like `_index_boundaries`, for suffixes. Sorted words form a trie in which common prefixes share n-gram ids."""
    # The SPACE or END before a word is part of its contexts, so include it in the prefix.
    order = np.argsort(
        prefixes := _sliding_int64_view(stream, ">u8")[HISTORY_BYTES - 1 :][
            starts
        ].astype(np.uint64)
    )
    prefixes, starts, sizes = (
        take_unchecked(array, order)
        for array in (prefixes, starts, np.maximum(lengths - _BOUNDARY_BYTES, 0))
    )
    n_equal = HISTORY_BYTES - np.searchsorted(
        _BYTE_PLACE_VALUES, prefixes[1:] ^ prefixes[:-1], "right"
    )
    n_shared = np.append(0, n_equal - 1 - _BOUNDARY_BYTES).clip(0, sizes)

    ngram_offsets = np.cumsum(sizes - n_shared) - sizes
    byte_offsets = np.cumsum(sizes) - sizes
    ngram_ids = concat_ranges(
        ngram_offsets.astype(np.int32), sizes.astype(np.int32), np.int32
    )
    for depth in range(n_shared.max()):
        shared_idx = np.flatnonzero(is_shared := n_shared > depth)
        source_idx = take_unchecked(
            np.flatnonzero(~is_shared), shared_idx - np.arange(1, len(shared_idx) + 1)
        )
        ngram_ids[take_unchecked(byte_offsets, shared_idx) + depth] = (
            take_unchecked(ngram_offsets, source_idx) + depth
        )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return (
        take_unchecked(ranks, word_ids),
        sizes,
        ngram_ids,
        concat_ranges(starts + _BOUNDARY_BYTES + n_shared, sizes - n_shared),
    )


def _sliding_int64_view(stream: np.ndarray, dtype: str) -> np.ndarray:
    """Return the eight bytes starting at each position as a 64-bit integer."""
    return np.ndarray(
        len(stream), dtype, np.append(stream, stream[:HISTORY_BYTES]), strides=1
    )
