from collections import Counter

import hypothesis
import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatloom.llm.bit_contexts import HISTORY_BYTES, byte_stream
from seatloom.llm.count_blocks import KEY_PREFIX_SHIFT, sum_counts
from seatloom.llm.repeats import index_words

# Synthetic texts whose words differ only in their suffix, length or NUL bytes.
SIMILAR_TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a", "b", "\0", "a" * 7, "a" * 8, "a" * 56, " ", " "])
    ).map("".join),
    min_size=1,
)


@given(SIMILAR_TEXTS)
@hypothesis.settings(deadline=None, max_examples=300)
def test_word_ids_never_collide_and_short_words_are_deduplicated(texts):
    stream, n_bytes = byte_stream(pa.array(texts))
    word_index = index_words(stream)
    data = stream[HISTORY_BYTES - 1 :].tobytes()
    # Each word's bytes include the delimiter (space or text boundary) on both sides.
    word_bytes = [
        data[start : start + length + 1]
        for start, length in zip(word_index.starts, word_index.lengths)
    ]
    expected = [
        data[start : stop + 1]
        for start, stop in zip(word_index.offsets, word_index.offsets[1:])
    ]
    assert [word_bytes[word_id] for word_id in word_index.numbers] == expected
    assert all(
        count == 1 for word, count in Counter(word_bytes).items() if len(word) <= 64
    )
    assert len({*word_index.numbers}) == len(word_bytes) and np.array_equal(
        word_index.n_bytes(), n_bytes
    )


def test_sums_are_exact_and_key_prefixes_stay_colocated_across_flushes(spark):
    n_keys, n_prefixes = 1_200_000, 1_000

    def count_batch(batch):
        key_ids = batch["id"].to_numpy() % n_keys
        keys = (key_ids % n_prefixes << KEY_PREFIX_SHIFT | key_ids).astype(np.uint64)
        yield keys, (key_ids % 3).astype(np.uint16), key_ids + 1

    def summarize_blocks(blocks):
        for keys, tags, counts in blocks:
            key_ids = keys.astype(np.uint32)
            n_correct = np.count_nonzero(
                (tags == key_ids % 3) & (counts == 2 * (key_ids + 1))
            )
            metrics = len(keys), n_correct, len(np.unique(keys >> KEY_PREFIX_SHIFT))
            yield pa.record_batch(
                [[int(metric)] for metric in metrics], ["n", "n_right", "n_families"]
            )

    aggregated_counts = sum_counts(
        spark.range(2 * n_keys, numPartitions=1), count_batch, n_shards=3
    )
    block_stats_df = aggregated_counts.map(
        summarize_blocks, "n long, n_right long, n_families long"
    )
    *totals, max_block_size = block_stats_df.agg(
        *map(F.sum, block_stats_df.columns), F.max("n")
    ).first()
    assert totals == [n_keys, n_keys, n_prefixes] and max_block_size < n_keys / 30
