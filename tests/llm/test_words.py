"""Tests for the shared tokenization, window hashing and rebatching helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from revspine.llm.arrays import rebatch_by_size, rebatch_by_key
from revspine.llm.words import split_words, hash_windows

TEXTS = st.lists(
    st.lists(st.sampled_from([*"abé\0 \n\x0b", "12345678"])).map("".join), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_window_hashes_are_equal_iff_words_are_equal(texts, width, keep_short):
    expected = {}
    for text_index, words in enumerate(text.encode().split() for text in texts):
        num_windows = max(len(words) - width + 1, keep_short and bool(words))
        expected |= {
            (text_index, start): tuple(words[start : start + width])
            for start in range(num_windows)
        }

    hashes, text_indices, starts = hash_windows(
        split_words(pa.array(["skipped", *texts]).slice(1)), width, keep_short
    )
    assert list(zip(text_indices, starts)) == list(expected)
    assert (
        len(set(zip(hashes, expected.values())))
        == len(set(hashes))
        == len(set(expected.values()))
    )


def test_rebatch_by_size_preserves_rows_in_order_and_exceeds_limit_by_at_most_one_row():
    texts = ["x" * size for size in (0, 10, 5_000, 300, 300, 300, 300, 1)] + [None] * 40
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())})
        for chunk in (texts[:4], [], texts[4:])
    ]
    chunks = [
        batch["text"].to_pylist() for batch in rebatch_by_size(batches, "text", 1_000)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) <= 16 and len("".join(filter(None, chunk[:-1]))) < 1_000
        for chunk in chunks
    )


def test_rebatch_by_key_does_not_split_groups_across_batches():
    batches = [
        pa.record_batch({"key": np.array(keys, dtype=np.int64)})
        for keys in ([1, 2], [2], [], [2, 3, 4], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 3],
        [4, 4],
    ]
