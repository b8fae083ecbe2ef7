"""Vectorized hashing of words and word windows, without allocating a Python object per word."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from revspine.llm.arrays import (
    counts_to_offsets,
    expand_group_indices,
    get_lengths,
    mix64,
)

# A word is a run of anything but ASCII whitespace, defined as a Spark regex and as a per-byte lookup table.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_WHITESPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))

# 2**64 divided by the golden ratio. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


class HashedWords(NamedTuple):
    """The 64-bit hashes of all words; those of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


class HashedWindows(NamedTuple):
    """Windows of consecutive words (n-grams), each with its hash, text index and starting word position."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray


def split_words(
    texts: pa.Array,
    word_byte_mask: bytes = NON_WHITESPACE_MASK,
    prefix_lengths: Sequence[int] = (),
) -> HashedWords:
    """Tokenize non-null texts into runs of the bytes flagged in ``word_byte_mask`` and hash each word.

    Each word is followed by one prefix per entry in ``prefix_lengths``, truncated to that many bytes.
    """
    data = b" ".join([b"", *texts.cast(pa.binary()).to_pylist(), b" " * 8])
    is_word_byte = np.frombuffer(data.translate(word_byte_mask), dtype=bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    if prefix_lengths:
        starts = starts.repeat(1 + len(prefix_lengths))
        lengths = np.column_stack(
            (lengths, np.minimum.outer(lengths, prefix_lengths))
        ).ravel()
    return HashedWords(
        _hash_spans(data, starts, lengths),
        np.searchsorted(starts, counts_to_offsets(get_lengths(texts) + 1)),
    )


def hash_windows(
    words: HashedWords, window_size: int, keep_short: bool = False
) -> HashedWindows:
    """Hash each sliding window of ``window_size`` words. With ``keep_short``, a shorter non-empty text is one window."""
    word_counts = np.diff(words.bounds)
    window_sizes = (
        np.clip(word_counts, 1, window_size)
        if keep_short
        else np.full(len(word_counts), window_size)
    )
    text_idx, start = expand_group_indices(
        np.maximum(word_counts - window_sizes + 1, 0)
    )
    first_idx = words.bounds[text_idx] + start

    prefix_sums = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
    np.cumsum(
        words.hashes * _powers(_HASH_BASE, len(words.hashes)), out=prefix_sums[1:]
    )
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(words.hashes))[first_idx]
    return HashedWindows(
        mix64(
            (prefix_sums[first_idx + window_sizes[text_idx]] - prefix_sums[first_idx])
            * inverse_powers
        ),
        text_idx,
        start,
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks; most words fit in the first chunk."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_BASE
    )

    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
    word_idx, chunk_idx = expand_group_indices(extra_chunk_counts)
    word_idx = long_word_idx[word_idx]
    byte_offsets = 8 * (chunk_idx + 1)
    chunks = (
        uint64_view[starts[word_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    hashes[long_word_idx] += np.add.reduceat(
        mix64(mix64(chunks) + byte_offsets.astype(np.uint64) * _HASH_BASE),
        counts_to_offsets(extra_chunk_counts)[:-1],
    )
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, dtype=np.uint64))
