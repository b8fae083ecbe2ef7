"""Executor-side near-duplicate detection: text sketching and pairwise comparison within tiles.

A tile is a bounded set of documents. ``LEFT`` documents are compared with ``RIGHT`` documents, and
``BOTH`` documents are compared with each other. Pairs are only materialized inside the task.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from revspine.llm import hyperminhash
from revspine.llm.arrays import (
    counts_to_offsets,
    rebatch_by_size,
    expand_group_indices,
    find_run_offsets,
    rebatch_by_key,
)
from revspine.llm.words import HashedWindows, split_words, hash_windows

LEFT, RIGHT, BOTH = range(3)

# Sentinel band value: compare every pair, regardless of which LSH band it first matches in.
ANY_BAND = -1

# Skip the exact check when a pair's estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5

_CHUNK_BYTES = 1 << 20
_PAIRS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class Similarity:
    """Match texts whose word shingle sets have a Jaccard similarity of at least ``threshold``."""

    shingle_words: int
    threshold: Fraction
    band_width: int

    @property
    def bands(self) -> int:
        return hyperminhash.NUM_BUCKETS // self.band_width

    def shingles(self, text: bytes) -> set[bytes]:
        """Return all shingles of the ASCII-lowercased text. A text shorter than one shingle yields a single shingle."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``doc_id``, ``digest`` (for exact deduplication), ``n_shingles`` and ``registers`` for each text."""
        for chunk in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            texts = [text.lower() for text in chunk["text"].to_pylist()]
            shingles = self._hashed(texts)
            offsets = np.searchsorted(shingles.text, np.arange(len(texts) + 1))
            registers = hyperminhash.sketch(shingles.hashes, shingles.text, len(texts))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": [hashlib.sha256(text).digest() for text in texts],
                    "n_shingles": [
                        _count_distinct(shingles.hashes[start:stop])
                        for start, stop in pairwise(offsets)
                    ],
                    "registers": [row.tobytes() for row in registers],
                }
            )

    def shingle_owners(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each ``shingle`` hash per chunk with its minimum (``least``) and maximum (``greatest``) document ID."""
        for chunk in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            shingles = self._hashed(
                [text.lower() for text in chunk["text"].to_pylist()]
            )
            occurrences = pa.table(
                {
                    "shingle": shingles.hashes.view(np.int64),
                    "id": chunk["doc_id"].take(shingles.text),
                }
            )
            id_ranges = occurrences.group_by("shingle", use_threads=False).aggregate(
                [("id", "min"), ("id", "max")]
            )
            yield from id_ranges.rename_columns(
                ["shingle", "least", "greatest"]
            ).to_batches()

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep rows whose sketches indicate a candidate match within their tile."""
        for tiles in rebatch_by_key(batches, "tile"):
            has_candidate = np.zeros(len(tiles), dtype=bool)
            for left, right in self._likely_pairs(tiles):
                has_candidate[left] = has_candidate[right] = True
            yield tiles.filter(has_candidate)

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges between components, verified by exact Jaccard similarity. Skip already connected pairs."""
        for tiles in rebatch_by_key(batches, "tile"):
            tile_ids, component_ids, texts = (
                tiles[name].to_pylist() for name in ("tile", "component", "text")
            )
            parents: dict[int, int] = {}
            edges, shingle_cache, current_tile = [], {}, None
            for left_indices, right_indices in self._likely_pairs(tiles):
                for pair in zip(left_indices.tolist(), right_indices.tolist()):
                    left_root, right_root = (
                        _find_root(parents, component_ids[row]) for row in pair
                    )
                    if left_root == right_root:
                        continue
                    if tile_ids[pair[0]] != current_tile:
                        shingle_cache, current_tile = {}, tile_ids[pair[0]]
                    shingle_cache.update(
                        {
                            row: self.shingles(texts[row])
                            for row in pair
                            if row not in shingle_cache
                        }
                    )
                    if self._are_similar(*map(shingle_cache.get, pair)):
                        parents[right_root] = left_root
                        edges.append((left_root, right_root))
            yield pa.record_batch(
                list(np.array(edges, dtype=np.int64).reshape(-1, 2).T),
                ["first", "second"],
            )

    def _hashed(self, lowercase_texts: list[bytes]) -> HashedWindows:
        return hash_windows(
            split_words(pa.array(lowercase_texts)), self.shingle_words, keep_short=True
        )

    def _are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        overlap = len(left & right)
        return (
            overlap * self.threshold.denominator
            >= (len(left) + len(right) - overlap) * self.threshold.numerator
        )

    def _likely_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row pairs from different components that pass the size ratio and estimated Jaccard filters.

        A pair that matches in several bands appears in several tiles, so it is only emitted for the first such band.
        """
        component_ids, sizes, band_ids = (
            tiles[name].to_numpy() for name in ("component", "n_shingles", "band")
        )
        registers = np.frombuffer(
            b"".join(tiles["registers"].to_pylist()), hyperminhash.REGISTER_DTYPE
        )
        registers = registers.reshape(len(tiles), hyperminhash.NUM_BUCKETS)
        band_keys = np.ascontiguousarray(registers[:, : self.bands * self.band_width])
        band_keys = band_keys.view(f"S{self.band_width * registers.itemsize}")
        threshold = float(self.threshold)

        for left, right in _iter_candidate_pairs(
            tiles["tile"].to_numpy(), tiles["side"].to_numpy()
        ):
            size_ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
                sizes[left], sizes[right]
            )
            is_candidate = (component_ids[left] != component_ids[right]) & (
                size_ratio >= threshold
            )
            left = left[is_candidate]
            right = right[is_candidate]

            estimate, buckets = hyperminhash.estimate_jaccard(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            is_likely = (
                estimate
                >= threshold
                - _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / buckets)
                - 1 / buckets
            )
            left, right = left[is_likely], right[is_likely]

            should_emit = (band_ids[left] == ANY_BAND) | (
                band_ids[left] == (band_keys[left] == band_keys[right]).argmax(axis=1)
            )
            yield left[should_emit], right[should_emit]


def _iter_candidate_pairs(
    tile_ids: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate row index pairs in bounded batches. Rows must be sorted by tile and side."""
    row_indices = np.arange(len(tile_ids))
    tile_end, side_end = (
        np.repeat(runs[1:], np.diff(runs))
        for runs in (find_run_offsets(tile_ids), find_run_offsets(tile_ids, sides))
    )
    first_candidate = np.where(sides == BOTH, row_indices + 1, side_end)
    candidate_counts = tile_end - first_candidate
    for start, stop in pairwise(
        find_run_offsets(counts_to_offsets(candidate_counts)[:-1] // _PAIRS_PER_BATCH)
    ):
        row_offsets, candidate_offsets = expand_group_indices(
            candidate_counts[start:stop]
        )
        yield start + row_offsets, first_candidate[
            start + row_offsets
        ] + candidate_offsets


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _count_distinct(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return len(sorted_hashes) - int(
        np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    )
