"""HyperMinHash sketches (Yu and Weber, 2017), vectorised over many sets.

An element's hash determines its bucket. A 16-bit register stores each bucket's minimum hash as a
small floating-point number: the count of leading zeros and the ten bits after the first set bit.
The probability that two sets match in a register is roughly their Jaccard similarity. Registers
also occasionally collide by chance, and the estimate corrects for this.

Small sets leave buckets empty, which would cause false matches between them. Sketches are therefore
densified: an empty bucket copies the register of the first non-empty bucket in its own fixed random
probe order. Densified registers are flagged. They are used for banding but excluded from estimates.
"""

import math

import numpy as np

from revspine.llm.arrays import mix64

_BUCKET_BITS = 7
NUM_BUCKETS = 1 << _BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

# Register layout, high to low bits: densified flag, five bits for leading zeros + 1, mantissa. 0 means empty.
_DENSIFIED_FLAG = 1 << 15
_MANTISSA_BITS = 10
_MAX_ZEROS = 30


def sketch(hashes: np.ndarray, set_indices: np.ndarray, num_sets: int) -> np.ndarray:
    """Build one row of registers per set from each element's 64-bit hash and set index."""
    min_hashes = np.ones(num_sets * NUM_BUCKETS)
    bucket = (hashes & (NUM_BUCKETS - 1)).astype(np.int64)
    np.minimum.at(
        min_hashes,
        set_indices * NUM_BUCKETS + bucket,
        (hashes >> 11).astype(np.int64) * 2.0**-53,
    )

    fraction, exponent = np.frexp(np.maximum(min_hashes, 2.0 ** -(_MAX_ZEROS + 1)))
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    registers = ((1 - exponent) << _MANTISSA_BITS | mantissa).astype(REGISTER_DTYPE)
    return _densify_registers(registers.reshape(num_sets, NUM_BUCKETS))


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of each pair of non-empty sets and the number of buckets used."""
    is_filled = left < _DENSIFIED_FLAG
    num_filled = np.count_nonzero(is_filled | (right < _DENSIFIED_FLAG), axis=1)
    num_matches = np.count_nonzero(is_filled & (left == right), axis=1)
    return (
        num_matches - expected_collisions(left_sizes, right_sizes)
    ) / num_filled, num_filled


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    With ``a`` elements per bucket, the minimum hash ``x`` has density ``a * exp(-a * x)``, and one register
    value covers a width proportional to ``x``. This integrates the product of both densities and that width.
    """
    a = left_sizes / NUM_BUCKETS
    b = right_sizes / NUM_BUCKETS
    relative_width = 2.0**-_MANTISSA_BITS / (2 * math.log(2))
    return (
        NUM_BUCKETS
        * relative_width
        * a
        * b
        * (1 - np.exp(-a - b) * (1 + a + b))
        / (a + b) ** 2
    )


def band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the most registers per LSH band that keep false negatives at ``similarity`` within ``max_miss_rate``."""
    widths = range(1, NUM_BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (NUM_BUCKETS // width) <= max_miss_rate
        ),
        default=1,
    )


def _densify_registers(registers: np.ndarray) -> np.ndarray:
    probe_order = (
        mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64))
        .reshape(NUM_BUCKETS, NUM_BUCKETS)
        .argsort(axis=0)
    )
    densified = registers.copy()
    row, bucket = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in probe_order:
        candidates = registers[row, source_buckets[bucket]]
        densified[row, bucket] = candidates | _DENSIFIED_FLAG
        row = row[candidates == 0]
        bucket = bucket[candidates == 0]
    return densified
