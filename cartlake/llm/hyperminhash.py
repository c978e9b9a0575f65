"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with each minimum stored as a 16-bit floating-point number.

Each shingle is assigned to a bucket by its hash. A bucket's register encodes its minimum hash as the number of leading
zeros and the ten bits after the first set bit. Zero marks an empty bucket.
"""

from __future__ import annotations

import numpy as np

from cartlake.llm.ragged import Ragged, find_run_starts
from cartlake.llm.words import mix64

BUCKET_BITS, MANTISSA_BITS = 8, 10
NUM_BUCKETS = 2**BUCKET_BITS

# LSH false negative rate: the probability that a pair exactly at the similarity threshold shares no band.
MISS_PROBABILITY = 1e-6

_VALUE_BITS = 52

# Fixed pseudorandom probe order for each bucket, used to find a non-empty bucket to copy from.
_DENSIFICATION_ORDER = np.uint8(
    mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(NUM_BUCKETS, -1)
    .argsort(axis=0)
)


def compute_sketches(hash_sets: Ragged) -> np.ndarray:
    """Compute one row of registers for each set of 64-bit hashes. Each set must be sorted."""
    hashes = hash_sets.values.view(np.uint64)
    register_indices = np.repeat(
        np.arange(len(hash_sets)) * NUM_BUCKETS, hash_sets.sizes
    ) + (hashes >> 64 - BUCKET_BITS).view(np.int64)
    min_indices = find_run_starts(register_indices)
    fraction, exponent = np.frexp(
        (hashes[min_indices] << BUCKET_BITS >> 64 - _VALUE_BITS | 1).astype(float)
    )
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(int)
    registers = np.zeros((len(hash_sets), NUM_BUCKETS), np.uint16)
    registers.flat[register_indices[min_indices]] = (
        _VALUE_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_width(threshold: float) -> int:
    """Return the largest number of registers per band whose false negative rate is within ``MISS_PROBABILITY``."""
    valid_widths = (
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= MISS_PROBABILITY
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of ``width`` registers in each sketch to an LSH key."""
    num_bands = NUM_BUCKETS // width
    banded = _densify(registers)[:, : num_bands * width].reshape(
        len(registers), num_bands, width
    )
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for column in range(width):
        keys = mix64(keys ^ banded[:, :, column])
    return keys.view(np.int64)


def leading_zero_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return the probability distribution of a register's leading-zero count for each set size."""
    survival_probs = np.exp(
        -set_sizes[:, None] / NUM_BUCKETS * 0.5 ** np.arange(_VALUE_BITS + 1)
    )
    return np.diff(survival_probs, axis=1)


def estimate_jaccard(
    registers: np.ndarray,
    leading_zero_probs: np.ndarray,
    query_index: int,
    candidate_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query sketch's estimated Jaccard similarity to each candidate, and the number of buckets compared.

    Different minima can round to the same register value. The expected number of these collisions, computed from the
    sketches' ``leading_zero_probabilities``, is subtracted from the match count.
    """
    query = registers[query_index]
    candidates = registers[candidate_indices]
    num_matches = ((candidates == query) & (query != 0)).sum(axis=1)
    num_nonempty = np.maximum(((candidates | query) != 0).sum(axis=1), 1)
    expected_collisions = (
        NUM_BUCKETS
        * (leading_zero_probs[candidate_indices] @ leading_zero_probs[query_index])
        / 2**MANTISSA_BITS
    )
    return (num_matches - expected_collisions) / (
        num_nonempty - expected_collisions
    ), num_nonempty


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from others (Shrivastava, 2017) so short texts don't collide in a band on one shared shingle."""
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        dense[rows, buckets] = fill_values = registers[rows, source_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense
