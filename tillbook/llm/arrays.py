"""Small NumPy kernels for hashing and indexing."""

import numpy as np

# The 64-bit golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each seed gives a different pseudo-random bijection."""
    mixed = values + np.uint64(GOLDEN_RATIO_64 * (seed + 1) % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * _FIRST
    mixed = (mixed ^ (mixed >> 27)) * _SECOND
    return mixed ^ (mixed >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end of ``data``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` bytes. Requires ``width >= 8``."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    hashes = sliding_uint64(data)[: len(data) - 7] * _FIRST
    hashes ^= hashes >> 29
    current_width = 8
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * pow(GOLDEN_RATIO_64, current_width, 2**64) + hashes[step:]
        )
        current_width += step
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
