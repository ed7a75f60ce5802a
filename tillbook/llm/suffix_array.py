"""Suffix array (SA-IS) and permuted LCP array construction for a single shard.

Implements Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting", and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array"
(both 2009), vectorized with NumPy over contiguous ranges of the array.
"""

import numpy as np

from tillbook.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

_EMPTY = -1
# Batches below the minimum use a scalar loop; batches above the maximum don't fit the CPU cache.
_FEW_SLOTS, _MANY_SLOTS = 128, 16_384


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence of small non-negative integers.

    A suffix is *S-type* if it sorts before the next suffix and *L-type* otherwise. An *LMS*
    (leftmost S-type) suffix is an S-type suffix preceded by an L-type one. The first induced sort
    orders the LMS substrings. If they are not all distinct, the sequence of their ranks, at most
    half as long, is sorted recursively. A second induced sort from the sorted LMS suffixes then
    orders the remaining suffixes.
    """
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type, lms_positions)
    order = buckets.induce(lms_positions[text[lms_positions].argsort(kind="stable")])
    if len(lms_positions) < 2:
        return order
    order = np.cumsum(is_lms, dtype=np.int32).take(order[is_lms.take(order)]) - 1
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks.max() < len(ranks) - 1:
        order = build_suffix_array(ranks)
    return buckets.induce(lms_positions.take(order))


def compute_permuted_lcp(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its suffix array predecessor, in text order.

    If the bytes preceding both suffixes are equal, the value is reducible: it is one less than at
    the previous position. Only irreducible positions are compared, eight bytes at a time.
    """
    text = np.frombuffer(data, np.uint8)
    words = sliding_uint64(data)
    phi = np.empty(len(text), np.int32)
    phi[suffix_array] = np.append(len(text), suffix_array[:-1])
    is_reducible = (phi > 0) & (phi < len(text)) & (text[phi - 1] == np.roll(text, 1))
    is_reducible[:1] = False

    match_ends = np.zeros(len(text), np.int32)
    active = np.flatnonzero(~is_reducible)
    pos, prev_pos = active, phi[active]
    while len(active):
        diff_bits = words[pos] ^ words[prev_pos]
        n_equal = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        n_equal = np.minimum(n_equal, len(text) - np.maximum(pos, prev_pos))
        match_ends[active] = pos + n_equal
        full_match = n_equal == 8
        active = active[full_match]
        pos = pos[full_match] + 8
        prev_pos = prev_pos[full_match] + 8
    return np.maximum.accumulate(match_ends) - np.arange(len(text), dtype=np.int32)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes its last position's type."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    starts, ends = find_true_runs(text[:-1] == text[1:])
    is_s_type[concat_ranges(starts, ends - starts)] = np.repeat(
        is_s_type[ends], ends - starts
    )
    return is_s_type


class _Buckets:
    """SA-IS bucket layout: one bucket per first symbol, with L-type suffixes before S-type."""

    def __init__(
        self, text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
    ):
        symbols = text.astype(np.int16 if text.max() < 2**15 else np.int32)
        counts = np.bincount(
            2 * text.astype(np.intp) + is_s_type, minlength=2 * int(text.max()) + 2
        )
        n_l_type = counts[::2]
        n_lms = np.bincount(text[lms_positions], minlength=len(counts) // 2)
        is_l_bucket = np.arange(len(counts)) % 2 == 0
        self._last_symbol = text[-1]
        self._takes_larger = np.repeat(is_l_bucket, counts)
        self._takes_seed = np.repeat(
            ~is_l_bucket, np.column_stack([n_l_type, n_lms]).ravel()
        )
        self._heads = lengths_to_offsets(n_l_type + n_lms)[:-1]
        self._tails = len(text) - np.cumsum(counts)[1::2]
        # _EMPTY has all bits set, so each OR keeps the preceding symbol for one suffix type only.
        sentinel = symbols.dtype.type(_EMPTY)
        s_type_mask = -is_s_type[:-1].astype(symbols.dtype)
        self._larger_before = np.append(sentinel, symbols[:-1] | s_type_mask)
        self._smaller_before = np.append(sentinel, symbols[:-1] | ~s_type_mask)

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce L-type suffixes from the LMS suffixes in a forward pass, then S-type backward."""
        n = len(self._takes_larger)
        forward_slots = np.full(len(self._takes_seed), _EMPTY, np.int32)
        heads = self._heads.copy()
        forward_slots[self._takes_seed] = lms_suffixes
        forward_slots[heads[self._last_symbol]] = n - 1
        heads[self._last_symbol] += 1
        _induce_sort(forward_slots, heads, self._larger_before)

        backward_slots = np.full(n, _EMPTY, np.int32)
        backward_slots[::-1][self._takes_larger] = forward_slots[~self._takes_seed]
        _induce_sort(backward_slots, self._tails.copy(), self._smaller_before)
        return backward_slots[::-1]


def _induce_sort(
    slots: np.ndarray, next_free: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan the slots in order, writing each ``suffix - 1`` to the next free slot of its bucket.

    All entries before the next empty slot are final, so they can be processed as one batch.
    """
    slots_view, next_free_view, buckets_view = map(
        memoryview, (slots, next_free, prev_buckets)
    )
    indices = np.arange(_MANY_SLOTS)
    cursor, window_size = 0, _MANY_SLOTS
    while cursor < len(slots):
        batch = slots[cursor : cursor + window_size]
        if batch[min_index := batch.argmin()] == _EMPTY:
            batch = batch[:min_index]
        window_size = min(2 * len(batch) + 4 * _FEW_SLOTS, _MANY_SLOTS)
        if len(batch) < _FEW_SLOTS:
            for suffix in slots_view[cursor : cursor + _FEW_SLOTS]:
                if (bucket := buckets_view[suffix]) >= 0:
                    slots_view[slot := next_free_view[bucket]] = suffix - 1
                    next_free_view[bucket] = slot + 1
            cursor += _FEW_SLOTS
            continue
        buckets = prev_buckets.take(batch)
        valid_indices = (buckets >= 0).nonzero()[0]
        order = valid_indices[buckets[valid_indices].argsort(kind="stable")]
        buckets = buckets[order].astype(np.intp)
        offsets = indices[: len(buckets)].copy()
        offsets[1:] -= np.maximum.accumulate(
            offsets[1:] * (buckets[1:] != buckets[:-1])
        )
        slots[next_free[buckets] + offsets] = batch[order] - 1
        np.add.at(next_free, buckets, 1)
        cursor += len(batch)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS substrings, given their sorted order.

    Adjacent substrings of equal length are compared eight bytes at a time. The last substring is
    always unique.
    """
    words = sliding_uint64(text.tobytes())
    starts = lms_positions.take(order) * text.itemsize
    n_bytes = np.append(np.diff(lms_positions) + 1, 0).take(order) * text.itemsize
    is_new_rank = np.ones(len(order), bool)
    candidates = np.flatnonzero(n_bytes[1:] == n_bytes[:-1])
    offset = 0
    while len(candidates):
        diff_bits = (
            words[starts[candidates] + offset] ^ words[starts[candidates + 1] + offset]
        )
        remaining = n_bytes[candidates] - offset
        is_equal = diff_bits << (8 * np.maximum(8 - remaining, 0)).view(np.uint64) == 0
        is_new_rank[candidates + 1] = ~is_equal
        candidates = candidates[is_equal & (remaining > 8)]
        offset = offset + 8
    ranks = np.empty(len(order), np.min_scalar_type(np.count_nonzero(is_new_rank)))
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks
