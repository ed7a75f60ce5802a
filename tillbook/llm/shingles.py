"""Word shingles and global rarest-first shingle orderings for prefix filtering.

Each ordering counts all shingles in the corpus in its own table of hashed counters, then sorts by
count and breaks ties by hash. The tables have a fixed size, so they can be broadcast. Hash
collisions make an ordering approximate, which slows a prefix filter but never changes its results,
and each ordering has different collisions.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tillbook.llm.arrays import GOLDEN_RATIO_64, mix
from tillbook.llm.tasks import ship_package, split_batches, values

_STRIPE_SIZE = 4096
_STRIPES_SCHEMA = "stripe long, counts binary"
_HASH_BITS = 48


def shingles(text: bytes, n_words: int) -> set[tuple[bytes, ...]]:
    """Return distinct ASCII-lowercased shingles of ``n_words`` words; shorter text yields one."""
    words = text.lower().split()
    return set(zip(*(words[n:] for n in range(min(n_words, len(words)))), strict=False))


def shingle_hashes(text: bytes, n_words: int) -> np.ndarray:
    """Return the text's ``shingles`` as sorted, deduplicated 64-bit hashes."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = word_hashes
    for n in range(1, min(n_words, len(words))):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[n:]
    hashes.sort()
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


class ShingleOrders:
    """``n_orders`` rarest-first orderings, computed from ``texts`` and broadcast to executors."""

    def __init__(
        self, texts: DataFrame, n_words: int, n_orders: int, counter_bits: int
    ):
        counts = _count_shingles(texts, n_words, (n_orders, 1 << counter_bits))
        excess_counts = counts - counts.min(axis=1, keepdims=True)
        # Quantize to the upper half of a float32: a monotonic 15-bit value, most precise near zero.
        quantized_counts = (
            excess_counts.astype(np.float32).view(np.uint32) >> 16
        ).astype(np.uint16)
        self._levels = texts.sparkSession.sparkContext.broadcast(quantized_counts)

    def prefix(self, hashes: np.ndarray, order: int, length: int) -> np.ndarray:
        """Return the ascending sort keys of the first ``length`` shingles in the given ordering."""
        count_table = self._levels.value[order]
        mixed_hashes = mix(hashes, order)
        quantized_counts = count_table[
            _counter_index(mixed_hashes, len(count_table))
        ].astype(np.int64)
        keys = quantized_counts << _HASH_BITS | (
            mixed_hashes >> (64 - _HASH_BITS)
        ).view(np.int64)
        keys.sort()
        return keys[:length]


def _counter_index(mixed_hashes: np.ndarray, n_counters: int) -> np.ndarray:
    return (mixed_hashes & (n_counters - 1)).view(np.int64)


def _count_shingles(
    texts: DataFrame, n_words: int, shape: tuple[int, int]
) -> np.ndarray:
    """Count shingles per partition, then sum the partial count tables in parallel by stripe."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = None
        for batch in split_batches(batches):
            tables = np.zeros(shape, np.uint32) if tables is None else tables
            hashes = np.concatenate(
                [shingle_hashes(text, n_words) for (text,) in values(batch)]
            )
            for order, table in enumerate(tables):
                np.add.at(
                    table, _counter_index(mix(hashes, order), len(table)), np.uint32(1)
                )
        if tables is not None:
            flat_counts = tables.ravel()
            yield _stripes_to_batch(
                {
                    n: flat_counts[n : n + _STRIPE_SIZE]
                    for n in range(0, len(flat_counts), _STRIPE_SIZE)
                }
            )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in split_batches(batches):
            for stripe, counts in values(batch):
                totals[stripe] = totals.get(stripe, 0) + _decompress_counts(counts)
        if totals:
            yield _stripes_to_batch(totals)

    ship_package(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(count_partition, _STRIPES_SCHEMA)
    flat_counts = np.zeros(shape[0] * shape[1], np.int64)
    for stripe, counts in (
        partial_counts.repartition("stripe")
        .mapInArrow(sum_stripes, _STRIPES_SCHEMA)
        .collect()
    ):
        flat_counts[stripe : stripe + _STRIPE_SIZE] = _decompress_counts(counts)
    return flat_counts.reshape(shape)


def _stripes_to_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {"stripe": list(stripes), "counts": [*map(_compress_counts, stripes.values())]}
    )


def _compress_counts(counts: np.ndarray) -> bytes:
    byte_width = np.min_scalar_type(counts.max()).itemsize
    return bytes([byte_width]) + zlib.compress(counts.astype(f"<u{byte_width}"), 1)


def _decompress_counts(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts[1:]), f"<u{counts[0]}").astype(np.int64)
