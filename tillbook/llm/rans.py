"""Static range asymmetric numeral system (rANS; Duda, 2013) codec for blocks of token ids.

A block's ids are interleaved round-robin across *lanes*. Each lane has a 64-bit state, and all
lanes share one stream of 32-bit words (Giesen, "Interleaved entropy coders", 2014), so each
vectorized step codes one id per lane. Every ``CHECKPOINT_STEPS`` steps, a checkpoint stores the
states, the stream offset and the checksum of the ids that follow. Decoding can start at any
checkpoint.

Binary layout (little-endian): header, checkpoints, words.
"""

import struct
import zlib

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.tokens import TOKEN_ID_DTYPE

SCALE_BITS = 20
MAX_LANES = 1024
CHECKPOINT_STEPS = 256

_MAGIC = b"TBR1"
# Header fields: magic bytes, frequency table checksum, id count, lane count.
_HEADER = struct.Struct("<4sIQI")
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """A block is damaged, or was coded with another frequency table."""


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Normalize per-id counts to sum to ``2**SCALE_BITS``, keeping nonzero counts at least 1."""
    is_present = counts > 0
    free_slots = (1 << SCALE_BITS) - np.count_nonzero(is_present)
    if free_slots < 0:
        raise ValueError(f"more than 2**{SCALE_BITS} different ids")
    frequencies = is_present + np.floor(counts / counts.sum() * free_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a fixed frequency table from ``scale_frequencies``."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype("<i8")
        self._below = lengths_to_offsets(frequencies)[:-1]
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=TOKEN_ID_DTYPE), frequencies
        )
        self._checksum = zlib.crc32(self._frequency)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as one block. rANS is last in, first out, so encoding runs in reverse."""
        ids = ids.astype(TOKEN_ID_DTYPE, copy=False)
        n_lanes = min(MAX_LANES, max(1, -(-len(ids) // CHECKPOINT_STEPS)))
        span_size = n_lanes * CHECKPOINT_STEPS
        checkpoints = np.zeros(-(-len(ids) // span_size), _checkpoint_dtype(n_lanes))
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.int64)
        streams = [b""] * len(checkpoints)
        for index in reversed(range(len(checkpoints))):
            span_ids = ids[index * span_size : (index + 1) * span_size]
            streams[index] = self._encode_span(span_ids, states)
            checkpoints[index] = 0, zlib.crc32(span_ids), states
        checkpoints["word"] = lengths_to_offsets(
            [len(stream) // 4 for stream in streams]
        )[:-1]
        header = _HEADER.pack(_MAGIC, self._checksum, len(ids), n_lanes)
        return b"".join([header, checkpoints.tobytes(), *streams])

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only the spans that overlap that range."""
        magic, table_checksum, n_ids, n_lanes = _HEADER.unpack_from(block)
        if (magic, table_checksum) != (_MAGIC, self._checksum):
            raise CorruptBlockError("the block was not coded with this frequency table")
        span_size = n_lanes * CHECKPOINT_STEPS
        stop = n_ids if stop is None else min(stop, n_ids)
        dtype = _checkpoint_dtype(n_lanes)
        checkpoints = np.frombuffer(block, dtype, -(-n_ids // span_size), _HEADER.size)
        words = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
        decoded_spans = [np.empty(0, TOKEN_ID_DTYPE)]
        for index in range(start // span_size, -(-stop // span_size)):
            word_offset, checksum, states = checkpoints[index]
            n_span_ids = min(span_size, n_ids - index * span_size)
            decoded_spans.append(
                self._decode_span(n_span_ids, states.copy(), words[word_offset:])
            )
            if zlib.crc32(decoded_spans[-1]) != checksum:
                raise CorruptBlockError(
                    f"the ids after checkpoint {index} fail their checksum"
                )
        return np.concatenate(decoded_spans)[start % span_size :][: stop - start]

    def _encode_span(self, ids: np.ndarray, states: np.ndarray) -> bytes:
        frequencies = self._frequency[ids]
        cumulative_freqs = self._below[ids]
        if not frequencies.all():
            raise ValueError("an id is missing from the frequency table")
        words = []
        for start in reversed(range(0, len(ids), len(states))):
            step = slice(start, start + len(states))
            frequency = frequencies[step]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - SCALE_BITS) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << SCALE_BITS) + remainder + cumulative_freqs[step]
        return np.concatenate(words[::-1]).tobytes()

    def _decode_span(
        self, n_ids: int, states: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        ids = np.empty(n_ids, TOKEN_ID_DTYPE)
        for start in range(0, n_ids, len(states)):
            state = states[: n_ids - start]
            slot = state & ((1 << SCALE_BITS) - 1)
            ids[start : start + len(state)] = symbols = self._id_of_slot[slot].astype(
                np.intp
            )
            state[:] = (
                self._frequency[symbols] * (state >> SCALE_BITS)
                + slot
                - self._below[symbols]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if len(renorm_lanes) > len(words):
                raise CorruptBlockError("the block ends early")
            state[renorm_lanes] = state[renorm_lanes] << 32 | words[: len(renorm_lanes)]
            words = words[len(renorm_lanes) :]
        return ids


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u4"), ("checksum", "<u4"), ("states", "<i8", (n_lanes,))]
    )
