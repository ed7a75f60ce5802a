"""Pack documents into training sequences of several context sizes.

Documents are hash-partitioned by id into pools of bounded size, which also randomizes their order.
Each pool is tokenized and packed in a single task, so token ids never cross the network:

1. Each document is split into full windows of the longest tier plus a remainder, which is assigned
   to the shortest tier that fits it.
2. Tiers are packed from longest to shortest using best-fit decreasing.
3. Remaining gaps in a tier's windows are filled from the shorter tiers, first with whole pieces
   and then, once none fit, by splitting one.
4. Windows with the same tier and similar attention cost are grouped into a training step, in which
   every device gets the same number of tokens and nearly the same cost.
"""

import math
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.documents import select_texts
from tillbook.llm.tasks import map_groups
from tillbook.llm.tokens import TextEncoder

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
    "offset long, tier int, step_id long, device int, copy int, ids array<int>"
)
# Per-document overhead when sizing pools. Bounds the row count of a pool of very short texts.
_ROW_BYTES = 256
# Sequence and step ids store the pool index in their high bits, shifted left by this amount.
_POOL_SHIFT = 32


@dataclass(frozen=True)
class PackingLayout:
    """Packing configuration: context sizes (each dividing the next), device count and pool size."""

    tiers: tuple[int, ...] = (256, 1024, 4096)
    n_devices: int = 8
    pool_bytes: int = 8 << 20

    def __post_init__(self):
        if min(*self.tiers, self.n_devices, self.pool_bytes) < 1 or not self.tiers:
            raise ValueError("tiers, devices and the pool size must be positive")
        if any(long <= short or long % short for short, long in pairwise(self.tiers)):
            raise ValueError("each tier must be a proper divisor of the next")

    def windows_per_step(self, tier: int) -> int:
        """Return the windows per step, with each device's token count equal to the longest tier."""
        return self.n_devices * self.tiers[-1] // tier


DEFAULT_LAYOUT = PackingLayout()


class Piece(NamedTuple):
    """A slice of ``length`` token ids at ``start`` in the pool's document at index ``row``."""

    length: int
    row: int
    start: int

    def split(self, n: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``n`` token ids and the remainder."""
        return Piece(n, self.row, self.start), Piece(
            self.length - n, self.row, self.start + n
        )


ContextWindow = list[Piece]
_get_length = attrgetter("length")


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, layout: PackingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with schema ``PIECES_SCHEMA``.

    Every token belongs to exactly one piece. Sequences fill their ``tier`` exactly, except for at
    most one per pool; likewise, one step per pool may be incomplete. The result is independent of
    input order and partitioning.

    Null or empty text encodes to just the end token, and text of any length is split into windows.
    Rows with duplicate ids, such as those produced by source mixing, are packed separately and
    numbered from 0 in ``copy``. Rows with a null id and extra columns are ignored, and empty input
    returns no rows.
    """
    texts = select_texts(docs)
    n_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 1
    )
    pool = F.pmod(F.xxhash64("doc_id"), F.lit(math.ceil(n_bytes / layout.pool_bytes)))

    def pack_pool(rows: pa.Table) -> list:
        base_id = rows["pool"][0].as_py() << _POOL_SHIFT
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc_ids = rows["doc_id"].to_pylist()
        encoded = encoder(rows["text"].combine_chunks())
        records, piece_tokens = [], []
        windows = plan_pool([len(ids) for ids in encoded], layout)
        for sequence_id, (step, device, tier, window) in enumerate(windows, base_id):
            offset = 0
            for length, row, start in window:
                piece_tokens.append(ids := encoded[row][start : start + length])
                metadata = (
                    doc_ids[row],
                    start,
                    length,
                    zlib.crc32(ids),
                    len(encoded[row]),
                )
                copy_index = row - bisect_left(doc_ids, doc_ids[row])
                records.append(
                    (
                        *metadata,
                        sequence_id,
                        offset,
                        tier,
                        base_id + step,
                        device,
                        copy_index,
                    )
                )
                offset += length
        list_offsets = lengths_to_offsets([len(ids) for ids in piece_tokens])
        ids_column = pa.ListArray.from_arrays(
            list_offsets, np.concatenate(piece_tokens).view(np.int32)
        )
        return [*zip(*records, strict=True), ids_column]

    return map_groups(
        texts.withColumn("pool", pool), ["pool"], pack_pool, PIECES_SCHEMA
    )


def build_training_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to its tier and the piece ``boundaries``."""
    return (
        pieces.groupBy("sequence_id", "tier", "step_id", "device")
        .agg(F.expr("sort_array(collect_list(struct(offset, ids))) AS pieces"))
        .withColumn("ids", F.flatten("pieces.ids"))
        .selectExpr(
            "sequence_id",
            "tier",
            "step_id",
            "device",
            f"concat(ids, array_repeat({int(pad_id)}, tier - size(ids))) AS ids",
            "pieces.offset AS boundaries",
        )
    )


def plan_pool(
    lengths: Sequence[int], layout: PackingLayout
) -> Iterator[tuple[int, int, int, ContextWindow]]:
    """Pack documents of the given lengths, yielding ``(step, device, tier, window)`` tuples."""
    max_tier = layout.tiers[-1]
    pending = sorted(
        Piece(min(max_tier, length - start), row, start)
        for row, length in enumerate(lengths)
        for start in range(0, length, max_tier)
    )
    windows_by_tier: dict[int, list[ContextWindow]] = {}
    leftovers: list[ContextWindow] = []
    for shorter_tier, tier in reversed(list(pairwise((0, *layout.tiers)))):
        start_index = bisect_right(pending, shorter_tier, key=_get_length)
        windows = _pack_best_fit(pending[start_index:], tier)
        del pending[start_index:]
        full_windows, partial_window = _fill_gaps(windows, tier, pending)
        n_leftover = (
            0 if tier == max_tier else len(full_windows) % layout.windows_per_step(tier)
        )
        windows_by_tier[tier] = full_windows[n_leftover:]
        leftovers += [*full_windows[:n_leftover], partial_window]
    windows_by_tier[max_tier] += _merge_windows(
        sorted(leftovers, key=lambda w: _count_window_tokens(w) not in layout.tiers),
        max_tier,
    )

    step = 0
    for tier, windows in windows_by_tier.items():
        windows.sort(key=_attention_cost, reverse=True)
        per_step = layout.windows_per_step(tier)
        for start_index in range(0, len(windows), per_step):
            for device, window in _balance_across_devices(
                windows[start_index : start_index + per_step], layout.n_devices
            ):
                yield step, device, tier, window
            step += 1


def _pack_best_fit(sorted_pieces: list[Piece], tier: int) -> list[ContextWindow]:
    """Pack pieces, given in ascending length order, into windows using best-fit decreasing."""
    windows: list[ContextWindow] = []
    gaps: list[tuple[int, int]] = []
    for piece in reversed(sorted_pieces):
        gap_index = bisect_left(gaps, (piece.length, 0))
        gap, window_index = (
            gaps.pop(gap_index) if gap_index < len(gaps) else (tier, len(windows))
        )
        if window_index == len(windows):
            windows.append([])
        windows[window_index].append(piece)
        insort(gaps, (gap - piece.length, window_index))
    return windows


def _fill_gaps(
    windows: list[ContextWindow], tier: int, pending: list[Piece]
) -> tuple[list[ContextWindow], ContextWindow]:
    """Fill gaps from the sorted ``pending`` pieces. Return the full windows and one partial window.

    Once ``pending`` is exhausted, the least-filled window is unpacked to fill the others.
    """
    windows = sorted(windows, key=_count_window_tokens)
    full_windows, donor_pieces = [], []
    while windows:
        window = windows.pop()
        gap = tier - _count_window_tokens(window)
        while gap:
            if not pending and not donor_pieces:
                if not windows:
                    return full_windows, window
                donor_pieces = sorted(windows.pop(0))
            window.append(_pop_best_fit_piece(pending or donor_pieces, gap))
            gap -= window[-1].length
        full_windows.append(window)
    return full_windows, donor_pieces


def _pop_best_fit_piece(sorted_pieces: list[Piece], gap: int) -> Piece:
    """Pop the longest piece that fits the gap. If none fits, split the shortest piece to fit."""
    if n_fitting := bisect_right(sorted_pieces, gap, key=_get_length):
        return sorted_pieces.pop(n_fitting - 1)
    head, sorted_pieces[0] = sorted_pieces[0].split(gap)
    return head


def _merge_windows(windows: list[ContextWindow], tier: int) -> list[ContextWindow]:
    """Concatenate windows left over from incomplete steps and re-split them to length ``tier``."""
    merged: list[ContextWindow] = []
    gap = 0
    for piece in (piece for window in windows for piece in window):
        while piece.length:
            if not gap:
                merged.append([])
                gap = tier
            head, piece = piece.split(min(gap, piece.length))
            merged[-1].append(head)
            gap -= head.length
    return merged


def _balance_across_devices(
    sorted_windows: list[ContextWindow], n_devices: int
) -> Iterator[tuple[int, ContextWindow]]:
    """Assign one window per device per round, giving the costliest to the least-loaded device.

    ``sorted_windows`` must be in descending order of attention cost.
    """
    loads = [0] * n_devices
    for start_index in range(0, len(sorted_windows), n_devices):
        devices = sorted(range(n_devices), key=loads.__getitem__)
        for device, window in zip(devices, sorted_windows[start_index:], strict=False):
            loads[device] += _attention_cost(window)
            yield device, window


def _count_window_tokens(window: ContextWindow) -> int:
    return sum(piece.length for piece in window)


def _attention_cost(window: ContextWindow) -> int:
    """Return the sum of squared piece lengths, since attention never crosses piece boundaries."""
    return sum(piece.length**2 for piece in window)
