import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, empty_documents_df, prose
from tillbook.llm.packing import (
    PackingLayout,
    pack_documents,
    plan_pool,
    build_training_sequences,
)

SMALL_LAYOUT = PackingLayout(tiers=(8, 32, 128), n_devices=2, pool_bytes=100_000)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 9) | st.integers(1, 300), max_size=200))
def test_each_token_is_packed_once_and_at_most_one_window_needs_padding(lengths):
    windows = list(plan_pool(lengths, SMALL_LAYOUT))
    packed_positions = [
        (p.row, p.start + n) for *_, w in windows for p in w for n in range(p.length)
    ]
    assert sorted(packed_positions) == [
        (row, n) for row, size in enumerate(lengths) for n in range(size)
    ]
    padding = [
        tier - sum(piece.length for piece in window) for *_, tier, window in windows
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1


def test_each_step_uses_one_tier_and_balances_device_load():
    lengths = np.random.default_rng(1).lognormal(5, 1.2, 8000).astype(int) + 1
    tiers = defaultdict(set)
    token_counts = defaultdict(Counter)
    costs = defaultdict(Counter)
    n_pieces = 0
    for step, device, tier, window in plan_pool(lengths.tolist(), PackingLayout()):
        tiers[step].add(tier)
        token_counts[step][device] += tier
        costs[step][device] += sum(piece.length**2 for piece in window)
        n_pieces += len(window)
    assert {tuple(step_tiers) for step_tiers in tiers.values()} == {
        (256,),
        (1024,),
        (4096,),
    }
    assert (
        sum(
            list(device_tokens.values()) != [4096] * 8
            for device_tokens in token_counts.values()
        )
        <= 1
    )
    straggler_cost = sum(
        8 * max(device_costs.values()) for device_costs in costs.values()
    )
    assert straggler_cost < 1.15 * sum(
        device_costs.total() for device_costs in costs.values()
    )
    assert n_pieces < 1.15 * len(lengths)


def test_large_gaps_are_backfilled_from_shorter_tiers():
    (_, _, tier, window), *_ = plan_pool([100, 20, 8], SMALL_LAYOUT)
    assert (tier, [piece.length for piece in window]) == (128, [100, 20, 8])


def test_documents_can_be_reconstructed_from_pieces(spark, encoder, plain_ids):
    texts = [*EDGE_CASE_TEXTS, *[prose(n, n % 9) for n in range(300)], "twice", "twice"]
    doc_ids = [*range(len(texts) - 1), len(texts) - 2]
    docs = documents(spark, texts, doc_ids)
    pieces_df = pack_documents(docs, encoder, SMALL_LAYOUT)
    rows = sorted(pieces_df.collect())
    assert rows == sorted(
        pack_documents(docs.repartition(7), encoder, SMALL_LAYOUT).collect()
    )

    sequences = {
        row.sequence_id: row for row in build_training_sequences(pieces_df).collect()
    }
    reconstructed = defaultdict(list)
    for row in rows:
        assert row.start == len(reconstructed[row.doc_id, row.copy, row.doc_tokens])
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4"))
        assert sequences[row.sequence_id].ids[row.offset :][: row.length] == row.ids
        reconstructed[row.doc_id, row.copy, row.doc_tokens] += row.ids
    assert reconstructed == {
        (doc_id, n - doc_id, len(token_ids)): token_ids
        for n, (doc_id, token_ids) in enumerate(
            zip(doc_ids, map(plain_ids, texts), strict=True)
        )
    }
    assert all(len(row.ids) == row.tier for row in sequences.values())


def test_empty_input_returns_no_rows(spark, encoder):
    assert pack_documents(empty_documents_df(spark), encoder).count() == 0
