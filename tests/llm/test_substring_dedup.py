import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tillbook.llm.suffix_array import compute_permuted_lcp, build_suffix_array

SMALL_ALPHABET_STRATEGY = st.sampled_from(
    [b"\0", b"a", b"b", b"ab", b"aab" * 5, b"\xff"]
)


@settings(max_examples=400, deadline=None)
@given(
    (
        st.lists(SMALL_ALPHABET_STRATEGY, max_size=80).map(b"".join)
        | st.binary(max_size=200)
    ).filter(len)
)
def test_suffix_array_and_lcp_match_brute_force(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffixes = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffixes.tolist() == expected
    assert compute_permuted_lcp(data, suffixes)[suffixes].tolist() == [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected], expected, strict=False)
    ]


@pytest.mark.parametrize(("n_words", "times"), [(60_000, 1), (300, 40), (1, 20_000)])
def test_suffix_array_is_sorted_for_large_texts(n_words, times):
    data = np.frombuffer(prose(4, n_words).encode() * times, np.uint8)
    suffixes = build_suffix_array(data)
    next_rank = np.append(np.argsort(suffixes), -1)[suffixes + 1]
    assert np.array_equal(np.sort(suffixes), np.arange(len(data)))
    assert (np.diff(data[suffixes] * np.int64(len(data) + 1) + next_rank) > 0).all()


def brute_force_dedup(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = doc_id, len(data), spans, deduped
    return results


def make_realistic_texts() -> list[str | None]:
    passage = prose(2, 60)
    overlapping_texts = [
        f"{prose(n, n % 40)} {passage[: 90 + n]} {prose(-n - 1, 9)}" for n in range(120)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        passage[:60],
        passage[60:160],
        "é" * 51,
        prose(3, 25) * 2,
    ]


def make_two_symbol_texts() -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices("aaab", k=rng.randrange(200))) for _ in range(60)]
