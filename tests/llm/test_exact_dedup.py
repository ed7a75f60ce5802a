import hashlib
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    empty_documents_df,
    prose,
)
from tillbook.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)

COLLISION_PRONE_CHUNKING = ChunkingConfig(
    min_bytes=16, cut_bits=4, max_bytes=64, fingerprint_bits=2
)


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), COLLISION_PRONE_CHUNKING],
    ids=["default", "colliding"],
)
def test_duplicate_groups_match_full_text_comparison(spark, chunking):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000) + "x",
        *[prose(n % 7, 3) for n in range(40)],
    ]
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    actual = collect_by_id(find_exact_duplicates(documents(spark, texts), chunking))
    assert {doc_id: tuple(row[1:]) for doc_id, row in actual.items()} == {
        doc_id: (
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == doc_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(normalized)
    }


def test_chunks_cover_text_and_are_stable_after_insertion():
    text = prose(2, 20_000).encode()
    chunks, shifted_chunks = (
        list(ChunkingConfig().chunks(t)) for t in (text, b"a new opening " + text)
    )
    assert b"".join(chunks) == text
    assert all(1024 <= len(chunk) <= 4096 for chunk in chunks[:-1])
    assert len(set(chunks) & set(shifted_chunks)) >= len(chunks) - 3


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, ["a b", "a b", "a\nb", "c"], ids=[-5, -5, 7, 9])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id, row.kept) for row in deduped_df.collect()) == [
        (-5, "mine"),
        (9, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(empty_documents_df(spark)).count() == 0
