import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, empty_documents_df, prose
from tillbook.llm.rans import RansCodec, CorruptBlockError, scale_frequencies
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokens import TextEncoder, resolve_vocabulary_path

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'RE",
    " ",
    "\n",
    "́",
    "̸",
    "Σ",
    "İ",
    "<|endoftext|>",
    "ab",
    "É",
    ".",
]
FRAGMENT_STRATEGY = (
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.characters(max_codepoint=255)
    | st.text(max_size=2)
)


@settings(max_examples=1500, deadline=None)
@given(
    texts=st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join), min_size=1, max_size=3
    )
)
def test_word_cache_does_not_change_token_ids(encoder, plain_ids, texts):
    encoded = encoder(pa.array(["cut off", *texts], pa.binary())[1:])
    assert [token_ids.tolist() for token_ids in encoded] == list(map(plain_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_unsplit_text(spark):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    text = "two  spaces\n and a line"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert TextEncoder(spark, path, 7)(pa.array([text.encode()]))[0].tolist() == [
        *expected,
        7,
    ]


@pytest.mark.parametrize("n_ids", [1, 255, 257, 70_001, 600_000])
@pytest.mark.parametrize("n_symbols", [1, 2, 100_000])
def test_blocks_round_trip_and_compress_close_to_entropy(n_ids, n_symbols):
    token_ids = np.random.default_rng(n_ids).zipf(1.3, n_ids) % n_symbols
    counts = np.bincount(token_ids)
    codec = RansCodec(scale_frequencies(counts))
    block = codec.encode(token_ids)
    assert np.array_equal(codec.decode(block), token_ids)
    assert np.array_equal(
        codec.decode(block, n_ids // 2, n_ids - 1), token_ids[n_ids // 2 : -1]
    )
    entropy_bytes = -np.log2(counts[token_ids] / n_ids).sum() / 8
    assert len(block) <= 1.01 * entropy_bytes + 0.045 * n_ids + 64


def test_corruption_is_detected_and_does_not_affect_other_checkpoints():
    token_ids = np.random.default_rng(0).integers(0, 500, 600_000)
    codec = RansCodec(scale_frequencies(np.bincount(token_ids)))
    block = bytearray(codec.encode(token_ids))
    with pytest.raises(CorruptBlockError, match="frequency table"):
        RansCodec(scale_frequencies(np.arange(500))).decode(block)
    block[100_000] ^= 1  # Flip a bit to corrupt the first checkpoint's span.
    with pytest.raises(CorruptBlockError, match="checkpoint 0"):
        codec.decode(block)
    assert np.array_equal(codec.decode(block, 300_000), token_ids[300_000:])


def test_token_files_round_trip_in_document_order(
    spark, configure, tmp_path, encoder, plain_ids
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [*EDGE_CASE_TEXTS, *[prose(n, 40) for n in range(60)], "twice", "twice"]
    doc_ids = [*range(60, 62 - len(texts), -1), 500, 500]
    write_token_files(
        documents(spark, texts, doc_ids), encoder, str(tmp_path / "t"), block_tokens=300
    )
    expected, offset = [], 0
    for doc_id, text in sorted(zip(doc_ids, texts, strict=True)):
        token_ids = plain_ids(text)
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
                token_ids,
            )
        )
        offset += len(token_ids)
    assert (
        sorted(map(tuple, read_token_files(spark, str(tmp_path / "t")).collect()))
        == expected
    )
    rows_in_range = read_token_files(spark, str(tmp_path / "t"), 3, 11).collect()
    assert sorted(map(tuple, rows_in_range)) == [
        row for row in expected if 3 <= row[0] <= 11
    ]


def test_empty_input_round_trips(spark, tmp_path, encoder):
    write_token_files(empty_documents_df(spark), encoder, str(tmp_path / "t"))
    assert read_token_files(spark, str(tmp_path / "t")).count() == 0
