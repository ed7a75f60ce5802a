"""Tokenize text using a ``tokenizers`` vocabulary file."""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
# Maximum bytes of text to encode per batch. Each distinct word is looked up once per batch.
BATCH_BYTES = 12 << 20
# About 130 MB per Python worker.
MAX_CACHED_WORDS = 680_000

# Preprocessing for word-level BPE vocabularies. It drops whitespace and no rule spans two words.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_LETTER_RUN_PATTERN = re.compile(f"[{_LATIN_LETTERS}]+")
# Matches UTF-8 Latin letters followed by any ASCII punctuation that cannot start a special token.
_STEM_AND_PUNCTUATION_PATTERN = (
    r"^(?P<stem>(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+)(?P<marks>[!-/:;?]*)$"
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of vocabulary files, or set TOKENIZER_DIR")
    return Path(directory, name)


class TextEncoder:
    """Tokenizes UTF-8 texts on executors, appending ``end_id`` but no other special tokens.

    The vocabulary file is read once and broadcast, so executors need no local copy. The broadcast
    size depends only on the vocabulary, not on the corpus.
    """

    def __init__(self, spark: SparkSession, path: str | Path, end_id: int):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._end = _pack_ids([end_id])

    def __call__(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must not be null."""
        encoded_texts = _get_encoder(self._definition)(texts)
        return [np.frombuffer(ids + self._end, TOKEN_ID_DTYPE) for ids in encoded_texts]


@lru_cache(maxsize=1)
def _get_encoder(definition: Broadcast) -> Callable[[pa.BinaryArray], list[bytes]]:
    """Build one encoder per worker and job, with a word cache if the vocabulary supports it."""
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_word_cache(json.loads(definition.value)):
        return _WordIdCache(tokenizer).of_texts
    return lambda texts: [_encode(tokenizer, text) for text in texts.to_pylist()]


def _supports_word_cache(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )


class _WordIdCache(dict):
    """Bounded cache mapping words to packed token ids.

    A run of Latin letters is a single pre-token whose letters are preprocessed independently. Such
    words are therefore mapped through a translation table precomputed with the tokenizer and
    passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        self._spelling = {
            ord(letter): pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(letter)
            )[0][0]
            for letter in _LATIN_LETTERS
        }

    def of_texts(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the packed token ids of each text.

        Words that differ only in case or trailing punctuation share their stem's cache entry.
        """
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        dict_array = words.flatten().view(pa.binary()).dictionary_encode()
        stems, punctuation = pc.extract_regex(
            dict_array.dictionary, _STEM_AND_PUNCTUATION_PATTERN
        ).flatten()
        stems = pc.utf8_lower(stems.view(pa.string())).view(pa.binary())
        parts = pc.coalesce(stems, dict_array.dictionary), punctuation.fill_null(b"")
        ids = pc.binary_join_element_wise(*map(self._of_words, parts), b"").take(
            dict_array.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _of_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        dict_array = words.dictionary_encode()
        packed_ids = map(
            self.__getitem__, dict_array.dictionary.to_numpy(zero_copy_only=False)
        )
        return pa.array(list(packed_ids), pa.binary()).take(dict_array.indices)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(MAX_CACHED_WORDS // 4):
                self.popitem()
        decoded = word.decode(errors="replace")
        if word.isalpha() or _LETTER_RUN_PATTERN.fullmatch(decoded):
            pre_token = (
                decoded.lower() if word.isascii() else decoded.translate(self._spelling)
            )
            return self.setdefault(
                word, _pack_ids([token.id for token in self._merge(pre_token)])
            )
        return self.setdefault(word, _encode(self._tokenizer, word))


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
