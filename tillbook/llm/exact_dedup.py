"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and each chunk gets an id that is checked for hash
collisions. Two texts are equal if and only if their ordered lists of chunk ids (*recipes*) are
equal. A chunk's bytes are shuffled at most once per task, and whole documents are never shuffled.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import window_hashes
from tillbook.llm.documents import filter_documents_by_id, select_texts
from tillbook.llm.tasks import map_rows, saved
from tillbook.operators.frames import lookup, with_group_aggregates

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_REPEATED_SPACES = re.compile(b"  +")
_BOUNDARY_WINDOW_BYTES = 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    After ``min_bytes``, each byte is a chunk boundary with probability ``1 / 2**cut_bits``.
    """

    min_bytes: int = 1024
    cut_bits: int = 10
    max_bytes: int = 4096
    fingerprint_bits: int = 63

    def __post_init__(self):
        if not _BOUNDARY_WINDOW_BYTES <= self.min_bytes <= self.max_bytes:
            raise ValueError(
                f"min_bytes must lie between {_BOUNDARY_WINDOW_BYTES} and max_bytes"
            )

    def chunks(self, text: bytes) -> Iterator[bytes]:
        """Yield the chunks of the text in order. An empty text yields one empty chunk."""
        start = 0
        while len(text) - start > self.min_bytes:
            lookahead = text[
                start + self.min_bytes - _BOUNDARY_WINDOW_BYTES : start + self.max_bytes
            ]
            boundaries = np.flatnonzero(
                window_hashes(lookahead, _BOUNDARY_WINDOW_BYTES)
                < 2 ** (64 - self.cut_bits)
            )
            end = start + (
                self.min_bytes + int(boundaries[0])
                if len(boundaries)
                else self.max_bytes
            )
            yield text[start:end]
            start = end
        if start < len(text) or not text:
            yield text[start:]

    def fingerprint(self, chunk: bytes) -> int:
        """Return a truncated hash of the chunk. Collisions are possible."""
        return xxhash.xxh3_64_intdigest(chunk) >> (64 - self.fingerprint_bits)


DEFAULT_CHUNKING = ChunkingConfig()


def normalize_whitespace(text: bytes) -> bytes:
    """Collapse each run of ASCII whitespace to a single space, without trimming the ends."""
    return _REPEATED_SPACES.sub(b" ", text.translate(_WHITESPACE_TO_SPACE))


def build_chunk_recipes(
    docs: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Return the ``text_sha256`` and chunk ``recipe`` of each document's normalized text.

    A chunk id consists of a fingerprint and a variant. Chunks that share a fingerprint are compared
    byte for byte; the variant is 0 unless they differ, in which case it indexes the distinct
    contents. The first pass over the texts finds these rare hash collisions, and the second builds
    the recipes.
    """

    def split_into_chunks(doc_id: int, text: bytes) -> Iterator[tuple]:
        text = normalize_whitespace(text)
        digest = hashlib.sha256(text).digest()
        for position, chunk in enumerate(chunking.chunks(text)):
            yield doc_id, digest, position, chunking.fingerprint(chunk), chunk

    chunks = map_rows(
        select_texts(docs),
        split_into_chunks,
        "doc_id long, digest binary, position int, fingerprint long, content binary",
    )
    collisions = saved(
        chunks.groupBy("fingerprint")
        .agg(F.collect_set("content").alias("contents"))
        .filter("size(contents) > 1")
        .selectExpr(
            "fingerprint", "posexplode(sort_array(contents)) AS (variant, content)"
        )
    )
    chunk_id_expr = "struct(position, fingerprint, coalesce(variant, 0) AS variant)"
    return (
        lookup(chunks, collisions, ["fingerprint", "content"])
        .groupBy("doc_id", "digest")
        .agg(F.expr(f"sort_array(collect_set({chunk_id_expr})) AS recipe"))
        .selectExpr("doc_id", "lower(hex(digest)) AS text_sha256", "recipe")
    )


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are duplicates if they are identical after whitespace normalization. The smallest id in
    each duplicate group is kept. Null and empty texts form one group. Rows with the same id and
    text count as one document. Texts are compared in full regardless of length. Rows with a null id
    and extra columns are ignored, and empty input returns no rows.
    """
    return with_group_aggregates(
        saved(build_chunk_recipes(docs, chunking)),
        ["recipe"],
        ["min(doc_id) AS keep_id", "count(*) AS group_size"],
        spread_by="doc_id",
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Return one row, with all columns, for each document kept by ``find_exact_duplicates``."""
    return filter_documents_by_id(
        docs, find_exact_duplicates(docs, chunking).filter("kept")
    )
