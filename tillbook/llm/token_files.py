"""Read and write a corpus as entropy-coded token ids, sorted by ascending ``doc_id``.

A token directory contains two Parquet tables, so it works on any file system Spark supports and a
retried task cannot leave a partial file:

- ``blocks/shard=N/``: one row per independent rANS block of whole, consecutive documents, with
  the corpus offset of its first token and the ids and lengths of its documents.
- ``frequencies/``: the frequency table shared by all blocks, computed over the whole corpus. It is
  written last, so its presence marks the directory as complete.
"""

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.documents import select_texts
from tillbook.llm.rans import RansCodec, CorruptBlockError, scale_frequencies
from tillbook.llm.tasks import (
    LARGE_ROW_PARQUET_OPTIONS,
    map_rows,
    map_slices,
    saved,
    ship_package,
    split_batches,
    values,
)
from tillbook.llm.tokens import BATCH_BYTES, TOKEN_ID_DTYPE, TextEncoder

BLOCK_TOKENS = 1_000_000
BLOCKS_SCHEMA = (
    "start long, first_doc_id long, last_doc_id long, doc_ids array<long>, lengths array<long>, "
    "index_crc32 long, block binary, shard string"
)
DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
)
_RAW_BLOCKS_SCHEMA = "shard int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary"


def write_token_files(
    docs_df: DataFrame,
    encoder: TextEncoder,
    path: str,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize the documents and write the token ids to the new directory ``path``.

    Documents are range-partitioned into shards in one shuffle and tokenized once. Only the token
    counts (one per vocabulary entry) and the shard sizes are collected and broadcast.

    A null or empty text is encoded as just the end token. Documents are never split: a block ends
    after the document that brings it to ``block_tokens``. Rows with duplicate ids are all written,
    ordered by text. Rows with a null id and extra columns are ignored. Empty input produces a
    directory that reads back as an empty DataFrame.
    """
    spark = docs_df.sparkSession
    raw_blocks_df = saved(_build_raw_blocks(docs_df, encoder, block_tokens))
    frequencies = scale_frequencies(_count_token_ids(raw_blocks_df))
    shard_sizes = dict(sorted(raw_blocks_df.groupBy("shard").sum("n_tokens").collect()))
    offsets = dict(
        zip(
            shard_sizes,
            lengths_to_offsets(list(shard_sizes.values())).tolist(),
            strict=False,
        )
    )
    frequencies_bc, shard_offsets_bc = map(
        spark.sparkContext.broadcast, (frequencies, offsets)
    )

    def compress(
        shard, offset_in_shard, n_tokens, doc_ids, lengths, packed_ids
    ) -> Iterator[tuple]:
        start = shard_offsets_bc.value[shard] + offset_in_shard
        index = doc_ids, lengths, _index_checksum(start, doc_ids, lengths)
        block = _get_codec(frequencies_bc).encode(_widen_ids(packed_ids, n_tokens))
        yield start, doc_ids[0], doc_ids[-1], *index, block, f"{shard:07d}"

    blocks_df = map_rows(raw_blocks_df, compress, BLOCKS_SCHEMA).sortWithinPartitions(
        "shard", "start"
    )
    blocks_df.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
        f"{path}/blocks", partitionBy="shard", compression="none"
    )
    frequency_table = pa.table(
        {"token_id": np.arange(len(frequencies)), "frequency": frequencies}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Decode a token directory in parallel into one ``DOCUMENTS_SCHEMA`` row per document.

    ``start`` is the document's token offset in the corpus. Given a ``doc_id`` range, only the
    overlapping blocks are read, and decoding starts at the nearest checkpoint. Corrupt data raises
    ``CorruptBlockError``.
    """
    frequency_table = (
        spark.read.parquet(f"{path}/frequencies").toArrow().sort_by("token_id")
    )
    frequencies_bc = spark.sparkContext.broadcast(
        frequency_table["frequency"].to_numpy()
    )

    def decompress(batch: pa.RecordBatch) -> list:
        ((start, doc_ids, lengths, checksum, block),) = values(batch)
        if checksum != _index_checksum(start, doc_ids, lengths):
            raise CorruptBlockError(
                f"the index of the block at {start} fails its checksum"
            )
        first = bisect_left(doc_ids, first_doc_id)
        stop = bisect_right(doc_ids, last_doc_id)
        offsets_in_block = lengths_to_offsets(lengths)[first : stop + 1]
        token_ids = _get_codec(frequencies_bc).decode(
            block, offsets_in_block[0], offsets_in_block[-1]
        )
        doc_offsets = offsets_in_block - offsets_in_block[0]
        return [
            doc_ids[first:stop],
            start + offsets_in_block[:-1],
            lengths[first:stop],
            [zlib.crc32(token_ids[lo:hi]) for lo, hi in pairwise(doc_offsets)],
            pa.ListArray.from_arrays(doc_offsets, token_ids.view(np.int32)),
        ]

    blocks_df = (
        spark.read.schema(BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .filter(
            (F.col("last_doc_id") >= first_doc_id)
            & (F.col("first_doc_id") <= last_doc_id)
        )
        .select("start", "doc_ids", "lengths", "index_crc32", "block")
    )
    # Decode one block at a time, since even a small block can expand to a million tokens.
    return map_slices(blocks_df, decompress, DOCUMENTS_SCHEMA, max_bytes=0)


def _build_raw_blocks(
    docs_df: DataFrame, encoder: TextEncoder, block_tokens: int
) -> DataFrame:
    """Tokenize into uncompressed blocks. ``before`` is a block's token offset within its shard."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset_in_shard, n_tokens, block_docs = 0, 0, []
        for batch in split_batches(batches, BATCH_BYTES):
            shard = batch["shard"][0].as_py()
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder(batch["text"]), strict=True
            ):
                block_docs.append((doc_id, token_ids))
                if (n_tokens := n_tokens + len(token_ids)) >= block_tokens:
                    yield _make_raw_block(shard, offset_in_shard, block_docs)
                    offset_in_shard = offset_in_shard + n_tokens
                    n_tokens = 0
                    block_docs = []
        if block_docs:
            yield _make_raw_block(shard, offset_in_shard, block_docs)

    ship_package(docs_df.sparkSession)
    return (
        select_texts(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(tokenize_partition, _RAW_BLOCKS_SCHEMA)
    )


def _make_raw_block(
    shard: int, offset_in_shard: int, block_docs: list[tuple]
) -> pa.RecordBatch:
    doc_ids, encoded_docs = zip(*block_docs, strict=True)
    token_ids = np.concatenate(encoded_docs)
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "before": [offset_in_shard],
            "n_tokens": [len(token_ids)],
            "doc_ids": [doc_ids],
            "lengths": [[len(doc_tokens) for doc_tokens in encoded_docs]],
            "ids": [
                token_ids.astype(
                    "<u2" if token_ids.max() < 2**16 else TOKEN_ID_DTYPE
                ).tobytes()
            ],
        }
    )


def _widen_ids(packed_ids: bytes, n_tokens: int) -> np.ndarray:
    return np.frombuffer(packed_ids, f"<u{len(packed_ids) // n_tokens}").astype(
        TOKEN_ID_DTYPE
    )


def _count_token_ids(raw_blocks_df: DataFrame) -> np.ndarray:
    """Count each token id. An empty corpus counts id 0 once to keep the frequency table valid."""

    def count_batch(batch: pa.RecordBatch) -> list:
        counts = np.bincount(
            np.concatenate([_widen_ids(*block) for block in values(batch)])
        )
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts_df = map_slices(
        raw_blocks_df.select("ids", "n_tokens"), count_batch, "token_id long, n long"
    )
    totals = dict(partial_counts_df.groupBy("token_id").sum("n").collect()) or {0: 1}
    counts = np.zeros(max(totals) + 1, np.int64)
    counts[list(totals)] = list(totals.values())
    return counts


def _index_checksum(start: int, doc_ids: list[int], lengths: list[int]) -> int:
    return zlib.crc32(np.array([start, *doc_ids, *lengths], "<i8"))


@lru_cache(maxsize=1)
def _get_codec(table: Broadcast) -> RansCodec:
    return RansCodec(table.value)
