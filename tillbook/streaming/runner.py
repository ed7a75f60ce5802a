"""Run streaming queries. Each stores its checkpoint and output under its own directory."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillbook.scratch import temporary_steps
from tillbook.session import get_shuffle_partitions
from tillbook.sources.dataset import EXTRACT_SCHEMA
from tillbook.sources.files import create_file_stream_reader, get_max_file_bytes

# Input size limit per batch, which bounds the work lost to a failure.
BATCH_BYTES = 64 << 30
# Parquet input per shuffle partition per batch. Full rows expand severalfold in a shuffle.
PARTITION_BYTES = 16 << 20

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = threading.Lock()


def compute_batch_sizing(
    spark: SparkSession, path: str, share_shuffled: float = 1
) -> tuple[int, int]:
    """Return the shuffle partition count and batch size in bytes that bound each task's input.

    Spark never splits a stream's shuffle partitions, so their capacity limits the batch size. It
    also never splits a file across batches, so an oversized file requires more partitions. A job
    that shuffles only a fraction of its input (``share_shuffled``) can use larger batches.
    """
    bytes_per_partition = int(PARTITION_BYTES / share_shuffled)
    partitions = max(
        get_shuffle_partitions(spark),
        math.ceil(get_max_file_bytes(spark, path) / bytes_per_partition),
    )
    return partitions, min(partitions * bytes_per_partition, BATCH_BYTES)


def stream_extract(
    spark: SparkSession, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream extract rows from new Parquet files in a directory or matching a glob.

    A backlog is read in batches of up to ``max_bytes``, or a single file if it exceeds that limit.
    The default is ``PARTITION_BYTES`` per shuffle partition, capped at ``BATCH_BYTES``.
    """
    if max_bytes is None:
        max_bytes = min(get_shuffle_partitions(spark) * PARTITION_BYTES, BATCH_BYTES)
    reader = create_file_stream_reader(spark).schema(EXTRACT_SCHEMA)
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(path)


def run_foreach_batch(
    rows: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    folder: str,
    every: str | None = None,
    mode: str = "append",
    partitions: int | None = None,
) -> None:
    """Pass each micro-batch to ``batch_handler``, which must be idempotent to tolerate replays.

    Without ``every``, this returns once all available data is processed. With a trigger interval,
    such as '1 minute', it runs until the query is stopped. ``partitions`` overrides the session's
    shuffle partition count. A stream keeps the count from its first run across restarts.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_steps(rows.sparkSession):
            batch_handler(batch_df)

    writer = rows.writeStream.outputMode(mode).foreachBatch(process_batch)
    _run_query(rows.sparkSession, writer, folder, every, partitions)


def run_append_stream(
    rows: DataFrame,
    folder: str,
    every: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Append rows to a Parquet table exactly once and return it. See ``run_foreach_batch``."""
    path = f"{folder}/table"
    writer = rows.writeStream.format("parquet").option("path", path)
    _run_query(rows.sparkSession, writer, folder, every, partitions)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    every: str | None,
    partitions: int | None,
) -> None:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(spark, partitions or get_shuffle_partitions(spark)):
        query = writer.option("checkpointLocation", f"{folder}/progress").start()
    query.awaitTermination()


@contextmanager
def _use_state_store_defaults(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count and any unset state store options.

    A query copies these settings when it starts. State never expires here, so it is kept off-heap
    in RocksDB, with one store per partition. Changelog checkpointing also retains changes in
    memory, so it defaults to off when ``partitions`` exceeds the session's count, making every
    store flush on each batch.
    """
    with _query_start_lock:
        changelog_enabled = str(partitions <= get_shuffle_partitions(spark)).lower()
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": changelog_enabled,
        }
        settings = {
            name: spark.conf.get(name, None) or value
            for name, value in defaults.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(partitions)
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
