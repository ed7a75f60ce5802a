"""Materialize intermediate results to shared storage so they survive executor loss.

All scratch data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.session import is_local
from tillbook.sources.files import resolve_hadoop_path

_pending_cleanup_paths: ContextVar[list[str] | None] = ContextVar(
    "steps_to_remove", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/tillbook/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage, with optional Parquet writer options, and read it back.

    This truncates lineage, computes the result once for all consumers, and gives the optimizer
    accurate size statistics for deciding whether to broadcast it.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    materialized_df = write_and_read(rows, path, options)
    if (cleanup_paths := _pending_cleanup_paths.get()) is not None:
        cleanup_paths.append(path)
    return materialized_df


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created within this context.

    Directories created outside such a context are kept, because a returned DataFrame may still
    read from them.
    """
    cleanup_paths: list[str] = []
    token = _pending_cleanup_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _pending_cleanup_paths.reset(token)
        for path in cleanup_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(condition).alias("n"))
    )
    return materialized_df, observation.get["n"]


def write_and_read(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``path`` must not already exist."""
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
