"""Helpers for running Python on executors in bounded memory and materializing the results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import copy_context
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.scratch import materialize, new_scratch_path, temporary_steps
from tillbook.sources.files import resolve_hadoop_path

SLICE_BYTES = 2 << 20

# By default Parquet checks buffer sizes only every 100 rows, which is too late for large values.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_INTERMEDIATE_WRITE_OPTIONS = LARGE_ROW_PARQUET_OPTIONS | {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and delete its shuffle files.

    Peak disk usage is then that of the job's largest step rather than the sum of all steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, _INTERMEDIATE_WRITE_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate results it wrote."""
    outer_context = copy_context()
    with temporary_steps(spark):
        return outer_context.run(saved, compute())


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Zip this package into the shared scratch directory and make it importable on executors."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    file_system, zip_path = resolve_hadoop_path(
        spark, new_scratch_path(spark, "code") + ".zip"
    )
    stream = file_system.create(zip_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(zip_path).toString())


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each size-limited Arrow batch. It returns columns in ``schema`` order."""
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def map_rows(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row's values. It returns zero or more rows of ``schema``."""
    n_columns = len(StructType.fromDDL(schema))

    def map_batch(batch: pa.RecordBatch) -> Sequence:
        output_rows = [result for row in values(batch) for result in func(*row)]
        return list(zip(*output_rows, strict=True)) or [[]] * n_columns

    return map_slices(rows, map_batch, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Map each group to the columns of ``schema``. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def map_group(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=arrow_schema)

    return rows.groupBy(*keys).applyInArrow(map_group, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each is a single row or at most ``max_bytes``."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from split_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def values(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _prepare_arrow_schema(rows: DataFrame, schema: str) -> pa.Schema:
    ship_package(rows.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))
