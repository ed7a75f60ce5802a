"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_HIDDEN_CSV = re.compile(r"(?i)[_.].*\.csv(\.(gz|bz2|zst))?")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. Spark's default limit is one week."""
    return spark.readStream.option("maxFileAge", "36500d")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def get_max_file_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of the largest data file in a directory or glob, or 0 if there is none.

    Only file metadata is read.
    """
    file_system, pattern = resolve_hadoop_path(spark, path)
    if not file_system.globStatus(pattern):
        return 0
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr("max(length)").first()[0] or 0


def check_no_hidden_csv(spark: SparkSession, directory: str) -> None:
    """Raise if the directory contains CSV files that Spark would silently skip as hidden."""
    file_system, pattern = resolve_hadoop_path(spark, f"{directory}/[_.]*")
    entries = () if is_file(spark, directory) else file_system.globStatus(pattern) or ()
    names = (entry.getPath().getName() for entry in entries)
    if hidden := sorted(filter(_HIDDEN_CSV.fullmatch, names)):
        raise ValueError(
            f"rename these files in {directory}, which Spark hides: {', '.join(hidden)}"
        )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    file_system.mkdirs(hadoop_path)


def write_json(spark: SparkSession, path: str, data: Mapping[str, Any]) -> None:
    """Write a small JSON document to a new file, serializing dates and decimals as strings."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(data, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a document written by ``write_json``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
