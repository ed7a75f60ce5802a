"""Read an inbox directory of CSV files as numbered text lines.

Spark's CSV reader applies one header to all files. Incoming files differ in column layout, so they
are read as text, and ``operators.records`` parses each line using the header of its own file.

A large file may be delivered as a directory of the same name, containing part files that are
concatenated in name order. Like a file, the directory must be complete when moved into the inbox.

Spark ignores names that start with ``_`` or ``.``, so a CSV file with such a name is an error.
Any name can be delivered as ``file_name=<percent-escaped name>``, like a Spark partition directory.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.frames import lookup
from tillbook.scratch import materialize
from tillbook.sources.files import (
    create_file_stream_reader,
    is_file,
    resolve_hadoop_path,
    check_no_hidden_csv,
)

MAX_FILES_PER_BATCH = 1000

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_ESCAPED_NAME_PREFIX = "file_name="
_LINE_COLUMNS = (
    "_metadata.file_path AS path",
    "_metadata.file_block_start AS split_start",
    r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
)


def read_inbox(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read a file or directory as rows of ``line_no``, ``file_name`` and ``line_text``.

    If ``names`` is given, only those files are included.

    Each file's lines are numbered from 1, regardless of how many tasks read it. Tasks assign
    sequential IDs within each input split, and the line counts of earlier splits give the offset.
    The IDs are materialized first, because another scan may split the files differently.
    """
    check_no_hidden_csv(spark, folder)
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    if names is not None:
        lines = lines.filter(
            _extract_entry_name(spark, folder, "_metadata.file_path").isin(*names)
        )
    split_keys = ["path", "split_start"]
    indexed_lines = materialize(
        lines.selectExpr(*_LINE_COLUMNS, "monotonically_increasing_id() AS place")
    )
    running_count = F.sum("n").over(Window.partitionBy("file_name").orderBy(split_keys))
    split_offsets = materialize(
        indexed_lines.groupBy(split_keys)
        .agg(F.count("*").alias("n"), F.max("place").alias("last_place"))
        .withColumn("file_name", _extract_entry_name(spark, folder, "path"))
        .select(
            *split_keys,
            "file_name",
            (running_count - F.col("last_place")).alias("shift"),
        )
    )
    return lookup(indexed_lines, split_offsets, split_keys, "inner").selectExpr(
        "place + shift AS line_no", "file_name", "line_text"
    )


def stream_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``file_name`` and ``length`` of each new file or part file without opening it."""
    check_no_hidden_csv(spark, folder)
    reader = create_file_stream_reader(spark).option("recursiveFileLookup", True)
    listing = reader.load(folder, "binaryFile", _LISTING_SCHEMA)
    file_name = _extract_entry_name(spark, folder, "_metadata.file_path")
    return listing.select(file_name.alias("file_name"), "length")


def batch_files_by_size(arrivals: DataFrame, max_bytes: int) -> Iterator[list[str]]:
    """Yield sorted file names in batches of at most ``max_bytes``, or one oversized file."""
    file_sizes = materialize(
        arrivals.groupBy("file_name").agg(F.sum("length").alias("length"))
    )
    pending_files = file_sizes
    while candidates := pending_files.orderBy("file_name").take(MAX_FILES_PER_BATCH):
        names, batch_bytes = [], 0
        for name, length in candidates:
            if (batch_bytes := batch_bytes + length) > max_bytes and names:
                break
            names.append(name)
        yield names
        pending_files = file_sizes.filter(F.col("file_name") > names[-1])


def _extract_entry_name(spark: SparkSession, folder: str, uri_column: str) -> Column:
    """Extract the name of the top-level entry of ``folder`` from the URI in ``uri_column``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    depth = file_system.makeQualified(hadoop_path).depth() - is_file(spark, folder)

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    entry_name = percent_decode(
        F.expr(f"split_part(parse_url({uri_column}, 'PATH'), '/', {depth + 2})")
    )
    escaped_name = F.substr(entry_name, F.lit(len(_ESCAPED_NAME_PREFIX) + 1))
    return (
        F.when(~entry_name.startswith(_ESCAPED_NAME_PREFIX), entry_name)
        .when(escaped_name == "__HIVE_DEFAULT_PARTITION__", "")
        .otherwise(percent_decode(escaped_name))
    )
