"""Incrementally ingest CSV files from an inbox directory into the four normalized tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.faults import has_fault, list_faults
from tillbook.model import LOADED_COLUMNS
from tillbook.operators.conform import cast_columns
from tillbook.operators.normalize import normalize
from tillbook.operators.records import ParsedCsvFiles
from tillbook.scratch import materialize, temporary_steps
from tillbook.sources.inbox import batch_files_by_size, read_inbox, stream_file_arrivals
from tillbook.sources.keyed_table import KeyedTable, partition_by_hash
from tillbook.sources.warehouse import LoadTarget, upsert_tables
from tillbook.streaming.runner import BATCH_BYTES, run_foreach_batch

_REJECTED_SCHEMA = "file_name string, line_no bigint, reason string, line_text string"


def ingest_files(
    spark: SparkSession,
    inbox: str,
    target: LoadTarget,
    folder: str,
    every: str | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Load unprocessed files from ``inbox``, with the same result as loading each in name order.

    Files must arrive complete and in name order, and a sale must not span files. Malformed and
    invalid records are quarantined, and the table of all records rejected so far is returned.
    ``folder`` stores the checkpoint and ingestion state.

    A backlog is loaded in batches of whole files, about ``max_bytes`` each. On restart, only the
    unfinished batch is reprocessed. This creates no duplicates because every write is an upsert.
    """
    keys = ["file_name", "line_no"]
    rejected_records = KeyedTable(
        spark,
        f"{folder}/rejected",
        _REJECTED_SCHEMA,
        keys,
        partition_by_hash("file_name"),
    )
    loaded_files = KeyedTable(
        spark, f"{folder}/loaded", "file_name string", ["file_name"]
    )

    def load_files(file_names: list[str]) -> None:
        records = materialize(_validate_records(read_inbox(spark, inbox, file_names)))
        rejected_records.upsert(
            records.filter("reason IS NOT NULL").select(rejected_records.schema.names)
        )
        upsert_tables(
            target, normalize(records.filter("reason IS NULL"), load_order="file_name")
        )
        loaded_files.upsert(spark.tvf.explode(F.lit(file_names)).toDF("file_name"))

    def process_batch(arrivals: DataFrame) -> None:
        for file_names in batch_files_by_size(
            arrivals.join(loaded_files.read(), "file_name", "anti"), max_bytes
        ):
            with temporary_steps(spark):
                load_files(file_names)

    run_foreach_batch(stream_file_arrivals(spark, inbox), process_batch, folder, every)
    return rejected_records.read()


def _validate_records(lines: DataFrame) -> DataFrame:
    """Parse lines into typed records, setting ``reason`` and ``line_text`` on rejected ones."""
    records = ParsedCsvFiles(lines).all_records()
    reason = F.when(F.col("malformed"), "malformed").when(
        has_fault(records), F.array_join(list_faults(records), ",")
    )
    return cast_columns(records.withColumn("reason", reason)).selectExpr(
        "file_name",
        "line_no",
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
        *LOADED_COLUMNS,
    )
