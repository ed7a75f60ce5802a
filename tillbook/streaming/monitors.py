"""Streaming jobs that monitor incoming extract rows.

The jobs use no watermark: the nightly load misses late-arriving rows, so they are processed here
however late they are. State therefore grows with the number of distinct keys.

Each job takes the input stream, a directory for its checkpoint and output table, and optionally a
trigger interval and a shuffle partition count (see ``runner.run_foreach_batch``). It returns its
output table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import is_amount_mismatch
from tillbook.functions.faults import has_fault
from tillbook.model import SOURCE_COLUMNS
from tillbook.operators.conform import (
    replace_markers_with_null,
    cast_columns,
    with_sale_day,
)
from tillbook.operators.consistency import find_catalog_mismatches
from tillbook.operators.frames import lookup
from tillbook.operators.normalize import compute_sale_totals
from tillbook.scratch import materialize
from tillbook.sources.keyed_table import (
    KeyedTable,
    partition_by_date,
    partition_by_key_range,
)
from tillbook.streaming.runner import run_append_stream, run_foreach_batch

# The nightly load for a given day starts at 02:00 the following day.
LOAD_DELAY_HOURS = 26
WATCHED_COLUMNS = ("email", "country")
# Number of salt values used to spread a row's duplicates in the first deduplication pass.
RESEND_SALTS = 1024

_OBSERVATION_KEYS = ["customer_id", "column_name"]
_OBSERVATION_SCHEMA = (
    "customer_id bigint, column_name string, first_seen string, first_line_no bigint,"
    " conflicting string, conflict_line_no bigint"
)


def drop_resends(
    arrivals: DataFrame,
    folder: str,
    every: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Deduplicate the stream. Corrections differ in at least one field, so they are retained.

    State stores a SHA-256 digest per row rather than the full row with its notes. Streaming
    deduplication happens only after the shuffle, so a salted first pass spreads a row's duplicates
    across tasks to avoid skew.
    """
    digest = F.expr(f"unhex(sha2(to_json(struct({', '.join(SOURCE_COLUMNS)})), 256))")
    deduplicated_df = (
        replace_markers_with_null(arrivals)
        .withColumns(
            {"digest": digest, "salt": F.expr(f"pmod(hash(line_no), {RESEND_SALTS})")}
        )
        .drop("line_no", "arrived_at")
        .dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
        .selectExpr(*SOURCE_COLUMNS)
    )
    return run_append_stream(deduplicated_df, folder, every, partitions)


def check_catalog(
    arrivals: DataFrame,
    products: DataFrame,
    folder: str,
    every: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Flag rows with an unknown product or a price that differs from the catalog."""
    return run_append_stream(
        find_catalog_mismatches(arrivals, products), folder, every, partitions
    )


def keep_sale_totals(
    arrivals: DataFrame,
    folder: str,
    every: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Maintain totals per sale and date. Each batch rewrites only the affected date partitions."""
    totals = compute_sale_totals(cast_columns(arrivals))
    spark = arrivals.sparkSession
    keys = ["sale_id", "sale_date"]
    table = KeyedTable(
        spark, f"{folder}/table", totals.schema, keys, partition_by_date("sale_date")
    )
    run_foreach_batch(
        totals, table.upsert, folder, every, mode="update", partitions=partitions
    )
    return table.read()


def keep_daily_quality(
    arrivals: DataFrame,
    folder: str,
    every: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Maintain daily counts of total, invalid, late-arriving and amount-mismatched rows.

    A row is late if it arrived after the nightly load for its day started.
    """
    load_start = f"CAST(sale_day AS TIMESTAMP_NTZ) + INTERVAL {LOAD_DELAY_HOURS} HOURS"
    counts = (
        with_sale_day(arrivals)
        .groupBy("sale_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(has_fault(arrivals)).alias("n_bad"),
            F.expr(f"count_if(arrived_at > {load_start}) AS n_late"),
            F.count_if(is_amount_mismatch()).alias("n_mismatched"),
        )
    )
    table = KeyedTable(
        arrivals.sparkSession, f"{folder}/table", counts.schema, ["sale_day"]
    )
    run_foreach_batch(
        counts, table.replace, folder, every, mode="complete", partitions=partitions
    )
    return table.read()


def alert_on_conflicts(
    arrivals: DataFrame,
    folder: str,
    every: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Alert on customers with more than one distinct email or country.

    The table stores the first two distinct values per customer and column, ordered by ``line_no``.
    Rows with both values are alerts. The stored pair and a new batch determine the updated pair, so
    no other state is needed: a late row revises an alert, and replaying a batch is idempotent. Each
    batch reads only the partitions that contain its customers.
    """
    spark = arrivals.sparkSession
    observations = (
        replace_markers_with_null(arrivals)
        .unpivot(
            ["customer_id", "line_no"], list(WATCHED_COLUMNS), "column_name", "value"
        )
        .dropna()
    )
    partitioning = partition_by_key_range("customer_id")
    table = KeyedTable(
        spark, f"{folder}/table", _OBSERVATION_SCHEMA, _OBSERVATION_KEYS, partitioning
    )

    def upsert_observations(batch_df: DataFrame) -> None:
        batch_values = materialize(
            batch_df.groupBy(*_OBSERVATION_KEYS, "value").agg(
                F.min("line_no").alias("line_no")
            )
        )
        stored_values = (
            table.read_matching(batch_values.select(_OBSERVATION_KEYS).distinct())
            .selectExpr(
                *_OBSERVATION_KEYS,
                "stack(2, first_seen, first_line_no, conflicting, conflict_line_no)"
                " AS (value, line_no)",
            )
            .dropna()
        )
        table.upsert(_find_first_two_values(stored_values.unionByName(batch_values)))

    run_foreach_batch(
        observations, upsert_observations, folder, every, partitions=partitions
    )
    return table.read().filter("conflicting IS NOT NULL")


def _find_first_two_values(observations: DataFrame) -> DataFrame:
    first_values = observations.groupBy(_OBSERVATION_KEYS).agg(
        F.min_by("value", "line_no").alias("first_seen"),
        F.min("line_no").alias("first_line_no"),
    )
    conflict_line_no = F.expr("IF(value <> first_seen, line_no, NULL)")
    return (
        lookup(observations, first_values, _OBSERVATION_KEYS, "inner")
        .groupBy(*first_values.columns)
        .agg(
            F.min_by("value", conflict_line_no).alias("conflicting"),
            F.min(conflict_line_no).alias("conflict_line_no"),
        )
    )
