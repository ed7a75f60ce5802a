"""The nightly load as two steps that a scheduler can run and retry separately.

The extract step stages one day as JSON. The load step reads only the staged data, so it doesn't
depend on the extract, and a retry reads the same rows.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import as_day
from tillbook.functions.faults import has_fault
from tillbook.model import TABLES, Table, Tables
from tillbook.operators.conform import cast_columns
from tillbook.operators.constraints import count_table_rows
from tillbook.operators.frames import union_with_label
from tillbook.operators.merge import join_snapshots
from tillbook.plans.daily_load import DayReport, plan_load
from tillbook.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.sources.extract import Extract
from tillbook.sources.flat_csv import CsvSource
from tillbook.sources.json_stage import JsonStage
from tillbook.sources.warehouse import LoadTarget

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_WAIT_SECONDS = 300

Result = TypeVar("Result")


def extract_step(
    spark: SparkSession, day: str | date, source: CsvSource, stage_dir: str
) -> None:
    """Stage the day's rows from the CSV extract."""
    stage = JsonStage(spark, stage_dir, day)
    stage.write(Extract.from_csv(spark, source))


def load_step(
    spark: SparkSession, day: str | date, stage_dir: str, target: LoadTarget
) -> DataFrame:
    """Validate and load the staged day. Return the run report, one row per table.

    A retry after a failed attempt returns the same report as an uninterrupted run.
    """
    stage = JsonStage(spark, stage_dir, day)
    staged = stage.read()
    # The staged flag records errors hidden by casting. Revalidate too, in case of later edits.
    flagged_rows = staged.rows.withColumn(
        "is_bad", F.col("is_bad") | has_fault(staged.rows)
    )
    # A load scans its input about a dozen times, so parse the JSON once into a columnar copy.
    plan = plan_load(
        replace(staged, rows=materialize(cast_columns(flagged_rows.drop("order_note"))))
    )
    materialized_updates = run_concurrently(
        spark, *(partial(materialize, df) for df in plan.updates.values())
    )
    plan = replace(
        plan, updates=dict(zip(plan.updates, materialized_updates, strict=True))
    )
    count_upserts = partial(_count_upsert_actions, target, plan.updates)
    with stage.kept_until_loaded(target.location, count_upserts) as upsert_counts:
        plan.apply(target)
        return materialize(
            _build_run_report(plan.reports[0], upsert_counts, target.read())
        )


def run_nightly(
    spark: SparkSession,
    day: str | date,
    source: CsvSource,
    stage_dir: str,
    target: LoadTarget,
    wait_seconds: float = RETRY_WAIT_SECONDS,
) -> DataFrame:
    """Run both steps, each with its own retries, for schedulers such as cron that don't retry.

    A day that fails validation doesn't raise: it is reported as 'failed' and is not retried.
    """
    day = as_day(day)
    _run_with_retries(lambda: extract_step(spark, day, source, stage_dir), wait_seconds)
    return _run_with_retries(
        lambda: load_step(spark, day, stage_dir, target), wait_seconds
    )


def _run_with_retries(step: Callable[[], Result], wait_seconds: float) -> Result:
    for attempt in range(1, MAX_RETRIES + 1):
        try:
            return step()
        except Exception:
            log.exception(
                "attempt %d failed; trying again in %s s", attempt, wait_seconds
            )
            time.sleep(wait_seconds)
    return step()


def _count_upsert_actions(
    target: LoadTarget, updates: Tables
) -> dict[str, dict[str, int]]:
    """Count the keys the upsert will insert and update per table, reading only matching rows."""

    def count_actions(table: Table) -> DataFrame:
        updates_df = updates[table.name]
        return join_snapshots(
            target.read_matching(table, updates_df), updates_df, table, "right"
        ).selectExpr(
            "count_if(old IS NULL) AS n_inserted",
            "count_if(old IS NOT NULL AND NOT old <=> new) AS n_changed",
        )

    rows = union_with_label(
        {table.name: count_actions(table) for table in TABLES}
    ).collect()
    return {
        metric: {row.table_name: row[metric] for row in rows}
        for metric in ("n_inserted", "n_changed")
    }


def _build_run_report(
    report: DayReport, upsert_counts: dict[str, dict[str, int]], loaded_tables: Tables
) -> DataFrame:
    def count_lookup_sql(column: str, counts: dict[str, int]) -> str:
        entries = ", ".join(f"'{name}', {n}L" for name, n in counts.items())
        return f"map({entries})[table_name] AS {column}"

    return count_table_rows(loaded_tables).selectExpr(
        "table_name",
        f"'{report.status}' AS status",
        f"{report.rows_read}L AS rows_read",
        f"{report.rows_kept}L AS rows_kept",
        count_lookup_sql("rows_sent", report.rows_sent),
        *(count_lookup_sql(column, counts) for column, counts in upsert_counts.items()),
        "n AS rows_after",
    )
