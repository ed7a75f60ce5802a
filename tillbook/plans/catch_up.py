"""Backfill after a scheduling gap: load the days that were missed or have late-arriving rows."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import explode_entries
from tillbook.operators.run_log import find_pending_days
from tillbook.plans.daily_load import DayReport, load_days
from tillbook.sources.extract import Extract
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.warehouse import LoadTarget


def run_backfill(
    extract: Extract,
    run_log: KeyedTable,
    target: LoadTarget,
    started_at: datetime | None = None,
) -> list[DayReport]:
    """Load each pending day in full, then record each day's status in the run log.

    The extract must have ``arrived_at``, on the same clock as ``started_at`` (default: now). The
    log is written last, so an interrupted run leaves its days pending.
    """
    started_at = started_at or datetime.now()
    runs = run_log.read()
    # Only a day's latest arrival time determines whether it is pending, so use a dummy amount.
    arrivals, counts = extract.last_arrivals()
    pending_df = find_pending_days(arrivals.withColumn("item_total", F.lit(0)), runs)
    pending_days = [row.load_day for row in pending_df.select("load_day").collect()]
    reports = load_days(replace(extract, counts=counts), pending_days, target)
    run_log.upsert(_build_run_log_entries(runs, reports, started_at))
    return reports


def _build_run_log_entries(
    runs: DataFrame, reports: list[DayReport], started_at: datetime
) -> DataFrame:
    """Build one manual run entry per report, with ids continuing from the highest in ``runs``."""
    if not reports:
        return runs.limit(0)
    entries = {
        str(report.day): {
            "run_id": f"last_id + {offset}",
            "status": f"'{report.status}'",
        }
        for offset, report in enumerate(reports, start=1)
    }
    return (
        runs.selectExpr("coalesce(max(run_id), 0) AS last_id")
        .select(explode_entries(entries, "day"))
        .selectExpr(
            "run_id",
            "date(day) AS load_day",
            f"TIMESTAMP_NTZ '{started_at}' AS started_at",
            "1 AS attempt",
            "'manual' AS run_kind",
            "status",
        )
    )
