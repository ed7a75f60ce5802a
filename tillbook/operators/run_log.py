"""Compare the daily load's run log with the extract to find pending days and replay past runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import money_sum
from tillbook.model import Table
from tillbook.operators.conform import filter_dated_rows
from tillbook.operators.frames import lookup
from tillbook.operators.load_status import NO_DATA, SUCCESS
from tillbook.operators.normalize import get_record_versions


def find_pending_days(extract: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the days with rows that no completed run has processed, and the reason for each.

    A completed run has status 'success' or 'no_data' and covers the rows that had arrived by its
    start time.
    """
    completed_run_sql = (
        f"IF(status IN ('{SUCCESS}', '{NO_DATA}'), struct(started_at, run_id), NULL)"
    )
    last_completed_runs = (
        runs.groupBy("load_day")
        .agg(F.expr(f"max({completed_run_sql}) AS run"))
        .selectExpr("load_day", "run.started_at", "run.run_id", "true AS was_run")
    )
    dated_rows = filter_dated_rows(extract).selectExpr(
        "sale_day AS load_day", "arrived_at", "item_total"
    )
    reason_sql = """CASE WHEN bool_or(was_run) IS NULL THEN 'never_run'
                     WHEN max(run_id) IS NULL THEN 'never_succeeded' ELSE 'late_rows' END"""
    is_unprocessed = F.expr("started_at IS NULL OR arrived_at > started_at")
    return (
        lookup(dated_rows, last_completed_runs, ["load_day"])
        .groupBy("load_day")
        .agg(
            F.expr(reason_sql).alias("reason"),
            F.max("run_id").alias("last_run_id"),
            F.count("*").alias("n_rows"),
            F.count_if(is_unprocessed).alias("n_unseen"),
            money_sum(F.when(is_unprocessed, F.col("item_total"))).alias(
                "unseen_amount"
            ),
        )
        .filter("n_unseen > 0")
    )


def replay_runs(valid_rows: DataFrame, runs: DataFrame, table: Table) -> DataFrame:
    """Rebuild customers or products by replaying the successful runs over typed ``valid_rows``.

    Runs are applied in start order, so reloading an earlier day restores its older values.
    ``last_run_id`` is the run that wrote the row, and ``n_runs`` counts the runs that processed its
    key.
    """
    successful_runs = runs.filter(f"status = '{SUCCESS}'").selectExpr(
        "load_day AS sale_date", "run_id", "started_at"
    )
    processed_rows = lookup(valid_rows, successful_runs, ["sale_date"], "inner").filter(
        "arrived_at <= started_at"
    )
    versions = get_record_versions(
        processed_rows,
        table,
        F.max("started_at").alias("started_at"),
        load_order="run_id",
    )
    latest_version = F.max_by(
        F.struct(*table.attributes, F.col("run_id").alias("last_run_id")),
        F.struct("started_at", "run_id", "first_line_no"),
    )
    return (
        versions.groupBy(table.key)
        .agg(latest_version.alias("last"), F.count_distinct("run_id").alias("n_runs"))
        .select(table.key, "last.*", "n_runs")
    )
