"""Jobs that run the streaming monitors over a dataset's extract until the backlog is processed.

Rerunning a job with the same ``output_dir`` reads only the files added since the previous run.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import PRODUCTS
from tillbook.queries.common import resolve_output_dir
from tillbook.sources import dataset
from tillbook.streaming import monitors
from tillbook.streaming.runner import compute_batch_sizing, stream_extract

# Approximate fraction of input shuffled by a monitor that keeps only a few columns or their sums.
_NARROW_SHUFFLE_FRACTION = 1 / 16


def _run_monitor_on_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    monitor: Callable[..., DataFrame],
    shuffle_fraction: float = 1,
) -> DataFrame:
    """Run ``monitor`` over all unprocessed extract files.

    A streaming file source requires a directory or a glob. Using a glob allows the extract to be
    either a single file or a directory.
    """
    parent_dir, basename = dataset.get_extract_path(data_dir).rsplit("/", 1)
    glob_path = f"{parent_dir}/{{{basename}}}"
    num_partitions, max_bytes = compute_batch_sizing(spark, glob_path, shuffle_fraction)
    stream_df = stream_extract(spark, glob_path, max_bytes)
    return monitor(
        stream_df,
        folder=resolve_output_dir(spark, output_dir),
        partitions=num_partitions,
    )


def stream_dedup_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming rows, dropping resends but keeping corrections."""
    return _run_monitor_on_backlog(spark, data_dir, output_dir, monitors.drop_resends)


def stream_sale_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals per sale and day as line items arrive."""
    return _run_monitor_on_backlog(
        spark, data_dir, output_dir, monitors.keep_sale_totals, _NARROW_SHUFFLE_FRACTION
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of late, invalid and inconsistent rows as data arrives."""
    return _run_monitor_on_backlog(
        spark,
        data_dir,
        output_dir,
        monitors.keep_daily_quality,
        _NARROW_SHUFFLE_FRACTION,
    )


def stream_dependency_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each customer with more than one email or country in the incoming rows."""
    return _run_monitor_on_backlog(
        spark,
        data_dir,
        output_dir,
        monitors.alert_on_conflicts,
        _NARROW_SHUFFLE_FRACTION,
    )


def stream_catalog_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag incoming line items whose product is missing from the catalog or has a price mismatch."""
    catalog_monitor = partial(
        monitors.check_catalog, products=dataset.stored(spark, data_dir, PRODUCTS)
    )
    return _run_monitor_on_backlog(
        spark, data_dir, output_dir, catalog_monitor, _NARROW_SHUFFLE_FRACTION
    )
