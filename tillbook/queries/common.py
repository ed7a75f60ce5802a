"""Shared job helpers: the default load date, output directory resolution and metrics reporting."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from tillbook.scratch import new_scratch_path
from tillbook.sources import dataset, files
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default load date for single-day jobs.
DEFAULT_DAY = "2025-06-16"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new path under the scratch root."""
    resolved_dir = output_dir or new_scratch_path(spark, "output")
    log.info("writing to %s", resolved_dir)
    return resolved_dir


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str
) -> Warehouse:
    """Create a warehouse under ``output_dir``, seeded with the dataset's stored tables."""
    return Warehouse(
        spark, f"{output_dir}/tables", start=dataset.read_stored_tables(spark, data_dir)
    )


def report(spark: SparkSession, output_dir: str, metrics: Mapping[str, Any]) -> None:
    """Log a job's metrics and write them to ``report.json`` in its output directory."""
    log.info("%s", metrics)
    files.write_json(spark, f"{output_dir}/report.json", metrics)
