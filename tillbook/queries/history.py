"""Jobs that use the extract and run log to recover data that daily loads miss or overwrite."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import CUSTOMERS, PRODUCTS, Table
from tillbook.operators import identity, reconcile, run_log
from tillbook.operators.conform import (
    get_valid_rows,
    replace_markers_with_null,
    cast_columns,
)
from tillbook.queries.common import resolve_output_dir
from tillbook.scratch import write_and_read
from tillbook.sources import dataset


def days_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that need a backfill because of a missed run, a failed run or late-arriving rows."""
    return run_log.find_pending_days(
        dataset.extract(spark, data_dir), dataset.load_runs(spark, data_dir)
    )


def replay_load_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer table from the run log, with the run that last wrote each customer."""
    valid_df = get_valid_rows(dataset.extract(spark, data_dir))
    rebuilt_df = run_log.replay_runs(
        valid_df, dataset.load_runs(spark, data_dir), CUSTOMERS
    )
    return write_and_read(
        rebuilt_df, f"{resolve_output_dir(spark, output_dir)}/customers"
    )


def split_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that span multiple days and the amount that daily loads drop from their totals."""
    return reconcile.find_multi_day_sales(
        cast_columns(dataset.extract(spark, data_dir))
    )


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's attributes."""
    return _write_history(spark, data_dir, output_dir, CUSTOMERS)


def product_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each product, including its price changes."""
    return _write_history(spark, data_dir, output_dir, PRODUCTS)


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer IDs that are linked by shared email addresses."""
    return identity.find_duplicate_customers(
        replace_markers_with_null(dataset.extract(spark, data_dir))
    )


def _write_history(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    valid_df = get_valid_rows(
        dataset.extract(spark, data_dir), [*table.columns, "sale_date"]
    )
    path = f"{resolve_output_dir(spark, output_dir)}/{table.name}_history"
    return write_and_read(identity.build_scd2_history(valid_df, table), path)
