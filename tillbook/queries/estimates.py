"""Approximate profiling jobs for extracts too large to profile exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import as_day
from tillbook.model import MONEY_SUM_TYPE, SOURCE_COLUMNS
from tillbook.operators import sketches
from tillbook.operators.conform import (
    replace_markers_with_null,
    filter_by_days,
    with_sale_day,
)
from tillbook.queries.common import resolve_output_dir
from tillbook.sources import dataset
from tillbook.sources.keyed_table import KeyedTable

NUMERIC_COLUMNS = (
    "quantity",
    "unit_price",
    "original_price",
    "discount_applied",
    "item_total",
    "catalog_price",
    "cost_price",
)
PERCENTILES = (1, 25, 50, 75, 99)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's non-null count and approximate distinct count."""
    source_df = replace_markers_with_null(
        dataset.extract(spark, data_dir).selectExpr(*SOURCE_COLUMNS)
    )
    return sketches.approx_distinct_counts(source_df)


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the quantity, price and amount columns."""
    numeric_df = dataset.extract(spark, data_dir).select(*NUMERIC_COLUMNS)
    quantiles_df = sketches.approx_quantiles(numeric_df, PERCENTILES)
    return quantiles_df.withColumn("estimate", F.col("estimate").cast(MONEY_SUM_TYPE))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and sale IDs present in at least 1% of rows, e.g. a guest account."""
    ids_df = dataset.extract(spark, data_dir).select(
        "customer_id", "product_id", "sale_id"
    )
    return sketches.find_heavy_hitters(ids_df).withColumnRenamed(
        "n_rows", "approx_rows"
    )


def approx_rolling_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Estimate distinct customers per day, over a rolling 28-day window and cumulatively.

    Estimates come from a persisted table with one sketch per day. For an incremental update, pass
    a previous run's ``output_dir`` and a ``day``: only that day of the extract is read and upserted.
    """
    extract_df = dataset.extract(spark, data_dir)
    batch_df = filter_by_days(extract_df, [as_day(day)]) if day else extract_df
    sketches_df = sketches.daily_sketches(with_sale_day(batch_df), "customer_id")
    table_path = f"{resolve_output_dir(spark, output_dir)}/daily_sketches"
    table = KeyedTable(spark, table_path, sketches_df.schema, ["sale_day"])
    table.upsert(sketches_df)
    return sketches.estimate_rolling_distinct(table.read(), n_days=28).toDF(
        "sale_day", "n_rows", "customers_day", "customers_28_days", "customers_to_date"
    )
