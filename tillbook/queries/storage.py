"""Jobs that partition or bucket tables for efficient reads, and export them as a flat extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import as_day
from tillbook.functions.amounts import money_sum
from tillbook.model import SALE_ITEM_SALE_FK, SALES
from tillbook.operators.conform import get_valid_rows, filter_by_days
from tillbook.operators.normalize import denormalize, build_table_updates
from tillbook.operators.reconcile import with_line_totals
from tillbook.queries.common import DEFAULT_DAY, resolve_output_dir
from tillbook.scratch import materialize
from tillbook.sources import dataset
from tillbook.sources.flat_csv import write_csv
from tillbook.sources.layouts import BucketedTable, compute_num_buckets
from tillbook.sources.warehouse import open_model_table


def date_partitioned_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales partitioned by date, then read them back and aggregate by date."""
    table = open_model_table(spark, resolve_output_dir(spark, output_dir), SALES)
    table.replace(dataset.stored(spark, data_dir, SALES))
    return (
        table.read()
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("n_sales"),
            F.count_distinct("customer_id").alias("n_customers"),
            money_sum("total_amount").alias("total_amount"),
        )
    )


def partitioned_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    """Upsert one day into the date-partitioned sales table.

    Returns all sales, with the previous date of any sale that moved to another partition.
    """
    valid_df = get_valid_rows(
        filter_by_days(dataset.extract(spark, data_dir), [as_day(day)]),
        SALES.source_columns,
    )
    table = open_model_table(spark, resolve_output_dir(spark, output_dir), SALES)
    table.replace(dataset.stored(spark, data_dir, SALES))
    updates_df = materialize(build_table_updates(valid_df, SALES))
    previous_dates_df = table.read_matching(updates_df).selectExpr(
        "sale_id", "sale_date AS stored_date"
    )
    table.upsert(updates_df)
    return (
        table.read()
        .join(previous_dates_df, "sale_id", "left")
        .selectExpr(*SALES.columns, "nullif(stored_date, sale_date) AS moved_from")
    )


def key_bucketed_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Write sales and line items co-bucketed by sale ID, then read them back and total each sale."""
    job_dir = resolve_output_dir(spark, output_dir)
    n_buckets = n_buckets or compute_num_buckets(
        dataset.stored(spark, data_dir, SALE_ITEM_SALE_FK.child)
    )
    sales_table, items_table = BucketedTable.for_foreign_key(
        spark, job_dir, SALE_ITEM_SALE_FK, n_buckets
    )
    for bucketed_table in (sales_table, items_table):
        bucketed_table.write(dataset.stored(spark, data_dir, bucketed_table.table))
    return with_line_totals(
        sales_table.read().select("sale_id", "customer_id"),
        items_table.read(),
        F.count_distinct("product_id").alias("n_products"),
        F.sum("quantity").alias("units"),
    )


def export_flat_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Denormalize the four stored tables into one row per line item and write the result as CSV."""
    denormalized_df = denormalize(dataset.read_stored_tables(spark, data_dir))
    write_csv(denormalized_df, f"{resolve_output_dir(spark, output_dir)}/extract")
    return denormalized_df
