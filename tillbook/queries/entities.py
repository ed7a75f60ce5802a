"""Jobs that derive customers, products, sales and line items from the extract and upsert them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.model import CUSTOMERS, PRODUCTS, SALE_ITEMS, SALES, Table
from tillbook.operators import normalize
from tillbook.operators.conform import get_invalid_rows, get_valid_rows, cast_columns
from tillbook.operators.merge import upsert, upsert_actions
from tillbook.queries.common import resolve_output_dir
from tillbook.scratch import materialize, write_and_read
from tillbook.session import run_concurrently
from tillbook.sources import dataset
from tillbook.sources.warehouse import open_model_table


def extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customer records with their first line number and row count."""
    versions_df = normalize.get_record_versions(
        cast_columns(dataset.extract(spark, data_dir)), CUSTOMERS
    )
    return versions_df.select("first_line_no", *CUSTOMERS.columns, "n_rows")


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct product records with their first and last sale dates."""
    versions_df = normalize.get_record_versions(
        cast_columns(dataset.extract(spark, data_dir)),
        PRODUCTS,
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
    )
    return versions_df.select(
        "first_line_no", *PRODUCTS.columns, "n_rows", "first_day", "last_day"
    )


def extract_sale_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct sale headers with their first line number and row count."""
    versions_df = normalize.get_record_versions(
        cast_columns(dataset.extract(spark, data_dir)), SALES
    )
    return versions_df.select("first_line_no", *SALES.source_columns, "n_rows")


def extract_sale_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row's line item columns. Duplicates are kept because a load writes them all."""
    return cast_columns(
        dataset.extract(spark, data_dir).select("line_no", *SALE_ITEMS.columns)
    )


def sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total amount per sale and day."""
    return normalize.compute_sale_totals(cast_columns(dataset.extract(spark, data_dir)))


def sales_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale headers with their totals, as each daily load would write them."""
    dated_df = cast_columns(dataset.extract(spark, data_dir)).filter(
        "sale_date IS NOT NULL"
    )
    return normalize.build_headers_with_totals(dated_df)


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last-written row for each key that a daily load would write more than once."""
    return normalize.find_write_conflicts(
        cast_columns(dataset.extract(spark, data_dir))
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the extract's customers into the stored table and record the action for each key."""
    return _merge_extract(spark, data_dir, output_dir, CUSTOMERS)


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the extract's products into the stored table and record the action for each key."""
    return _merge_extract(spark, data_dir, output_dir, PRODUCTS)


def upsert_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each sale's header and total from its latest sale date into the stored table."""
    return _merge_extract(spark, data_dir, output_dir, SALES, load_order="sale_date")


def upsert_sale_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the extract's line items into the stored table, handling resends and corrections."""
    return _merge_extract(spark, data_dir, output_dir, SALE_ITEMS)


def _merge_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: Table,
    load_order: str | None = None,
) -> DataFrame:
    """Upsert the extract into one table, writing the result and the action for each incoming key.

    Rows that fail validation on the table's columns are quarantined.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    extract_df = dataset.extract(spark, data_dir)
    rejected_df = get_invalid_rows(extract_df, table.source_columns)
    valid_df = get_valid_rows(extract_df, table.source_columns)
    updates_df, _ = run_concurrently(
        spark,
        lambda: materialize(normalize.build_table_updates(valid_df, table, load_order)),
        lambda: rejected_df.write.parquet(f"{job_dir}/rejected"),
    )
    stored_df = dataset.stored(spark, data_dir, table)
    target_table = open_model_table(spark, f"{job_dir}/tables", table)
    actions_df, _ = run_concurrently(
        spark,
        lambda: write_and_read(
            upsert_actions(stored_df, updates_df, table), f"{job_dir}/actions"
        ),
        lambda: target_table.replace(upsert(stored_df, updates_df, [table.key])),
    )
    return (
        target_table.read()
        .join(actions_df, table.key, "left")
        .fillna("kept", ["action"])
    )
