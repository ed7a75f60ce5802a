"""Data cleaning jobs: parse the extract's dates and percentages, and find and fix invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import as_day
from tillbook.functions.values import format_day, parse_day, parse_percent, parse_status
from tillbook.model import SALES, SOURCE_COLUMNS
from tillbook.operators import consistency, profile
from tillbook.operators.conform import (
    get_invalid_rows,
    get_valid_rows,
    replace_markers_with_null,
    filter_by_days,
    cast_columns,
    with_sale_day,
)
from tillbook.queries.common import DEFAULT_DAY, resolve_output_dir, report
from tillbook.scratch import materialize, write_and_read
from tillbook.session import run_concurrently
from tillbook.sources import dataset


def filter_by_day(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return the typed extract rows for one sale date, ignoring the time of day."""
    day_rows = filter_by_days(dataset.extract(spark, data_dir), [as_day(day)])
    return cast_columns(day_rows).selectExpr("line_no", *SOURCE_COLUMNS)


def normalize_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's sale and signup dates, each with a status of ok, missing or unreadable."""
    return (
        with_sale_day(dataset.extract(spark, data_dir))
        .withColumn("signup_day", parse_day("signup_date"))
        .select(
            "line_no",
            "sale_day",
            format_day("sale_day").alias("sale_iso"),
            format_day("sale_day", separator="").alias("day_key"),
            parse_status("sale_date", F.col("sale_day")).alias("sale_status"),
            "signup_day",
            parse_status("signup_date", F.col("signup_day")).alias("signup_status"),
        )
    )


def format_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored sale's date as an ISO string and as the compact date key of its load."""
    return dataset.stored(spark, data_dir, SALES).select(
        "sale_id",
        "sale_date",
        format_day("sale_date").alias("sale_iso"),
        format_day("sale_date", separator="").alias("day_key"),
    )


def discount_percent_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's discount percentage, with a status of ok, missing or unreadable."""
    percent = parse_percent("discount_percent")
    return dataset.extract(spark, data_dir).select(
        "line_no",
        "item_id",
        percent.alias("discount_percent_num"),
        parse_status("discount_percent", percent).alias("status"),
    )


def recompute_item_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the extract with recomputed item totals and return each row's old and new total."""
    extract = dataset.extract(spark, data_dir)
    consistency.correct_totals(extract).write.parquet(
        f"{resolve_output_dir(spark, output_dir)}/extract"
    )
    return consistency.with_corrected_total(extract).selectExpr(
        "line_no",
        "item_id",
        "item_total",
        "item_total_calc",
        "corrected_total",
        "NOT corrected_total <=> item_total AS changed",
    )


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid rows typed and invalid rows unchanged, and return each invalid row's errors."""
    output_path = resolve_output_dir(spark, output_dir)
    extract = dataset.extract(spark, data_dir)
    rejected, _ = run_concurrently(
        spark,
        lambda: write_and_read(get_invalid_rows(extract), f"{output_path}/rejected"),
        lambda: get_valid_rows(extract).write.parquet(f"{output_path}/good"),
    )
    return with_sale_day(rejected).selectExpr(
        "line_no",
        "item_id",
        "sale_day",
        "size(faults) AS n_faults",
        "array_join(faults, ',') AS faults",
    )


def drop_uninformative_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the extract without constant or duplicate columns. Return each column's class."""
    extract = dataset.extract(spark, data_dir)
    source_df = replace_markers_with_null(extract.selectExpr(*SOURCE_COLUMNS))
    classifications = materialize(
        profile.classify_columns(source_df, {"original_price": "catalog_price"})
    )
    columns_to_drop = [
        row.column_name for row in classifications.filter("verdict <> 'keep'").collect()
    ]
    extract.drop(*columns_to_drop).write.parquet(
        f"{resolve_output_dir(spark, output_dir)}/extract"
    )
    return classifications


def amount_mismatches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return line items whose total is over a cent off quantity * unit price. Report the count."""
    mismatches = consistency.amount_mismatches(
        dataset.extract(spark, data_dir).select(
            "line_no", "item_id", "sale_id", "quantity", "unit_price", "item_total"
        )
    )
    report(
        spark,
        resolve_output_dir(spark, output_dir),
        {"amount_mismatches": mismatches.count()},
    )
    return mismatches


def discount_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items whose discount flag contradicts their discount percentage."""
    return consistency.flag_mismatches(dataset.extract(spark, data_dir)).select(
        "line_no", "item_id", "discounted", "discount_percent_num", "kind"
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items priced over 10x above or below their product's median (likely typos)."""
    return consistency.find_price_outliers(dataset.extract(spark, data_dir)).select(
        "line_no",
        "item_id",
        "product_id",
        "unit_price",
        "median_price",
        "n_prices",
        "direction",
    )
