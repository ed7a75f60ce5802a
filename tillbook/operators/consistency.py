"""Detect and correct line items whose amounts are inconsistent with each other or their product."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import (
    AMOUNT_TOLERANCE,
    billing_difference,
    calculated_total,
    discount_flag_mismatch,
    is_amount_mismatch,
)
from tillbook.functions.values import parse_percent
from tillbook.model import MONEY_TYPE
from tillbook.operators.frames import lookup
from tillbook.operators.ranking import compute_lower_medians
from tillbook.scratch import materialize


def amount_mismatches(
    df: DataFrame, tolerance: Decimal = AMOUNT_TOLERANCE
) -> DataFrame:
    """Return rows whose total differs from quantity times unit price by more than ``tolerance``."""
    return df.filter(is_amount_mismatch(tolerance)).withColumns(
        {"item_total_calc": calculated_total(), "difference": billing_difference()}
    )


def flag_mismatches(df: DataFrame) -> DataFrame:
    """Return rows whose discount flag contradicts their percentage, with the mismatch ``kind``."""
    return (
        df.withColumn("discount_percent_num", parse_percent("discount_percent"))
        .withColumn("kind", discount_flag_mismatch(F.col("discount_percent_num")))
        .filter("kind IS NOT NULL")
    )


def with_corrected_total(df: DataFrame) -> DataFrame:
    """Add ``item_total_calc`` and ``corrected_total``.

    ``corrected_total`` is the calculated total, falling back to the billed total if that is null
    or overflows ``MONEY_TYPE``.
    """
    return df.withColumn("item_total_calc", calculated_total()).withColumn(
        "corrected_total",
        F.coalesce(F.col("item_total_calc").try_cast(MONEY_TYPE), "item_total"),
    )


def correct_totals(df: DataFrame) -> DataFrame:
    """Recompute ``item_total``, leaving all other columns unchanged."""
    corrected_df = with_corrected_total(df).withColumn(
        "item_total", F.col("corrected_total")
    )
    return corrected_df.drop("item_total_calc", "corrected_total")


def compute_median_prices(df: DataFrame) -> DataFrame:
    """Compute each product's exact ``median_price`` over its ``n_prices`` positive unit prices."""
    priced_df = df.filter("product_id IS NOT NULL AND unit_price > 0")
    return compute_lower_medians(
        priced_df, ["product_id"], "unit_price", block_width=100
    ).toDF("product_id", "median_price", "n_prices")


def find_price_outliers(df: DataFrame, factor: int = 10) -> DataFrame:
    """Return rows priced more than ``factor`` times above or below their product's median."""
    direction_sql = f"""CASE WHEN unit_price > {factor} * median_price THEN 'high'
                         WHEN {factor} * unit_price < median_price THEN 'low' END"""
    medians_df = materialize(compute_median_prices(df))
    return (
        lookup(df.filter("unit_price > 0"), medians_df, ["product_id"], "inner")
        .withColumn("direction", F.expr(direction_sql))
        .filter("direction IS NOT NULL")
    )


def find_catalog_mismatches(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return rows whose product is missing from the catalog or listed at a different price.

    Also supports a streaming ``df``.
    """
    catalog_df = products.selectExpr(
        "product_id", "catalog_price AS stored_price", "true AS known"
    )
    problem_sql = """CASE WHEN known IS NULL THEN 'unknown_product'
                      WHEN original_price <> stored_price THEN 'price_differs' END"""
    columns = ["line_no", "item_id", "product_id", "original_price"]
    return (
        lookup(
            df.select(columns).filter("product_id IS NOT NULL"),
            catalog_df,
            ["product_id"],
        )
        .selectExpr(*columns, "stored_price", f"{problem_sql} AS problem")
        .filter("problem IS NOT NULL")
    )
