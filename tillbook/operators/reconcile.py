"""Reconcile the normalized tables with each other and with their source extract."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import money_sum
from tillbook.model import (
    CUSTOMERS,
    LOADED_COLUMNS,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    PRODUCTS,
    SALE_ITEMS,
    SALES,
    WIDE_MONEY_TYPE,
)
from tillbook.operators.frames import (
    aggregate_to_rows,
    lookup,
    row_count_subquery,
    salted_lookup,
    union_all,
)
from tillbook.operators.merge import get_latest_per_key
from tillbook.operators.normalize import normalize, compute_sale_totals
from tillbook.scratch import materialize


def with_line_totals(
    sales: DataFrame, sale_items: DataFrame, *measures: Column
) -> DataFrame:
    """Add each sale's ``n_lines``, ``line_total`` and other measures; 0 if it has no line items."""
    totals_df = sale_items.groupBy("sale_id").agg(
        F.count("*").alias("n_lines"),
        *measures,
        money_sum("item_total").alias("line_total"),
    )
    return sales.join(totals_df, "sale_id", "left").fillna(0, totals_df.columns[1:])


def wrong_totals(sales_with_totals: DataFrame) -> DataFrame:
    """Return the sales whose total is null or differs from the sum of their line items."""
    return sales_with_totals.filter("NOT total_amount <=> line_total").select(
        "sale_id",
        "sale_date",
        "total_amount",
        "line_total",
        "n_lines",
        F.expr("total_amount - line_total").cast(WIDE_MONEY_TYPE).alias("difference"),
    )


def repair_totals(sales: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Replace each total flagged by ``wrong_totals`` with its line total, unless that overflows."""
    corrections_df = mismatches.select(
        "sale_id", F.col("line_total").try_cast(MONEY_TYPE).alias("line_total")
    )
    return (
        sales.join(corrections_df, "sale_id", "left")
        .withColumn("total_amount", F.coalesce("line_total", "total_amount"))
        .select(SALES.columns)
    )


def reconcile_lines(
    rows: DataFrame, sales: DataFrame, sale_items: DataFrame
) -> DataFrame:
    """Return the items that differ between the typed extract ``rows`` and the stored line items.

    The status is 'not_loaded', 'differs' or 'withdrawn'. A withdrawn item is stored but missing
    from the extract, and belongs to a sale within the extract's date range.
    """
    attributes = sorted(SALE_ITEMS.attributes)
    struct_sql = f"struct({', '.join(attributes)})"
    source_df = get_latest_per_key(
        rows.filter("item_id IS NOT NULL").selectExpr(
            "item_id", "line_no", f"{struct_sql} AS source"
        ),
        ["item_id"],
        ["line_no"],
    )
    diff_columns_sql = ", ".join(
        f"IF(source.{name} <=> stored.{name}, NULL, '{name}')" for name in attributes
    )
    date_range = rows.selectExpr(
        "struct(min(sale_date) AS first, max(sale_date) AS last)"
    ).scalar()
    sales_in_range_df = sales.filter(
        F.col("sale_date").between(date_range["first"], date_range["last"])
    ).selectExpr("sale_id", "true AS covered")
    stored_df = lookup(sale_items, sales_in_range_df, ["sale_id"]).selectExpr(
        "item_id", "covered", f"{struct_sql} AS stored"
    )
    status_sql = """CASE WHEN stored IS NULL THEN 'not_loaded'
                     WHEN source IS NULL THEN IF(covered, 'withdrawn', NULL)
                     WHEN NOT source <=> stored THEN 'differs' END"""
    return (
        source_df.join(stored_df, "item_id", "full")
        .withColumn("status", F.expr(status_sql))
        .filter("status IS NOT NULL")
        .selectExpr(
            "item_id",
            "status",
            "line_no",
            f"IF(status = 'differs', concat_ws(',', {diff_columns_sql}), NULL) AS differing_columns",
        )
    )


def count_lost_values(rows: DataFrame) -> DataFrame:
    """Count, per loaded column, the valid ``rows`` changed by a normalize/denormalize round trip.

    Each item's row is rebuilt from its stored line item, that line item's sale and product, and
    that sale's customer. Each group of columns is compared at its own join, so no shuffle carries
    full flat rows. Identical values are aggregated before each join, and the line item join is
    salted to spread an item's different versions across tasks.
    """
    rows = materialize(rows.selectExpr("line_no", *LOADED_COLUMNS))
    tables = normalize(rows)
    items_df = salted_lookup(
        materialize(_count_source_values(rows, "item_id", SALE_ITEMS.columns)),
        _select_rebuilt_values(tables["sale_items"], "item_id", SALE_ITEMS.columns),
        ["item_id"],
        spread_by="line_no",
    )
    overwritten_df = materialize(items_df.filter("NOT given <=> rebuilt"))
    loss_dfs = [_count_losses(overwritten_df, SALE_ITEMS.columns)]

    remapped_df = _with_stored_foreign_keys(rows, overwritten_df)
    sales = lookup(tables["sales"], tables["customers"], ["customer_id"])
    for parent_df, key, columns in (
        (sales, "sale_id", [*SALES.source_columns[1:], *CUSTOMERS.attributes]),
        (tables["products"], "product_id", PRODUCTS.attributes),
    ):
        source_df = _count_source_values(remapped_df, key, columns)
        rebuilt_df = _select_rebuilt_values(parent_df, key, columns)
        loss_dfs.append(_count_losses(lookup(source_df, rebuilt_df, [key]), columns))
    return union_all(loss_dfs).select(
        "column_name", row_count_subquery(rows).alias("n_rows"), "n_lost"
    )


def _count_source_values(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key's distinct ``columns`` values as struct ``given``, with row count ``n``."""
    return (
        rows.groupBy(*dict.fromkeys([key, *columns]))
        .agg(F.count("*").alias("n"), F.min("line_no").alias("line_no"))
        .select(key, "line_no", "n", F.struct(*columns).alias("given"))
    )


def _select_rebuilt_values(
    stored_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    return stored_df.select(key, F.struct(*columns).alias("rebuilt"))


def _count_losses(comparison_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    lost_count_template = "coalesce(sum(IF(given.{0} <=> rebuilt.{0}, 0, n)), 0)"
    return aggregate_to_rows(
        comparison_df,
        {name: {"n_lost": lost_count_template.format(name)} for name in columns},
    )


def _with_stored_foreign_keys(rows: DataFrame, overwritten_df: DataFrame) -> DataFrame:
    """Replace each row's sale_id and product_id with those of its stored line item."""
    foreign_keys = ("sale_id", "product_id")
    changed_keys_df = materialize(
        overwritten_df.filter(
            " OR ".join(f"NOT given.{key} <=> rebuilt.{key}" for key in foreign_keys)
        )
        .select(
            "item_id",
            F.struct(*(f"rebuilt.{key}" for key in foreign_keys)).alias("stored"),
        )
        .distinct()
    )
    return lookup(rows, changed_keys_df, ["item_id"]).withColumns(
        {
            key: F.expr(f"IF(stored IS NULL, {key}, stored.{key})")
            for key in foreign_keys
        }
    )


def find_multi_day_sales(rows: DataFrame) -> DataFrame:
    """Find sales with rows on multiple days. Daily loads keep only the last day's total."""
    return (
        compute_sale_totals(rows)
        .groupBy("sale_id")
        .agg(
            F.count("*").alias("n_days"),
            F.min("sale_date").alias("first_day"),
            F.max("sale_date").alias("last_day"),
            money_sum("total_amount").alias("full_total"),
            F.max_by("total_amount", "sale_date").alias("kept_total"),
        )
        .filter("n_days > 1")
        .withColumn(
            "lost_amount", F.expr("full_total - kept_total").cast(MONEY_SUM_TYPE)
        )
    )
