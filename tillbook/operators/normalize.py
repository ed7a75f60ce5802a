"""Normalize typed flat rows into the four tables, and denormalize them again.

A *version* is a distinct combination of one table's columns. A load writes each version of a
customer, product or sale header once, at its first occurrence, and writes every line item. The last
write wins: given the rows A, B, A, a customer resolves to B and a line item to A.

Several loads can be processed together. ``load_order`` then names the column that identifies and
orders them, such as the date or the file name. Each key takes its entire row from the last load
that contains it, which matches the result of running the loads sequentially.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import money_sum
from tillbook.model import (
    JOINED_COLUMNS,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    PARENT_TABLES,
    SALE_ITEMS,
    SALES,
    TABLES,
    Table,
    Tables,
)
from tillbook.operators.frames import lookup, union_with_label
from tillbook.operators.merge import get_latest_per_key


def get_record_versions(
    df: DataFrame, table: Table, *measures: Column, load_order: str | None = None
) -> DataFrame:
    """Return a table's versions per load, with ``first_line_no``, ``n_rows`` and the measures."""
    return df.groupBy(*_prepend_load_order(table.source_columns, load_order)).agg(
        F.expr("min(line_no) AS first_line_no"), F.expr("count(*) AS n_rows"), *measures
    )


def build_table_updates(
    df: DataFrame, table: Table, load_order: str | None = None
) -> DataFrame:
    """Deduplicate ``df`` to the one row per key that a load upserts into the table."""
    if table == SALE_ITEMS:
        order_by = _prepend_load_order(["line_no"], load_order)
        latest_df = get_latest_per_key(
            df.selectExpr(*table.columns, *order_by), [table.key], order_by
        )
    else:
        latest_df = get_latest_versions(df, table, load_order)
    return latest_df.selectExpr(*table.columns)


def get_latest_versions(
    df: DataFrame, table: Table, load_order: str | None = None
) -> DataFrame:
    """Return the latest version of each key in a parent table, with its ``first_line_no``."""
    if table == SALES:
        return _get_latest_sales(df, load_order)
    versions_df = get_record_versions(df, table, load_order=load_order).drop("n_rows")
    return get_latest_per_key(
        versions_df, [table.key], _prepend_load_order(["first_line_no"], load_order)
    )


def normalize(df: DataFrame, load_order: str | None = None) -> Tables:
    """Apply ``build_table_updates`` to all four tables."""
    return {table.name: build_table_updates(df, table, load_order) for table in TABLES}


def _get_latest_sales(df: DataFrame, load_order: str | None) -> DataFrame:
    """Return each sale's latest header, with the total of all the sale's rows in that load.

    Each header version carries the subtotal of its own rows, so the total needs no join. A total
    that overflows its column type is null.
    """
    subtotal = F.sum("item_total").alias("subtotal")
    header = F.struct(
        *(name for name in SALES.source_columns[1:] if name != load_order)
    )
    per_load_df = (
        get_record_versions(df, SALES, subtotal, load_order=load_order)
        .groupBy(*_prepend_load_order([SALES.key], load_order))
        .agg(
            F.max_by(header, "first_line_no").alias("header"),
            F.max("first_line_no").alias("first_line_no"),
            money_sum("subtotal").try_cast(MONEY_TYPE).alias("total_amount"),
        )
        .select("*", "header.*")
        .drop("header")
    )
    return (
        get_latest_per_key(per_load_df, [SALES.key], [load_order])
        if load_order
        else per_load_df
    )


def _prepend_load_order(columns: list[str], load_order: str | None) -> list[str]:
    return (
        [load_order, *columns] if load_order and load_order not in columns else columns
    )


def denormalize(tables: Tables) -> DataFrame:
    """Return one row per line item with its parents' columns, null where a parent is missing.

    Customers are joined to sales first, as there are fewer sales than line items to shuffle.
    Products are joined last, as that table is the most likely to be small enough to broadcast.
    """
    sales_df = lookup(tables["sales"], tables["customers"], ["customer_id"])
    items_df = lookup(tables["sale_items"], sales_df, ["sale_id"])
    return lookup(items_df, tables["products"], ["product_id"]).selectExpr(
        *JOINED_COLUMNS
    )


def compute_sale_totals(df: DataFrame) -> DataFrame:
    """Compute line count and total per sale and day, including duplicates. Supports streaming."""
    return (
        df.filter("sale_id IS NOT NULL AND sale_date IS NOT NULL")
        .groupBy("sale_id", "sale_date")
        .agg(
            F.count("*").alias("n_lines"),
            money_sum("item_total").alias("total_amount"),
            F.max("line_no").alias("last_line_no"),
        )
    )


def build_headers_with_totals(df: DataFrame) -> DataFrame:
    """Return every header version with the total for its sale and day, null if sale_id is null.

    Rows are pre-aggregated per version in one scan, so the window sees only a sale's distinct
    headers. Headers with a null sale_id belong to no sale and are salted to avoid skew.
    """
    is_null_key = F.col("sale_id").isNull()
    sale_window = Window.partitionBy(
        "sale_id", "sale_date", F.when(is_null_key, F.col("first_line_no"))
    )
    return get_record_versions(
        df, SALES, money_sum("item_total").alias("subtotal")
    ).select(
        *SALES.source_columns,
        F.when(~is_null_key, F.sum("subtotal").over(sale_window))
        .cast(MONEY_SUM_TYPE)
        .alias("total_amount"),
        F.when(~is_null_key, F.sum("n_rows").over(sale_window)).alias("n_lines"),
    )


def find_write_conflicts(df: DataFrame) -> DataFrame:
    """Find keys written more than once in a daily load, with the winning write's line number."""
    writes_by_table = {
        table.name: get_record_versions(
            df, table, F.max("line_no").alias("last_line_no"), load_order="sale_date"
        ).selectExpr(
            "sale_date", f"{table.key} AS key_id", "first_line_no", "last_line_no"
        )
        for table in PARENT_TABLES
    }
    writes_by_table[SALE_ITEMS.name] = df.selectExpr(
        "sale_date",
        "item_id AS key_id",
        "line_no AS first_line_no",
        "line_no AS last_line_no",
    )
    return (
        union_with_label(writes_by_table)
        .filter("sale_date IS NOT NULL AND key_id IS NOT NULL")
        .groupBy("table_name", F.col("sale_date").alias("load_day"), "key_id")
        .agg(
            F.count("*").alias("n_writes"),
            F.max("first_line_no").alias("winner_line_no"),
            F.max("last_line_no").alias("last_line_no"),
        )
        .filter("n_writes > 1")
    )
