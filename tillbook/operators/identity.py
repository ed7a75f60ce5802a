"""SCD Type 2 history and duplicate customer detection, derived from the extract."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.values import ascii_lower
from tillbook.model import Table
from tillbook.operators.frames import lookup
from tillbook.operators.graph import find_connected_components
from tillbook.operators.merge import get_latest_per_key
from tillbook.operators.normalize import get_record_versions
from tillbook.scratch import materialize

# An email on more accounts than this is treated as a placeholder, such as a point-of-sale default.
MAX_CUSTOMERS_PER_EMAIL = 20


def build_scd2_history(df: DataFrame, table: Table) -> DataFrame:
    """Build SCD Type 2 validity periods for each key from the dated, typed rows in ``df``.

    A key's state on a day is what that day's load would store. ``valid_to`` is exclusive, and null
    for the current period. Rows are deduplicated to one per key and day before windowing.
    """
    daily_df = get_latest_per_key(
        get_record_versions(df, table, load_order="sale_date").drop("n_rows"),
        [table.key, "sale_date"],
        ["first_line_no"],
    )
    key_window = Window.partitionBy(table.key).orderBy("sale_date")
    attributes = F.struct(*table.attributes)
    return (
        daily_df.withColumn(
            "same", attributes.eqNullSafe(F.lag(attributes).over(key_window))
        )
        .filter("NOT same")
        .select(
            table.key,
            F.row_number().over(key_window).alias("period_no"),
            F.col("sale_date").alias("valid_from"),
            F.lead("sale_date").over(key_window).alias("valid_to"),
            *table.attributes,
        )
    )


def find_duplicate_customers(
    df: DataFrame, max_customers_per_email: int = MAX_CUSTOMERS_PER_EMAIL
) -> DataFrame:
    """Group customers that share an email address, directly or transitively.

    Matching ignores ASCII case and surrounding spaces. Each customer is linked only to the lowest
    customer id with the same email, so n customers produce n edges rather than n * n.
    """
    normalized_email = ascii_lower(F.trim("email"))
    customer_emails_df = materialize(
        df.filter("customer_id IS NOT NULL")
        .select("customer_id", normalized_email.alias("address"))
        .distinct()
    )
    non_empty_emails_df = customer_emails_df.filter("address <> ''")
    shared_emails_df = (
        non_empty_emails_df.groupBy("address")
        .agg(
            F.count("*").alias("n_holders"), F.min("customer_id").alias("first_holder")
        )
        .filter(F.col("n_holders").between(2, max_customers_per_email))
    )
    edges_df = lookup(
        non_empty_emails_df, shared_emails_df, ["address"], "inner"
    ).select("customer_id", "first_holder")
    components_df = find_connected_components(edges_df)
    sizes_df = components_df.groupBy("root").agg(F.expr("count(*) + 1 AS group_size"))
    duplicates_df = lookup(components_df, sizes_df, ["root"]).unionByName(
        sizes_df.withColumn("node", F.col("root"))
    )
    return (
        customer_emails_df.select("customer_id")
        .distinct()
        .join(
            duplicates_df.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "coalesce(root, customer_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
