"""Business reports over the normalized tables.

Each report pre-aggregates line items or sales to one row per join key, so hot keys such as a best
seller or a shared guest account don't skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.amounts import money_sum
from tillbook.model import WIDE_MONEY_TYPE
from tillbook.operators.frames import lookup, explode_entries
from tillbook.operators.ranking import compute_value_ranks
from tillbook.scratch import materialize


def compute_channel_revenue(sales: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Roll up sales, customers, units, revenue and discounts by month, channel and campaign.

    ``depth`` is the number of dimensions a row is grouped by. It distinguishes a subtotal from a
    group whose channel or campaign is null.
    """
    dimensions = ["sale_month", "channel", "channel_campaigns"]
    sum_exprs = [
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
        F.sum("discount_given").cast(WIDE_MONEY_TYPE).alias("discount_given"),
    ]
    sale_totals = (
        sale_items.selectExpr(
            "sale_id",
            "quantity AS units",
            "item_total AS revenue",
            "quantity * coalesce(discount_applied, 0) AS discount_given",
        )
        .groupBy("sale_id")
        .agg(*sum_exprs)
    )
    return (
        sales.withColumn("sale_month", F.trunc("sale_date", "month"))
        .join(sale_totals, "sale_id")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("n_sales"),
            F.count_distinct("customer_id").alias("n_customers"),
            *sum_exprs,
        )
        .select(
            "depth",
            *dimensions,
            "n_sales",
            "n_customers",
            "units",
            "revenue",
            "discount_given",
        )
    )


def rank_products_by_margin(
    products: DataFrame, sale_items: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products in each category by margin (revenue minus cost)."""
    product_totals = sale_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), money_sum("item_total").alias("revenue")
    )
    # Spark applies the limit in each task before the shuffle, so a large category causes no skew.
    margin_window = Window.partitionBy("category").orderBy(
        F.desc("margin"), "product_id"
    )
    return (
        products.filter("cost_price IS NOT NULL")
        .join(product_totals, "product_id")
        .withColumn(
            "margin", F.expr("revenue - units * cost_price").cast(WIDE_MONEY_TYPE)
        )
        .withColumn("place", F.row_number().over(margin_window))
        .filter(F.col("place") <= n)
        .select(
            "product_id",
            "product_name",
            "category",
            "place",
            "units",
            "revenue",
            "margin",
        )
    )


def summarize_customer_activity(sales: DataFrame) -> DataFrame:
    """Return ``last_sale``, ``n_sales`` and ``spend`` for each customer with a purchase."""
    return sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale"),
        F.count("*").alias("n_sales"),
        money_sum("total_amount").alias("spend"),
    )


def compute_rfm_scores(
    customers: DataFrame, sales: DataFrame, n_buckets: int = 5
) -> DataFrame:
    """Score each customer with a purchase from 1 to ``n_buckets`` on recency, frequency and spend.

    Scores are based on the fraction of customers with a strictly lower value, so ties get the same
    score.
    """
    measures = {
        "recency_score": "unix_date(last_sale)",
        "frequency_score": "n_sales",
        "spend_score": "spend",
    }
    value_exprs = {
        name: f"CAST({sql} AS DECIMAL(20, 2))" for name, sql in measures.items()
    }
    customer_activity = materialize(
        customers.select("customer_id", "country").join(
            summarize_customer_activity(sales), "customer_id"
        )
    )
    measure_values = customer_activity.select(
        explode_entries(
            {n: {"value": sql} for n, sql in value_exprs.items()}, "measure"
        )
    )
    value_scores = materialize(
        compute_value_ranks(
            measure_values, ["measure"], "value", block_width=1000
        ).selectExpr(
            "measure", "value", f"int(1 + {n_buckets} * n_before DIV n_total) AS grade"
        )
    )
    scored = customer_activity
    for name, value_expr in value_exprs.items():
        score_lookup = value_scores.filter(f"measure = '{name}'").selectExpr(
            "value", f"grade AS {name}"
        )
        scored = lookup(
            scored.withColumn("value", F.expr(value_expr)), score_lookup, ["value"]
        )
    return scored.select(*customer_activity.columns, *measures)


def compute_cohort_retention(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the fraction of each monthly signup cohort that buys in each month from signup on."""
    customer_cohorts = customers.filter("signup_date IS NOT NULL").select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    monthly_spend = sales.groupBy(
        "customer_id", F.trunc("sale_date", "month").alias("sale_month")
    ).agg(money_sum("total_amount").alias("spend"))
    return (
        monthly_spend.join(customer_cohorts, "customer_id")
        .withColumn(
            "months_since", F.months_between("sale_month", "cohort_month").cast("int")
        )
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("n_buyers"), money_sum("spend").alias("revenue"))
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "n_buyers",
            "revenue",
            "n_buyers / cohort_size AS retention",
        )
    )
