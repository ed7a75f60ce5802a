"""Analytics on the normalized tables: revenue, margins, customer value and market baskets."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import CUSTOMERS, PRODUCTS, SALE_ITEMS, SALES
from tillbook.operators import reports
from tillbook.operators.frames import lookup, union_all
from tillbook.operators.itemsets import Baskets
from tillbook.sources.dataset import stored

# Products count as bought together if they co-occur in at least MIN_SHARED_BASKETS baskets. A
# frequent itemset also needs a support of at least 1 / MIN_SUPPORT_DIVISOR.
MIN_SHARED_BASKETS = 3
MIN_SUPPORT_DIVISOR = 10_000


def channel_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and discounts by month, channel and campaign, with subtotals."""
    sales = stored(spark, data_dir, SALES)
    sale_items = stored(spark, data_dir, SALE_ITEMS)
    return reports.compute_channel_revenue(sales, sale_items)


def top_products_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by margin in each category."""
    products = stored(spark, data_dir, PRODUCTS)
    sale_items = stored(spark, data_dir, SALE_ITEMS)
    return reports.rank_products_by_margin(products, sale_items)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with a purchase from 1 to 5 on recency, frequency and spend (RFM)."""
    customers = stored(spark, data_dir, CUSTOMERS)
    sales = stored(spark, data_dir, SALES)
    return reports.compute_rfm_scores(customers, sales)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each monthly signup cohort that buys in each month from signup on."""
    customers = stored(spark, data_dir, CUSTOMERS)
    sales = stored(spark, data_dir, SALES)
    return reports.compute_cohort_retention(customers, sales)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of products bought together, with their basket counts and lift."""
    baskets = Baskets(stored(spark, data_dir, SALE_ITEMS))
    (itemsets,) = baskets.frequent_sets(MIN_SHARED_BASKETS, max_size=2)
    pairs = itemsets.selectExpr(
        "products[0] AS product_a", "products[1] AS product_b", "n_baskets AS n_both"
    )
    product_counts = baskets.product_counts().select("product_id", "n_baskets")
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            product_counts.toDF(f"product_{side}", f"n_{side}"),
            [f"product_{side}"],
        )
    lift = f"double(n_both) * {baskets.count} / (double(n_a) * n_b) AS lift"
    return pairs.selectExpr("product_a", "product_b", "n_both", "n_a", "n_b", lift)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of two to four products, with their support."""
    baskets = Baskets(stored(spark, data_dir, SALE_ITEMS))
    min_baskets = max(MIN_SHARED_BASKETS, -(-baskets.count // MIN_SUPPORT_DIVISOR))
    return union_all(baskets.frequent_sets(min_baskets, max_size=4)).selectExpr(
        "array_join(CAST(products AS ARRAY<STRING>), ',') AS product_ids",
        "size(products) AS n_products",
        "n_baskets",
        f"n_baskets / {baskets.count} AS support",
    )
