"""Exact frequent itemset mining for products that are bought together.

As in Apriori, itemsets grow one product at a time, and only from smaller frequent itemsets. Even
so, a basket of n frequent products yields n * n / 2 pairs, and one basket can contain the whole
catalog. So each product *defers* its largest baskets: it is left out of candidate generation there.

Each product defers fewer baskets than the minimum support count. So in the smallest basket that
contains a frequent itemset, none of its products is deferred, and it is generated as a candidate
(prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Its support count is then completed by
looking it up in the deferred baskets.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.frames import lookup, with_group_aggregates
from tillbook.scratch import materialize
from tillbook.session import get_shuffle_partitions

# Products per basket chunk. One task pairs a chunk with the rest of its basket.
CHUNK_SIZE = 64
# Number of salts for the first ranking pass, which avoids skew on best-selling products.
_RANKING_SALTS = 1024


class Baskets:
    """Market baskets: the distinct products of each sale, built from sale line items."""

    def __init__(self, lines_df: DataFrame, chunk_size: int = CHUNK_SIZE):
        self._members = materialize(lines_df.select("sale_id", "product_id").distinct())
        self._chunk_size = chunk_size
        self.count = self._members.select("sale_id").distinct().count()

    def product_counts(self) -> DataFrame:
        """Return the number of baskets that contain each product."""
        return self._members.groupBy("product_id").agg(F.count("*").alias("n_baskets"))

    def frequent_sets(self, min_baskets: int, max_size: int) -> Iterator[DataFrame]:
        """Yield frequent itemsets (sorted ``products``, ``n_baskets``) for each size from 2 up."""
        items_df = self._frequent_members(min_baskets)
        deferred_df = materialize(_plan_deferred_baskets(items_df, min_baskets))
        cutoffs_df = deferred_df.selectExpr("product_id", "deferred[0] AS cut")
        found = (
            lookup(items_df, cutoffs_df, ["product_id"])
            .filter("cut IS NULL OR struct(size, sale_id) < cut")
            .selectExpr(
                "sale_id",
                f"int(ceil(size / {self._chunk_size})) AS n_chunks",
                "product_id AS p1",
            )
        )
        for size in range(2, max_size + 1):
            products = [f"p{i}" for i in range(1, size + 1)]
            candidates_df = extend_sets(materialize(found), products)
            frequent_df = _filter_frequent_itemsets(
                candidates_df, products, items_df, deferred_df, min_baskets
            )
            if size < max_size:
                frequent_df = materialize(frequent_df)
                found = lookup(
                    candidates_df, frequent_df.select(products), products, "semi"
                )
            yield frequent_df.select(F.array(*products).alias("products"), "n_baskets")

    def _frequent_members(self, min_baskets: int) -> DataFrame:
        """Return the frequent products of each basket, with their count as the basket ``size``."""
        counted_df = with_group_aggregates(
            self._members,
            ["product_id"],
            ["count(*) AS n"],
            "sale_id",
            f"n >= {min_baskets}",
        )
        frequent_df = materialize(counted_df.drop("n"))
        return materialize(
            with_group_aggregates(
                frequent_df, ["sale_id"], ["count(*) AS size"], "product_id", "size > 1"
            )
        )


def extend_sets(found: DataFrame, products: list[str]) -> DataFrame:
    """Self-join each basket's frequent itemsets that differ only in their last product.

    The left side is hashed into the basket's chunks and the right side is replicated to each, so a
    large basket is spread across tasks. The partition count is explicit because Spark would choose
    it from the input size, while the cost depends on the output size.
    """
    *prefix_cols, last_col, new_col = products
    left_df = found.withColumn("chunk", F.expr(f"pmod(hash({last_col}), n_chunks)"))
    right_df = found.selectExpr(
        "sale_id",
        *prefix_cols,
        f"{last_col} AS {new_col}",
        "explode(sequence(0, n_chunks - 1)) AS chunk",
    )
    join_keys = ["sale_id", *prefix_cols, "chunk"]
    return (
        left_df.repartition(get_shuffle_partitions(found.sparkSession), *join_keys)
        .join(right_df, join_keys)
        .filter(f"{last_col} < {new_col}")
        .select("sale_id", "n_chunks", *products)
    )


def _plan_deferred_baskets(items_df: DataFrame, min_baskets: int) -> DataFrame:
    """Return each product's ``deferred`` baskets, smallest first.

    Deferring a basket saves one pair per product in it, but costs one more lookup for each itemset
    containing the product. So the n-th largest is deferred only if it has more than n products.
    """

    def rank_by_size(*partition_cols) -> Column:
        largest_first = Window.partitionBy(*partition_cols).orderBy(
            F.desc("size"), F.desc("sale_id")
        )
        return F.row_number().over(largest_first)

    is_deferred = f"place < {min_baskets} AND place < size"
    return (
        items_df.withColumn(
            "place", rank_by_size("product_id", F.hash("sale_id") % _RANKING_SALTS)
        )
        .filter(is_deferred)
        .withColumn("place", rank_by_size("product_id"))
        .filter(is_deferred)
        .groupBy("product_id")
        .agg(F.expr("sort_array(collect_list(struct(size, sale_id))) AS deferred"))
    )


def _filter_frequent_itemsets(
    candidates_df: DataFrame,
    products: list[str],
    items_df: DataFrame,
    deferred_df: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Return the candidates that reach ``min_baskets``, including support from deferred baskets.

    Only the deferred list with the smallest first basket needs checking, because it covers every
    basket in which the candidate was skipped.
    """
    itemsets_df = candidates_df.groupBy(*products).agg(F.count("*").alias("n"))
    for name in products:
        itemsets_df = lookup(itemsets_df, deferred_df.toDF(name, f"of_{name}"), [name])
    deferred_sale_ids = F.least(*(f"of_{name}" for name in products))["sale_id"]
    itemsets_df = materialize(
        itemsets_df.select(
            *products, "n", F.coalesce(deferred_sale_ids, F.array()).alias("to_check")
        ).filter(f"n + size(to_check) >= {min_baskets}")
    )
    matches_df = itemsets_df.select(*products, F.explode("to_check").alias("sale_id"))
    for name in products:
        product_baskets_df = items_df.selectExpr("sale_id", f"product_id AS {name}")
        matches_df = lookup(matches_df, product_baskets_df, ["sale_id", name], "semi")
    return (
        itemsets_df.select(*products, "n")
        .union(matches_df.select(*products, F.lit(1)))
        .groupBy(*products)
        .agg(F.sum("n").alias("n_baskets"))
        .filter(f"n_baskets >= {min_baskets}")
    )
