"""Product category prediction from name, size, color and prices.

Each feature votes for the top categories it co-occurs with, weighted by how strongly it is
associated with each. The model consists only of counts, so subtracting a product's own contribution
yields the model trained on all other products. Every labelled product therefore gets a
leave-one-out prediction, free of label leakage, from a single training pass.

Each product joins to one model row per feature, regardless of the number of categories.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.values import ascii_lower
from tillbook.operators.frames import salted_lookup
from tillbook.scratch import materialize

VOTES_PER_FEATURE = 3
SMOOTHING = 1.0
PRICE_BANDS_PER_DOUBLING = 2


def predict_categories(products: DataFrame) -> DataFrame:
    """Add ``predicted_category``, which is null only if no other product has a category.

    A product with no votes falls back to the most frequent category among the other products.
    """
    top_vote_df = (
        compute_category_votes(products)
        .groupBy("product_id", "candidate")
        .agg(F.sum("weight").alias("score"))
        .groupBy("product_id")
        .agg(F.expr("max(struct(score, candidate)).candidate AS voted"))
    )
    counts_df = (
        products.dropna(subset="category")
        .groupBy(F.col("category").alias("candidate"))
        .count()
    )
    top_two_df = counts_df.orderBy(F.desc("count"), F.desc("candidate")).limit(2)
    top_categories = top_two_df.selectExpr(
        "collect_list(struct(count, candidate))"
    ).scalar()
    return (
        products.join(top_vote_df, "product_id", "left")
        .withColumn("leaders", top_categories)
        .selectExpr(
            *products.columns,
            f"coalesce(voted, get({_leave_one_out_top_sql(1)}, 0).candidate) AS predicted_category",
        )
    )


def compute_category_votes(products: DataFrame) -> DataFrame:
    """Return one row per vote, with the product's ``candidate`` category and the vote's ``weight``.

    Weights are scaled by 1e6 and stored as integers, so their sum is independent of row order.
    """
    features_df = materialize(_with_features(products)).selectExpr(
        "product_id", "category", "explode(features) AS feature"
    )
    counts_df = materialize(
        features_df.filter("category IS NOT NULL")
        .groupBy("feature", F.col("category").alias("candidate"))
        .count()
    )
    # Keep one extra candidate, since leaving a product out can lower its category's rank.
    rank_window = Window.partitionBy("feature").orderBy(
        F.desc("count"), F.desc("candidate")
    )
    model_df = (
        counts_df.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= VOTES_PER_FEATURE + 1)
        .groupBy("feature")
        .agg(F.expr("collect_list(struct(count, candidate)) AS leaders"))
        .join(
            counts_df.groupBy("feature").agg(F.sum("count").alias("n_seen")), "feature"
        )
    )
    probability_sql = f"n / (n_seen - int(category IS NOT NULL) + {SMOOTHING}D)"
    return (
        salted_lookup(features_df, model_df, ["feature"], "product_id", "inner")
        .selectExpr("*", f"inline({_leave_one_out_top_sql(VOTES_PER_FEATURE)})")
        .selectExpr(
            "product_id",
            "candidate",
            f"bigint(1e6 * pow({probability_sql}, 2)) AS weight",
        )
    )


def _leave_one_out_top_sql(top_k: int) -> str:
    """Return SQL for the ``top_k`` candidates in ``leaders``, ranked by leave-one-out count ``n``."""
    adjusted_sql = (
        "struct(l.count - int(l.candidate <=> category) AS n, l.candidate AS candidate)"
    )
    nonzero_sql = f"filter(transform(leaders, l -> {adjusted_sql}), l -> l.n > 0)"
    return f"slice(sort_array({nonzero_sql}, false), 1, {top_k})"


def leave_one_out_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the number of labelled products and the prediction accuracy on them."""
    return predictions_df.filter("category IS NOT NULL").selectExpr(
        "count(*) AS n_labelled",
        "avg(int(category <=> predicted_category)) AS accuracy",
    )


def impute_categories(predictions_df: DataFrame) -> DataFrame:
    """Fill null categories with their predictions and flag those rows with ``category_imputed``."""
    return predictions_df.withColumns(
        {
            "category": F.coalesce("category", "predicted_category"),
            "category_imputed": F.expr(
                "category IS NULL AND predicted_category IS NOT NULL"
            ),
        }
    ).drop("predicted_category")


def _with_features(products: DataFrame) -> DataFrame:
    """Extract each product's features: distinct name tokens, last token, size, color and price band.

    The last token is added as a separate feature because it is usually the garment type.
    """
    tokens_sql = r"regexp_extract_all(coalesce(product_name, ''), r'[\p{L}\p{N}]+', 0)"
    price_band_sql = (
        f"floor({PRICE_BANDS_PER_DOUBLING} * log2(coalesce(catalog_price, cost_price)))"
    )
    extra_features_sql = f"""array('last:' || try_element_at(words, -1), 'size:' || size,
                       'color:' || color, 'price:' || {price_band_sql})"""
    return (
        products.withColumn("product_name", ascii_lower("product_name"))
        .withColumn("words", F.expr(tokens_sql))
        .withColumn(
            "features",
            F.expr(f"array_union(words, array_compact({extra_features_sql}))"),
        )
        .select("product_id", "category", "features")
    )
