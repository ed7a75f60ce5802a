"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.reports import summarize_customer_activity
from tillbook.scratch import materialize

FEATURES = {
    "recency": "-unix_date(last_sale)",
    "frequency": "ln(n_sales)",
    "value": "log1p(greatest(spend, 0))",
}
CUSTOMERS_PER_PARTITION = 25_000
# K-means settings to try in order, as (max iterations, convergence tolerance).
EFFORTS = ((50, 0.01), (1000, 0.0))
# A fit has converged when at least this fraction of customers is closest to their own centroid.
SETTLED_SHARE = 0.95


def segment_customers(
    sales: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return activity, standardized features and k-means ``segment`` for each customer with sales.

    Segments are numbered from 1 in descending order of spend. K-means samples its initial centroids
    per partition, so customers are repartitioned by ID to make the result independent of the input
    layout. A fit that does not converge is retried with more iterations, and ``RuntimeError`` is
    raised if it still does not converge.
    """
    activity_df = materialize(summarize_customer_activity(sales))
    customers_df, n_customers = _standardize_features(activity_df)
    if n_customers == 0:
        return customers_df.withColumn("segment", F.lit(1))
    features_df = customers_df.withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    training_df = (
        features_df.repartition(
            1 + n_customers // CUSTOMERS_PER_PARTITION, "customer_id"
        )
        .sortWithinPartitions("customer_id")
        .select("features")
    )
    for max_iter, tolerance in EFFORTS:
        # The block solver fails when there are fewer distinct points than segments.
        k_means = KMeans(
            k=n_segments, seed=seed, maxIter=max_iter, tol=tolerance, solver="row"
        )
        model = k_means.fit(training_df)
        if (
            fraction := _nearest_centroid_fraction(model.transform(features_df))
        ) >= SETTLED_SHARE:
            break
    else:
        raise RuntimeError(
            f"segments did not settle: only {fraction:.1%} are nearest their own"
        )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *customers_df.columns, segment.alias("segment")
    )


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return the customer count and the mean activity and feature values for each segment."""
    metric_cols = ["days_idle", "n_sales", "spend", *FEATURES]
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("n_customers"),
        *(F.avg(name).alias(f"mean_{name}") for name in metric_cols),
    )


def _nearest_centroid_fraction(clustered_df: DataFrame) -> float:
    centroids_df = clustered_df.groupBy("prediction").agg(
        *(F.avg(name).alias(name) for name in FEATURES)
    )
    squared_distances = {
        row.prediction: sum((F.col(name) - row[name]) ** 2 for name in FEATURES)
        for row in centroids_df.collect()
    }
    all_distances = F.array(*squared_distances.values())
    assigned_distance = F.map_from_arrays(
        F.lit(list(squared_distances)), all_distances
    )[F.col("prediction")]
    return clustered_df.agg(
        F.avg((assigned_distance <= F.array_min(all_distances)).cast("int"))
    ).first()[0]


def _standardize_features(activity_df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``days_idle`` and z-scored features (0 if constant), and also return the row count.

    The mean and standard deviation are rounded so that floating-point summation order does not
    affect the result.
    """
    stats = activity_df.selectExpr(
        "count(*) AS n",
        "max(unix_date(last_sale)) AS latest",
        *(
            f"array(round(avg({sql}), 8), round(stddev_pop({sql}), 8)) AS {name}"
            for name, sql in FEATURES.items()
        ),
    ).first()
    columns = {"days_idle": F.lit(stats.latest) - F.unix_date("last_sale")}
    for name, sql in FEATURES.items():
        mean, stddev = stats[name]
        columns[name] = (F.expr(sql) - mean) / stddev if stddev else F.lit(0.0)
    return activity_df.withColumns(columns), stats.n
