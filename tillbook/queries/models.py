"""Jobs that train machine learning models on a dataset and apply them to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.learning import anomalies, categories, segments, volume
from tillbook.model import PRODUCTS, SALES
from tillbook.operators.conform import filter_dated_rows, replace_markers_with_null
from tillbook.operators.ranking import with_global_row_number
from tillbook.queries.common import resolve_output_dir, report
from tillbook.scratch import materialize, write_and_read
from tillbook.sources import dataset


def impute_product_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the products with missing categories imputed, and report leave-one-out accuracy."""
    job_dir = resolve_output_dir(spark, output_dir)
    products_df = dataset.stored(spark, data_dir, PRODUCTS)
    predictions_df = materialize(categories.predict_categories(products_df))
    categories.impute_categories(predictions_df).write.parquet(f"{job_dir}/products")
    report(
        spark,
        job_dir,
        categories.leave_one_out_accuracy(predictions_df).first().asDict(),
    )
    return predictions_df.selectExpr(
        "product_id",
        "category",
        "predicted_category",
        "coalesce(category, predicted_category) AS filled_category",
    )


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers with purchases into five segments, and write a summary of each segment."""
    job_dir = resolve_output_dir(spark, output_dir)
    segmented_df = write_and_read(
        segments.segment_customers(dataset.stored(spark, data_dir, SALES)),
        f"{job_dir}/customers",
    )
    segments.describe_segments(segmented_df).write.parquet(f"{job_dir}/segments")
    return segmented_df.select(
        "customer_id", "days_idle", "n_sales", "spend", "segment"
    )


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return forecast and actual row counts per channel for the last seven days."""
    job_dir = resolve_output_dir(spark, output_dir)
    dated_df = filter_dated_rows(
        replace_markers_with_null(dataset.extract(spark, data_dir))
    )
    forecast_df = write_and_read(
        volume.forecast_volume(dated_df), f"{job_dir}/forecast"
    )
    report(spark, job_dir, volume.compute_forecast_errors(forecast_df).first().asDict())
    return forecast_df.drop("mean_rows")


def line_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's anomaly score, main reason and rank by descending score."""
    scored_df = anomalies.score_lines(dataset.extract(spark, data_dir))
    return with_global_row_number(scored_df, [F.desc("score"), F.asc("line_no")])
