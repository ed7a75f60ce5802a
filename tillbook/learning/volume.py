"""Daily row count forecasting per channel.

The model is a day-of-week level plus a linear trend. Both are fitted with medians for robustness,
because the history contains the same outages and promotion spikes the forecast is meant to detect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.scratch import materialize

DAYS_PER_WEEK = 7


def forecast_volume(df: DataFrame, test_days: int = DAYS_PER_WEEK) -> DataFrame:
    """Forecast each channel's daily row count for the last ``test_days`` from the preceding days.

    ``df`` must have ``channel`` and ``sale_day``. The result has ``expected_rows``, ``actual_rows``
    and ``mean_rows``, the training mean used as a baseline. Window functions run on daily
    aggregates, not raw rows.
    """
    daily_counts_df = materialize(
        df.groupBy("channel", "sale_day").agg(F.count("*").alias("n"))
    )
    first_day, last_day = (
        daily_counts_df.select(agg_fn("sale_day")).scalar() for agg_fn in (F.min, F.max)
    )
    date_spine_df = (
        daily_counts_df.select("channel")
        .distinct()
        .withColumn("days", F.sequence(first_day, last_day))
        .select("channel", F.explode("days").alias("sale_day"), F.lit(0).alias("n"))
    )
    series_df = (
        daily_counts_df.unionByName(date_spine_df)
        .groupBy("channel", "sale_day")
        .agg(F.sum("n").alias("actual_rows"))
        .withColumn("x", F.datediff("sale_day", last_day))
        .withColumn("y", F.when(F.col("x") <= -test_days, F.col("actual_rows")))
    )
    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy("channel", F.dayofweek("sale_day"))
    train_x = F.when(F.col("y").isNotNull(), F.col("x"))
    # Estimate a slope from each training day to its weekday's median point. Days within a week of
    # that point give noisy estimates and are excluded.
    delta_x = F.col("x") - F.median(train_x).over(weekday_window)
    delta_y = F.col("y") - F.median("y").over(weekday_window)
    level = F.median(F.expr("y - slope * x"))
    expected = F.coalesce(
        level.over(weekday_window), level.over(channel_window)
    ) + F.expr("slope * x")
    return (
        series_df.withColumn(
            "slope", F.when(F.abs(delta_x) > DAYS_PER_WEEK, delta_y / delta_x)
        )
        .withColumn(
            "slope", F.coalesce(F.median("slope").over(channel_window), F.lit(0.0))
        )
        .withColumns(
            {
                "expected_rows": F.greatest(expected, F.lit(0.0)),
                "mean_rows": F.avg("y").over(channel_window),
            }
        )
        .filter("y IS NULL AND mean_rows > 0")
        .select("channel", "sale_day", "actual_rows", "expected_rows", "mean_rows")
    )


def compute_forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the mean baseline."""
    return forecast_df.selectExpr(
        "sum(abs(actual_rows - expected_rows)) AS forecast_error",
        "sum(abs(actual_rows - mean_rows)) AS plain_mean_error",
    )
