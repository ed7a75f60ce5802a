"""Approximate statistics for tables too large to profile exactly, without shuffling input rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.values import fingerprint_sql, quoted
from tillbook.operators.frames import (
    aggregate_to_rows,
    row_count_subquery,
    explode_entries,
)

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and HyperLogLog distinct count estimate."""
    hashed_df = df.selectExpr(
        *(f"{fingerprint_sql(n)} AS {quoted(n)}" for n in df.columns)
    )
    measures = {
        name: {
            "non_null": f"count({column})",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({column}, {SKETCH_BITS}))",
        }
        for name, column in zip(df.columns, map(quoted, df.columns), strict=True)
    }
    return aggregate_to_rows(hashed_df, measures)


def approx_quantiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate the percentiles of each numeric column. Estimates are actual column values."""
    probabilities = ", ".join(str(percentile / 100) for percentile in percentiles)
    measures = {
        name: {
            "n": f"count({quoted(name)})",
            "estimates": f"percentile_approx({quoted(name)}, array({probabilities}), {QUANTILE_ACCURACY})",
        }
        for name in df.columns
    }
    return (
        aggregate_to_rows(df, measures)
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .selectExpr("column_name", "percentile", "n", "estimates[place] AS estimate")
    )


def find_heavy_hitters(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return each id column's values with a frequency of at least ``min_support``, with row counts.

    A fixed-size Misra-Gries summary finds candidates with no false negatives. A second scan counts
    only those candidates to remove the false positives.
    """
    candidates = df.stat.freqItems(df.columns, min_support / 2).first()
    candidate_exprs = {}
    for name, ids in zip(df.columns, candidates, strict=True):
        in_list = ", ".join(str(key) for key in ids if key is not None) or "NULL"
        candidate_exprs[name] = {
            "key_id": f"IF({quoted(name)} IN ({in_list}), {quoted(name)}, NULL)"
        }
    return (
        df.select(explode_entries(candidate_exprs))
        .filter("key_id IS NOT NULL")
        .groupBy("column_name", "key_id")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") / row_count_subquery(df) >= min_support)
    )


def daily_sketches(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null count and HyperLogLog sketch (a few kB) of ``key`` per ``sale_day``."""
    return (
        df.dropna(subset=["sale_day", key])
        .groupBy("sale_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(key, SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_rolling_distinct(sketches: DataFrame, n_days: int) -> DataFrame:
    """Estimate daily, trailing ``n_days`` and cumulative distinct counts.

    These are returned as ``on_day``, ``in_window`` and ``to_date``. The unpartitioned windows
    process only one row per day.
    """
    day_window = Window.orderBy(F.unix_date("sale_day"))
    merged_sketch = F.hll_union_agg("sketch")
    return sketches.select(
        "sale_day",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("on_day"),
        F.hll_sketch_estimate(
            merged_sketch.over(day_window.rangeBetween(1 - n_days, 0))
        ).alias("in_window"),
        F.hll_sketch_estimate(merged_sketch.over(day_window)).alias("to_date"),
    )


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge the daily sketches in an inclusive date range into a one-row distinct estimate."""
    return sketches.filter(F.col("sale_day").between(start_date, end_date)).select(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct")
    )
