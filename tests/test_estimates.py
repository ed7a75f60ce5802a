"""Test that approximate statistics stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from tests.odd_dataset import write_dataset
from tests.rows import DAY, NEXT_DAY, in_order, collect_sorted
from tillbook.operators import sketches
from tillbook.operators.conform import filter_dated_rows
from tillbook.queries import estimates, profiling
from tillbook.sources import dataset


@pytest.fixture(params=["shop_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    cardinality_df = profiling.column_cardinality(spark, data_dir)
    exact_counts = dict(collect_sorted(cardinality_df, "column_name", "n_distinct"))
    non_null_counts = dict(
        collect_sorted(
            profiling.column_info(spark, data_dir), "column_name", "non_null"
        )
    )
    assert collect_sorted(estimates.approx_column_cardinality(spark, data_dir)) == [
        (name, non_null_counts[name], approx_estimate(exact_counts[name]))
        for name in exact_counts
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    rows = dataset.extract(spark, data_dir).select(*estimates.NUMERIC_COLUMNS).collect()
    quantiles = estimates.approx_numeric_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 35
    for name, percentile, n, estimate in quantiles:
        values = sorted(row[name] for row in rows if row[name] is not None)
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * n + 1
        assert n == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= percentile * n / 100 <= max_rank + tolerance


def test_approx_rolling_customer_counts_are_within_tolerance(spark, data_dir):
    customers_by_day = defaultdict(list)
    df = (
        filter_dated_rows(dataset.extract(spark, data_dir))
        .select("sale_day", "customer_id")
        .dropna()
    )
    for day, customer in df.collect():
        customers_by_day[day].append(customer)

    def expected_count(end_day: date, n_days: int):
        window_days = [
            day for day in customers_by_day if 0 <= (end_day - day).days < n_days
        ]
        return approx_estimate(
            len({customer for day in window_days for customer in customers_by_day[day]})
        )

    assert collect_sorted(estimates.approx_rolling_customers(spark, data_dir)) == [
        (
            day,
            len(customers_by_day[day]),
            expected_count(day, 1),
            expected_count(day, 28),
            expected_count(day, 10_000),
        )
        for day in sorted(customers_by_day)
    ]


def test_incremental_update_does_not_need_historical_rows(spark, tmp_path):
    def run_job(sale_date, customer_ids, **options):
        lines = in_order(
            [{"sale_date": str(sale_date), "customer_id": key} for key in customer_ids]
        )
        data_dir = write_dataset(tmp_path / str(sale_date), sales_extract=lines)
        return estimates.approx_rolling_customers(
            spark, data_dir, str(tmp_path / "out"), **options
        )

    run_job(DAY, [1, 2])
    updated_df = run_job(NEXT_DAY, [2, 3, 3], day=str(NEXT_DAY))
    assert collect_sorted(updated_df) == [(DAY, 2, 2, 2, 2), (NEXT_DAY, 3, 2, 3, 3)]


def test_estimates_distinct_count_for_date_range_from_daily_sketches(spark):
    df = spark.range(300_000).selectExpr(
        "date_add(DATE '2025-06-01', int(id % 3)) AS sale_day",
        "id DIV 2 AS customer_id",
    )
    sketches_df = sketches.daily_sketches(df, "customer_id")
    estimate_df = sketches.estimate_distinct_between(
        sketches_df, date(2025, 6, 2), date(2025, 6, 3)
    )
    assert estimate_df.first().approx_distinct == approx_estimate(150_000)


def test_finds_heavy_hitter_at_end_of_input(spark):
    df = spark.range(100_000, numPartitions=4).selectExpr(
        "CASE WHEN id >= 99000 THEN -1 WHEN id < 999 THEN -2 WHEN id % 3 > 0 THEN id END AS key"
    )
    assert collect_sorted(sketches.find_heavy_hitters(df)) == [("key", -1, 1000)]
