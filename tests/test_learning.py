"""Evaluate the models on held-out data and on synthetic data with known patterns."""

import json
from datetime import date

import numpy as np
import pytest

from tests.rows import DAY, make_extract_df, line, collect_sorted, make_tables
from tillbook.learning import anomalies, categories, segments, volume
from tillbook.model import SALES
from tillbook.queries import cleaning, models
from tillbook.sources import dataset


def collect_predictions(spark, *products):
    predictions_df = categories.predict_categories(
        make_tables(spark, products=products)["products"]
    )
    return [
        row.predicted_category for row in predictions_df.orderBy("product_id").collect()
    ]


def test_category_model_is_accurate_and_imputes_missing_values(
    spark, shop_data, tmp_path
):
    rows = models.impute_product_category(spark, shop_data, str(tmp_path)).collect()
    labelled_rows = [row for row in rows if row.category is not None]
    accuracy = np.mean(
        [row.category == row.predicted_category for row in labelled_rows]
    )
    assert accuracy >= 0.7
    assert json.loads((tmp_path / "report.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)
    written_df = spark.read.parquet(str(tmp_path / "products"))
    assert collect_sorted(
        written_df, "product_id", "category", "category_imputed"
    ) == sorted(
        (row.product_id, row.filled_category, row.category is None) for row in rows
    )


def test_category_prediction_has_no_label_leakage(spark):
    other_products = [
        (2, "Wool Boots", "Shoes"),
        (3, "Silk Shirt", "Tops"),
        (4, "Wool Shirt", "Tops"),
    ]
    for label in ("Shoes", "Tops", "Hats", None):
        assert (
            collect_predictions(spark, (1, "Suede Boots", label), *other_products)[0]
            == "Shoes"
        )


def test_high_cardinality_categories_are_not_cross_joined_with_products(spark):
    products_df = spark.range(12_000).selectExpr(
        "id AS product_id",
        "'Soft Cotton kind' || id % 3000 AS product_name",
        "'category ' || id % 3000 AS category",
        "'red' AS color",
        "string(id % 7) AS size",
        "10 AS catalog_price",
        "5 AS cost_price",
    )
    n_features = 7
    max_votes = 12_000 * n_features * categories.VOTES_PER_FEATURE
    assert categories.compute_category_votes(products_df).count() <= max_votes
    assert (
        categories.leave_one_out_accuracy(
            categories.predict_categories(products_df)
        ).first()[1]
        == 1
    )


def test_prediction_is_null_only_for_sole_labelled_product(spark):
    products = [(1, "Cap", "Hats"), (2, None, None), (3, "", None)]
    assert collect_predictions(spark, *products) == [None, "Hats", "Hats"]


@pytest.mark.parametrize("data", ["shop_data", "odd_data"])
def test_segments_are_compact_and_independent_of_partitioning(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    result_df = models.customer_segments(spark, data_dir, str(tmp_path))
    _, days_idle, n_sales, spend, labels = np.array(
        collect_sorted(result_df), dtype=float
    ).T
    features = np.column_stack([days_idle, np.log(n_sales), np.log1p(spend.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) + 1 == labels) >= 0.95
    assert ((features - centroids[labels.astype(int) - 1]) ** 2).sum() <= 0.6 * (
        features**2
    ).sum()

    summary_df = spark.read.parquet(str(tmp_path / "segments"))
    segment_sizes_df = result_df.groupBy("segment").count()
    assert collect_sorted(summary_df, "segment", "n_customers") == collect_sorted(
        segment_sizes_df
    )
    rerun_df = segments.segment_customers(
        dataset.stored(spark, data_dir, SALES).repartition(7)
    )
    assert collect_sorted(rerun_df, *result_df.columns) == collect_sorted(result_df)


def test_unconverged_fit_retries_or_raises(spark, shop_data, monkeypatch):
    sales_df = dataset.stored(spark, shop_data, SALES)
    monkeypatch.setattr(segments, "SETTLED_SHARE", 1.0)
    monkeypatch.setattr(segments, "EFFORTS", [(1, 0.0)])
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.segment_customers(sales_df)
    monkeypatch.setattr(segments, "EFFORTS", [(1, 0.0), (1000, 0.0)])
    assert segments.segment_customers(sales_df).count() > 0


def test_identical_customers_share_one_segment(spark):
    sales_df = make_tables(spark, sales=[(1, DAY, 1), (2, DAY, 2)])["sales"]
    assert collect_sorted(
        segments.segment_customers(sales_df), "days_idle", "segment"
    ) == [(0, 1), (0, 1)]


def test_forecast_beats_mean_baseline_on_held_out_days(spark, data_root, tmp_path):
    models.daily_volume_forecast(spark, str(data_root / "sf0.1"), str(tmp_path))
    metrics = json.loads((tmp_path / "report.json").read_text())
    assert metrics["forecast_error"] < 0.8 * metrics["plain_mean_error"]


@pytest.mark.parametrize("last_week_factor", [1, 3])
def test_forecast_captures_weekly_seasonality_and_trend_despite_outage(
    spark, last_week_factor
):
    baseline_expr = "20 + id + IF(id % 7 = 5, 30, 0)"
    count_expr = f"CASE WHEN id = 8 THEN 0 WHEN id >= 49 THEN {last_week_factor} ELSE 1 END * ({baseline_expr})"
    history_df = spark.range(56).selectExpr(
        "date_add(DATE '2025-05-19', int(id)) AS sale_day",
        f"explode(array_repeat(string(NULL), int({count_expr}))) AS channel",
    )
    new_channel_df = spark.sql(
        "SELECT DATE '2025-07-13' AS sale_day, 'kiosk' AS channel"
    )
    forecast_df = volume.forecast_volume(history_df.union(new_channel_df))
    assert collect_sorted(forecast_df, "sale_day", "channel", "expected_rows") == [
        (date(2025, 7, day - 42), None, pytest.approx(20 + day + 30 * (day % 7 == 5)))
        for day in range(49, 56)
    ]


def test_forecasts_and_scores_are_finite_on_edge_case_data(spark, odd_data):
    forecast_rows = models.daily_volume_forecast(spark, odd_data).collect()
    assert len(forecast_rows) == 7 * len({row.channel for row in forecast_rows}) > 0
    assert all(0 <= row.expected_rows < np.inf for row in forecast_rows)
    ranks, scores = zip(
        *collect_sorted(models.line_anomaly_scores(spark, odd_data), "place", "score")
    )
    assert ranks == tuple(range(1, dataset.extract(spark, odd_data).count() + 1))
    assert list(scores) == sorted(scores, reverse=True)
    assert np.isfinite(scores).all()


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    normal_line = line(original_price=10, discount_applied=0, discount_percent="0%")
    overrides_by_reason = {
        "quantity": {"quantity": 400, "item_total": 4000},
        "price_for_product": {"unit_price": 1000, "item_total": 1000},
        "discount_depth": {"discount_applied": 9, "discount_percent": "90%"},
        "stated_discount": {"discount_percent": "50%"},
        "billed_total": {"item_total": 70},
    }
    df = make_extract_df(
        spark,
        *(normal_line | values for values in overrides_by_reason.values()),
        *[normal_line] * 200,
    )
    flagged_df = anomalies.score_lines(df).filter("score > 0")
    assert collect_sorted(flagged_df, "line_no", "reason") == list(
        enumerate(overrides_by_reason, start=1)
    )


def test_price_outliers_rank_among_top_anomalies(spark, shop_data):
    ranked_df = models.line_anomaly_scores(spark, shop_data)
    outliers_df = cleaning.price_outliers(spark, shop_data)
    outlier_ranks = collect_sorted(
        ranked_df.join(outliers_df, "line_no", "semi"), "place"
    )
    assert outlier_ranks
    assert outlier_ranks[-1][0] <= 0.03 * ranked_df.count()
