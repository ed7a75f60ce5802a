"""Column profiling, functional dependencies and amount checks on small hand-written inputs."""

import pytest

from tests.rows import make_extract_df, make_df, line, collect_sorted
from tillbook.model import SOURCE_COLUMNS, TABLES
from tillbook.operators import consistency, dependencies, normal_form, profile
from tillbook.operators.conform import replace_markers_with_null
from tillbook.queries import profiling


def test_single_value_with_nulls_is_constant_but_all_null_is_not(spark):
    df = make_df(
        spark,
        [("x", None, 1, 1), (None, None, 2, 2)],
        "a string, b string, c int, d int",
    )
    assert collect_sorted(profile.classify_columns(df, {"d": "c"})) == [
        ("a", "constant", None),
        ("b", "keep", None),
        ("c", "keep", None),
        ("d", "duplicate", 100.0),
    ]


def test_profiling_supports_arbitrary_column_names_and_types(spark):
    df = make_df(
        spark, [(1.5, "NA"), (float("nan"), "x"), (None, "y")], "a double, b string"
    )
    df = df.toDF("net.price", "it's `odd`")
    assert collect_sorted(
        profile.profile_missing_values(df), "column_name", "n_missing", "n_markers"
    ) == [
        ("it's `odd`", 1, 1),
        ("net.price", 2, 1),
    ]
    cardinality_df = profile.profile_cardinality(
        replace_markers_with_null(df, df.columns)
    )
    assert collect_sorted(cardinality_df, "column_name", "n_distinct") == [
        ("it's `odd`", 2),
        ("net.price", 1),
    ]


def test_cardinality_band_thresholds_are_exclusive(spark):
    df = spark.range(20).selectExpr(
        "id AS all", "id % 18 AS most", "id % 2 AS few", "0 AS one"
    )
    assert collect_sorted(profile.profile_cardinality(df), "place", "pct", "band") == [
        (1, 100.0, "high"),
        (2, 90.0, None),
        (3, 10.0, None),
        (4, 5.0, "low"),
    ]


def test_equality_rate_counts_nulls_as_unequal(spark):
    df = make_df(spark, [(1, 1), (1, 2), (None, 1), (None, None)], "a int, b int")
    assert collect_sorted(profile.compute_equality_rate(df, "a", "b")) == [
        (4, 1, 25.0, "25 %")
    ]


def test_only_checked_columns_trigger_dependency_violations(spark):
    df = make_extract_df(spark, line(color="red", category="Tops"), line(color="blue"))
    count_aliases = {"category": "n_categories", "color": "n_colors"}
    assert dependencies.find_dependency_violations(
        df, "product_id", count_aliases, ["category"]
    ).isEmpty()
    assert collect_sorted(
        dependencies.find_dependency_violations(df, "product_id", count_aliases)
    ) == [(1, 1, 2)]


def test_one_cent_difference_is_within_tolerance(spark):
    totals = ["30.00", "30.01", "30.02", "29.99", "29.98", None]
    df = make_extract_df(
        spark, *(line(quantity=3, item_total=total) for total in totals)
    )
    assert collect_sorted(consistency.amount_mismatches(df), "line_no") == [(3,), (5,)]


def test_missing_rate_increase_of_exactly_ten_points_does_not_alert(spark):
    df = spark.range(60).selectExpr(
        "date_add(DATE '2025-06-01', int(id DIV 30)) AS day",
        "IF(id < 7 OR id >= 50, NULL, 1) AS ten_more",
        "IF(id < 7 OR id >= 49, NULL, 1) AS over_ten",
    )
    assert collect_sorted(
        profile.compute_missing_rate_drift(df, "day").filter("alert"), "column_name"
    ) == [("over_ten",)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_proposed_normal_form_matches_sales_model(spark, data_root, scale):
    proposal = profiling.propose_normal_form(spark, str(data_root / scale)).collect()
    excluded_columns = {"gender", "brand", "discounted", "order_note"}
    assert {row.column_name for row in proposal if row.role == "constant"} == {
        "gender",
        "brand",
    }
    assignments = [row for row in proposal if row.column_name not in excluded_columns]
    assert {(row.table_name, row.column_name) for row in assignments} == {
        (f"by_{table.key}", name)
        for table in TABLES
        for name in set(table.source_columns) - excluded_columns
    }
    assert {
        (row.table_name, row.parent_table) for row in proposal if row.parent_table
    } == {
        ("by_sale_id", "by_customer_id"),
        ("by_item_id", "by_sale_id"),
        ("by_item_id", "by_product_id"),
    }


def test_proposal_covers_every_column_of_edge_case_data(spark, odd_data):
    proposal = profiling.propose_normal_form(spark, odd_data).collect()
    assert {row.column_name for row in proposal} >= set(SOURCE_COLUMNS)


def test_transitive_dependency_is_split_into_separate_table(spark):
    df = spark.range(400).selectExpr(
        "id % 40 AS shop",
        "id % 40 DIV 5 AS town",
        "id % 40 DIV 20 AS land",
        "id % 7 AS till",
    )
    distinct_counts = profile.compute_distinct_counts(df)
    strengths = normal_form.compute_dependency_strengths(df, distinct_counts)
    proposal_df = normal_form.propose_tables(df.schema, distinct_counts, strengths)
    non_primary_key_df = proposal_df.filter("role <> 'primary_key'")
    assert collect_sorted(non_primary_key_df, "table_name", "column_name", "role") == [
        ("by_row_id", "shop", "foreign_key"),
        ("by_row_id", "till", "attribute"),
        ("by_shop", "town", "foreign_key"),
        ("by_town", "land", "attribute"),
    ]
