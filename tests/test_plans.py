"""Query plan properties that determine how the jobs scale."""

import re

import pytest

from tests.rows import DAY, make_extract_df, get_final_plan, line
from tillbook.model import CUSTOMERS, PRODUCTS, SALE_ITEMS
from tillbook.operators import reconcile, reports
from tillbook.operators.conform import get_valid_rows, filter_by_days
from tillbook.operators.frames import lookup
from tillbook.operators.merge import upsert
from tillbook.operators.records import extract_headers
from tillbook.queries import entities
from tillbook.sources import dataset

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


def test_day_filter_is_pushed_down_to_scan(spark, configure, shop_data):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(filter_by_days(dataset.extract(spark, shop_data), [DAY]))
    assert "GreaterThanOrEqual(sale_date,2025-06-16)" in plan


def test_cleaning_preserves_column_pruning(spark, configure, shop_data):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(entities.extract_customers(spark, shop_data))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == ["line_no", *CUSTOMERS.columns]


def test_sales_with_totals_uses_single_scan_and_no_join(spark, shop_data):
    plan = get_final_plan(entities.sales_with_totals(spark, shop_data))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_header_extraction_avoids_sort_and_shuffle(spark, shop_data):
    plan = get_final_plan(extract_headers(dataset.csv_lines(spark, shop_data)))
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_identical_rows_are_deduplicated_before_lossless_join(spark, monkeypatch):
    original_lookup = reconcile.salted_lookup
    join_input_counts = []

    def lookup_spy(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(reconcile, "salted_lookup", lookup_spy)
    valid_df = get_valid_rows(make_extract_df(spark, *[line()] * 500, line(quantity=2)))
    lost_counts = reconcile.count_lost_values(valid_df).filter("n_lost > 0").collect()
    assert (lost_counts, join_input_counts) == ([("quantity", 501, 500)], [2])


def test_small_upsert_does_not_shuffle_target_table(spark, shop_data):
    items_df = dataset.stored(spark, shop_data, SALE_ITEMS)
    plan = get_final_plan(
        upsert(items_df, items_df.filter("quantity > 3"), ["item_id"])
    )
    assert "Exchange hashpartitioning" not in plan


def test_lookup_splits_skewed_key_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(
        skewed_df.join(key_counts_df, "key", "left")
    )
    assert "skew=true" in get_final_plan(lookup(skewed_df, key_counts_df, ["key"]))


def test_top_n_per_category_is_limited_before_shuffle(spark, shop_data):
    products_df, items_df = (
        dataset.stored(spark, shop_data, table) for table in (PRODUCTS, SALE_ITEMS)
    )
    plan = get_final_plan(reports.rank_products_by_margin(products_df, items_df))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
