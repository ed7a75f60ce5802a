"""Test that functional dependency counts are exact for any chunk size and shuffle little data."""

import random
import re
from collections import defaultdict

import pytest

from tests.rows import get_final_plan, make_df, collect_sorted
from tillbook.operators import dependencies
from tillbook.queries import profiling


@pytest.mark.parametrize("rows_per_chunk", [1, 7, 1000])
def test_counts_are_independent_of_chunk_size(
    spark, configure, monkeypatch, rows_per_chunk
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_chunk)})
    monkeypatch.setattr(dependencies, "CHUNK_BYTES", 1)
    rng = random.Random(1)
    domains = {"a": range(60), "b": ["", "x", "x", "é"], "c": [7], "d": []}
    records = [
        {name: rng.choice([None, *values]) for name, values in domains.items()}
        for _ in range(150)
    ]
    expected = []
    for determinant, dependent in (
        (lhs, rhs) for lhs in domains for rhs in domains if lhs != rhs
    ):
        groups = defaultdict(list)
        for row in records:
            if row[determinant] is not None:
                groups[row[determinant]] += (
                    [] if row[dependent] is None else [row[dependent]]
                )
        n_violating = sum(len(set(values)) > 1 for values in groups.values())
        n_tested = sum(len(values) > 1 for values in groups.values())
        expected.append((determinant, dependent, len(groups), n_violating, n_tested))
    df = make_df(spark, records, "a long, b string, c int, d string")
    assert (
        collect_sorted(dependencies.count_dependency_violations(df, df.columns, True))
        == expected
    )


def test_hot_key_is_reduced_to_one_row_per_chunk(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr("0 AS guest", "id")
    summaries_df = dependencies._summarize_chunks(
        df, ["guest"], {"guest": "_h0", "id": "_h1"}
    )
    assert summaries_df.count() == 3


def test_no_partial_aggregation_before_main_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS till")
    plan = get_final_plan(dependencies.count_dependency_violations(df, ["id"]))
    _, before_shuffle = re.split(r"Exchange hashpartitioning\(place#\d+, value", plan)
    assert "Aggregate" not in before_shuffle


def test_discovery_scans_once_and_shuffles_only_summaries(spark, odd_data):
    plan = get_final_plan(profiling.dependency_discovery(spark, odd_data))
    _, before_shuffle = re.split(r"Exchange hashpartitioning\(place#\d+, value", plan)
    assert plan.count("FileScan") == 1 and "Aggregate" not in before_shuffle


def _get_planned_partition_count(spark, n_rows: int, n_keys: int) -> int:
    dependent_exprs = [f"id + {i} AS c{i}" for i in range(28)]
    df = spark.range(n_rows).selectExpr(f"id % {n_keys} AS key", *dependent_exprs)
    plan = (
        dependencies.count_dependency_violations(df, ["key"])
        ._jdf.queryExecution()
        .executedPlan()
    )
    return int(
        re.search(r"hashpartitioning\(place#\d+, value#\d+, (\d+)\)", plan.toString())[
            1
        ]
    )


@pytest.mark.parametrize("n_keys", [1_000_000, 4_000_000])
def test_groups_per_task_are_bounded(spark, configure, n_keys):
    configure({"spark.sql.shuffle.partitions": "2"})
    assert n_keys / _get_planned_partition_count(spark, n_keys, n_keys) < 300_000


def test_duplicate_keys_do_not_increase_partition_count(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    assert _get_planned_partition_count(spark, 1_000_000, 10) == 2


def test_sort_based_shuffle_is_used_only_when_task_state_exceeds_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(dependencies, "STATE_BYTES", 1_000)
    monkeypatch.setattr(dependencies, "MAX_STATE_BYTES", 4_000)
    assert _get_planned_partition_count(spark, 1_000, 1_000) == 200
    assert _get_planned_partition_count(spark, 10_000, 10_000) > 1_000
