"""Concurrent execution of Spark actions."""

import time

import pytest

from tillbook.session import run_concurrently


def test_actions_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "retail")
    results = run_concurrently(
        spark, spark.range(3).count, lambda: sc.getLocalProperty("team")
    )
    sc.setLocalProperty("team", None)
    assert results == [3, "retail"]


def test_error_is_raised_only_after_other_actions_complete(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed
