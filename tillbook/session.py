"""SparkSession helpers. The library also works with sessions created elsewhere."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MIN_PARTITIONS = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``spark-submit``."""
    spark_conf = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tillbook").config(map=spark_conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or one per core (min ``MIN_PARTITIONS``)."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(configured)
        if configured
        else max(MIN_PARTITIONS, spark.sparkContext.defaultParallelism)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results in argument order or raises the
    exception of the first failed action in that order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
