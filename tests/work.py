"""Count input and shuffle records across all Spark jobs triggered by an action."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Work:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Work]:
    """Yield row metrics for the jobs started in the block, populated when the block exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Work()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long session, Spark evicts skipped stages from the status store first, so some may be missing.
    for stage_id in filter(sc.statusTracker().getStageInfo, stage_ids):
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
