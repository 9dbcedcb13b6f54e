"""Collect shuffle and output metrics for a job from Spark's status store."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    """Total shuffle write and output records, and the highest per-stage mean of shuffle read records per task."""

    shuffled: int
    written: int
    task_rows: float


def measure_job(spark: SparkSession, job: Callable[[], object]) -> JobMetrics:
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1, numPartitions=1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    job()
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id, run_marker_stage()),
    )
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
    return JobMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages),
    )
