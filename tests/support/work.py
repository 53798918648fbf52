"""Count the rows that Spark reads and shuffles for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with ``rows_read`` and ``rows_shuffled`` for all jobs in the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )
