"""Capture Spark stage metrics for a block of code."""

from contextlib import contextmanager
from uuid import uuid4


@contextmanager
def stages_run(spark):
    """Yield a list that is populated with the block's stage metrics on exit."""
    context = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages += map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    )
