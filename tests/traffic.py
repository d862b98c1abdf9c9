"""Collect Spark shuffle, result size and spill metrics for a block of code."""

import uuid
from collections import Counter
from contextlib import contextmanager

_METRICS = (
    "shuffleWriteBytes",
    "shuffleWriteRecords",
    "resultSize",
    "diskBytesSpilled",
)


@contextmanager
def traffic(spark):
    """Yield a Counter that is populated on exit with metrics summed over the block's stages."""
    sc, totals = spark.sparkContext, Counter()
    jvm_sc = sc._jsc.sc()

    def run_marker_stage() -> int:
        tag = uuid.uuid4().hex
        sc.addJobTag(tag)
        sc._jsc.parallelize([0], 1).count()
        sc.removeJobTag(tag)
        jvm_sc.listenerBus().waitUntilEmpty()
        (job_id,) = jvm_sc.statusTracker().getJobIdsForTag(tag)
        return sc.statusTracker().getJobInfo(job_id).stageIds[0]

    first_stage_id = run_marker_stage() + 1
    yield totals
    for stage_id in range(first_stage_id, run_marker_stage()):
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            totals.update({name: getattr(stage, name)() for name in _METRICS})
