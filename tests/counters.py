"""Collect job metrics from Spark's status store."""

import uuid


def collect_stage_metrics(spark, job):
    """Run a job and return the metrics for the last attempt of each stage."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    job()
    sc.setJobGroup("", "")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
