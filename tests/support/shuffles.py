"""Measure the shuffle write records of Spark jobs."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle write records across its stages."""
    sc = spark.sparkContext
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()

    def get_job_ids() -> set[int]:
        jvm_sc.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    previous_job_ids = get_job_ids()
    action()
    stages = {
        stage
        for job_id in get_job_ids() - previous_job_ids
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    assert stages, "no job was seen"
    retained_stages = (stage for stage in stages if tracker.getStageInfo(stage))
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in retained_stages
    )
