"""Simulate the loss of all executors by dropping a running job's shuffle outputs."""

from collections.abc import Callable
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows_equal

# Without a cap, a step that takes longer than the interval between failures would never finish.
MAX_INJECTED_FAILURES = 16


def drop_shuffle_outputs(spark: SparkSession) -> None:
    """Unregister shuffle outputs so that fetches fail and Spark recomputes the upstream stages."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Run a job normally, rerun it with shuffle loss injected throughout, and assert the rows match."""
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    jobs_before_baseline = get_job_count()
    expected = job().collect()
    jobs_after_baseline = get_job_count()
    finished = Event()
    failure_points = []
    jobs_per_failure = (
        jobs_after_baseline - jobs_before_baseline
    ) // MAX_INJECTED_FAILURES + 1

    def inject_failures() -> None:
        while len(failure_points) < MAX_INJECTED_FAILURES and not finished.wait(0.02):
            if (job_count := get_job_count()) >= max(
                failure_points, default=jobs_after_baseline
            ) + jobs_per_failure:
                drop_shuffle_outputs(spark)
                failure_points.append(job_count)

    injector_thread = Thread(target=inject_failures)
    injector_thread.start()
    try:
        actual = job().collect()
    finally:
        finished.set()
        injector_thread.join()
    assert expected and failure_points
    assert_rows_equal(actual, expected)
