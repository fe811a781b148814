"""Fault injection that simulates executor loss in a local Spark session."""

import threading
from contextlib import contextmanager


@contextmanager
def losing_executors(spark, jobs_between=3):
    """Drop all shuffle output and cached blocks every few jobs, forcing Spark to recompute them.

    Yields a list that records the ID of the latest active job at each simulated failure.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_job_ids = []
    spark_env = sc._jsc.sc().env()

    def inject_failures():
        while not stop_event.wait(0.05):
            active_job_ids = sc.statusTracker().getActiveJobsIds()
            if active_job_ids and (
                not affected_job_ids
                or min(active_job_ids) > affected_job_ids[-1] + jobs_between
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for cached_rdd in sc._jsc.getPersistentRDDs().values():
                    cached_rdd.unpersist(False)
                affected_job_ids.append(max(active_job_ids))

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()
