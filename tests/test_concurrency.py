import threading

from spokelake.concurrency import run_concurrently


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(3, timeout=60)

    def run_job(name):
        sc.setLocalProperty("test.own", name)
        barrier.wait()
        return sc.getLocalProperty("test.inherited"), sc.getLocalProperty("test.own")

    sc.setLocalProperty("test.inherited", "yes")
    try:
        assert run_concurrently(spark, run_job, "abc", 3) == [
            ("yes", name) for name in "abc"
        ]
    finally:
        sc.setLocalProperty("test.inherited", None)
