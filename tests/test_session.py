"""Tests for running Spark jobs concurrently."""

from functools import partial
from threading import Barrier

from starwright.session import run_concurrently


def test_jobs_inherit_local_properties_but_do_not_share_them(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def run_job(name: str) -> tuple[str, str]:
        sc.setLocalProperty("own", name)
        barrier.wait()
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "caller")
    try:
        actual = run_concurrently(spark, *(partial(run_job, name) for name in "abc"))
    finally:
        sc.setLocalProperty("inherited", None)
    assert actual == [("caller", name) for name in "abc"]
    assert sc.getLocalProperty("own") is None
