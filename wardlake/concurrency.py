"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 10


def map_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run the job for each item in a thread pool. If one fails, the others finish before its error is raised."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run zero-argument jobs concurrently, with the same error handling as `map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
