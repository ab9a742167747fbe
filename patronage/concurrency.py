"""Helpers for submitting independent Spark jobs concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS_SETTING = "spark.patronage.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 8

# Enough tasks to keep each core busy while some of the concurrent jobs are in query planning.
_TASKS_PER_CORE = 4

_slot_available = threading.Condition()
_active_task_counts: list[int] = []


def get_max_concurrent_jobs(spark: SparkSession) -> int:
    """Return the maximum number of jobs that may run concurrently."""
    return max(
        1, int(spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS)))
    )


@contextmanager
def cache_slot(spark: SparkSession, tasks: int = 1) -> Iterator[None]:
    """Acquire a concurrency slot for a job that caches data, such as fitting a tree model.

    ``tasks`` is the job's task count. The slot limit is process-wide, so nested thread pools share it. This also
    blocks while the active jobs have enough tasks to saturate all cores, as another would only add memory pressure.
    """
    max_slots = get_max_concurrent_jobs(spark)
    task_threshold = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with _slot_available:
        _slot_available.wait_for(
            lambda: len(_active_task_counts) < max_slots
            and sum(_active_task_counts) < task_threshold
        )
        _active_task_counts.append(tasks)
    try:
        yield
    finally:
        with _slot_available:
            _active_task_counts.remove(tasks)
            _slot_available.notify_all()


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run the callables in threads that inherit the caller's job group, and return their results in order."""
    if len(funcs) < 2:
        return [func() for func in funcs]
    with ThreadPoolExecutor(max_workers=get_max_concurrent_jobs(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in order."""
    return run_concurrently(spark, *(partial(func, item) for item in items))


def map_concurrently_to_dict(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each distinct item concurrently and return the results keyed by item."""
    distinct_items = list(dict.fromkeys(items))
    return dict(
        zip(distinct_items, map_concurrently(spark, func, distinct_items), strict=True)
    )
