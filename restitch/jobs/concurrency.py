"""Concurrent submission of per-table Spark jobs, so small tables can use otherwise idle cores."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_TABLES = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_a_time: int = MAX_CONCURRENT_TABLES,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    After an error or interrupt, running items finish and no new ones start. Items are consumed lazily as threads
    become available, so the input can be arbitrarily large.
    """
    results: dict[int, Result] = {}
    running: dict[Future[Result], int] = {}

    def drain_futures(max_running: int) -> None:
        while len(running) > max_running:
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                results[running.pop(future)] = future.result()

    with ThreadPoolExecutor(at_a_time) as pool:
        for index, item in enumerate(items):
            # Wrap per item so each gets its own copy of the caller's job group and other local properties.
            running[pool.submit(inheritable_thread_target(spark)(func), item)] = index
            drain_futures(at_a_time - 1)
        drain_futures(0)
    return [results[index] for index in range(len(results))]
