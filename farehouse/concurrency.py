"""Run Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], limit: int = 8
) -> list[T]:
    """Run independent jobs concurrently and return their results in submission order.

    All jobs run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=limit) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, items: Iterable[T], steps: Sequence[Callable[[T], object]]
) -> dict[T, BaseException | None]:
    """Run items through the steps and return each item's exception, or None on success.

    Each step processes items sequentially on its own thread, so it can start the next item while
    downstream steps are still running. An item that fails a step skips the remaining steps.
    """

    def run_step(
        step: Callable[[T], object], item: T, upstream_future: Future | None
    ) -> None:
        if upstream_future:
            upstream_future.result()
        step(item)

    futures: dict[T, Future | None] = dict.fromkeys(items)
    with ExitStack() as stack:
        for step in steps:
            pool = stack.enter_context(ThreadPoolExecutor(max_workers=1))
            task = inheritable_thread_target(spark)(run_step)
            futures = {
                item: pool.submit(task, step, item, futures[item]) for item in futures
            }
    return {item: future.exception() for item, future in futures.items()}
