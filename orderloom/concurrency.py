"""Run independent Spark actions concurrently, so small jobs can use the cores that large ones leave idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def action_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits an action to a thread pool, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently and return the results in input order."""
    with action_pool(spark) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]
