"""Helpers for submitting independent Spark jobs concurrently and memoizing their shared inputs."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 32,
) -> list[Result]:
    """Apply ``func`` to each item in threads that inherit the caller's context, job group and scheduler pool.

    The first error is raised only after all calls finish, so no thread keeps writing after the job has failed.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Call the functions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda func: func(), funcs)


def once(method: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize a method per instance and arguments. Concurrent callers wait for the first call's result or exception."""
    lock = threading.Lock()

    @functools.wraps(method)
    def memoized(self, *args):
        new_future: Future = Future()
        with lock:
            cached_future = (
                vars(self)
                .setdefault("_outcomes", {})
                .setdefault((method, args), new_future)
            )
        if cached_future is new_future:
            try:
                new_future.set_result(method(self, *args))
            except BaseException as error:
                new_future.set_exception(error)
        return cached_future.result()

    return memoized
