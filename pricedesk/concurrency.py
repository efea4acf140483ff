"""Concurrent submission of independent Spark jobs, to make use of otherwise idle cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run ``funcs`` in threads and return their results, or raise the first error in input order.

    Each inherits the caller's job group and scratch scope. Blocks until all have finished.
    """
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
        return [future.result() for future in futures]
