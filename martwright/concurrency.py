"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Any]
) -> Future:
    """Submit `action` to the pool, inheriting the caller's job group, tags and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [submit(pool, spark, action) for action in actions]
        return [future.result() for future in futures]
