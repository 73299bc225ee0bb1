"""Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_THREADS = 16


def inherit_job_group(
    spark: SparkSession, action: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap ``action`` so that another thread runs it with this thread's job group and tags."""
    return inheritable_thread_target(spark)(action)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run ``actions`` concurrently and return their results in order.

    Waits for all actions to finish before raising the first exception.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [pool.submit(inherit_job_group(spark, action)) for action in actions]
    return [future.result() for future in futures]
