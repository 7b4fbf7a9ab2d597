"""Helpers for shipping Python functions to executors and running Spark jobs concurrently."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

_Function = TypeVar("_Function", bound=Callable)


def task_function(function: _Function) -> _Function:
    """Pickle the function's module by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Returns the results in input order. An error is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
