"""Helpers for running job steps concurrently and retrying them on failure."""

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cellmart.errors import DataQualityError, SchemaError

log = logging.getLogger(__name__)

T = TypeVar("T")


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all steps to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_with_retries(
    name: str, step: Callable[[], T], retries: int, delay_seconds: float
) -> T:
    """Run an idempotent step, retrying up to ``retries`` times on failure.

    Schema and data quality errors are not retried, since a retry would read the same data.
    """
    for attempt in range(1, retries + 1):
        try:
            return step()
        except (SchemaError, DataQualityError):
            raise
        except Exception as error:
            log.warning(
                "%s failed, retry %d of %d follows: %s", name, attempt, retries, error
            )
            time.sleep(delay_seconds)
    return step()
