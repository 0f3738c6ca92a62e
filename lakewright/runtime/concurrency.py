"""Run independent Spark jobs concurrently and isolate their failures."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field
from typing import Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 5


@dataclass
class JobResults(Generic[Result]):
    """Results and exceptions from independent jobs, keyed by job name."""

    results: dict[str, Result] = field(default_factory=dict)
    failures: dict[str, Exception] = field(default_factory=dict)

    def raise_failures(self) -> dict[str, Result]:
        """Raise an ExceptionGroup if any job failed; otherwise return the results."""
        if self.failures:
            raise ExceptionGroup(
                f"Failed: {', '.join(self.failures)}", list(self.failures.values())
            )
        return self.results


def run_isolated(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> JobResults[Result]:
    """Run independent jobs concurrently. A failure is logged and does not stop the other jobs."""
    job_results: JobResults[Result] = JobResults()
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    for name, future in futures.items():
        if error := future.exception():
            log.error("%s failed: %s", name, error)
            job_results.failures[name] = error
        else:
            job_results.results[name] = future.result()
    return job_results


def run_together(
    spark: SparkSession, /, **jobs: Callable[[], Result]
) -> dict[str, Result]:
    """Run independent writes concurrently and raise if any of them fails."""
    return run_isolated(spark, jobs).raise_failures()
