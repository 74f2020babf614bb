"""Submitting independent Spark jobs from parallel driver threads.

Spark schedules jobs from several threads at once; with
``spark.scheduler.mode=FAIR`` they share the executors.  Loads use this for
tables that do not depend on each other.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(tasks: dict[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Run independent steps (each submitting Spark jobs) in parallel threads.

    All steps run to completion; then the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, max_workers)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        wait(futures.values())
    return {name: f.result() for name, f in futures.items()}
