"""Running independent Spark jobs side by side.

Copying several tables or writing several small datasets are independent
jobs; submitting them from a few driver threads lets their tasks share the
cluster instead of leaving it idle between small jobs.  Results come back in
the order of the inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

DEFAULT_JOBS = 4


def run_all(tasks: Sequence[Callable[[], T]], max_jobs: int = DEFAULT_JOBS) -> list[T]:
    """Run the callables with at most ``max_jobs`` at a time; results in input order."""
    if max_jobs <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
