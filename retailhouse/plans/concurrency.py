"""Running independent warehouse steps as concurrent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

# Independent steps (the five staging tables, the dimensions, the facts) run
# as concurrent Spark jobs, so a job that cannot fill the cluster on its own
# does not leave it idle.
MAX_CONCURRENT_STEPS = 5


def run_concurrently(calls: list[tuple[str, Callable[[], object]]]) -> dict[str, object]:
    """Run independent calls in threads; returns name -> result.

    Each call submits its own Spark jobs.  An exception is raised after all
    calls have finished, so no write is abandoned half-way by its caller.
    """
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_STEPS, max(len(calls), 1))) as pool:
        futures = [(name, pool.submit(fn)) for name, fn in calls]
        return {name: future.result() for name, future in futures}
