"""Run parametrized test cases concurrently, since each mostly waits on small Spark jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, test: Callable, case: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``case`` for each selected parameter set of ``test`` and yield futures by node ID."""
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            item.nodeid: pool.submit(case, **item.callspec.params)
            for item in request.session.items
            if item.function is test
        }
    finally:
        pool.shutdown(cancel_futures=True)
