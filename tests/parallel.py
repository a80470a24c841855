"""Running the cases of a parametrized test side by side, as most of them wait on small jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def start_cases(request, run: Callable) -> Iterator[dict[str, Future]]:
    """Start ``run`` with the parameters of each selected test that uses the requesting fixture."""
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case.name: pool.submit(run, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
