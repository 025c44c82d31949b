"""Run independent checks concurrently, since small queries spend most of their time in Spark query planning."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def running_ahead(check, names):
    """Submit ``check(name)`` for each name and yield a function that returns a check's result or raises its error."""
    pool = ThreadPoolExecutor(3)
    futures = {name: pool.submit(check, name) for name in names}
    try:
        yield lambda name: (
            check(name) if futures[name].cancel() else futures[name].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)
