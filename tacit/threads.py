"""Thread pool helpers that run independent Spark jobs, or work within a task, concurrently to avoid idle cores."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

State = TypeVar("State")


def submit_with_job_group(
    pool: ThreadPoolExecutor, action: Callable[[], Any]
) -> Future:
    """Submit an action that inherits the caller's job group, so that cancelling the caller also cancels the action."""
    return pool.submit(inheritable_thread_target(SparkSession.active())(action))


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        return [
            future.result()
            for future in [submit_with_job_group(pool, action) for action in actions]
        ]


def prefetch(states: Iterator[State]) -> Iterator[State]:
    """Yield each state, computing the next one in a background thread while the caller processes the current one."""
    with ThreadPoolExecutor(1) as pool:
        next_future = submit_with_job_group(pool, partial(next, states, None))
        while (state := next_future.result()) is not None:
            next_future = submit_with_job_group(pool, partial(next, states, None))
            yield state


def map_in_threads(
    func: Callable[[Any], State], inputs: Iterable[Any], num_threads: int
) -> Iterator[State]:
    """Map ``func`` over ``inputs`` in a thread pool within a Spark task, yielding results in order.

    Inputs are consumed lazily, only when a thread is about to need one.
    """
    with ThreadPoolExecutor(num_threads) as pool:
        pending: deque[Future] = deque()
        for item in inputs:
            pending.append(pool.submit(func, item))
            if len(pending) > num_threads:
                yield pending.popleft().result()
        while pending:
            yield pending.popleft().result()
