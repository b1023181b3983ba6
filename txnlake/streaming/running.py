"""Streaming jobs that run until they are told to stop."""

from __future__ import annotations

import signal
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event

from pyspark.sql.streaming import StreamingQuery


def run_until(stop: Event, *queries: StreamingQuery, poll_seconds: float = 1.0) -> None:
    """Let ``queries`` run until ``stop`` is set, however long nothing arrives, then stop them.

    A query that fails stops the others, and its error is raised.  What a
    stopped query had begun is taken up again by the next run on its
    checkpoint.
    """
    try:
        while not stop.wait(poll_seconds):
            for query in queries:
                if not query.isActive:
                    query.awaitTermination()
                    raise RuntimeError(f"the query {query.id} ended by itself")
    finally:
        for query in queries:
            query.stop()


@contextmanager
def stop_on_signals() -> Iterator[Event]:
    """An event that SIGTERM, as schedulers send it, and SIGINT set while the block runs."""
    stop = Event()
    before = {number: signal.signal(number, lambda *_: stop.set()) for number in (signal.SIGTERM, signal.SIGINT)}
    try:
        yield stop
    finally:
        for number, handler in before.items():
            signal.signal(number, handler)
