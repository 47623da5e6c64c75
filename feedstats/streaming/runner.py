"""Running streaming queries until the available input is processed."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, on the executors' disks, instead
    of their heap, unless the session names a state store itself."""
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def start_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer``. By default with an available-now trigger: every input present at
    start is processed, then the query stops by itself. ``trigger`` takes the keyword of
    ``DataStreamWriter.trigger`` instead, e.g. ``{"processingTime": "30 seconds"}`` for a
    query that keeps running."""
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return query.start(path) if path else query.start()


def await_queries(queries: Sequence[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for all ``queries`` to finish, however long a backlog takes. If ``timeout`` is
    set, queries still running after so many seconds are stopped and reported. A failed
    query raises its error after the others have been stopped."""
    deadline = None if timeout is None else time.monotonic() + timeout
    failure = None
    for query in queries:
        remaining = None if deadline is None else max(0.0, deadline - time.monotonic())
        try:
            finished = query.awaitTermination(remaining)
        except Exception as err:
            failure = failure or err
            continue
        if finished is False:
            query.stop()
            failure = failure or TimeoutError(f"streaming query {query.name or query.id} did not finish within {timeout} s")
        elif query.exception() is not None:
            failure = failure or RuntimeError(f"streaming query failed: {query.exception()}")
    if failure is not None:
        for query in queries:
            if query.isActive:
                query.stop()
        if isinstance(failure, (TimeoutError, RuntimeError)):
            raise failure
        raise RuntimeError(f"streaming query failed: {failure}") from failure


def run_available(writer: DataStreamWriter, checkpoint: str, timeout: float | None = None,
                  path: str | None = None, wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` (see ``start_available``) and, for an available-now run unless
    ``wait`` is false, wait for it (see ``await_queries``). A query with another trigger
    keeps running and is returned at once."""
    query = start_available(writer, checkpoint, path, trigger)
    if wait and trigger is None:
        await_queries([query], timeout)
    return query
