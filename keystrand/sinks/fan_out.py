"""Concurrent writes to multiple sinks."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from keystrand.sinks import Sink


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run Spark actions concurrently, wait for all of them, and raise the first failure."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    for future in futures:
        future.result()


def write_all(
    writes: Iterable[tuple[Sink, DataFrame]], batch_id: str | None = None
) -> None:
    """Write each DataFrame to its sink concurrently."""
    writes = list(writes)
    if writes:
        run_concurrently(
            writes[0][1].sparkSession,
            [partial(sink.write, df, batch_id) for sink, df in writes],
        )


class FanOutSink:
    """Writes every batch to multiple sinks."""

    def __init__(self, *sinks: Sink):
        self._sinks = sinks

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        write_all([(sink, df) for sink in self._sinks], batch_id)
