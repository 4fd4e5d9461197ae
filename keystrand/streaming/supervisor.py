"""Restart a failed streaming query from its checkpoint, which Spark does not do automatically."""

import logging
import time
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)


class Supervisor:
    """Restarts the query created by ``start`` after transient failures, such as a broker failover.

    Retries use exponential backoff and stop after ``restarts`` consecutive restarts that complete no micro-batch.
    A failure to start the query is treated as a configuration error and is not retried.
    """

    def __init__(
        self,
        start: Callable[[], StreamingQuery],
        restarts: int = 5,
        first_pause_s: float = 2.0,
        is_transient: Callable[[Exception], bool] = lambda error: True,
    ):
        self._start, self._restarts = start, restarts
        self._first_pause_s = first_pause_s
        self._is_transient = is_transient
        self._query: StreamingQuery | None = None
        self.failures = 0

    def stop(self) -> None:
        if self._query:
            self._query.stop()
        self._query = None

    def run(self) -> None:
        """Run the query until it terminates successfully."""
        self._wait(lambda query: query.awaitTermination())

    def catch_up(self) -> None:
        """Start the query if needed, block until all available input is processed, and leave it running."""
        self._wait(lambda query: query.processAllAvailable())

    def _wait(self, await_query: Callable[[StreamingQuery], object]) -> None:
        consecutive_restarts = 0
        while True:
            query = self._query = self._query or self._start()
            try:
                await_query(query)
                return
            except Exception as error:
                self.stop()
                if any(progress.numInputRows for progress in query.recentProgress):
                    consecutive_restarts = 0
                if consecutive_restarts >= self._restarts or not self._is_transient(
                    error
                ):
                    raise
                log.warning(
                    "restarting stream %s after a failure: %s",
                    query.id,
                    str(error).partition("\n")[0],
                )
                time.sleep(self._first_pause_s * 2**consecutive_restarts)
                consecutive_restarts += 1
                self.failures += 1
