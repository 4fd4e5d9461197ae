"""Output sinks for batch and streaming jobs."""

from typing import Protocol

from pyspark.sql import DataFrame


class Sink(Protocol):
    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Write ``df``. Streams pass a ``batch_id`` for each micro-batch and reuse it on retries."""
