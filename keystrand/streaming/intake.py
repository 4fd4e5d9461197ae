"""Streaming ingestion for sources that cannot report a batch's end offset until it has been fetched.

A batch job fetches the next rows into a *spool* in the checkpoint and commits them atomically with their end
position. The stream reads from the spool. As a result, each row is fetched from the source once, a retried
micro-batch contains the same rows, and each fetch waits until the previous one has been processed.
"""

import itertools
import json
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keystrand.sources.tables import read_parquet_stream
from keystrand.streaming.runner import StreamOptions
from keystrand.workspace import Folder, Scratch

Job = Callable[[DataFrame, StreamOptions], StreamingQuery]

_POSITION_FILE = "_position.json"


class Spool:
    """Stores a job's fetched rows and its source ``position``, which is None until the first fetch."""

    def __init__(self, spark: SparkSession, checkpoint: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, f"{checkpoint}/spool")
        self._made: list[Scratch] = []
        self._number, self.position = 0, None
        for name in self._folder.names("fetch-")[-1:]:
            self._number = int(name.split("-")[1])
            self.position = json.loads(
                self._folder.read_text(f"{name}/{_POSITION_FILE}")
            )

    def add(self, df: DataFrame, get_end_position: Callable[[DataFrame], dict]) -> None:
        """Stage ``df`` and commit it only if the position changes. Call after all earlier rows are processed."""
        staging_dir = Scratch(self._spark, f"{self._folder.path}/_draft")
        try:
            df.write.parquet(staging_dir.path)
            position = get_end_position(
                self._spark.read.schema(self._schema).parquet(
                    f"{staging_dir.path}/part-*"
                )
            )
            if position != self.position:
                staging_dir.write_text(_POSITION_FILE, json.dumps(position))
                self._made.append(
                    Scratch(
                        self._spark, f"{self._folder.path}/fetch-{self._number + 1:012}"
                    )
                )
                staging_dir.move_to(self._made[-1])
                self._number, self.position = self._number + 1, position
        finally:
            staging_dir.remove()

    def start(
        self, job: Job, options: StreamOptions, fetch_batches: Callable[[], Iterable]
    ) -> "FedQuery":
        self._folder.create()
        stream = read_parquet_stream(self._spark, self._folder.path, self._schema)
        query_options = replace(
            options,
            drain=False,
            interval="0 seconds",
            before_batch=self._remove_delivered,
        )
        return FedQuery(job(stream, query_options), fetch_batches, options)

    def _remove_delivered(self) -> None:
        """Delete this run's older fetch folders. A stream fails if a folder is deleted while it is being listed."""
        while len(self._made) > 2:
            self._made.pop(0).remove()


class FedQuery:
    """A ``StreamingQuery`` wrapper that fetches input while the caller waits on the query.

    ``fetch_batches`` yields after adding each batch and ends once caught up. ``upstream`` is stopped with the query.
    """

    def __init__(
        self,
        query: StreamingQuery,
        fetch_batches: Callable[[], Iterable],
        options: StreamOptions,
        upstream: StreamingQuery | None = None,
    ):
        self._query = query
        self._feed = fetch_batches
        self._options = options
        self._upstream = upstream

    def __getattr__(self, name: str) -> object:
        return getattr(self._query, name)

    def processAllAvailable(self, batches: int | None = None) -> None:
        self._query.processAllAvailable()
        for _ in itertools.islice(self._feed(), batches):
            self._query.processAllAvailable()
            if not self._query.isActive:
                break

    def stop_after(self, batches: int) -> None:
        """Fetch and process at most ``batches`` batches, then stop, leaving the rest for the next run."""
        try:
            self.processAllAvailable(batches)
        finally:
            self.stop()

    def awaitTermination(self) -> None:
        try:
            self.processAllAvailable()
            while not self._options.drain and not self._query.awaitTermination(
                self._options.poll_s
            ):
                self.processAllAvailable()
        finally:
            self.stop()

    def stop(self) -> None:
        for query in filter(None, (self._upstream, self._query)):
            query.stop()
