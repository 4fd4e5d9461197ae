"""Kinesis stream connector and substitutes backed by Parquet files or DataFrames."""

import itertools
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from enum import StrEnum
from functools import cached_property
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keystrand.connectors.aws import AwsConnection, RetryPolicy
from keystrand.connectors.kinesis_reader import (
    FETCHED_RECORDS_SCHEMA,
    FETCH_REQUEST_SCHEMA,
    FetchRequest,
    Shard,
    ShardReader,
)
from keystrand.operators.batches import resolve_schemas, to_batches, to_records
from keystrand.operators.scan import row_number, scan
from keystrand.operators.shards import (
    is_after,
    max_sequence_number,
    collect_shard_parents,
    sequence_key,
    with_generation,
)
from keystrand.operators.skew import lookup_join
from keystrand.sources.literals import from_rows
from keystrand.sources.tables import read_with_table_schema, stream_with_table_schema
from keystrand.streaming.intake import FedQuery, Job
from keystrand.streaming.positions import is_from_files, committed_files
from keystrand.streaming.runner import StreamOptions
from keystrand.streaming.snapshots import Snapshot

# Kinesis limits for a single PutRecords request.
MAX_REQUEST_RECORDS = 500
MAX_REQUEST_BYTES = 5 << 20

# Lookback windows for finding a shard's latest record before falling back to a full scan. They affect only performance.
_LOOKBACK_INTERVALS = (timedelta(minutes=16), timedelta(hours=6))


class Position(StrEnum):
    """The position a reader starts from on its first run. Later runs resume from the checkpoint."""

    LATEST = "LATEST"
    TRIM_HORIZON = "TRIM_HORIZON"


class ShardedStream(Protocol):
    def start(self, job: Job, options: StreamOptions) -> StreamingQuery | FedQuery:
        """Run ``job`` on records from all shards, each tagged with its shard's ``generation``."""

    def backlog(self, checkpoint: str) -> tuple[DataFrame, DataFrame]:
        """Return a stopped job's ``last_position`` per shard and its unread records."""


@dataclass(frozen=True)
class KinesisStream:
    """An Amazon Kinesis data stream. Each writer task uses a fixed partition key.

    This routes a task's records to a single shard. Order is preserved unless a PutRecords request partially fails.

    ``batch_records`` limits the records per batch, and ``page_size`` the records per GetRecords request. Records are
    fetched only while the caller awaits the started job.
    """

    spark: SparkSession
    name: str
    connection: AwsConnection = AwsConnection()
    position: Position = Position.LATEST
    retry: RetryPolicy = RetryPolicy()
    batch_records: int = 1_000_000
    page_size: int = 10_000

    def start(self, job: Job, options: StreamOptions) -> FedQuery:
        from_oldest = Position(self.position) == Position.TRIM_HORIZON
        return ShardReader(self, options.checkpoint).start(
            job, options, from_oldest, self.batch_records
        )

    def backlog(self, checkpoint: str) -> tuple[DataFrame, DataFrame]:
        return ShardReader(self, checkpoint).backlog()

    def listing(self) -> dict[str, Shard]:
        client = self.connection.client("kinesis")
        pages = [client.list_shards(StreamName=self.name)]
        while next_token := pages[-1].get("NextToken"):
            pages.append(client.list_shards(NextToken=next_token))
        return {
            shard["ShardId"]: Shard(
                parents=(
                    shard.get("ParentShardId"),
                    shard.get("AdjacentParentShardId"),
                ),
                is_closed="EndingSequenceNumber" in shard["SequenceNumberRange"],
            )
            for page in pages
            for shard in page["Shards"]
        }

    def tips(self) -> dict[str, str]:
        requests = [
            FetchRequest(shard_id, 0, s.is_closed, None, 2**62)
            for shard_id, s in self.listing().items()
        ]
        return dict(
            self._in_tasks(
                requests, _Pages.tip, "shard_id string, tip string"
            ).collect()
        )

    def fetch(self, requests: Sequence[FetchRequest]) -> DataFrame:
        return self._in_tasks(requests, _Pages.requested, FETCHED_RECORDS_SCHEMA)

    def _in_tasks(
        self,
        requests: Sequence[FetchRequest],
        read_shard: Callable[["_Pages"], Iterable],
        schema: str,
    ) -> DataFrame:
        """Read each shard in a separate Spark task."""
        (spark_schema, arrow_schema), read_args = resolve_schemas(schema), (
            self.connection,
            self.name,
            self.page_size,
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            paginators = (
                _Pages(*read_args, requests[i])
                for batch in batches
                for i in batch["id"].to_pylist()
            )
            return to_batches(
                itertools.chain.from_iterable(map(read_shard, paginators)), arrow_schema
            )

        return self.spark.range(
            len(requests), numPartitions=max(len(requests), 1)
        ).mapInArrow(read_partition, spark_schema)

    def write(self, df: DataFrame, batch: str | None = None) -> None:
        connection = self.connection
        stream = self.name
        retry_policy = self.retry

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = (
                entry for record_batch in batches for entry in to_records(record_batch)
            )
            put_records_with_retry(
                connection.client("kinesis"), stream, entries, retry_policy
            )
            return iter(())

        entries_df = _entries(df)
        entries_df.mapInArrow(write_partition, entries_df.schema).write.format(
            "noop"
        ).mode("append").save()


@dataclass(frozen=True)
class ShardFolder:
    """An input stream substitute backed by an append-only Parquet directory, with optional ``shards`` metadata.

    Progress is tracked by file, so each shard's records must arrive in order and after those of its ancestors.
    """

    spark: SparkSession
    path: str
    position: Position = Position.LATEST
    shards: DataFrame | None = None
    files_per_batch: int | None = None

    def start(self, job: Job, options: StreamOptions) -> StreamingQuery:
        df = stream_with_table_schema(
            self.spark, self.path, "shard_records", self.files_per_batch
        )
        if Position(self.position) == Position.LATEST:
            df = lookup_join(
                df,
                ["shard_id"],
                self._tips(options.checkpoint),
                spread_by="sequence_number",
            )
            df = df.where(is_after("tip")).drop("tip")
        if self.shards is None:
            return job(df.withColumn("generation", F.lit(0)), options)
        return job(with_generation(df, self.shards), options)

    def backlog(self, checkpoint: str) -> tuple[DataFrame, DataFrame]:
        df = read_with_table_schema(self.spark, self.path, "shard_records")
        is_committed = is_from_files(committed_files(self.spark, checkpoint))
        positions_df = (
            df.where(is_committed)
            .groupBy("shard_id")
            .agg(max_sequence_number().alias("last_position"))
        )
        if self.shards is not None:
            positions_df = positions_df.join(
                self.shards.select("shard_id"), "shard_id", "full"
            )
        return positions_df, df.where(~is_committed)

    def _tips(self, checkpoint: str) -> DataFrame:
        """Return each shard's latest sequence number as of the job's first run."""
        snapshot = Snapshot(
            self.spark, checkpoint, "attached-at", "shard_id string, tip string"
        )
        if not snapshot.exists():
            existing_df = read_with_table_schema(self.spark, self.path, "shard_records")
            snapshot.save(
                existing_df.groupBy("shard_id").agg(max_sequence_number().alias("tip"))
            )
        return snapshot.read()


@dataclass(frozen=True)
class ShardTable:
    """A DataFrame-backed stream backlog that ``ShardReader`` consumes starting from the oldest record.

    Any shard listed as a parent in ``shards`` is treated as closed.
    """

    spark: SparkSession
    records: DataFrame
    batch_records: int
    shards: DataFrame | None = None

    def start(self, job: Job, options: StreamOptions) -> FedQuery:
        return ShardReader(self, options.checkpoint).start(
            job, options, from_oldest=True, limit=self.batch_records
        )

    def backlog(self, checkpoint: str) -> tuple[DataFrame, DataFrame]:
        return ShardReader(self, checkpoint).backlog()

    def listing(self) -> dict[str, Shard]:
        return self._listing

    def tips(self) -> dict[str, str]:
        return dict(
            self.records.groupBy("shard_id").agg(max_sequence_number()).collect()
        )

    def fetch(self, requests: Sequence[FetchRequest]) -> DataFrame:
        df = self.records.where(
            F.col("shard_id").isin([request.shard_id for request in requests])
        )
        # The requests are safe to broadcast: there is only one small row per shard.
        unread_df = df.join(
            F.broadcast(from_rows(self.spark, requests, FETCH_REQUEST_SCHEMA)),
            "shard_id",
        ).where(is_after("after"))
        ranked_df = scan(
            unread_df, ["shard_id"], [sequence_key()], {"number": row_number()}
        )
        return ranked_df.where(F.col("number") <= F.col("limit")).select(
            *self.records.columns, "generation"
        )

    @cached_property
    def _listing(self) -> dict[str, Shard]:
        parents = dict.fromkeys(self.tips(), ()) | (
            {} if self.shards is None else collect_shard_parents(self.shards)
        )
        closed_ids = set(itertools.chain.from_iterable(parents.values()))
        return {
            shard_id: Shard(parent_ids, shard_id in closed_ids)
            for shard_id, parent_ids in parents.items()
        }


@dataclass(frozen=True)
class OutputShardFolder:
    """A Parquet-backed substitute for an output stream.

    Set ``refuse_every`` to N to simulate throttling. Records then go through ``put_records_with_retry`` as they do
    for Kinesis, one in N is rejected on its first attempt, and the accepted records are written to the directory.
    """

    spark: SparkSession
    path: str
    name: str
    refuse_every: int | None = None
    retry: RetryPolicy = RetryPolicy(first_pause_s=0)

    def write(self, df: DataFrame, batch: str | None = None) -> None:
        stream = self.name
        refuse_every = self.refuse_every
        retry_policy = self.retry

        def simulate_throttling(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in batches:
                client = _ThrottlingSimulator(refuse_every)
                put_records_with_retry(
                    client, stream, to_records(record_batch), retry_policy
                )
                yield from to_batches(client.accepted, record_batch.schema)

        entries_df = _entries(df)
        if refuse_every:
            entries_df = entries_df.mapInArrow(simulate_throttling, entries_df.schema)
        records_df = entries_df.select(F.lit(stream), "PartitionKey", "Data").toDF(
            "stream_name", "partition_key", "payload"
        )
        records_df.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Read the records delivered so far."""
        return self.spark.read.schema(
            "stream_name string, partition_key string, payload binary"
        ).parquet(self.path)


def put_records_with_retry(
    client: Any, stream: str, entries: Iterable[dict], retry_policy: RetryPolicy
) -> None:
    """Send entries in batched requests. Only failed entries are retried, so throttling creates no duplicates."""

    def send_batch(batch: list[dict]) -> list[dict]:
        results = client.put_records(StreamName=stream, Records=batch)["Records"]
        return [
            entry
            for entry, result in zip(batch, results, strict=True)
            if result.get("ErrorCode")
        ]

    for batch in _batch_entries(entries):
        retry_policy.until_accepted(send_batch, batch)


def _entries(df: DataFrame) -> DataFrame:
    partition_key = F.concat(F.lit("writer-"), F.spark_partition_id().cast("string"))
    return df.select(
        partition_key.alias("PartitionKey"),
        F.col("payload").cast("binary").alias("Data"),
    )


def _batch_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for entry in entries:
        entry_bytes = len(entry["Data"]) + len(entry["PartitionKey"])
        if len(batch) == MAX_REQUEST_RECORDS or (
            batch and batch_bytes + entry_bytes > MAX_REQUEST_BYTES
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(entry)
        batch_bytes += entry_bytes
    if batch:
        yield batch


class _Pages:
    """A GetRecords paginator for a single shard."""

    def __init__(
        self,
        connection: AwsConnection,
        stream: str,
        page_size: int,
        request: FetchRequest,
    ):
        self._client = connection.client("kinesis")
        self._stream = stream
        self._page_size = page_size
        self._request = request

    def requested(self) -> Iterator[tuple]:
        shard_id, generation, _, last_seq, _ = self._request
        start = (
            {
                "ShardIteratorType": "AFTER_SEQUENCE_NUMBER",
                "StartingSequenceNumber": last_seq,
            }
            if last_seq
            else {}
        )
        get_fields = operator.itemgetter(
            "SequenceNumber", "PartitionKey", "Data", "ApproximateArrivalTimestamp"
        )
        return (
            (shard_id, *get_fields(record), generation)
            for page in self._pages(start)
            for record in page
        )

    def tip(self) -> list[tuple]:
        now = datetime.now(UTC)
        for start in (
            *(
                {"ShardIteratorType": "AT_TIMESTAMP", "Timestamp": now - lookback}
                for lookback in _LOOKBACK_INTERVALS
            ),
            {},
        ):
            if sequence_numbers := [
                page[-1]["SequenceNumber"] for page in self._pages(start) if page
            ]:
                return [(self._request.shard_id, sequence_numbers[-1])]
        return []

    def _pages(self, start: dict) -> Iterator[list[dict]]:
        """Yield possibly empty pages until the limit is reached, a closed shard ends or an open one is caught up."""
        params = {
            "StreamName": self._stream,
            "ShardId": self._request.shard_id,
            "ShardIteratorType": "TRIM_HORIZON",
        }
        iterator = self._client.get_shard_iterator(**params | start)["ShardIterator"]
        remaining = self._request.limit
        while iterator and remaining:
            page = self._client.get_records(
                ShardIterator=iterator, Limit=(limit := min(remaining, self._page_size))
            )
            yield page["Records"]
            caught_up = (
                not self._request.is_closed
                and page["MillisBehindLatest"] == 0
                and len(page["Records"]) < limit
            )
            iterator = None if caught_up else page.get("NextShardIterator")
            remaining = remaining - len(page["Records"])


class _ThrottlingSimulator:
    """A fake Kinesis client that alternates between partially failed and fully successful PutRecords requests."""

    def __init__(self, refuse_every: int):
        self.accepted: list[dict] = []
        self._refuse_every = refuse_every
        self._is_throttling = True

    def put_records(self, **request: Any) -> dict:
        results = []
        for i, entry in enumerate(request["Records"]):
            if self._is_throttling and i % self._refuse_every == 0:
                results.append({"ErrorCode": "ProvisionedThroughputExceededException"})
            else:
                results.append({})
                self.accepted.append(entry)
        self._is_throttling = not self._is_throttling
        return {"Records": results}
