"""Kafka topic connector and a Parquet-backed substitute."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from keystrand.operators.skew import lookup_join
from keystrand.sources.literals import from_rows
from keystrand.sources.tables import read_with_table_schema, stream_with_table_schema
from keystrand.streaming.positions import (
    is_from_files,
    committed_offsets,
    committed_files,
)
from keystrand.streaming.snapshots import Snapshot
from keystrand.workspace import Folder

# Maps Spark's Kafka source columns to their names in the record schema.
_RECORD_COLUMNS = {
    "topic": "topic",
    "partition": "partition_no",
    "offset": "record_offset",
    "key": "record_key",
    "value": "payload",
    "timestamp": "record_ts",
    "timestampType": "ts_type",
}
_START_OFFSETS_SCHEMA = "topic string, partition_no int, start_offset bigint"


class Topic(Protocol):
    def read_stream(self, group_id: str | None = None) -> DataFrame:
        """Stream records from the earliest offset of each partition."""

    def read_stream_since(self, start_time: datetime, checkpoint: str) -> DataFrame:
        """Stream each partition from its first record at or after ``start_time``, for the job using ``checkpoint``.

        All records after the starting offset are read, even those with an earlier timestamp.
        """

    def start_offsets(self, checkpoint: str) -> DataFrame:
        """Return each partition's ``start_offset`` for ``read_stream_since``, once the stream has its first batch."""

    def backlog(self, checkpoint: str) -> tuple[DataFrame, DataFrame]:
        """Return a stopped job's ``last_position`` per partition and its unread records."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's ``spark-sql-kafka`` package. ``options`` override the defaults.

    To read multiple topics, pass a comma-separated list as ``name``.
    """

    spark: SparkSession
    name: str
    brokers: str = "localhost:9092"
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self, group_id: str | None = None) -> DataFrame:
        read_options = {"startingOffsets": "earliest"} | (
            {"kafka.group.id": group_id} if group_id else {}
        )
        return self._load(self.spark.readStream, read_options)

    def read_stream_since(self, start_time: datetime, checkpoint: str) -> DataFrame:
        read_options = {
            "startingTimestamp": str(round(start_time.timestamp() * 1000)),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return self._load(self.spark.readStream, read_options)

    def start_offsets(self, checkpoint: str) -> DataFrame:
        offset_log = Folder(self.spark, f"{checkpoint}/sources/0").read_text("0")
        return self._offsets(json.loads(offset_log.splitlines()[-1]))

    def backlog(self, checkpoint: str) -> tuple[DataFrame, DataFrame]:
        next_offsets = next(iter(committed_offsets(self.spark, checkpoint)), {})
        last_position = F.nullif(F.col("start_offset") - 1, F.lit(-1)).alias(
            "last_position"
        )
        starting_offsets = json.dumps(next_offsets) if next_offsets else "earliest"
        unread_df = self._load(self.spark.read, {"startingOffsets": starting_offsets})
        return (
            self._offsets(next_offsets).select("partition_no", last_position),
            unread_df,
        )

    def write(self, df: DataFrame, batch: str | None = None) -> None:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }
        values_df = df.select(F.col("payload").cast("binary").alias("value"))
        values_df.write.format("kafka").options(**options).mode("append").save()

    def _offsets(self, offsets: Mapping[str, Mapping[str, int]]) -> DataFrame:
        rows = [
            (topic, int(p), offset)
            for topic, partitions in offsets.items()
            for p, offset in partitions.items()
        ]
        return from_rows(self.spark, rows, _START_OFFSETS_SCHEMA)

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        read_options: Mapping[str, str],
    ) -> DataFrame:
        defaults = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "maxOffsetsPerTrigger": "10000000",
        }
        records_df = (
            reader.format("kafka")
            .options(**{**defaults, **read_options, **self.options})
            .load()
        )
        return records_df.select(
            *[F.col(source).alias(target) for source, target in _RECORD_COLUMNS.items()]
        )


@dataclass(frozen=True)
class TopicFolder:
    """A Parquet-backed substitute for a Kafka broker. ``name`` filters to one topic; None reads all topics."""

    spark: SparkSession
    path: str
    name: str | None = None
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read the currently available records as a batch DataFrame."""
        return self._subscribe(
            read_with_table_schema(self.spark, self.path, "topic_records")
        )

    def read_stream(self, group_id: str | None = None) -> DataFrame:
        return self._subscribe(
            stream_with_table_schema(
                self.spark, self.path, "topic_records", self.files_per_batch
            )
        )

    def read_stream_since(self, start_time: datetime, checkpoint: str) -> DataFrame:
        if not (snapshot := self._saved_starts(checkpoint)).exists():
            recent_df = self.read().where(F.col("record_ts") >= F.lit(start_time))
            snapshot.save(
                recent_df.groupBy("topic", "partition_no").agg(
                    F.min("record_offset").alias("start_offset")
                )
            )
        df = lookup_join(
            self.read_stream(),
            ["topic", "partition_no"],
            snapshot.read(),
            spread_by="record_offset",
        )
        return df.where(F.col("record_offset") >= F.col("start_offset")).drop(
            "start_offset"
        )

    def start_offsets(self, checkpoint: str) -> DataFrame:
        return self._saved_starts(checkpoint).read()

    def backlog(self, checkpoint: str) -> tuple[DataFrame, DataFrame]:
        df = self.read()
        is_committed = is_from_files(committed_files(self.spark, checkpoint))
        positions_df = (
            df.where(is_committed)
            .groupBy("partition_no")
            .agg(F.max("record_offset").alias("last_position"))
        )
        return positions_df, df.where(~is_committed)

    def write(self, df: DataFrame, batch: str | None = None) -> None:
        """Append the payloads. As with a broker, replaying a batch writes duplicates."""
        records_df = df.select(
            F.lit(self.name).alias("topic"), F.col("payload").cast("binary")
        )
        records_df.write.mode("append").parquet(self.path)

    def _saved_starts(self, checkpoint: str) -> Snapshot:
        return Snapshot(self.spark, checkpoint, "start-offsets", _START_OFFSETS_SCHEMA)

    def _subscribe(self, df: DataFrame) -> DataFrame:
        return df if self.name is None else df.where(F.col("topic") == self.name)
