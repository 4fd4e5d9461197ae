"""Rate-limited reader that consumes a sharded stream by sequence number, parent shards first.

A shard's position is its last fetched sequence number, so progress never depends on timestamps. A child shard is read
only after the batch that finished its parents has been delivered.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.operators.shards import compute_generations, max_sequence_number
from keystrand.sources.literals import from_rows
from keystrand.sources.tables import SCHEMAS
from keystrand.streaming.intake import FedQuery, Job, Spool
from keystrand.streaming.runner import StreamOptions

FETCHED_RECORDS_SCHEMA = f"{SCHEMAS['shard_records']}, generation int"
FETCH_REQUEST_SCHEMA = (
    "shard_id string, generation int, is_closed boolean, after string, limit bigint"
)

# While some shards are lagging, idle shards share 1/_IDLE_PARTS of the batch limit to prevent starvation.
_IDLE_PARTS = 10


class Shard(NamedTuple):
    parents: Sequence[str | None]
    is_closed: bool


class FetchRequest(NamedTuple):
    """A request for up to ``limit`` records from a shard, after a sequence number or from its oldest record."""

    shard_id: str
    generation: int
    is_closed: bool
    after: str | None
    limit: int


class Shards(Protocol):
    spark: SparkSession

    def listing(self) -> dict[str, Shard]:
        """Return the current shards, keyed by shard ID."""

    def tips(self) -> dict[str, str]:
        """Return the latest sequence number of each non-empty shard."""

    def fetch(self, requests: Sequence[FetchRequest]) -> DataFrame:
        """Fetch records as ``FETCHED_RECORDS_SCHEMA``. A shard returns fewer than requested only if exhausted."""


class ShardReader:
    """Reads shards for the job using ``checkpoint``, adding a ``batch_no`` column that counts non-empty batches."""

    def __init__(self, source: Shards, checkpoint: str):
        self._shards = source
        self._spool = Spool(
            source.spark, checkpoint, f"{FETCHED_RECORDS_SCHEMA}, batch_no int"
        )

    def start(
        self, job: Job, options: StreamOptions, from_oldest: bool, limit: int
    ) -> FedQuery:
        """Run ``job`` on batches of at most ``limit`` records, initializing shard positions on the first run."""
        if limit < 1:
            raise ValueError("a batch must be allowed at least one record")
        if self._spool.position is None:
            initial_position = {
                "after": {} if from_oldest else self._shards.tips(),
                "finished": [],
                "batches": 0,
            }
            self._spool.add(
                from_rows(self._shards.spark, [], FETCHED_RECORDS_SCHEMA),
                lambda _: initial_position,
            )
        return self._spool.start(job, options, lambda: self._catch_up(limit))

    def backlog(self) -> tuple[DataFrame, DataFrame]:
        """Return the ``last_position`` fetched from each shard and the unread records."""
        shards = self._shards.listing()
        last_seqs = (self._spool.position or {}).get("after", {})
        positions = [(shard_id, last_seqs.get(shard_id)) for shard_id in shards]
        unread_df = self._shards.fetch(
            _build_fetch_requests(shards, last_seqs, dict.fromkeys(shards, 2**62))
        )
        return (
            from_rows(
                self._shards.spark, positions, "shard_id string, last_position string"
            ),
            unread_df,
        )

    def _catch_up(self, limit: int) -> Iterator[None]:
        caught_up: set[str] = set()
        while True:
            shards = self._shards.listing()
            unfinished = shards.keys() - self._spool.position["finished"]
            ready = sorted(
                shard_id
                for shard_id in unfinished
                if unfinished.isdisjoint(shards[shard_id].parents)
            )
            idle = [
                shard_id
                for shard_id in ready
                if shard_id in caught_up and not shards[shard_id].is_closed
            ]
            if len(idle) == len(ready):
                return
            limits = _allocate_shard_limits(limit // _IDLE_PARTS, idle)
            limits |= _allocate_shard_limits(
                limit - sum(limits.values()), sorted({*ready} - {*idle})
            )
            caught_up = caught_up - limits.keys() | self._fetch(shards, limits)
            yield

    def _fetch(
        self, shards: Mapping[str, Shard], limits: Mapping[str, int]
    ) -> set[str]:
        """Spool one batch and return the IDs of the shards that had no more records."""
        position = self._spool.position
        exhausted = set(limits)

        def compute_next_position(batch_df: DataFrame) -> dict:
            shard_stats = (
                batch_df.groupBy("shard_id")
                .agg(max_sequence_number(), F.count("*"))
                .collect()
            )
            exhausted.difference_update(
                shard_id
                for shard_id, _, count in shard_stats
                if count == limits[shard_id]
            )
            last_seqs = position["after"] | {
                shard_id: last_seq for shard_id, last_seq, _ in shard_stats
            }
            finished = {
                *position["finished"],
                *(shard_id for shard_id in exhausted if shards[shard_id].is_closed),
            }
            return {
                "after": last_seqs,
                "finished": sorted(finished),
                "batches": position["batches"] + bool(shard_stats),
            }

        records_df = self._shards.fetch(
            _build_fetch_requests(shards, position["after"], limits)
        )
        self._spool.add(
            records_df.withColumn("batch_no", F.lit(position["batches"])),
            compute_next_position,
        )
        return exhausted


def _build_fetch_requests(
    shards: Mapping[str, Shard], last_seqs: Mapping[str, str], limits: Mapping[str, int]
) -> list[FetchRequest]:
    generations = compute_generations(
        {shard_id: shard.parents for shard_id, shard in shards.items()}
    )
    return [
        FetchRequest(
            shard_id,
            generations[shard_id],
            shards[shard_id].is_closed,
            last_seqs.get(shard_id),
            n,
        )
        for shard_id, n in limits.items()
    ]


def _allocate_shard_limits(total: int, shard_ids: Sequence[str]) -> dict[str, int]:
    """Split ``total`` records as evenly as possible across shards, omitting trailing shards that would get zero."""
    return {
        shard_id: (total - i - 1) // len(shard_ids) + 1
        for i, shard_id in enumerate(shard_ids[:total])
    }
