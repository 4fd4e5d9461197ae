"""Running totals per key in batch mode, in streaming mode, and across a batch-to-stream handover."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.jobs.totals import (
    TOTALS_STATE_SCHEMA,
    run_totals,
    saved_totals,
    start_totals,
)
from keystrand.operators.keyed import equal_width_boundaries, midpoint
from keystrand.plans.common import labelled_union, create_table
from keystrand.sinks import Sink
from keystrand.sources.tables import load
from keystrand.streaming.replay import Replay
from keystrand.streaming.runner import StreamOptions
from keystrand.streaming.snapshots import Snapshot
from keystrand.workspace import new_folder_path


def running_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each amount with its key's exact running total to a table, and return the table's rows."""
    sink = create_table(spark, "totals")
    run_totals(load(spark, data_dir, "keyed_amounts"), sink)
    return sink.read()


def running_total_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals on a stream, across several micro-batches and a restart."""
    replay = Replay(load(spark, data_dir, "keyed_amounts"), ["seq"], min_batches=3)
    sink = create_table(spark, "totals")
    replay.run(lambda: start_totals(replay.stream(), sink, replay.options))
    return sink.read()


def running_total_backfill_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill totals for the first half of the ``seq`` range in batch, then stream the rest from that state."""
    amounts = load(spark, data_dir, "keyed_amounts")
    is_backfill = F.col("seq") <= midpoint(amounts, "seq")
    snapshot = Snapshot(
        spark,
        new_folder_path(spark, "snapshots"),
        "end-of-history",
        TOTALS_STATE_SCHEMA,
    )
    table = create_table(spark, "totals")

    run_totals(amounts.where(is_backfill), _PhaseTaggingSink("batch", table), snapshot)
    replay = Replay(amounts.where(~is_backfill), ["seq"], min_batches=1)
    replay.run(
        lambda: start_totals(
            replay.stream(),
            _PhaseTaggingSink("stream", table),
            replay.options,
            snapshot,
        ),
        restart=False,
    )
    return table.read()


def running_total_snapshot_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals from a run that saves two snapshots, one restored from the latest, and one rolled back."""
    amounts = load(spark, data_dir, "keyed_amounts")
    snapshot_dir = new_folder_path(spark, "snapshots")
    stage_col = sum(
        (F.col("seq") > boundary).cast("int")
        for boundary in equal_width_boundaries(amounts, "seq", 3)
    )
    replay = Replay(amounts, ["seq"], min_batches=1, stage=stage_col)
    sinks = {
        name: create_table(spark, "totals") for name in ("first", "latest", "rollback")
    }
    snapshots = [
        Snapshot(spark, snapshot_dir, name, TOTALS_STATE_SCHEMA)
        for name in ("one-third", "two-thirds")
    ]

    def run_stream(
        name: str,
        options: StreamOptions,
        restore: Snapshot | None = None,
        last_stage: int | None = None,
    ) -> None:
        replay.run(
            lambda: start_totals(replay.stream(), sinks[name], options, restore),
            False,
            last_stage,
        )

    for stage, snapshot in enumerate(snapshots):
        run_stream("first", replay.options, last_stage=stage)
        snapshot.save(
            saved_totals(spark, replay.options.checkpoint), replay.options.checkpoint
        )
    run_stream(
        "latest",
        replay.redeployed(),
        restore=Snapshot.latest(spark, snapshot_dir, TOTALS_STATE_SCHEMA),
        last_stage=2,
    )
    run_stream("rollback", replay.redeployed(), restore=snapshots[0])
    totals = labelled_union(
        "run_name", {name: sink.read() for name, sink in sinks.items()}
    )
    return totals.select("run_name", "seq", "amount_key", "total")


@dataclass(frozen=True)
class _PhaseTaggingSink:
    """Tags totals with the phase that computed them before writing to a shared table."""

    name: str
    table: Sink

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        self.table.write(
            df.select("seq", "amount_key", "total", F.lit(self.name).alias("phase")),
            batch_id,
        )
