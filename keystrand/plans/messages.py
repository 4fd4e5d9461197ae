"""Lookup tables, exports and audits over tagged messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.jobs.lookups import (
    LOOKUP_STATE_SCHEMA,
    run_lookups,
    saved_lookups,
    start_lookups,
    start_whole_table_lookups,
)
from keystrand.jobs.tables import run_line_export
from keystrand.operators import lookups
from keystrand.operators.chains import find_chain_roots
from keystrand.operators.keyed import midpoint
from keystrand.operators.messages import (
    addressed_to,
    filter_complete_messages,
    find_round_trip_mismatches,
)
from keystrand.plans.common import labelled_union, create_table, stored
from keystrand.sinks.fan_out import FanOutSink
from keystrand.sinks.folders import TextFolder
from keystrand.sources.tables import load
from keystrand.streaming.replay import Replay
from keystrand.streaming.runner import StreamOptions
from keystrand.streaming.snapshots import Snapshot
from keystrand.workspace import new_folder_path

RECIPIENTS = ("DESK01", "DESK02", "DESK05")


def tag_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message to text files as a line and return the lines with each probe's lookup result."""
    sink = TextFolder(new_folder_path(spark, "message-lines"), ["seq"])
    return run_lookups(
        load(spark, data_dir, "tagged_messages"),
        sink,
        create_table(spark, "quarantine"),
    )


def tag_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probe lookup results from a stream run over several micro-batches and a restart."""
    replay = Replay(load(spark, data_dir, "tagged_messages"), ["seq"], min_batches=3)
    sink = create_table(spark, "lookups")
    quarantine = create_table(spark, "quarantine")
    replay.run(lambda: start_lookups(replay.stream(), sink, quarantine, replay.options))
    return sink.read().drop("line")


def tag_line_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup stream's output, rescaling the stream midway by restoring from a state snapshot."""
    messages = load(spark, data_dir, "tagged_messages")
    replay = Replay(
        messages, ["seq"], stage=(F.col("seq") > midpoint(messages, "seq")).cast("int")
    )
    snapshot = Snapshot(
        spark, new_folder_path(spark, "snapshots"), "before-move", LOOKUP_STATE_SCHEMA
    )
    text_sink = TextFolder(new_folder_path(spark, "message-lines"), ["seq"])

    def run_stream(
        options: StreamOptions, restore: Snapshot | None, last_stage: int | None
    ) -> DataFrame:
        lookup_sink = create_table(spark, "lookups")
        quarantine = create_table(spark, "quarantine")
        start_query = partial(
            start_lookups,
            replay.stream(),
            FanOutSink(text_sink, lookup_sink),
            quarantine,
            options,
            restore=restore,
        )
        replay.run(start_query, restart=False, last_stage=last_stage)
        return labelled_union(
            "quarantined", {False: lookup_sink.read(), True: quarantine.read()}
        )

    first_run_df = run_stream(replay.options, restore=None, last_stage=0)
    snapshot.save(
        saved_lookups(spark, replay.options.checkpoint), replay.options.checkpoint
    )
    second_run_df = run_stream(replay.redeployed(), restore=snapshot, last_stage=None)
    return labelled_union("run_no", {1: first_run_df, 2: second_run_df}).select(
        "seq", "run_no", "quarantined", "lookup", "line"
    )


def encode_tag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each message as a line, flagging messages that contain a null as ``rejected``."""
    sink = create_table(spark, "message-lines")
    quarantine = create_table(spark, "quarantine")
    run_line_export(load(spark, data_dir, "tagged_messages"), sink, quarantine)
    return labelled_union(
        "rejected", {False: sink.read(), True: quarantine.read()}
    ).select("seq", "rejected", "line")


def filter_by_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages addressed to one of ``RECIPIENTS``."""
    messages = filter_complete_messages(load(spark, data_dir, "tagged_messages"))
    return addressed_to(messages, RECIPIENTS).select("seq", "recipient", "tags")


def sender_tag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return each sender's lookup table after applying the full message history."""
    return stored(
        lookups.current_tables(load(spark, data_dir, "tagged_messages")),
        "lookup-tables",
    )


def probe_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe with its sender's full lookup table as of the probe's arrival."""
    return lookups.tables_at_probes(load(spark, data_dir, "tagged_messages"))


def probe_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``probe_table_as_of``, keeping each sender's full table in state across a restart."""
    replay = Replay(load(spark, data_dir, "tagged_messages"), ["seq"])
    sink = create_table(spark, "probes")
    replay.run(lambda: start_whole_table_lookups(replay.stream(), sink, replay.options))
    return sink.read()


def sender_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return every historical lookup value with its validity range (SCD Type 2)."""
    return stored(
        lookups.table_history(load(spark, data_dir, "tagged_messages")),
        "lookup-history",
    )


def sender_dispatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's updates, probes, other messages and probes that fell back to the default value."""
    return lookups.dispatch_summary(load(spark, data_dir, "tagged_messages"))


def tag_line_round_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that a round trip through the unescaped line format would alter, drop or inject."""
    return find_round_trip_mismatches(load(spark, data_dir, "tagged_messages"))


def message_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root of each order message's chain and the message's depth in that chain."""
    return find_chain_roots(load(spark, data_dir, "tagged_messages"))
