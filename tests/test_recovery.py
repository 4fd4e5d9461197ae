"""Relay recovery tests that simulate live service failures using file-backed sources and sinks."""

from keystrand.connectors.kafka import TopicFolder
from keystrand.connectors.kinesis import OutputShardFolder, Position, ShardFolder
from keystrand.jobs import shards, topics
from keystrand.operators.reconcile import find_delivery_mismatches, delivery_summary
from keystrand.plans.shards import replay_by_lineage
from keystrand.plans.topics import input_records, replay_topic
from keystrand.sources.literals import from_range, from_rows
from keystrand.sources.tables import load
from keystrand.streaming.replay import FailOnceSink
from keystrand.workspace import new_folder_path
from tests.support import RecordingSink, assert_rows


def inject_failures(sink):
    """Wrap a sink so it fails once before a write (sink outage) and once after a write (job crash)."""
    return FailOnceSink(FailOnceSink(sink, after_write=True), after_write=False)


def assert_at_least_once(sent_df, delivered_df):
    summary = delivery_summary(sent_df, delivered_df).first()
    assert (summary.lost, summary.unexpected, summary.delivered) == (
        0,
        0,
        summary.sent + summary.repeated,
    )
    assert 0 < summary.repeated < 0.6 * summary.sent


def test_topic_relay_delivers_at_least_once(spark, odd_dir):
    replay, topic = replay_topic(spark, odd_dir, min_batches=3)
    output = TopicFolder(spark, new_folder_path(spark, "topic"), topics.OUTPUT_TOPIC)
    sink = inject_failures(output)
    assert (
        replay.run(
            lambda: topics.start_relay(topic, sink, replay.options), restart=False
        )
        == 2
    )
    assert_at_least_once(input_records(spark, odd_dir), output.read())


def test_shard_relay_delivers_at_least_once_with_resharding_and_throttling(
    spark, odd_dir
):
    replay = replay_by_lineage(spark, odd_dir, min_batches=3)
    source = ShardFolder(
        spark,
        replay.inbox,
        Position.TRIM_HORIZON,
        load(spark, odd_dir, "stream_shards"),
    )
    output = OutputShardFolder(
        spark, new_folder_path(spark, "stream"), shards.OUTPUT_STREAM, refuse_every=50
    )
    sink = inject_failures(output)
    assert (
        replay.run(
            lambda: shards.start_relay(source, sink, replay.options), restart=False
        )
        == 2
    )
    assert_at_least_once(load(spark, odd_dir, "shard_records"), output.read())


def test_ordered_read_delivers_shard_generations_sequentially(spark, odd_dir):
    replay = replay_by_lineage(spark, odd_dir, min_batches=1)
    sink = RecordingSink("generation")
    source = ShardFolder(
        spark,
        replay.inbox,
        Position.TRIM_HORIZON,
        load(spark, odd_dir, "stream_shards"),
    )
    replay.run(
        lambda: shards.start_ordered_read(source, sink, replay.options), restart=False
    )
    assert [set(write) for write in sink.writes] == [{0}, {1}, {2}, {3}]


def test_reconciliation_reports_lost_duplicate_and_unexpected_payloads(spark):
    def make_payload_df(chars):
        return from_rows(spark, [*zip(chars), (None,)], "payload string")

    expected = [("a", 2, 1, "lost"), ("c", 1, 2, "doubled"), ("d", 0, 1, "unexpected")]
    assert_rows(
        find_delivery_mismatches(make_payload_df("aabc"), make_payload_df("abccd")),
        expected,
    )


def test_from_range_generates_rows_in_arrival_order(spark):
    assert_rows(
        from_range(spark, 3, "amount").select("seq", "amount"), [(0, 0), (1, 1), (2, 2)]
    )
