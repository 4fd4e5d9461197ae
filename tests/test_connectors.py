"""Connector tests using stubs and an in-process database. They do not verify behaviour against live services."""

import json
import sys
import time
import uuid
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from keystrand.cli import main
from keystrand.connectors.aws import AwsConnection, DeliveryError, RetryPolicy
from keystrand.connectors.dynamodb import DynamoTable, as_item
from keystrand.connectors.jdbc import JdbcTable
from keystrand.connectors.kafka import KafkaTopic, TopicFolder
from keystrand.connectors.kinesis import KinesisStream, Position, put_records_with_retry
from keystrand.jobs.alerts import start_shard_alerts
from keystrand.jobs.lag import compute_shard_lag, compute_topic_lag
from keystrand.jobs.lookups import RECORD_KEY, start_topic_to_database
from keystrand.jobs.shards import start_relay
from keystrand.jobs.tables import start_shard_to_items
from keystrand.operators import skew
from keystrand.operators.items import ITEM_ATTRIBUTES, ITEM_KEY
from keystrand.operators.shards import with_generation
from keystrand.plans import tables_sql, topics_sql
from keystrand.plans.common import create_table
from keystrand.plans.messages import RECIPIENTS
from keystrand.sources.literals import from_rows
from keystrand.sources.tables import load
from keystrand.streaming.replay import FailOnceSink, Replay
from keystrand.streaming.runner import StreamOptions
from tests.stub_services import StubAws
from tests.support import RecordingSink, assert_rows, run_sql, collect_tuples

NO_BACKOFF_RETRY = RetryPolicy(first_pause_s=0)


@pytest.fixture
def aws(tmp_path):
    return StubAws(tmp_path)


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "job"), drain=True, state_partitions=2)


def test_kinesis_reads_ancestor_shards_first_within_batch_limit(
    spark, aws, options, tmp_path
):
    aws.set_shards(
        {
            "merged": {
                "parents": ["empty", "other"],
                "records": [("m1", 99), ("m2", 103)],
            },
            "empty": {"parents": ["root"], "closed": True, "records": []},
            "other": {"closed": True, "records": [("o1", 50)]},
            "root": {
                "parents": ["expired"],
                "closed": True,
                "records": [("r1", 10), ("r2", 101), ("r3", 98)],
            },
        }
    )
    sink = RecordingSink("payload")
    source = KinesisStream(spark, "in", aws, Position.TRIM_HORIZON, batch_records=3)
    start_relay(source, sink, options).awaitTermination()
    assert list(map(sorted, sink.writes)) == [
        [b"o1", b"r1"],
        [b"r2", b"r3"],
        [b"m1", b"m2"],
    ]
    assert len(list(tmp_path.glob("job/spool/*"))) == 2


@pytest.mark.parametrize("clock_error_s", [-60, 60, -86_400])
def test_kinesis_reads_are_unaffected_by_clock_skew(spark, aws, options, clock_error_s):
    source = KinesisStream(spark, "in", aws)
    sink = RecordingSink("payload")
    now = time.time() + clock_error_s
    records = [
        ("before attaching", now),
        ("a", now),
        ("stamped long ago", now - 500),
        ("stamped ahead", now + 500),
    ]
    for num_available in 1, 2, 4:
        aws.set_shards({"only": {"records": records[:num_available]}})
        start_relay(source, sink, options).awaitTermination()
    assert sink.writes == [[b"a"], [b"stamped long ago", b"stamped ahead"]]


def test_kinesis_replays_failed_batch_unchanged_and_measures_lag_from_checkpoint(
    spark, aws, options
):
    def set_records(payloads):
        aws.set_shards(
            {
                "only": {"records": [(text, 10) for text in payloads.split()]},
                "quiet": {"records": []},
            }
        )

    source = KinesisStream(spark, "in", aws)
    sink = RecordingSink("payload")
    failing_sink = FailOnceSink(sink, after_write=True)
    set_records("old")
    start_relay(source, failing_sink, options).awaitTermination()
    set_records("old a")
    with pytest.raises(Exception, match="PlannedFailure"):
        start_relay(source, failing_sink, options).awaitTermination()
    set_records("old a bb c")
    lag_df = compute_shard_lag(source, options.checkpoint).drop("oldest_pending")
    assert_rows(lag_df, [("only", "2", 2, 3), ("quiet", None, 0, 0)])
    start_relay(source, failing_sink, options).awaitTermination()
    assert sink.writes == [[b"a"], [b"a"], [b"bb", b"c"]]


def test_kinesis_relay_resumes_after_shard_split_and_throttling(spark, aws, tmp_path):
    source = KinesisStream(spark, "in", aws, Position.TRIM_HORIZON)
    sink = KinesisStream(spark, "out", aws, retry=NO_BACKOFF_RETRY)
    options = StreamOptions(str(tmp_path / "job"), drain=True)
    shards = {"parent": {"records": [(text, 10) for text in ("a", "a", "", "b", "c")]}}
    aws.set_shards(shards)
    start_relay(source, sink, options).awaitTermination()

    shards["parent"] |= {
        "closed": True,
        "records": [*shards["parent"]["records"], ("d", time.time())],
    }
    aws.set_shards(
        shards | {"child": {"parents": ["parent"], "records": [("e", time.time())]}}
    )
    start_relay(source, sink, options).awaitTermination()
    assert sorted(bytes.fromhex(data).decode() for _, data in aws.accepted()) == [
        "",
        "a",
        "a",
        "b",
        "c",
        "d",
        "e",
    ]
    assert {key for key, _ in aws.accepted()} == {"writer-0"}


def test_kinesis_alert_state_carries_over_to_child_shard(spark, aws, tmp_path):
    def make_records(*values):
        return [(json.dumps({"id": "s", "value": value}), 10) for value in values]

    parent = {"closed": True, "records": make_records(1, 2, 3)}
    child = {"parents": ["z"], "records": make_records(9)}
    # Synthetic non-JSON payload.
    parent["records"].append(("plain text", 10))
    aws.set_shards({"z": parent, "a": child})
    source = KinesisStream(spark, "in", aws, Position.TRIM_HORIZON)
    sink = create_table(spark, "alerts")
    options = StreamOptions(str(tmp_path / "job"), drain=True)
    quarantine = create_table(spark, "quarantine")
    start_shard_alerts(source, sink, quarantine, options).awaitTermination()
    assert_rows(quarantine.read(), [("z", "4", b"plain text")])
    assert_rows(
        sink.read(), [("id=s|value=9.0|message=Sensor offset alert!|delta=6.0",)]
    )


def test_put_records_respects_request_count_and_size_limits():
    batch_sizes = []

    def put_records(**request):
        batch_sizes.append(len(request["Records"]))
        return {"Records": [{}] * batch_sizes[-1]}

    small = {"PartitionKey": "k", "Data": b""}
    large = {"PartitionKey": "k", "Data": bytes(1 << 20)}
    put_records_with_retry(
        SimpleNamespace(put_records=put_records),
        "out",
        [small] * 1000 + [large] * 6,
        NO_BACKOFF_RETRY,
    )
    assert batch_sizes == [500, 500, 4, 2]


def test_put_records_raises_when_retries_are_exhausted():
    client = SimpleNamespace(
        put_records=lambda **request: {"Records": [{"ErrorCode": "Throttled"}]}
    )
    with pytest.raises(DeliveryError, match="after 10 attempts"):
        put_records_with_retry(
            client, "out", [{"PartitionKey": "k", "Data": b"x"}], NO_BACKOFF_RETRY
        )


def test_connection_options_override_defaults():
    assert AwsConnection().client_arguments()["region_name"] == "us-east-1"
    live_connection = AwsConnection("eu-west-1", endpoint=None)
    assert list(live_connection.client_arguments().values())[:5] == [
        "eu-west-1",
        None,
        None,
        None,
        None,
    ]
    # Dummy credentials.
    connection = AwsConnection(access_key_id="made-up", secret_access_key="hidden")
    assert connection.client_arguments()["aws_secret_access_key"] == "hidden"
    assert "hidden" not in repr(connection)


def test_cli_forwards_client_options_to_boto3(spark, monkeypatch, tmp_path):
    def stub_client(service, **kwargs):
        raise ConnectionError(kwargs)

    monkeypatch.setitem(sys.modules, "boto3", SimpleNamespace(client=stub_client))
    monkeypatch.setitem(sys.modules, "botocore.config", SimpleNamespace(Config=dict))
    # Dummy session token.
    cli_args = " --client-option ".join(
        ["--session-token made-up", "read_timeout=7", "verify=ca.pem", "retries={}"]
    )
    with pytest.raises(ConnectionError) as exc_info:
        main(f"shard-drain --restarts 1 --checkpoint {tmp_path} {cli_args}".split())
    expected = {
        "aws_session_token": "made-up",
        "verify": "ca.pem",
        "config": {"read_timeout": 7, "retries": {}},
    }
    assert expected.items() <= exc_info.value.args[0].items()


def test_kinesis_to_dynamodb_writes_latest_record_per_key(spark, aws, tmp_path):
    readings = [
        json.dumps({"id": "s", "timestamp": n % 60, "value": n}) for n in range(120)
    ]
    # Include a synthetic non-JSON payload.
    aws.set_shards(
        {"only": {"records": [(text, 10) for text in [*readings, "plain text"]]}}
    )
    source = KinesisStream(spark, "in", aws, Position.TRIM_HORIZON)
    quarantine = create_table(spark, "quarantine")
    table = DynamoTable(
        "items",
        ITEM_KEY,
        "sequence_key",
        ITEM_ATTRIBUTES,
        aws,
        NO_BACKOFF_RETRY,
        stores_version=False,
    )
    start_shard_to_items(
        source, table, quarantine, StreamOptions(str(tmp_path / "job"), drain=True)
    ).awaitTermination()
    assert sorted(aws.accepted(), key=lambda item: int(item["timestamp"]["S"])) == [
        {
            "id": {"S": "s"},
            "timestamp": {"S": str(n)},
            "kind": {"NULL": True},
            "value": {"N": f"{n + 60}.0"},
        }
        for n in range(60)
    ]
    assert_rows(quarantine.read(), [("only", "121", b"plain text")])


def test_stale_batch_does_not_overwrite_newer_dynamodb_item(spark, aws):
    table = DynamoTable("items", ITEM_KEY, "version", ITEM_ATTRIBUTES, aws)
    old_batch = [("s", "1", 1.0, "a"), ("s", "2", 2.0, "b")]
    new_batch = [("s", "1", 3.0, "c")]
    for batch in old_batch, new_batch, old_batch:
        table.write(from_rows(spark, batch, [*ITEM_KEY, "reading", "version"]))
    assert {item["timestamp"]["S"]: item["value"]["N"] for item in aws.accepted()} == {
        "1": "3.0",
        "2": "2.0",
    }


def test_unsupported_dynamodb_numbers_are_stored_as_strings():
    assert as_item({"a": 0.0, "b": True}) == {"a": {"N": "0.0"}, "b": {"BOOL": True}}
    for number, text in (float("nan"), "nan"), (1e300, "1e+300"):
        assert as_item({"value": number}) == {
            "value": {"NULL": True},
            "value_text": {"S": text},
        }


@pytest.fixture
def kafka_calls(spark, monkeypatch):
    """Capture the options and rows passed to Spark's Kafka connector, and stub every read to return one record."""
    calls = []
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    record_df = from_rows(
        spark,
        [(b"k", b"a\xff", "in", 2, 7, datetime(2025, 3, 3, tzinfo=UTC), 0)],
        kafka_schema,
    )
    for io_class in DataFrameReader, DataStreamReader, DataFrameWriter:
        monkeypatch.setattr(
            io_class, "options", lambda self, **options: calls.append(options) or self
        )
    for io_class in DataFrameReader, DataStreamReader:
        monkeypatch.setattr(io_class, "load", lambda self: record_df)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: calls.append(self._df.first().asDict())
    )
    return calls


def test_kafka_replays_from_timestamp_and_reads_offsets_from_checkpoint(
    spark, kafka_calls, tmp_path
):
    checkpoint_files = {
        "sources/0/0": '\0v1\n{"in":{"2":3}}',
        "offsets/0": 'v1\n{}\n{"in":{"2":7,"0":0}}',
        "commits/0": "v1",
    }
    for name, text in checkpoint_files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    topic = KafkaTopic(spark, "in")
    topic.read_stream_since(datetime(2025, 3, 3, tzinfo=UTC), str(tmp_path))
    assert_rows(topic.start_offsets(str(tmp_path)), [("in", 2, 3)])
    (call,) = kafka_calls
    assert (
        call["startingTimestamp"] == "1740960000000" and "startingOffsets" not in call
    )
    assert_rows(
        compute_topic_lag(topic, str(tmp_path)).drop("oldest_pending"),
        [("2", "6", 1, 2), ("0", None, 0, 0)],
    )
    assert json.loads(kafka_calls[-1]["startingOffsets"]) == {"in": {"2": 7, "0": 0}}


def test_kafka_forwards_options_and_writes_only_value_column(spark, kafka_calls):
    records_df = KafkaTopic(
        spark, "in", "host:1", {"maxOffsetsPerTrigger": "5"}
    ).read_stream("readers")
    KafkaTopic(spark, "out").write(records_df)
    assert_rows(
        records_df.select("partition_no", "record_offset", "record_key"), [(2, 7, b"k")]
    )
    assert kafka_calls == [
        {
            "kafka.bootstrap.servers": "host:1",
            "subscribe": "in",
            "startingOffsets": "earliest",
            "kafka.group.id": "readers",
            "maxOffsetsPerTrigger": "5",
        },
        {
            "kafka.bootstrap.servers": "localhost:9092",
            "topic": "out",
            "kafka.acks": "all",
        },
        {"value": b"a\xff"},
    ]


def create_derby_table(spark, columns, keys, version_col, **options):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    table = JdbcTable(
        spark, url, "target", keys, version_col, text_type="VARCHAR(2000)", **options
    )
    table.execute(
        f"CREATE TABLE target ({', '.join(f'"{name}" {sql_type}' for name, sql_type in columns.items())})"
    )
    return table


def test_jdbc_upsert_keeps_highest_version_and_matches_null_keys(spark):
    columns = {"key": "VARCHAR(9)", "val": "VARCHAR(9)", "version": "BIGINT"}
    table = create_derby_table(
        spark, columns, ["key"], "version", nullable_keys=["key"]
    )
    table.execute("INSERT INTO target VALUES ('kept', 'x', NULL), ('a', 'x', NULL)")
    schema = "key string, val string, version bigint"
    old_df = from_rows(spark, [("a", "old", 1), (None, "old", 1)], schema)
    for batch_df in (
        old_df,
        from_rows(spark, [("a", "mid", 2), ("a", None, 3), (None, "new", 2)], schema),
        old_df,
    ):
        table.write(batch_df)
    expected = [("kept", "x", None), ("a", None, 3), (None, "new", 2)]
    assert_rows(spark.read.jdbc(table.url, table.name), expected)

    with pytest.raises(Exception, match="truncation"):
        table.write(from_rows(spark, [("a", "far too long a value", 9)], schema))
    assert_rows(spark.read.jdbc(table.url, table.name), expected)
    catalog_df = spark.read.jdbc(
        table.url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names"
    )
    assert_rows(catalog_df, [("TARGET",)])


def test_jdbc_upsert_without_stored_version(spark):
    table = create_derby_table(
        spark, {"key": "INT", "val": "INT"}, ["key"], "seq", stores_version=False
    )
    for rows in [(1, 10, 5)], [(1, 20, 1), (1, 30, 2)]:
        table.write(from_rows(spark, rows, "key int, val int, seq int"))
    assert_rows(spark.read.jdbc(table.url, table.name), [(1, 30)])


def test_status_job_preserves_unmanaged_columns_and_dependent_rows(
    spark, odd_dir, tmp_path
):
    managed_columns = {
        "last_seq": "BIGINT",
        "last_reading": "DOUBLE",
        "alerts": "BIGINT",
    }
    columns = {
        "sensor_id": "VARCHAR(20)",
        "kind": "VARCHAR(20)",
        "number": "INT UNIQUE",
    } | managed_columns
    table = create_derby_table(spark, columns, ["sensor_id", "kind"], "last_seq")
    table.execute(
        "INSERT INTO target VALUES ('hot', 'humidity', 7, NULL, NULL, NULL)",
        'CREATE TABLE notes (number INT REFERENCES target ("number") ON DELETE CASCADE)',
        "INSERT INTO notes VALUES (7)",
    )
    load(spark, odd_dir, "sensor_readings").where("sensor_id = 'hot'").write.parquet(
        str(tmp_path / "in")
    )
    # Dummy username and password.
    jdbc_args = "--driver org.apache.derby.jdbc.EmbeddedDriver --user app --password made-up --db-property batchsize=5"
    sink_args = f"--database {table.url} --table target --text-type VARCHAR(20) {jdbc_args} --quarantine table:{tmp_path}/bad"
    main(
        f"sensor-status --input {tmp_path}/in {sink_args} --checkpoint {tmp_path}/job --drain".split()
    )
    target_df = spark.read.jdbc(table.url, table.name)
    status_sql = f"SELECT * EXCLUDE stored_items FROM ({tables_sql.SERIES_STATUS}) WHERE alerts IS NOT NULL"
    expected_sql = f"{status_sql} AND sensor_id = 'hot'"
    assert_rows(
        target_df.drop("number"), collect_tuples(run_sql(expected_sql, odd_dir))
    )
    assert_rows(target_df.where("number = 7").select("kind"), [("humidity",)])
    assert_rows(spark.read.jdbc(table.url, "notes"), [(7,)])
    null_key_sql = (
        "SELECT * FROM sensor_readings WHERE sensor_id = 'hot' AND kind IS NULL"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/bad/*"),
        collect_tuples(run_sql(null_key_sql, odd_dir)),
    )


def test_topic_to_database_is_idempotent_on_batch_replay(spark, odd_dir):
    text_columns = dict.fromkeys(
        ["sender", "msg_type", "lookup", "line"], "VARCHAR(2000)"
    )
    table = create_derby_table(
        spark,
        {"partition_no": "INT", "record_offset": "BIGINT"} | text_columns,
        RECORD_KEY,
        "record_offset",
    )
    replay = Replay(
        load(spark, odd_dir, "topic_records"), ["record_offset"], min_batches=3
    )
    topic = TopicFolder(spark, replay.inbox, "input_topic")
    sink = FailOnceSink(table, after_write=True)
    quarantine = create_table(spark, "quarantine")
    replay.run(
        lambda: start_topic_to_database(
            topic, RECIPIENTS, sink, quarantine, replay.options
        )
    )
    assert_rows(
        spark.read.jdbc(table.url, table.name),
        collect_tuples(run_sql(topics_sql.MESSAGES_WITH_LOOKUPS, odd_dir)),
    )
    undecodable_sql = (
        f"SELECT partition_no, record_offset, wire FROM ({topics_sql.PAYLOAD_TEXTS}) "
        "WHERE topic = 'input_topic' AND text IS NULL"
    )
    assert_rows(quarantine.read(), collect_tuples(run_sql(undecodable_sql, odd_dir)))


def test_shard_generations_are_unchanged_above_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    records_df = load(spark, odd_dir, "shard_records")
    shards_df = load(spark, odd_dir, "stream_shards")
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    actual_df = (
        with_generation(records_df, shards_df)
        .select("shard_id", "generation")
        .distinct()
    )
    assert_rows(
        actual_df, [("a", 0), ("b", 1), ("c", 2), ("d", 3), ("u", 0), ("twin", 0)]
    )
