"""CLI command handlers. Each builds sources and sinks from the parsed arguments and runs its job."""

import dataclasses
import json
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keystrand.connectors.aws import AwsConnection
from keystrand.connectors.dynamodb import DynamoTable
from keystrand.connectors.jdbc import JdbcTable
from keystrand.connectors.kafka import KafkaTopic, TopicFolder
from keystrand.connectors.kinesis import (
    KinesisStream,
    OutputShardFolder,
    ShardedStream,
    ShardFolder,
    ShardTable,
)
from keystrand.jobs import alerts, lag, lookups, shards, status, tables, topics, totals
from keystrand.jobs.uploads import ReadingStore
from keystrand.operators.alerts import SERIES_KEY, JumpRule
from keystrand.operators.items import ITEM_ATTRIBUTES, ITEM_KEY
from keystrand.operators.messages import Dialect
from keystrand.sinks import Sink
from keystrand.sinks.catalog import CatalogTable
from keystrand.sinks.console import PrintSink
from keystrand.sinks.folders import AppendTable, TextFolder, UpsertTable
from keystrand.sources.literals import from_rows
from keystrand.sources.tables import read_with_table_schema, stream_with_table_schema
from keystrand.sources.uploads import UploadFolder
from keystrand.streaming.runner import StreamOptions
from keystrand.streaming.snapshots import Snapshot
from keystrand.streaming.supervisor import Supervisor
from keystrand.workspace import new_folder_path

_FOLDER, _LATEST = "folder:", "LATEST"


def fan_out(spark: SparkSession, args: Namespace) -> None:
    """Copy one table into two declared sink tables in one submission."""
    if args.input:
        source_df = read_with_table_schema(spark, args.input, "source_rows").toDF(
            "id", "data"
        )
    else:
        source_df = from_rows(spark, [(1, "Hi"), (2, "Hello")], ["id", "data"])
    folder = args.output or new_folder_path(spark, "fan-out")
    sinks = [
        CatalogTable.declare(spark, name, tables.SINK_SCHEMA, f"{folder}/{name}")
        for name in args.tables
    ]
    tables.run_fan_out(source_df, *sinks)
    if not args.output:
        for sink in sinks:
            PrintSink(schema=tables.SINK_SCHEMA).write(sink.read())


def sql_inserts(spark: SparkSession, args: Namespace) -> None:
    """Feed tables from one growing folder of rows, which SQL knows as the view simple_source."""
    inserts = [
        *map(tables.Insert, args.copy_to),
        *map(tables.Insert.from_sql, args.sql),
    ]
    sinks = {
        insert.sink: AppendTable(spark, f"{args.output}/{insert.sink}", args.schema)
        for insert in inserts
    }
    source_df = _read_input_stream(spark, args, "source_rows").toDF("id", "data")
    _run_supervised(
        args, lambda options: tables.start_inserts(source_df, sinks, inserts, options)
    )


def file_alerts(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of JSON array files into reading and alert lines. With a checkpoint, keep watching it."""
    uploads = UploadFolder(spark, args.input, args.pattern, args.files_per_batch)
    sink = _sink(spark, args.sink, alerts.FILE_LINE_ORDER)
    quarantine = _sink(spark, args.quarantine)

    def start_query(files_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        return alerts.start_file_alerts(
            files_df, sink, quarantine, options, _build_jump_rule(args)
        )

    if args.checkpoint:
        _run_supervised(args, partial(uploads.start, start_query))
    else:
        alerts.run_file_alerts(uploads, sink, quarantine, _build_jump_rule(args))


def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load the JSON array files of a folder that a store of readings does not have yet."""
    ReadingStore(spark, args.store).load(UploadFolder(spark, args.input, args.pattern))


def alert_stream(spark: SparkSession, args: Namespace) -> None:
    """Raise jump alerts on a growing folder of readings."""
    readings_df = _read_input_stream(spark, args, "sensor_readings")
    sink = _sink(spark, args.sink, ["seq", "emit_idx"])
    snapshot = _build_snapshot(spark, args.restore, alerts.ALERT_STATE_SCHEMA)
    _run_supervised(
        args,
        lambda options: alerts.start_alerts(
            readings_df, sink, options, _build_jump_rule(args), snapshot
        ),
    )


def alert_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Save the previous readings and the position of a stopped alert stream as a named snapshot."""
    _save_snapshot(spark, args, alerts.saved_readings)


def sensor_status(spark: SparkSession, args: Namespace) -> None:
    """Keep each series' latest reading and alert count current in a relational table."""
    readings_df = _read_input_stream(spark, args, "sensor_readings")
    quarantine = _sink(spark, args.quarantine)
    table = _build_upsert_sink(spark, args, SERIES_KEY, "last_seq")
    _run_supervised(
        args,
        lambda options: status.start_sensor_status(
            readings_df, table, quarantine, options, _build_jump_rule(args)
        ),
    )


def running_total(spark: SparkSession, args: Namespace) -> None:
    """Give every amount its key's total so far. With a checkpoint, follow the input as a stream."""
    sink = _sink(spark, args.sink, ["seq"])
    snapshot = _build_snapshot(spark, args.handover, totals.TOTALS_STATE_SCHEMA)
    if args.checkpoint:
        amounts_df = _read_input_stream(spark, args, "keyed_amounts")
        _run_supervised(
            args,
            lambda options: totals.start_totals(amounts_df, sink, options, snapshot),
        )
    else:
        totals.run_totals(
            read_with_table_schema(spark, args.input, "keyed_amounts"), sink, snapshot
        )


def total_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Save the totals and the position of a stopped stream of amounts as a named snapshot."""
    _save_snapshot(spark, args, totals.saved_totals)


def tag_lookup(spark: SparkSession, args: Namespace) -> None:
    """Answer probes from each sender's lookup table. With a checkpoint, follow the input as a stream."""
    sinks = (_sink(spark, args.sink, ["seq"]), _sink(spark, args.quarantine))
    dialect = _dataclass_from_args(Dialect, args)
    if args.checkpoint:
        messages_df = _read_input_stream(spark, args, "tagged_messages")
        snapshot = _build_snapshot(spark, args.restore, lookups.LOOKUP_STATE_SCHEMA)
        _run_supervised(
            args,
            lambda options: lookups.start_lookups(
                messages_df, *sinks, options, dialect, snapshot
            ),
        )
    else:
        lookups.run_lookups(
            read_with_table_schema(spark, args.input, "tagged_messages"),
            *sinks,
            dialect,
        )


def lookup_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Save the lookup values and the position of a stopped lookup stream as a named snapshot."""
    _save_snapshot(spark, args, lookups.saved_lookups)


def topic_relay(spark: SparkSession, args: Namespace) -> None:
    """Relay the values of one Kafka topic to another."""
    source = _build_topic(spark, args, args.topic)
    sink = _build_topic(spark, args, args.output_topic)
    _run_supervised(
        args, lambda options: topics.start_relay(source, sink, options, args.group)
    )


def topic_lag(spark: SparkSession, args: Namespace) -> None:
    """Report how far a stopped relay is behind in each partition of its Kafka topic."""
    checkpoint = topics.get_relay_checkpoint_path(args.checkpoint, args.group)
    _sink(spark, args.sink).write(
        lag.compute_topic_lag(_build_topic(spark, args, args.topic), checkpoint)
    )


def topic_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a Kafka topic's records exactly once in folders by topic and day."""
    source = _build_topic(spark, args, args.topic)
    _run_supervised(
        args, lambda options: topics.start_archive(source, args.output, options)
    )


def topic_route(spark: SparkSession, args: Namespace) -> None:
    """Sort a Kafka topic's records into tables of updates, probes, others and dead letters."""
    source = _build_topic(spark, args, args.topic)
    sinks = {
        route: AppendTable(spark, f"{args.output}/{route}") for route in topics.ROUTES
    }
    _run_supervised(
        args,
        lambda options: topics.start_routing(
            source, sinks, options, _dataclass_from_args(Dialect, args)
        ),
    )


def topic_dedup(spark: SparkSession, args: Namespace) -> None:
    """Deliver a Kafka topic's records without the copies that producer retries have left."""
    source = _build_topic(spark, args, args.topic)
    sink = _sink(spark, args.sink)
    _run_supervised(
        args, lambda options: topics.start_deduplication(source, sink, options)
    )


def topic_replay(spark: SparkSession, args: Namespace) -> None:
    """Deliver a Kafka topic's records again from a point in time, and print where each partition starts."""
    source = _build_topic(spark, args, args.topic)
    sink = _sink(spark, args.sink)
    _run_supervised(
        args,
        lambda options: topics.start_replay_since(
            source, args.since, sink, PrintSink(), options
        ),
    )


def topic_to_database(spark: SparkSession, args: Namespace) -> None:
    """Upsert a Kafka topic's messages for some recipients, with their lookups, into a relational table."""
    table = _build_upsert_sink(spark, args, lookups.RECORD_KEY, "record_offset")
    topic = _build_topic(spark, args, args.topic)
    quarantine = _sink(spark, args.quarantine)
    start_query = partial(
        lookups.start_topic_to_database, topic, args.recipients, table, quarantine
    )
    _run_supervised(
        args, lambda options: start_query(options, _dataclass_from_args(Dialect, args))
    )


def shard_relay(spark: SparkSession, args: Namespace) -> None:
    """Relay the records of one Kinesis stream to another."""
    if args.endpoint.startswith(_FOLDER):
        sink = OutputShardFolder(
            spark,
            _resolve_folder_path(args.endpoint, args.output_stream),
            args.output_stream,
        )
    else:
        sink = KinesisStream(spark, args.output_stream, _build_aws_connection(args))
    _run_supervised(
        args,
        lambda options: shards.start_relay(
            _build_sharded_stream(spark, args), sink, options
        ),
    )


def shard_drain(spark: SparkSession, args: Namespace) -> None:
    """Deliver a Kinesis stream's whole backlog in limited batches, ancestors first, and stop."""
    if args.endpoint.startswith(_FOLDER):
        records_df = read_with_table_schema(
            spark, _resolve_folder_path(args.endpoint, args.stream), "shard_records"
        )
        source = ShardTable(
            spark, records_df, args.batch_records, _listing(spark, args)
        )
    else:
        source = _build_sharded_stream(spark, args)
    sink = _sink(spark, args.sink)
    _run_supervised(args, lambda options: shards.start_copy(source, sink, options))


def shard_lag(spark: SparkSession, args: Namespace) -> None:
    """Report how far a stopped job is behind in each shard of its Kinesis stream."""
    _sink(spark, args.sink).write(
        lag.compute_shard_lag(_build_sharded_stream(spark, args), args.checkpoint)
    )


def shard_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise jump alerts on the JSON readings of a Kinesis stream and publish them to a Kafka topic."""
    source = _build_sharded_stream(spark, args)
    sink = _build_topic(spark, args, args.output_topic)
    quarantine = _sink(spark, args.quarantine)
    _run_supervised(
        args,
        lambda options: alerts.start_shard_alerts(
            source, sink, quarantine, options, _build_jump_rule(args)
        ),
    )


def shard_to_items(spark: SparkSession, args: Namespace) -> None:
    """Put the JSON readings of a Kinesis stream into a DynamoDB table keyed by id and timestamp."""
    endpoint = args.endpoint if args.table_endpoint is None else args.table_endpoint
    if endpoint.startswith(_FOLDER):
        table = UpsertTable(
            spark,
            _resolve_folder_path(endpoint, args.table),
            ITEM_KEY,
            ["sequence_key"],
        )
    else:
        connection = dataclasses.replace(_build_aws_connection(args), endpoint=endpoint)
        table = DynamoTable(
            args.table, ITEM_KEY, "sequence_key", ITEM_ATTRIBUTES, connection
        )
    source = _build_sharded_stream(spark, args)
    quarantine = _sink(spark, args.quarantine)
    _run_supervised(
        args,
        lambda options: tables.start_shard_to_items(source, table, quarantine, options),
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a folder of the standard tables."""
    try:
        query_fn = pkgutil.resolve_name(f"keystrand.plans.{args.name}")
    except (ImportError, AttributeError, ValueError):
        query_fn = None
    if not callable(query_fn):
        raise SystemExit(
            f"there is no query {args.name!r}; name one as in alerts.alert_episodes"
        )
    _sink(spark, args.sink).write(query_fn(spark, args.input))


def _dataclass_from_args[Settings](
    config_cls: type[Settings], args: Namespace
) -> Settings:
    field_names = [
        field.name for field in dataclasses.fields(config_cls) if field.name in args
    ]
    return config_cls(**{name: getattr(args, name) for name in field_names})


def _run_supervised(
    args: Namespace, start_query: Callable[[StreamOptions], StreamingQuery]
) -> None:
    Supervisor(
        lambda: start_query(_dataclass_from_args(StreamOptions, args)), args.restarts
    ).run()


def _read_input_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return stream_with_table_schema(spark, args.input, table_name, args.files_per_batch)


def _pairs(options: Sequence[str]) -> dict[str, str]:
    return dict(option.split("=", 1) for option in options)


def _build_jump_rule(args: Namespace) -> JumpRule:
    return JumpRule(args.threshold, zero_is_missing=not args.zero_counts)


def _sink(spark: SparkSession, sink_spec: str, order_by: Sequence[str] = ()) -> Sink:
    match sink_spec.split(":", 1):
        case ["print"]:
            return PrintSink(order_by)
        case ["text", folder]:
            return TextFolder(folder, order_by)
        case ["table", folder]:
            return AppendTable(spark, folder)
    raise SystemExit(f"a sink is print, text:FOLDER or table:FOLDER, not {sink_spec!r}")


def _build_snapshot(
    spark: SparkSession, path: str | None, schema: str
) -> Snapshot | None:
    if path is None:
        return None
    folder, _, name = path.rstrip("/").rpartition("/")
    if name == _LATEST:
        return Snapshot.latest(spark, folder or ".", schema)
    return Snapshot(spark, folder or ".", name, schema)


def _save_snapshot(
    spark: SparkSession,
    args: Namespace,
    read_state: Callable[[SparkSession, str], DataFrame],
) -> None:
    state_df = read_state(spark, args.checkpoint)
    _build_snapshot(spark, args.snapshot, state_df.schema.toDDL()).save(
        state_df, args.checkpoint
    )


def _build_topic(
    spark: SparkSession, args: Namespace, name: str
) -> KafkaTopic | TopicFolder:
    if args.brokers.startswith(_FOLDER):
        return TopicFolder(
            spark, _resolve_folder_path(args.brokers, name), name, args.files_per_batch
        )
    return KafkaTopic(spark, name, args.brokers, _pairs(args.kafka_option))


def _build_upsert_sink(
    spark: SparkSession, args: Namespace, key_cols: Sequence[str], version_col: str
) -> Sink:
    if args.database.startswith(_FOLDER):
        return UpsertTable(
            spark,
            _resolve_folder_path(args.database, args.table),
            key_cols,
            [version_col],
        )
    base_properties = {
        name: value
        for name in ("driver", "user", "password")
        if (value := getattr(args, name)) is not None
    }
    properties = base_properties | _pairs(args.db_property)
    return JdbcTable(
        spark,
        args.database,
        args.table,
        key_cols,
        version_col,
        properties,
        text_type=args.text_type,
    )


def _build_aws_connection(args: Namespace) -> AwsConnection:
    def parse_value(text: str) -> object:
        try:
            return json.loads(text)
        except ValueError:
            return text

    options = {
        name: parse_value(text) for name, text in _pairs(args.client_options).items()
    }
    return dataclasses.replace(
        _dataclass_from_args(AwsConnection, args), client_options=options
    )


def _build_sharded_stream(spark: SparkSession, args: Namespace) -> ShardedStream:
    if args.endpoint.startswith(_FOLDER):
        path = _resolve_folder_path(args.endpoint, args.stream)
        return ShardFolder(
            spark, path, args.position, _listing(spark, args), args.files_per_batch
        )
    limits = {"batch_records": args.batch_records, "page_size": args.page_size}
    return KinesisStream(
        spark, args.stream, _build_aws_connection(args), args.position, **limits
    )


def _listing(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        read_with_table_schema(spark, args.shard_listing, "stream_shards")
        if args.shard_listing
        else None
    )


def _resolve_folder_path(folder_uri: str, name: str) -> str:
    return f"{folder_uri.removeprefix(_FOLDER)}/{name}"
