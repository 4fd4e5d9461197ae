"""The options of each command."""

import argparse
import dataclasses
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from keystrand.cli import commands
from keystrand.connectors.aws import AwsConnection
from keystrand.connectors.kafka import KafkaTopic
from keystrand.connectors.kinesis import KinesisStream, Position
from keystrand.jobs import shards, tables, topics
from keystrand.operators.alerts import JumpRule
from keystrand.operators.messages import Dialect
from keystrand.sources.uploads import UploadFolder
from keystrand.streaming.runner import StreamOptions


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="keystrand",
        epilog="A SINK is print, text:FOLDER or table:FOLDER. In place of brokers, an endpoint or a database, "
        "folder:FOLDER uses one subfolder of Parquet files for each topic, stream or table. "
        "The snapshot name LATEST stands for the one saved last. @FILE reads options, such as secrets, from a file.",
        fromfile_prefix_chars="@",
    )
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(
        run: Callable[[SparkSession, Namespace], None],
        *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = jobs.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            epilog=parser.epilog,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(run=run, files_per_batch=UploadFolder.files_per_batch)
        for add_group in groups:
            add_group(command)
        return command

    command = job(commands.fan_out)
    command.add_argument(
        "--input", help="Parquet with row_id and row_data; without it, two example rows"
    )
    command.add_argument(
        "--output", help="where new tables are kept; without it, their rows are printed"
    )
    command.add_argument(
        "--tables", nargs=2, default=tables.SINK_TABLES, help="the two sink tables"
    )

    command = job(commands.sql_inserts, _input, _output, _stream)
    command.add_argument(
        "--copy-to",
        action="append",
        default=[],
        metavar="TABLE",
        help="a table that gets all rows",
    )
    command.add_argument(
        "--sql",
        action="append",
        default=[],
        metavar="STATEMENT",
        help="INSERT INTO table SELECT ...",
    )
    command.add_argument(
        "--schema", default=tables.SINK_SCHEMA, help="the columns of the tables"
    )

    job(commands.file_alerts, _uploads, _sink, _quarantine, _rule, _optional_stream)
    job(commands.load_files, _uploads).add_argument(
        "--store", required=True, help="the folder of loaded readings"
    )
    job(commands.alert_stream, _input, _sink, _rule, _stream, _restore)
    job(commands.sensor_status, _input, _database, _quarantine, _rule, _stream)
    job(
        commands.tag_lookup,
        _input,
        _sink,
        _quarantine,
        _dialect,
        _optional_stream,
        _restore,
    )

    job(commands.running_total, _input, _sink, _optional_stream).add_argument(
        "--handover",
        "--restore",
        metavar="FOLDER/NAME",
        help="totals that a batch saves and a stream starts from",
    )

    for save in (
        commands.alert_snapshot,
        commands.lookup_snapshot,
        commands.total_snapshot,
    ):
        job(save, _stopped).add_argument(
            "--snapshot", required=True, metavar="FOLDER/NAME", help="what to create"
        )

    job(commands.topic_relay, _topic, _output_topic, _group, _stream)
    job(commands.topic_lag, _topic, _group, _stopped, _sink)
    job(commands.topic_archive, _topic, _output, _stream)
    job(commands.topic_route, _topic, _output, _dialect, _stream)
    job(commands.topic_dedup, _topic, _sink, _stream)

    command = job(commands.topic_replay, _topic, _sink, _stream)
    command.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="such as 2025-03-06T12:00Z",
    )

    command = job(
        commands.topic_to_database, _topic, _database, _quarantine, _dialect, _stream
    )
    command.add_argument(
        "--recipients", nargs="+", required=True, help="whose messages to keep"
    )

    command = job(commands.shard_relay, _kinesis, _stream)
    command.add_argument(
        "--output-stream", default=shards.OUTPUT_STREAM, help="the stream to write"
    )

    job(commands.shard_drain, _kinesis, _sink, _stream).set_defaults(
        position=Position.TRIM_HORIZON, drain=True
    )
    job(commands.shard_lag, _kinesis, _stopped, _sink)
    job(
        commands.shard_alerts,
        _kinesis,
        _brokers,
        _output_topic,
        _quarantine,
        _rule,
        _stream,
    )

    command = job(commands.shard_to_items, _kinesis, _quarantine, _stream)
    command.add_argument("--table", required=True, help="the table to put items into")
    command.add_argument(
        "--table-endpoint", help="the table's endpoint, if it is not the stream's"
    )

    command = job(commands.query, _input, _sink)
    command.add_argument(
        "name", metavar="MODULE.QUERY", help="a query in keystrand.plans"
    )
    return parser


def _input(command: ArgumentParser) -> None:
    command.add_argument("--input", required=True, help="the folder to read")


def _uploads(command: ArgumentParser) -> None:
    _input(command)
    command.add_argument(
        "--pattern",
        default=UploadFolder.pattern,
        help="the names to load; others are quarantined",
    )


def _output(command: ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="the folder to write")


def _sink(command: ArgumentParser) -> None:
    command.add_argument(
        "--sink", default="print", metavar="SINK", help="where results go"
    )


def _quarantine(command: ArgumentParser) -> None:
    command.add_argument(
        "--quarantine",
        default="print",
        metavar="SINK",
        help="where unusable input goes",
    )


def _rule(command: ArgumentParser) -> None:
    command.add_argument(
        "--threshold",
        type=float,
        default=JumpRule.threshold,
        help="the largest silent step",
    )
    command.add_argument(
        "--zero-counts",
        action="store_true",
        help="compare with a previous reading of zero too",
    )


def _dialect(command: ArgumentParser) -> None:
    _add_dataclass_args(command, Dialect)


def _stream(command: ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--checkpoint", required=required, help="a shared folder; reuse it to resume"
    )
    command.add_argument(
        "--drain", action="store_true", help="stop after the input that is there now"
    )
    command.add_argument(
        "--interval", default="5 seconds", help="the least time between micro-batches"
    )
    command.add_argument(
        "--restarts",
        type=int,
        default=5,
        help="how often in a row to restart after a failure",
    )
    command.add_argument(
        "--state-partitions", type=int, help="the parallelism of the state"
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files of a folder that a micro-batch takes",
    )
    command.add_argument(
        "--poll-s",
        type=float,
        default=StreamOptions.poll_s,
        help="the rest after catching up",
    )


def _stopped(command: ArgumentParser) -> None:
    command.add_argument(
        "--checkpoint", required=True, help="the stopped stream's checkpoint"
    )


def _restore(command: ArgumentParser) -> None:
    command.add_argument(
        "--restore", metavar="FOLDER/NAME", help="a snapshot to start from"
    )


def _database(command: ArgumentParser) -> None:
    command.add_argument("--database", required=True, help="a JDBC URL")
    command.add_argument("--table", required=True, help="the table to upsert into")
    command.add_argument("--driver", help="the class name of the JDBC driver")
    command.add_argument("--user", help="the database user")
    command.add_argument("--password", help="that user's password")
    command.add_argument(
        "--db-property",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for the connection",
    )
    command.add_argument(
        "--text-type",
        default="TEXT",
        help="the database's comparable type for long text",
    )


def _group(command: ArgumentParser) -> None:
    command.add_argument(
        "--group", default=topics.RELAY_GROUP, help="the consumer group"
    )


def _optional_stream(command: ArgumentParser) -> None:
    _stream(command, required=False)


def _topic(command: ArgumentParser) -> None:
    _brokers(command)
    command.add_argument(
        "--topic", default=topics.INPUT_TOPIC, help="the topic to read"
    )


def _output_topic(command: ArgumentParser) -> None:
    command.add_argument(
        "--output-topic", default=topics.OUTPUT_TOPIC, help="the topic to write"
    )


def _brokers(command: ArgumentParser) -> None:
    command.add_argument(
        "--brokers", default=KafkaTopic.brokers, help="the bootstrap servers"
    )
    command.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="passed to Spark",
    )


def _kinesis(command: ArgumentParser) -> None:
    command.add_argument(
        "--stream", default=shards.INPUT_STREAM, help="the stream to read"
    )
    command.add_argument(
        "--position", type=Position, default=Position.LATEST, help=" or ".join(Position)
    )
    command.add_argument(
        "--batch-records",
        type=int,
        default=KinesisStream.batch_records,
        help="the limit per batch",
    )
    command.add_argument(
        "--page-size",
        type=int,
        default=KinesisStream.page_size,
        help="the limit per request",
    )
    command.add_argument(
        "--shard-listing",
        help="with a folder for an endpoint, Parquet with the shards' parents",
    )
    command.add_argument(
        "--client-option",
        dest="client_options",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for the SDK",
    )
    _add_dataclass_args(command, AwsConnection)


def _add_dataclass_args(command: ArgumentParser, settings: type) -> None:
    for field in (
        field
        for field in dataclasses.fields(settings)
        if field.default is not dataclasses.MISSING
    ):
        words = field.name.split("_")
        command.add_argument(
            "--" + "-".join(words), default=field.default, help="the " + " ".join(words)
        )
