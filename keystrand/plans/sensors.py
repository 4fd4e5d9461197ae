"""Ingestion, validation and monitoring of sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from keystrand.functions.text import format_record
from keystrand.jobs.uploads import ReadingStore
from keystrand.operators import sensor_health
from keystrand.operators.alerts import ARRIVAL_ORDER, READING_FIELDS, SERIES_KEY
from keystrand.operators.keyed import find_hot_keys
from keystrand.operators.readings import validate_uploads
from keystrand.plans.common import labelled_union, stored
from keystrand.sinks.folders import UpsertTable
from keystrand.sources.tables import load, load_repartitioned
from keystrand.sources.uploads import UploadTable
from keystrand.streaming.replay import Replay
from keystrand.streaming.runner import start_stream
from keystrand.streaming.silences import SILENCE_KEY, silence_changes
from keystrand.workspace import new_folder_path

TABLE_KEYS = {
    "sensor_readings": "sensor_id",
    "keyed_amounts": "amount_key",
    "shard_records": "partition_key",
}


def sensor_files_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load uploaded files as typed readings in arrival order. Reruns against the same store ingest only new files."""
    store = ReadingStore(spark, store_dir or new_folder_path(spark, "readings"))
    store.load(UploadTable(load_repartitioned(spark, data_dir, "sensor_files")))
    return store.readings()


def sensor_files_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a report of each uploaded file's parse status, validation errors and any file it duplicates."""
    return stored(
        validate_uploads(load_repartitioned(spark, data_dir, "sensor_files")),
        "validation-report",
    )


def encode_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each reading as a ``name=value`` line."""
    readings = load(spark, data_dir, "sensor_readings")
    return stored(
        readings.select(
            "seq", format_record(readings.schema, READING_FIELDS).alias("line")
        ),
        "reading-lines",
    )


def late_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and event-time lag of out-of-order readings per sensor."""
    return sensor_health.lateness_stats(load(spark, data_dir, "sensor_readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more identical readings, a fault that never triggers a jump alert."""
    return sensor_health.find_stuck_runs(load(spark, data_dir, "sensor_readings"))


def state_growth_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of series the alert stream must keep in state, by day."""
    return sensor_health.series_growth(load(spark, data_dir, "sensor_readings"))


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot keys of each keyed table with their estimated row counts."""
    hot_keys_by_table = {
        table: find_hot_keys(load(spark, data_dir, table), key)
        for table, key in TABLE_KEYS.items()
    }
    return labelled_union("source", hot_keys_by_table)


def sensor_hourly_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics per series with a streaming aggregation that accepts arbitrarily late readings."""
    replay = Replay(
        load(spark, data_dir, "sensor_readings"), ARRIVAL_ORDER, min_batches=3
    )
    # An hour's reading count increases monotonically, so it serves as the upsert version column.
    table = UpsertTable(
        spark,
        new_folder_path(spark, "hours"),
        [*SERIES_KEY, "hour_ms"],
        ["readings"],
        unique_batches=True,
    )
    replay.run(
        lambda: start_stream(
            sensor_health.hourly_stats(replay.stream()), table.write, replay.options
        )
    )
    return table.read()


def sensor_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps longer than six hours per sensor in a stream, revising them as late readings arrive."""
    replay = Replay(
        load(spark, data_dir, "sensor_readings"), ARRIVAL_ORDER, min_batches=3
    )
    table_dir = new_folder_path(spark, "silences")
    table = UpsertTable(
        spark,
        table_dir,
        SILENCE_KEY,
        version=["revision"],
        withdrawn="withdrawn",
        unique_batches=True,
    )
    replay.run(
        lambda: start_stream(
            silence_changes(replay.stream()), table.write, replay.options
        )
    )
    return table.read().drop("revision")
