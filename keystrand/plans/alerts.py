"""Jump alert queries and reports over uploaded files, historical readings and streams."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.jobs import alerts as jobs
from keystrand.operators import alert_reports
from keystrand.operators.alerts import (
    ARRIVAL_ORDER,
    SERIES_KEY,
    JumpRule,
    jump_alerts,
    jump_alerts_by_kind,
    with_baseline,
)
from keystrand.operators.keyed import midpoint
from keystrand.plans.common import create_table
from keystrand.sinks.folders import ReplaceTable, TextFolder
from keystrand.sources.literals import from_rows
from keystrand.sources.tables import load, load_repartitioned
from keystrand.sources.uploads import UploadTable
from keystrand.streaming.replay import Replay
from keystrand.streaming.snapshots import Snapshot
from keystrand.workspace import new_folder_path

BATCH_FILES_PER_CORE = 10_000
KIND_THRESHOLDS = (
    ("temperature", 1.5),
    ("humidity", 4.0),
    ("pressure", 2.0),
    ("voltage", 3.0),
    ("vibration", 0.5),
)


def sensor_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text line for each reading in the uploaded JSON files, preceded by an alert line if it jumps."""
    uploads = UploadTable(load_repartitioned(spark, data_dir, "sensor_files"))
    sink = TextFolder(new_folder_path(spark, "alert-lines"), jobs.FILE_LINE_ORDER)
    return jobs.run_file_alerts(uploads, sink, create_table(spark, "quarantine"))


def sensor_alert_backfill(
    spark: SparkSession, data_dir: str, alert_table: str | None = None
) -> DataFrame:
    """Backfill alerts for all historical readings, overwriting the target table on each run."""
    table = ReplaceTable(spark, alert_table or new_folder_path(spark, "alerts"))
    table.write(jump_alerts(load(spark, data_dir, "sensor_readings")))
    return table.read()


def previous_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the previous reading, the alert rule's baseline and the delta from that baseline."""
    return with_baseline(load(spark, data_dir, "sensor_readings")).drop("event_ms")


def alerts_by_kind_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts using per-kind thresholds, treating zero as a valid reading."""
    thresholds = from_rows(spark, KIND_THRESHOLDS, ["kind", "threshold"])
    return jump_alerts_by_kind(
        load(spark, data_dir, "sensor_readings"), thresholds
    ).drop("event_ms")


def alert_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alerts in arrival and event-time order to show which are caused or masked by late readings."""
    return alert_reports.compare_alert_orderings(
        load(spark, data_dir, "sensor_readings")
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into episodes so that each incident produces one notification."""
    return alert_reports.group_alert_episodes(load(spark, data_dir, "sensor_readings"))


def alert_spike_or_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alert as a spike, a return from a spike or a level shift."""
    return alert_reports.classify_alerts(load(spark, data_dir, "sensor_readings"))


def noisiest_sensors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sensors by alert count per day, to prioritize maintenance."""
    return alert_reports.top_sensors_by_alerts(load(spark, data_dir, "sensor_readings"))


def sensor_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings and alerts emitted by the alert stream across several micro-batches and a restart."""
    replay = Replay(
        load(spark, data_dir, "sensor_readings"), ARRIVAL_ORDER, min_batches=3
    )
    sink = create_table(spark, "alerts")
    replay.run(lambda: jobs.start_alerts(replay.stream(), sink, replay.options))
    return sink.read()


def sensor_file_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the lines of ``sensor_alert_job`` from a stream of incoming files, across a restart."""
    files_per_batch = BATCH_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    replay = Replay(
        load(spark, data_dir, "sensor_files"), ["file_id"], batch_rows=files_per_batch
    )
    sink = create_table(spark, "alert-lines")
    quarantine = create_table(spark, "quarantine")
    replay.run(
        lambda: jobs.start_file_alerts(
            replay.stream(), sink, quarantine, replay.options
        )
    )
    return sink.read()


def sensor_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the alert stream's state from its checkpoint after processing all readings."""
    replay = Replay(
        load(spark, data_dir, "sensor_readings"), ARRIVAL_ORDER, min_batches=1
    )
    sink = create_table(spark, "alerts")
    replay.run(
        lambda: jobs.start_alerts(
            replay.stream(), sink, replay.options, only_alerts=True
        ),
        restart=False,
    )
    return jobs.saved_readings(spark, replay.options.checkpoint).withColumnRenamed(
        "reading", "last_reading"
    )


def sensor_alert_snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from before and after a mid-stream redeployment that increases the threshold and parallelism."""
    readings = load(spark, data_dir, "sensor_readings")
    is_first_half = F.col("seq") <= midpoint(readings, "seq")
    snapshot = Snapshot(
        spark,
        new_folder_path(spark, "snapshots"),
        "before-redeployment",
        jobs.ALERT_STATE_SCHEMA,
    )

    def run_deployment(
        replay: Replay,
        threshold: float,
        parallelism: int,
        restore_from: Snapshot | None,
    ) -> DataFrame:
        sink = create_table(spark, "alerts")
        options = replace(replay.options, state_partitions=parallelism)
        start_query = partial(
            jobs.start_alerts,
            replay.stream(),
            sink,
            options,
            JumpRule(threshold),
            restore_from,
        )
        replay.run(lambda: start_query(only_alerts=True), restart=False)
        return sink.read().select(
            "seq", *SERIES_KEY, "delta", F.lit(threshold).alias("threshold")
        )

    cores = spark.sparkContext.defaultParallelism
    first_replay, second_replay = (
        Replay(readings.where(condition), ARRIVAL_ORDER, min_batches=1)
        for condition in (is_first_half, ~is_first_half)
    )
    initial_alerts = run_deployment(
        first_replay, threshold=1.0, parallelism=max(cores // 2, 1), restore_from=None
    )
    snapshot.save(jobs.saved_readings(spark, first_replay.options.checkpoint))
    return initial_alerts.unionByName(
        run_deployment(
            second_replay,
            threshold=2.5,
            parallelism=max(cores, 2),
            restore_from=snapshot,
        )
    )
