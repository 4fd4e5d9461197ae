"""Jobs that write to catalog tables and keyed upsert tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.jobs import tables as jobs
from keystrand.jobs.status import start_sensor_status
from keystrand.operators.alerts import ARRIVAL_ORDER, SERIES_KEY
from keystrand.operators.items import ITEM_COLUMNS, ITEM_KEY, preview_changes
from keystrand.plans.common import labelled_union, create_table, stored
from keystrand.sinks.catalog import CatalogTable
from keystrand.sinks.folders import UpsertTable
from keystrand.sources.tables import load
from keystrand.streaming.replay import FailOnceSink, Replay
from keystrand.workspace import new_folder_path


def table_fan_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source into two catalog tables in one job submission and return their contents."""
    base_dir = new_folder_path(spark, "fan-out")
    database = f"fan_out_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :location",
        {"location": f"{base_dir}/database"},
    )
    try:
        sinks = {
            name: CatalogTable.declare(
                spark, f"{database}.{name}", jobs.SINK_SCHEMA, f"{base_dir}/{name}"
            )
            for name in jobs.SINK_TABLES
        }
        jobs.run_fan_out(_load_source_rows(spark, data_dir), *sinks.values())
        return labelled_union(
            "sink", {name: sink.read() for name, sink in sinks.items()}
        )
    finally:
        # The tables are external, so this drops their catalog entries but keeps the data files.
        spark.sql(f"DROP DATABASE {database} CASCADE")


def table_fan_out_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into two tables, injecting one failure between the two writes, and return their contents."""
    replay = Replay(_load_source_rows(spark, data_dir), min_batches=3)
    sinks = {
        name: create_table(spark, name, jobs.SINK_SCHEMA) for name in jobs.SINK_TABLES
    }
    first_sink, second_sink = sinks.values()
    failing_sink = FailOnceSink(second_sink, after_write=False)
    replay.run(
        lambda: jobs.start_fan_out(
            replay.stream(), [first_sink, failing_sink], replay.options
        ),
        restart=False,
    )
    return labelled_union("sink", {name: sink.read() for name, sink in sinks.items()})


def sql_inserts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into three tables (one directly, two via SQL), restarting mid-run, and return their contents."""
    first_table, second_table = jobs.SINK_TABLES
    inserts = [
        jobs.Insert(first_table),
        f"INSERT INTO {second_table} SELECT * FROM {jobs.SOURCE_VIEW}",
        f"INSERT INTO incomplete_rows SELECT * FROM {jobs.SOURCE_VIEW} WHERE id IS NULL OR data IS NULL OR data = ''",
    ]
    sinks = {
        name: create_table(spark, name, jobs.SINK_SCHEMA)
        for name in (first_table, second_table, "incomplete_rows")
    }
    replay = Replay(_load_source_rows(spark, data_dir), min_batches=3)
    replay.run(
        lambda: jobs.start_inserts(replay.stream(), sinks, inserts, replay.options)
    )
    return labelled_union("sink", {name: sink.read() for name, sink in sinks.items()})


def typed_sink_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert orders into a strictly typed table and return the accepted rows and each rejected row's invalid tag."""
    table = create_table(spark, "orders", jobs.ORDER_SCHEMA)
    quarantine = create_table(spark, "quarantine")
    jobs.run_typed_insert(load(spark, data_dir, "tagged_messages"), table, quarantine)
    combined_df = table.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return combined_df.select("seq", "bad_tag", "sender", "quantity", "price")


def readings_database_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full reading history into the item table and return its contents."""
    table = UpsertTable(
        spark, new_folder_path(spark, "items"), ITEM_KEY, version=["seq"]
    )
    table.write(
        load(spark, data_dir, "stored_readings").withColumn(
            "seq", F.lit(None).cast("bigint")
        )
    )
    jobs.run_reading_upsert(
        load(spark, data_dir, "sensor_readings"),
        table,
        create_table(spark, "quarantine"),
    )
    return table.read().select(*ITEM_COLUMNS)


def sensor_status_to_database_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three status columns per series from a stream and join them to a column owned by another writer."""
    items = load(spark, data_dir, "stored_readings").where(F.col("kind").isNotNull())
    existing_df = stored(
        items.groupBy(*SERIES_KEY).agg(F.count("*").alias("stored_items")), "series"
    )
    table = UpsertTable(
        spark,
        new_folder_path(spark, "status"),
        SERIES_KEY,
        ["last_seq", "alerts"],
        unique_batches=True,
    )
    replay = Replay(
        load(spark, data_dir, "sensor_readings"), ARRIVAL_ORDER, min_batches=3
    )
    quarantine = create_table(spark, "quarantine")
    replay.run(
        lambda: start_sensor_status(replay.stream(), table, quarantine, replay.options)
    )
    # File-backed tables do not support partial updates, so each writer's columns are stored separately.
    return existing_df.join(table.read(), list(SERIES_KEY), "full")


def item_table_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the readings upsert, reporting the action and number of colliding readings per key. Nothing is written."""
    return preview_changes(
        load(spark, data_dir, "sensor_readings"),
        load(spark, data_dir, "stored_readings"),
    )


def _load_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "source_rows").toDF("id", "data")
