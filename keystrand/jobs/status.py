"""Streaming job that maintains the latest reading and alert count of each series in a keyed table."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keystrand.functions.numbers import is_finite
from keystrand.operators.alerts import (
    ARRIVAL_ORDER,
    SERIES_KEY,
    JumpRule,
    with_previous_reading,
)
from keystrand.operators.scan import lag
from keystrand.sinks import Sink
from keystrand.sinks.fan_out import write_all
from keystrand.sinks.folders import AppendTable
from keystrand.sources.tables import read_parquet_stream
from keystrand.streaming.carry import IS_NEW, state_first_order, attach_latest_state
from keystrand.streaming.intake import FedQuery
from keystrand.streaming.runner import StreamOptions, batch_number, start_stream
from keystrand.workspace import Folder

STATUS_SCHEMA = (
    "sensor_id string, kind string, last_seq bigint, last_reading double, alerts bigint"
)

_BATCH, _HAS_PREVIOUS = "_batch", "_has_previous"


def start_sensor_status(
    readings: DataFrame,
    table: Sink,
    quarantine: Sink,
    options: StreamOptions,
    rule: JumpRule = JumpRule(),
) -> FedQuery:
    """Upsert a ``STATUS_SCHEMA`` row for each series in a micro-batch into a table keyed by series.

    Counts are written as totals rather than increments, so replaying a batch is idempotent. NaN and infinite values
    are written as null. Readings without a sensor ID or kind are written to ``quarantine``.

    The job chains three streaming queries. The first reduces each batch to one summary row per series (a *span*).
    It is stateless, so the source is read only once. The other two are stateful: the second checks whether each
    span's first reading triggers an alert, and the third aggregates the spans into totals.
    """
    spark = readings.sparkSession
    has_key = F.col("sensor_id").isNotNull() & F.col("kind").isNotNull()
    spans = AppendTable(spark, f"{options.checkpoint}/spans")
    changes = AppendTable(spark, f"{options.checkpoint}/changes", STATUS_SCHEMA)
    reduce_options = replace(
        options, checkpoint=f"{options.checkpoint}/reduce", drain=False
    )
    count_options = replace(
        reduce_options, checkpoint=f"{options.checkpoint}/count", interval="0 seconds"
    )
    merge_options = replace(reduce_options, checkpoint=f"{options.checkpoint}/add")
    if (
        Folder(spark, count_options.checkpoint).exists()
        and not Folder(spark, reduce_options.checkpoint).exists()
    ):
        raise ValueError(
            f"{options.checkpoint} has an older layout and would count readings twice; use a new one"
        )

    def reduce_batch(batch_df: DataFrame, label: str) -> None:
        with_previous = with_previous_reading(
            batch_df.where(has_key), ARRIVAL_ORDER, {_HAS_PREVIOUS: lag(F.lit(True))}
        )
        write_all(
            [
                (spans, _summarize_batch(with_previous, rule, batch_number(label))),
                (quarantine, batch_df.where(~has_key)),
            ],
            label,
        )

    def count_alerts(batch_df: DataFrame, label: str) -> None:
        # Each series has one span per batch, so this window has no hot keys.
        series_window = Window.partitionBy(*SERIES_KEY).orderBy(
            *state_first_order([_BATCH])
        )
        with_previous = batch_df.withColumn(
            "prev_reading", F.lag("last_reading").over(series_window)
        ).where(IS_NEW)
        finite_reading = F.when(is_finite(F.col("last_reading")), F.col("last_reading"))
        alert_count = F.col("alerts") + F.when(rule.fires(), 1).otherwise(0)
        changes.write(
            with_previous.select(
                *SERIES_KEY,
                "last_seq",
                finite_reading.alias("last_reading"),
                alert_count.alias("alerts"),
            ),
            label,
        )

    Folder(spark, spans.path).create()
    Folder(spark, changes.path).create()
    schema_template = readings.withColumns(
        {"prev_reading": F.lit(None), _HAS_PREVIOUS: F.lit(None)}
    )
    span_stream = read_parquet_stream(
        spark, spans.path, _summarize_batch(schema_template, rule, 0).schema
    )
    with_state = attach_latest_state(
        span_stream, SERIES_KEY, [_BATCH], ["last_reading"]
    )
    reduce_query = start_stream(readings, reduce_batch, reduce_options, cache=True)
    count_query = FedQuery(
        start_stream(with_state, count_alerts, count_options),
        lambda: [reduce_query.processAllAvailable()],
        options,
        reduce_query,
    )
    merge_query = start_stream(
        _merge_statuses(read_parquet_stream(spark, changes.path, STATUS_SCHEMA)),
        table.write,
        merge_options,
    )
    return FedQuery(
        merge_query,
        lambda: [count_query.processAllAvailable()],
        options,
        upstream=count_query,
    )


def _summarize_batch(
    with_previous: DataFrame, rule: JumpRule, batch_id: int
) -> DataFrame:
    """Return each series' first and last readings in a batch, and its alert count excluding the first reading."""
    is_first = F.col(_HAS_PREVIOUS).isNull()
    # A threshold expression may reference any column of the reading it is evaluated on.
    extra_columns = with_previous.drop(
        *SERIES_KEY, "reading", "prev_reading", _HAS_PREVIOUS
    ).columns
    passthrough_columns = (
        [] if isinstance(rule.threshold, (int, float)) else extra_columns
    )
    return with_previous.groupBy(*SERIES_KEY).agg(
        F.max(F.when(is_first, F.col("reading"))).alias("reading"),
        *[
            F.first(F.when(is_first, F.col(name)), ignorenulls=True).alias(name)
            for name in passthrough_columns
        ],
        F.max("seq").alias("last_seq"),
        F.max_by("reading", "seq").alias("last_reading"),
        F.sum(rule.fires().cast("int")).alias("alerts"),
        F.lit(batch_id).cast("bigint").alias(_BATCH),
    )


def _merge_statuses(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy(*SERIES_KEY).agg(
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_reading", "last_seq").alias("last_reading"),
        F.sum("alerts").alias("alerts"),
    )
