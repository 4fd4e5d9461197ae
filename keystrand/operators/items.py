"""Model readings as last-write-wins upserts into a table keyed by sensor and timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_KEY = ("sensor_id", "ts_key")
ITEM_COLUMNS = (*ITEM_KEY, "kind", "reading")
# Maps column names to key-value store attribute names, where they differ.
ITEM_ATTRIBUTES = {"sensor_id": "id", "ts_key": "timestamp", "reading": "value"}


def has_item_key() -> Column:
    """Return whether both key columns are non-null and non-empty. The result is never null."""
    return F.coalesce(
        (F.col("sensor_id") != "") & (F.col("ts_key") != ""), F.lit(False)
    )


def with_item_key(readings: DataFrame) -> DataFrame:
    """Add ``ts_key``, the event timestamp ``event_ms`` as a decimal string."""
    return readings.withColumn("ts_key", F.col("event_ms").cast("string"))


def preview_changes(readings: DataFrame, items: DataFrame) -> DataFrame:
    """Preview an upsert of ``readings``, labelling each key ``insert``, ``update``, ``same`` or ``untouched``.

    ``writes`` counts the readings for the key, and ``kinds`` counts their distinct kinds. More than one kind
    means that different measurements overwrite each other.
    """
    latest_df = (
        with_item_key(readings)
        .where(has_item_key())
        .groupBy(*ITEM_KEY, "kind")
        .agg(
            F.count("*").alias("writes"),
            F.max("seq").alias("seq"),
            F.max_by("reading", "seq").alias("reading"),
        )
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum("writes").alias("writes"),
            F.count("kind").alias("kinds"),
            F.max_by(F.struct("kind", "reading"), "seq").alias("new"),
        )
    )
    existing_df = items.select(*ITEM_KEY, F.struct("kind", "reading").alias("old"))
    action = (
        F.when(F.col("new").isNull(), "untouched")
        .when(F.col("old").isNull(), "insert")
        .when(F.col("new") == F.col("old"), "same")
        .otherwise("update")
    )
    return (
        latest_df.join(existing_df, list(ITEM_KEY), "full")
        .select(*ITEM_KEY, "writes", "kinds", action.alias("action"))
        .fillna(0, ["writes", "kinds"])
    )
