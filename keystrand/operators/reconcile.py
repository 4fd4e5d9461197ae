"""Reconcile a relay's output with its input when only the payloads are forwarded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_counts(sent: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count ``sent`` and ``delivered`` records per distinct non-null ``payload`` in a single aggregation."""
    combined_df = sent.select("payload", F.lit(True).alias("is_input")).unionByName(
        delivered.select("payload", F.lit(False).alias("is_input"))
    )
    return (
        combined_df.where(F.col("payload").isNotNull())
        .groupBy("payload")
        .agg(
            F.count_if("is_input").alias("sent"),
            F.count_if(~F.col("is_input")).alias("delivered"),
        )
    )


def find_delivery_mismatches(sent: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return payloads whose counts differ, with a ``verdict`` of ``unexpected``, ``lost`` or ``doubled``."""
    sent_count = F.col("sent")
    delivered_count = F.col("delivered")
    verdict = (
        F.when(sent_count == 0, "unexpected")
        .when(delivered_count < sent_count, "lost")
        .otherwise("doubled")
    )
    return (
        delivery_counts(sent, delivered)
        .where(sent_count != delivered_count)
        .withColumn("verdict", verdict)
    )


def delivery_summary(sent: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return one row of ``sent``, ``delivered``, ``lost``, ``repeated`` and ``unexpected`` record counts."""
    sent_count = F.col("sent")
    delivered_count = F.col("delivered")
    counts = {
        "sent": sent_count,
        "delivered": delivered_count,
        "lost": F.when(delivered_count < sent_count, sent_count - delivered_count),
        "repeated": F.when(
            (delivered_count > sent_count) & (sent_count > 0),
            delivered_count - sent_count,
        ),
        "unexpected": F.when(sent_count == 0, delivered_count),
    }
    return (
        delivery_counts(sent, delivered)
        .agg(*[F.sum(n).alias(name) for name, n in counts.items()])
        .fillna(0)
    )
