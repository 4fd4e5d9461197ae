"""Parse uploaded JSON array files and single-object payloads into typed readings.

Missing and mistyped fields become null, extra fields are ignored, and duplicate fields use the last value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystrand.functions import strict_json as sj
from keystrand.functions.text import decode_utf8
from keystrand.operators.scan import cumulative, scan
from keystrand.workspace import materialize

READING_COLUMNS = ("sensor_id", "kind", "reading", "event_ms")

_JSON_FIELDS = ("id", "kind", "value", "timestamp")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per array element, with its zero-based ``pos``, and one row per unreadable file.

    ``problem`` is null for readings and ``not_object`` for non-object elements. File-level errors have a null
    ``pos`` and are reported as ``empty``, ``malformed``, ``too_deep``, ``not_array`` or the source's ``unread_as``.
    """
    nodes = F.col("nodes")
    element_error = F.when(~sj.is_object(F.col("node")), "not_object")
    file_error = F.coalesce(
        *{"unread_as"}.intersection(uploads.columns),
        sj.classify_array_error(F.col("body"))
    )
    return (
        uploads.withColumn("nodes", sj.parse_array(F.col("body")))
        .select(
            "file_id",
            "file_name",
            nodes,
            F.when(nodes.isNull(), file_error).alias("fault"),
        )
        .select(
            "file_id",
            "file_name",
            "fault",
            F.posexplode_outer(nodes).alias("pos", "node"),
        )
        .where(F.col("pos").isNotNull() | F.col("fault").isNotNull())
        .withColumn("fields", sj.extract_object_fields(F.col("node"), _JSON_FIELDS))
        .select(
            "file_id",
            "file_name",
            "pos",
            F.coalesce("fault", element_error).alias("problem"),
            *_cast_reading_fields(F.col("fields"))
        )
    )


def parse_payloads(records: DataFrame) -> DataFrame:
    """Add reading columns parsed from each record's ``payload``. Supports batch and streaming input.

    ``is_reading`` is true if the payload is a UTF-8 JSON object. ``ts_key`` is the timestamp as a string.
    Unlike ``event_ms``, it also accepts JSON strings and integers wider than 64 bits.
    """
    fields = F.col("_fields")
    node = sj.parse_document(decode_utf8(F.col("payload")))[0]
    ts_key = F.coalesce(
        sj.as_string(fields["timestamp"]), sj.as_integer_text(fields["timestamp"])
    )
    return (
        records.withColumn("_node", node)
        .withColumn("_fields", sj.extract_object_fields(F.col("_node"), _JSON_FIELDS))
        .select(
            *records.columns,
            fields.isNotNull().alias("is_reading"),
            *_cast_reading_fields(fields),
            ts_key.alias("ts_key")
        )
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, error counts and, for duplicates, the original in ``copy_of``.

    For arrays, ``non_objects`` counts non-object elements and ``bad_objects`` counts objects with a missing or
    mistyped field. Duplicates are detected by SHA-256 to avoid shuffling file contents.
    """

    def has_invalid_field(fields: Column) -> Column:
        return fields.isNotNull() & F.greatest(
            *[column.isNull() for column in _cast_reading_fields(fields)]
        )

    nodes = F.col("nodes")
    objects = F.transform(
        nodes, lambda node: sj.extract_object_fields(node, _JSON_FIELDS)
    )
    validated_df = uploads.withColumn("nodes", sj.parse_array(F.col("body"))).select(
        "file_id",
        F.when(nodes.isNull(), sj.classify_array_error(F.col("body")))
        .otherwise("array")
        .alias("status"),
        F.array_size(nodes).alias("elements"),
        F.array_size(F.filter(nodes, lambda node: ~sj.is_object(node))).alias(
            "non_objects"
        ),
        F.array_size(F.filter(objects, has_invalid_field)).alias("bad_objects"),
        F.sha2("body", 256).alias("digest"),
    )
    scan_columns = {"original": cumulative(F.col("file_id"), F.min, F.least)}
    return (
        scan(
            materialize(validated_df, "checked-uploads"),
            ["digest"],
            ["file_id"],
            scan_columns,
        )
        .withColumn(
            "copy_of",
            F.when(F.col("digest").isNotNull(), F.nullif("original", "file_id")),
        )
        .drop("digest", "original")
    )


def _cast_reading_fields(fields: Column) -> list[Column]:
    return [
        sj.as_string(fields["id"]).alias("sensor_id"),
        sj.as_string(fields["kind"]).alias("kind"),
        sj.as_double(fields["value"]).alias("reading"),
        sj.as_bigint(fields["timestamp"]).alias("event_ms"),
    ]
