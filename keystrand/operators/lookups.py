"""Point-in-time lookups against per-sender lookup tables.

An update message upserts all its tags into its sender's table and never deletes any. A probe reads the table
as of its arrival. The lookup tag has the dialect's default value until the sender sets it. Messages without a
sender share one table, and incomplete messages are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystrand.functions.tags import deduplicate_entries
from keystrand.operators.keyed import find_consecutive_runs, last_per_key
from keystrand.operators.messages import Dialect, filter_complete_messages, with_header
from keystrand.operators.scan import (
    lead,
    last_non_null_before,
    scan,
    sum_over_key,
    cumulative_sum,
)
from keystrand.operators.skew import lookup_join, null_safe_join, position
from keystrand.workspace import materialize

_PROBES_PER_BLOCK = 16
_BLOCKS_PER_CHUNK = 1 << 16


def resolve_probe_lookups(
    messages: DataFrame,
    dialect: Dialect = Dialect(),
    keys: Sequence[str] = ("sender",),
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add the ``lookup`` value and its source ``update_seq`` to messages that already have header columns.

    Both are null for non-probe messages. ``update_seq`` is the update's value in the last ``order`` column, or
    null if the default was used.
    """
    update = F.when(
        F.col("stores").isNotNull(), F.struct("stores", F.col(order[-1]).alias("at"))
    )
    latest_update = F.col("_found")
    return (
        scan(messages, keys, order, {"_found": last_non_null_before(update)})
        .withColumns(
            {
                "lookup": F.when(
                    dialect.is_probe(),
                    F.coalesce(latest_update["stores"], F.lit(dialect.lookup_default)),
                ),
                "update_seq": F.when(dialect.is_probe(), latest_update["at"]),
            }
        )
        .drop("_found")
    )


def dispatch_summary(messages: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Count ``updates``, ``probes``, other messages (``passed``) and ``default_probes`` per sender."""
    headers = with_header(filter_complete_messages(messages), dialect)
    first_store = F.col("first_store")
    counts_df = headers.groupBy("sender").agg(
        F.count_if(dialect.is_update()).alias("updates"),
        F.count_if(dialect.is_probe()).alias("probes"),
        F.count_if(~dialect.is_update() & ~dialect.is_probe()).alias("passed"),
        F.min(F.when(F.col("stores").isNotNull(), F.col("seq"))).alias("first_store"),
    )
    sender_counts = materialize(counts_df, "sender-counts")
    # A probe uses the default if and only if its sender has not yet set the lookup tag, so no sort is needed.
    probes = headers.where(dialect.is_probe()).select("sender", "seq")
    default_counts = (
        lookup_join(
            probes,
            ["sender"],
            sender_counts.select("sender", first_store),
            spread_by="seq",
        )
        .where(first_store.isNull() | (F.col("seq") < first_store))
        .groupBy("sender")
        .agg(F.count("*").alias("default_probes"))
    )
    return null_safe_join(
        sender_counts.drop(first_store), ["sender"], default_counts
    ).fillna({"default_probes": 0})


def current_tables(messages: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return each sender's final table as ``tag``, ``val`` and ``set_seq`` (null for a default value)."""
    default_entry = F.struct(
        F.lit(dialect.lookup_tag).alias("tag"),
        F.lit(dialect.lookup_default).alias("val"),
        F.lit(None).cast("bigint").alias("set_seq"),
    )
    entries = F.transform(
        deduplicate_entries(F.col("tags")),
        lambda entry: entry.withField("set_seq", F.col("seq")),
    )
    writes = F.when(
        dialect.is_update(), F.array_append(entries, default_entry)
    ).otherwise(F.array(default_entry))
    writes_df = with_header(filter_complete_messages(messages), dialect).select(
        "sender", F.inline(writes)
    )
    return last_per_key(writes_df, ["sender", "tag"], ["set_seq"])


def table_history(messages: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return each sender's tag values with their validity range (``from_seq`` to ``to_seq``) and ``writes`` count."""
    writes_df = (
        with_header(filter_complete_messages(messages), dialect)
        .where(dialect.is_update())
        .select("sender", "seq", F.inline(deduplicate_entries(F.col("tags"))))
    )
    return (
        find_consecutive_runs(writes_df, ["sender", "tag"], "seq", "val")
        .withColumnsRenamed(
            {"run_first": "from_seq", "run_next": "to_seq", "run_length": "writes"}
        )
        .select("sender", "tag", "from_seq", "to_seq", "val", "writes")
    )


def tables_at_probes(messages: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return a snapshot of the sender's table as of each probe: ``n_tags``, ``table_line`` and ``update_seq``."""
    return join_probes_to_tables(
        materialize(
            with_probe_numbers(select_table_events(messages, dialect)), "table-events"
        ),
        dialect,
    )


def select_table_events(messages: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Select ``seq``, ``sender`` and ``tags`` from updates and probes. ``tags`` is null for probes."""
    events = with_header(filter_complete_messages(messages), dialect).where(
        dialect.is_update() | dialect.is_probe()
    )
    return events.select(
        "seq", "sender", F.when(dialect.is_update(), F.col("tags")).alias("tags")
    )


def with_probe_numbers(events: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Add per-sender probe counts (running ``number``, total ``probes``), last ``update_seq`` and sort key ``place``."""
    is_probe = F.col("tags").isNull()
    scan_functions = {
        "number": cumulative_sum(is_probe.cast("int")),
        "probes": sum_over_key(is_probe.cast("int")),
        "update_seq": last_non_null_before(F.when(~is_probe, F.col("seq"))),
    }
    return scan(events, ["sender"], order, scan_functions).withColumn(
        "place", position(order)
    )


def join_probes_to_tables(events: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Compute the ``tables_at_probes`` result from the output of ``with_probe_numbers``.

    Each stored value is valid for a range of probe numbers and is replicated to every block of probes that the
    range overlaps. Snapshots are built per block, so a task needs only one block of a sender's data at a time.
    """
    is_probe = F.col("tags").isNull()
    probe_num = F.col("number")
    first_probe = F.col("first")
    last_probe = F.col("last")
    default_entries = F.array(
        F.struct(
            F.lit(dialect.lookup_tag).alias("tag"),
            F.lit(dialect.lookup_default).alias("val"),
        )
    )
    writes_df = events.where(
        F.when(is_probe, probe_num == 1).otherwise(probe_num < F.col("probes"))
    ).select(
        "sender",
        "probes",
        F.when(~is_probe, F.col("place")).alias("place"),
        F.when(is_probe, 1).otherwise(probe_num + 1).alias("first"),
        F.inline(
            F.when(is_probe, default_entries).otherwise(
                deduplicate_entries(F.col("tags"))
            )
        ),
    )
    value_ranges = (
        scan(writes_df, ["sender", "tag"], ["place"], {"next": lead(first_probe)})
        .withColumn("last", F.coalesce(F.col("next") - 1, "probes"))
        .where(first_probe <= last_probe)
        .select(
            "sender",
            F.struct(
                "tag", "first", "last", F.concat_ws("=", "tag", "val").alias("pair")
            ).alias("value"),
        )
    )
    probes = events.where(is_probe).select(
        "sender",
        F.struct("number", "seq", "update_seq").alias("probe"),
        _probe_block_id(probe_num).alias("block"),
    )
    blocks = (
        _explode_to_blocks(value_ranges)
        .unionByName(probes, allowMissingColumns=True)
        .groupBy("sender", "block")
    )

    def attach_snapshot(probe: Column) -> Column:
        snapshot = F.filter(
            "values",
            lambda value: probe["number"].between(value["first"], value["last"]),
        )
        return probe.withField("pairs", snapshot["pair"])

    return (
        blocks.agg(
            F.sort_array(F.collect_list("value")).alias("values"),
            F.collect_list("probe").alias("probes"),
        )
        .select("sender", F.inline(F.transform("probes", attach_snapshot)))
        .select(
            "seq", "sender", F.size("pairs"), F.array_join("pairs", "|"), "update_seq"
        )
        .toDF("seq", "sender", "n_tags", "table_line", "update_seq")
    )


def _probe_block_id(probe_num: Column) -> Column:
    return F.floor(probe_num / _PROBES_PER_BLOCK)


def _explode_to_blocks(value_ranges: DataFrame) -> DataFrame:
    """Replicate each ``value`` to the blocks its range overlaps. Long ranges are chunked and repartitioned first."""
    start = _probe_block_id(F.col("value.first"))
    end = _probe_block_id(F.col("value.last"))
    chunk_size = _BLOCKS_PER_CHUNK
    chunks = value_ranges.withColumn(
        "from", F.explode(F.sequence(start, end, F.lit(chunk_size)))
    ).repartition("sender", "from")
    block_ids = F.sequence("from", F.least(F.col("from") + chunk_size - 1, end))
    return chunks.select("sender", "value", F.explode(block_ids).alias("block"))
