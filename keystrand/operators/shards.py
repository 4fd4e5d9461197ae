"""Record ordering for sharded streams, within shards and across splits and merges."""

import graphlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystrand.operators.skew import lookup_join
from keystrand.sources.literals import from_rows


def sequence_key(column: str = "sequence_number") -> Column:
    """Build a string that sorts by sequence number, then shard. Sequence numbers overflow every numeric type."""
    digits = F.col(column)
    return F.concat(
        F.lpad(F.octet_length(digits).cast("string"), 10, "0"),
        digits,
        F.lit("@"),
        "shard_id",
    )


def max_sequence_number() -> Column:
    """Return an aggregate expression for the numerically largest ``sequence_number``."""
    return F.max_by("sequence_number", sequence_key())


def is_after(column: str) -> Column:
    """Check whether a record comes after the sequence number in ``column``. Always true if ``column`` is null."""
    return F.col(column).isNull() | (sequence_key() > sequence_key(column))


def collect_shard_parents(shards: DataFrame) -> dict[str, list[str | None]]:
    """Collect parent IDs by shard ID. The listing is bounded by service limits and does not grow with record count."""
    return dict(
        shards.select(
            "shard_id", F.array("parent_shard_id", "adjacent_parent_shard_id")
        ).collect()
    )


def with_generation(records: DataFrame, shards: DataFrame) -> DataFrame:
    """Add the ``generation`` of each record's shard. Reading generations in order preserves per-key ordering.

    Shards that are unlisted or have no listed parent are generation 0. Others are one above their highest parent.
    """
    generations_df = from_rows(
        shards.sparkSession,
        compute_generations(collect_shard_parents(shards)).items(),
        "shard_id string, generation int",
    )
    return lookup_join(
        records, ["shard_id"], generations_df, spread_by="sequence_number"
    ).fillna({"generation": 0})


def compute_generations(parents: Mapping[str, Iterable[str | None]]) -> dict[str, int]:
    """Return each listed shard's generation, oldest first. Unlisted parents have expired and are ignored."""
    listed_parents = {
        shard: [parent for parent in parent_ids if parent in parents]
        for shard, parent_ids in parents.items()
    }
    generations: dict[str, int] = {}
    for shard in graphlib.TopologicalSorter(listed_parents).static_order():
        generations[shard] = max(
            (generations[parent] + 1 for parent in listed_parents[shard]), default=0
        )
    return generations
