"""Resolve chains of order amendments and cancellations to their root messages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystrand.operators.batches import coalesce_batches
from keystrand.operators.messages import Dialect, filter_complete_messages, from_list
from keystrand.operators.scan import last_non_null_before, scan
from keystrand.operators.skew import key_hash, lookup_join
from keystrand.workspace import materialize

# Each link maps message ``seq`` to an ``ancestor`` ``depth`` levels up. ``at_root`` marks a confirmed root.
_LINK_SCHEMA = "seq bigint, ancestor bigint, depth bigint, at_root boolean"


def find_chain_roots(
    messages: DataFrame, dialect: Dialect = Dialect(), block_rows: int = 1_000_000
) -> DataFrame:
    """Return ``root_seq`` and ``depth`` for every message that has an order ID.

    A message's parent is the latest earlier message from the same sender with the referenced order ID. Chains
    may branch and have any length. Most are resolved within a block of ``block_rows`` adjacent messages; chains
    that span blocks are resolved by pointer jumping, with each join halving the remaining distance.
    """
    links = materialize(
        _with_parent(messages, dialect)
        .select(key_hash(["sender"]).alias("sender_hash"), "seq", "parent")
        .repartitionByRange("sender_hash", "seq")
        .sortWithinPartitions("sender_hash", "seq")
        .drop("sender_hash")
        .mapInArrow(
            lambda batches: _resolve_ancestors_in_blocks(batches, block_rows),
            _LINK_SCHEMA,
        ),
        "chain-links",
    )
    unresolved_links = links.where(~F.col("at_root"))
    if not unresolved_links.isEmpty():
        ancestor_seqs = unresolved_links.select(
            F.col("ancestor").alias("seq")
        ).distinct()
        ancestor_links = materialize(
            links.join(ancestor_seqs, "seq", "semi"), "chain-waypoints"
        )
        while not ancestor_links.where(~F.col("at_root")).isEmpty():
            ancestor_links = materialize(
                _extend_ancestor_links(ancestor_links, ancestor_links),
                "chain-waypoints",
            )
        links = _extend_ancestor_links(links, ancestor_links)
    return links.select(
        "seq", F.col("ancestor").alias("root_seq"), F.col("depth").cast("int")
    )


def _with_parent(messages: DataFrame, dialect: Dialect) -> DataFrame:
    """Return ``sender``, ``seq`` and ``parent`` for each message with an order ID. A root is its own parent."""
    order_id = F.col("own")
    prev_order_id = F.col("earlier")
    seq = F.col("seq")
    # Emit one row keyed by the message's own order ID, and another keyed by the ID it references, if any.
    definition = F.struct(
        order_id.alias("order_id"),
        F.lit(True).alias("defines"),
        prev_order_id.isNull().alias("reports"),
    )
    reference = F.struct(
        prev_order_id.alias("order_id"),
        F.lit(False).alias("defines"),
        F.lit(True).alias("reports"),
    )
    entries = F.when(prev_order_id.isNull(), F.array(definition)).otherwise(
        F.array(definition, reference)
    )
    exploded_df = (
        filter_complete_messages(messages)
        .select(
            seq,
            from_list(dialect.sender_tag).alias("sender"),
            from_list(dialect.order_tag).alias("own"),
            from_list(dialect.earlier_order_tag).alias("earlier"),
        )
        .select(seq, "sender", F.inline(F.when(order_id.isNotNull(), entries)))
    )
    definition_scan = {
        "defined_at": last_non_null_before(F.when(F.col("defines"), seq))
    }
    return (
        scan(exploded_df, ["sender", "order_id"], ["seq", "defines"], definition_scan)
        .where("reports")
        .select(
            "sender",
            seq,
            F.coalesce(F.when(~F.col("defines"), F.col("defined_at")), seq).alias(
                "parent"
            ),
        )
    )


def _resolve_ancestors_in_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Link each message to its root if it is in the block, otherwise to its nearest ancestor outside the block."""
    for block in coalesce_batches(batches, block_rows):
        block = block.sort_by("seq")
        seq = block["seq"].to_numpy()
        parent = block["parent"].to_numpy()
        parent_idx = np.searchsorted(seq, parent)
        has_local_parent = (seq[parent_idx] == parent) & (parent != seq)
        ancestor_idx = np.where(has_local_parent, parent_idx, np.arange(len(seq)))
        depth = has_local_parent.astype(np.int64)
        while (ancestor_idx[ancestor_idx] != ancestor_idx).any():
            ancestor_idx, depth = (
                ancestor_idx[ancestor_idx],
                depth + depth[ancestor_idx],
            )
        at_root = parent[ancestor_idx] == seq[ancestor_idx]
        yield pa.record_batch(
            {
                "seq": seq,
                "ancestor": parent[ancestor_idx],
                "depth": depth + ~at_root,
                "at_root": at_root,
            }
        )


def _extend_ancestor_links(links: DataFrame, ancestor_links: DataFrame) -> DataFrame:
    """Extend each unresolved link by following its ancestor's link."""
    lookup_df = ancestor_links.select(
        F.col("seq").alias("ancestor"),
        F.struct("ancestor", "depth", "at_root").alias("up"),
    )
    extended_links = lookup_join(
        links.where(~F.col("at_root")), ["ancestor"], lookup_df, spread_by="seq"
    ).select(
        "seq",
        "up.ancestor",
        (F.col("depth") + F.col("up.depth")).alias("depth"),
        "up.at_root",
    )
    return links.where("at_root").unionByName(extended_links)
