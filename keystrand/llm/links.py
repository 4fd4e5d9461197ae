"""Cluster rows by pairwise comparison within candidate groups, without materializing the linked pairs.

A node represents all rows with the same content. Groups of nodes are split into blocks, and a tile is a pair of blocks.
A tile emits one row per linked node, with its number of linked rows and the minimum node it reaches in that tile.
"""

import itertools
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystrand.llm.frames import join_lookup, materialize, saved_result
from keystrand.operators.skew import lookup_join

# Takes a tile and the row indices of its two blocks (None compares a block with itself), and yields the linked pairs.
CompareFn = Callable[
    [pa.Table, np.ndarray, np.ndarray | None], Iterable[tuple[np.ndarray, np.ndarray]]
]

_ORDERED_STEPS = 3


def link_in_tiles(members: DataFrame, load: Column, compare: CompareFn) -> DataFrame:
    """Find all links within groups. ``members`` needs ``group``, ``node``, ``copies`` and the inputs of ``compare``.

    ``load`` is the fraction of a block that a member occupies. Each pair in a group is compared in exactly one tile.
    """
    return _compare_tiles(
        _with_blocks(members, load), F.sequence(F.lit(0), F.col("blocks") - 1), compare
    )


def connect_in_tiles(members: DataFrame, load: Column, compare: CompareFn) -> DataFrame:
    """Like ``link_in_tiles``, but find only enough links to determine the connected components.

    The first pass compares each block with itself and its two neighbours. In groups of more than two blocks, members
    of the largest component are then marked ``is_settled``: the second pass compares them with the other members, but
    not with each other. This makes the cost of a large near-duplicate cluster linear rather than quadratic.
    """
    blocked = _with_blocks(members, load)
    block = F.col("block")
    last_block = F.col("blocks") - 1
    tile_links = _compare_tiles(
        blocked,
        F.sequence(F.greatest(block - 1, F.lit(0)), F.least(block + 1, last_block)),
        compare,
    )
    pending = blocked.where(last_block > 1).select(members.columns)
    if pending.isEmpty():
        return tile_links
    roots = components(_edges(tile_links))
    with_roots = pending.join(roots, "node", "left")
    sizes = with_roots.groupBy(F.col("group").alias("key"), "root").agg(
        F.count("root").alias("size")
    )
    largest = materialize(
        sizes.groupBy("key").agg(F.max_by("root", "size").alias("root")),
        "largest-components",
    )

    def flag_largest_component(match: Column) -> dict[str, Column]:
        return {"is_settled": F.coalesce(match["root"] == F.col("root"), F.lit(False))}

    flagged = _with_blocks(
        join_lookup(
            with_roots,
            F.col("group"),
            largest,
            flag_largest_component,
            "node",
            lookup_join,
        ),
        load,
        "is_settled",
    )
    target_blocks = F.sequence(
        F.lit(0),
        F.when(F.col("is_settled"), F.col("open_blocks") - 1).otherwise(last_block),
    )
    remaining_links = _compare_tiles(
        flagged.where("open_blocks > 0"), target_blocks, compare
    )
    return remaining_links.unionByName(roots, allowMissingColumns=True)


def build_node_clusters(nodes: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Return one row per node (``key``) with the ``n_links`` and ``component_id`` derived from ``tile_links``.

    ``nodes`` must have ``node``, ``copies`` (its number of rows, which all link to each other) and ``first_id`` (their
    minimum id). Any other columns are passed through.
    """
    degrees = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(_edges(tile_links))
    linked = materialize(
        nodes.select("node", "first_id").join(degrees, "node").join(roots, "node"),
        "linked-nodes",
    )
    component_ids = linked.groupBy(F.col("root").alias("key")).agg(
        F.min("first_id").alias("id")
    )
    labelled = join_lookup(
        linked,
        F.col("root"),
        component_ids,
        lambda match: {"component_id": match["id"]},
        "node",
    )
    return nodes.join(
        labelled.select("node", "links", "component_id"), "node", "left"
    ).select(
        F.col("node").alias("key"),
        *nodes.drop("node", "copies", "first_id").columns,
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )


def with_cluster_columns(
    df: DataFrame, node: Column, id_column: str, clusters: DataFrame
) -> DataFrame:
    """Add the ``build_node_clusters`` columns and ``kept``. Unmatched rows become singletons with zero counts."""

    def build_cluster_columns(match: Column) -> dict[str, Column]:
        component_id = F.coalesce(match["component_id"], F.col(id_column))
        counts = {
            name: F.zeroifnull(match[name])
            for name in clusters.drop("key", "component_id").columns
        }
        return counts | {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col(id_column)),
        }

    return join_lookup(df, node, clusters, build_cluster_columns, id_column)


@saved_result
def components(edges: DataFrame) -> DataFrame:
    """Label every endpoint of the ``(node, other)`` edges with the ``root`` of its connected component.

    Each step contracts every node into the minimum of itself and its neighbours, until no edges remain. The first
    steps use the natural node order, which immediately collapses the star graphs that tiles emit. Each later step uses
    a new random order, which shrinks any graph by a constant fraction (Bögeholz, Brand and Todor, *In-database
    connected component analysis*, 2020). Both sides of each join are plain tables, so Spark can split the skewed
    partitions of high-degree nodes.
    """
    contractions = []
    for step in itertools.count():
        endpoints = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        edges = materialize(
            edges.where("node != other").select(*endpoints).distinct(), "edges"
        )
        if edges.isEmpty():
            break
        endpoints = F.array("node", "other")
        candidates = edges.select(
            F.explode(endpoints).alias("end"), endpoints.alias("ends")
        )
        candidates = candidates.select(
            F.col("end").alias("node"), F.explode("ends").alias("root")
        )
        min_root = (
            F.min("root")
            if step < _ORDERED_STEPS
            else F.min_by("root", F.xxhash64(F.lit(step), "root"))
        )
        contractions.append(
            materialize(candidates.groupBy("node").agg(min_root.alias("root")), "moves")
        )
        for _ in ("one end", "the other"):
            edges = edges.join(contractions[-1], "node").select(
                F.col("other").alias("node"), F.col("root").alias("other")
            )
    roots = (
        contractions.pop() if contractions else edges.withColumnRenamed("other", "root")
    )
    for contraction in reversed(contractions):
        final_roots = roots.select(
            F.col("node").alias("root"), F.col("root").alias("final")
        )
        roots = contraction.join(final_roots, "root", "left").select(
            "node", F.coalesce("final", "root").alias("root")
        )
    return roots


def _edges(tile_links: DataFrame) -> DataFrame:
    return tile_links.select("node", F.col("root").alias("other"))


def _with_blocks(
    members: DataFrame, load: Column, settled_column: str | None = None
) -> DataFrame:
    """Add each member's ``block`` and its group's ``blocks`` count. Settled members skip the first ``open_blocks``."""
    is_settled = F.col(settled_column) if settled_column else F.lit(False)

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.least(load, F.lit(1))).otherwise(0)))

    def assign_block(group: Column) -> dict[str, Column]:
        n_open = F.coalesce(group["open"], F.lit(1))
        n_settled = F.zeroifnull(group["settled"])
        node_hash = F.xxhash64("node")
        block = F.when(is_settled, n_open + F.pmod(node_hash, n_settled)).otherwise(
            F.pmod(node_hash, n_open)
        )
        return {"block": block, "blocks": n_open + n_settled, "open_blocks": n_open}

    groups = members.groupBy(F.col("group").alias("key"))
    block_counts = groups.agg(
        count_blocks(~is_settled).alias("open"),
        count_blocks(is_settled).alias("settled"),
    )
    large_groups = materialize(
        block_counts.where("open > 1 OR settled > 0"), "large-groups"
    )
    return join_lookup(
        members, F.col("group"), large_groups, assign_block, "node", lookup_join
    )


def _compare_tiles(
    blocked: DataFrame, target_blocks: Column, compare: CompareFn
) -> DataFrame:
    """Replicate each member to the tiles pairing its block with ``target_blocks``, and run ``compare`` per tile."""

    def summarise_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        in_low = tile["in_low"].to_numpy()
        is_diagonal = tile["low"][0] == tile["high"][0]
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for src, dst in compare(
            tile,
            np.flatnonzero(in_low),
            None if is_diagonal else np.flatnonzero(~in_low),
        ):
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            roots = _union_components(roots, src, dst)
        linked = np.flatnonzero(link_counts)
        nodes = tile["node"]
        return pa.table(
            {
                "node": nodes.take(linked),
                "root": nodes.take(roots[linked]),
                "links": link_counts[linked],
            }
        )

    tiles = (
        blocked.withColumn("partner", F.explode(target_blocks))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .withColumn("in_low", F.col("block") == F.col("low"))
        .drop("block", "blocks", "open_blocks", "partner")
    )
    tile_links = tiles.groupBy("group", "low", "high").applyInArrow(
        summarise_tile, "node binary, root binary, links bigint"
    )
    return materialize(tile_links, "tile-links")


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the ``(src, dst)`` pairs with union-find and return the minimum index in each element's component."""
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
