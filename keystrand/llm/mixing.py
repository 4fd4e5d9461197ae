"""Mix sources to target weights using hierarchical token budgets, for example by domain, language and source."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keystrand.llm.frames import (
    join_lookup,
    fingerprint,
    hash_range_index,
    temp_column_name,
    materialize,
    saved_result,
    exclusive_running_sum,
)
from keystrand.llm.words import WORD_PATTERN
from keystrand.operators.skew import lookup_join


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: the column that names its nodes, and their weights relative to their siblings.

    ``weights`` is keyed by node name or by the full path from the root as a tuple; paths take precedence.
    Unlisted nodes, including those with a null name, get the ``default`` weight. Weight 0 excludes the whole subtree.
    """

    column: str | Column
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("weights must be finite and not negative")

    def name(self) -> Column:
        return (
            F.col(self.column) if isinstance(self.column, str) else self.column
        ).cast("string")

    def weight(self, path: Column) -> Column:
        """Return the weight of the last node in ``path``."""
        by_path = [
            F.when(path == F.lit(list(key)), w)
            for key, w in self.weights.items()
            if isinstance(key, tuple)
        ]
        by_name = [
            F.when(F.element_at(path, -1) == key, w)
            for key, w in self.weights.items()
            if isinstance(key, str)
        ]
        return F.coalesce(*by_path, *by_name, F.lit(self.default)).cast("double")


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: sample ``total_tokens`` (default: the input total), with at most ``max_epochs`` per leaf."""

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs <= 0 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a recipe needs a level, a positive number of epochs and no negative total"
            )

    def path(self) -> Column:
        return F.array(*[level.name() for level in self.levels])


def word_count(text: str | Column) -> Column:
    """Count whitespace-separated words, as a proxy for the token count before tokenization."""
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def mix_sources(
    docs: DataFrame, recipe: MixtureConfig, tokens: Column, id_column: str = "doc_id"
) -> DataFrame:
    """Return each document once per zero-based ``epoch`` in which it is sampled, with its ``n_tokens``.

    Each leaf is read in a different seeded order per epoch and cut off where the cumulative token count is closest to
    its budget from ``allocate_leaf_budgets``. Documents are never split.

    Null names form their own node. Null and negative token counts are treated as 0; those documents keep their place
    in the order, and a leaf with no tokens yields no rows. Rows in a leaf with the same id, including null, tie in
    the order and are included or excluded together.

    A leaf with n documents is split into sqrt(n) hash ranges, and only the range containing the cutoff is sorted.
    Only one row per leaf is joined back to the documents.
    """
    n_tokens = F.greatest(tokens.cast("bigint"), F.lit(0))
    doc_hash = F.xxhash64(F.lit(recipe.seed), id_column)
    cutoffs = _leaf_cuts(
        docs.select(recipe.path(), doc_hash, n_tokens).toDF("path", "ticket", "tokens"),
        recipe,
    )
    repeat_column = temp_column_name("times")

    def build_sample_columns(cutoff: Column) -> dict[str, Column]:
        in_partial_epoch = F.xxhash64(doc_hash, cutoff["epochs"]) <= cutoff["last_draw"]
        return {
            repeat_column: cutoff["epochs"] + F.when(in_partial_epoch, 1).otherwise(0),
            "n_tokens": n_tokens,
        }

    sampled = join_lookup(
        docs,
        _leaf_key(recipe.path()),
        cutoffs,
        build_sample_columns,
        id_column,
        lookup_join,
    ).where(F.col(repeat_column) > 0)
    return sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col(repeat_column).cast("int") - 1))
    ).drop(repeat_column)


def allocate_leaf_budgets(leaves: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` of node names and its available ``tokens``.

    Budgets are allocated top-down, splitting each node's budget among its children by weight. Any excess over a
    child's capacity is redistributed to its siblings, also by weight. A node's capacity covers its whole subtree, so a
    shortfall affects other branches only once all siblings are exhausted. If the total budget exceeds the tree's
    capacity, every leaf is allocated its maximum.
    """
    depths = range(1, len(recipe.levels) + 1)
    weights = [
        level.weight(F.slice("path", 1, depth))
        for depth, level in zip(depths, recipe.levels)
    ]
    is_included = F.array_min(F.array(*weights)) > 0
    capacities = leaves.where(is_included).withColumn(
        "supply", F.floor(F.col("tokens") * recipe.max_epochs)
    )
    total = (
        leaves.agg(F.sum("tokens")).first()[0]
        if recipe.total_tokens is None
        else recipe.total_tokens
    )
    allocations = None
    for depth, weight in zip(depths, weights):
        children = capacities.groupBy(
            F.slice("path", 1, depth).alias("child"), weight.alias("weight")
        )
        children = children.agg(F.sum("supply").alias("supply")).withColumn(
            "node", F.slice("child", 1, depth - 1)
        )
        with_parent_budget = (
            children.withColumn("share", F.lit(float(total or 0)))
            if depth == 1
            else children.join(allocations, "node")
        )
        allocations = _allocate_child_budgets(with_parent_budget)
    budgets = allocations.select(
        F.col("node").alias("path"), F.round("share").cast("bigint").alias("budget")
    )
    return leaves.join(budgets, "path", "left").fillna({"budget": 0})


@saved_result
def _leaf_cuts(sizes: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Return the number of full ``epochs`` and the partial-epoch cutoff (``last_draw``) of each leaf with a budget."""
    sizes = materialize(sizes, "mix-sizes")
    leaves = materialize(
        sizes.groupBy("path").agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("docs")
        ),
        "mix-leaves",
    )
    plan = (
        allocate_leaf_budgets(leaves, recipe)
        .where("budget > 0")
        .select(
            _leaf_key(F.col("path")).alias("key"),
            F.expr("budget div tokens").alias("epochs"),
            (F.col("budget") % F.col("tokens")).alias("rest"),
            F.ceil(F.sqrt("docs")).alias("ranges"),
        )
    )
    plan = materialize(plan, "mix-plan")
    return plan.join(_find_partial_epoch_cutoffs(sizes, plan), "key", "left").select(
        "key", "epochs", "last_draw"
    )


def _leaf_key(path: Column) -> Column:
    # Spark's hash functions skip null elements, so hashing the array directly would lose which level is null.
    return fingerprint(F.to_json(path))


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Allocate ``min(supply, rate * weight)`` to each child, at the rate that exhausts the parent's budget.

    This is weighted water-filling. With children sorted by ``supply / weight``, each one yields a candidate rate by
    assuming that all earlier children are at capacity and the others split the remainder. No candidate exceeds the
    true rate and the correct split attains it, so the true rate is the maximum.
    """
    sort_keys = [F.col("supply") / F.col("weight"), F.col("child")]
    suffix_window = (
        Window.partitionBy("node")
        .orderBy(*map(F.desc, sort_keys))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_budget = F.col("share") - exclusive_running_sum(
        "supply", ["node"], sort_keys
    )
    rates = children.withColumn(
        "rate", remaining_budget / F.sum("weight").over(suffix_window)
    )
    rate = F.max("rate").over(Window.partitionBy("node"))
    return rates.select(
        F.col("child").alias("node"),
        F.least("supply", rate * F.col("weight")).alias("share"),
    )


def _find_partial_epoch_cutoffs(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Find the highest sampling hash (``last_draw``) included in each leaf's partial epoch."""

    def assign_hash_range(leaf: Column) -> dict[str, Column]:
        sample_hash = F.xxhash64("ticket", leaf["epochs"])
        return {
            "draw": sample_hash,
            "range": hash_range_index(sample_hash, leaf["ranges"]),
            "rest": leaf["rest"],
        }

    keyed = sizes.withColumn("key", _leaf_key(F.col("path")))
    hashed = join_lookup(
        keyed, F.col("key"), plan, assign_hash_range, "ticket", lookup_join
    ).where("rest > 0")
    cutoff_ranges = (
        hashed.groupBy("key", "range", "rest")
        .agg(F.sum("tokens").alias("tokens"), F.max("draw").alias("highest"))
        .withColumn(
            "room", F.col("rest") - exclusive_running_sum("tokens", ["key"], ["range"])
        )
        .withColumn(
            "earlier_draw",
            F.lag("highest").over(Window.partitionBy("key").orderBy("range")),
        )
        .where("room > 0 AND room <= tokens")
        .select("key", F.col("range").alias("last_range"), "room", "earlier_draw")
    )
    in_cutoff_range = lookup_join(
        hashed, ["key"], materialize(cutoff_ranges, "mix-ranges"), "ticket"
    ).where("range = last_range")
    tokens_by_hash = in_cutoff_range.groupBy("key", "room", "earlier_draw", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    midpoint = exclusive_running_sum("tokens", ["key"], ["draw"]) + F.col("tokens") / 2
    cutoff_hash = F.when(midpoint <= F.col("room"), F.col("draw")).otherwise(
        F.col("earlier_draw")
    )
    return (
        tokens_by_hash.withColumn("last_draw", cutoff_hash)
        .groupBy("key")
        .agg(F.max("last_draw").alias("last_draw"))
    )
