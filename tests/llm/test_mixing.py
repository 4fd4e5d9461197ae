import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keystrand.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    allocate_leaf_budgets,
    mix_sources,
    word_count,
)
from tests.support import assert_rows, collect_tuples

DOC_SCHEMA = "doc_id bigint, domain string, lang string, source string, words bigint"
LEVELS = [
    MixtureLevel("domain", {"web": 3, "spam": 0}),
    MixtureLevel("lang", {"en": 2, ("books", "de"): 4}),
    MixtureLevel("source"),
]


@pytest.mark.parametrize(
    ("supply", "budgets"),
    [
        ([900, 900, 900, 900, 900], [300, 300, 300, 100, 200]),
        ([100, 900, 900, 900, 900], [100, 500, 300, 100, 200]),
        ([100, 200, 900, 900, 900], [100, 200, 600, 100, 200]),
        ([100, 200, 300, 900, 900], [100, 200, 300, 200, 400]),
        ([100, 200, 300, 0, 50], [100, 200, 300, 0, 50]),
    ],
    ids=[
        "no shortage",
        "to a sibling source",
        "to a sibling language",
        "to a sibling domain",
        "all are short",
    ],
)
def test_reallocates_shortfall_at_lowest_possible_level(table, supply, budgets):
    paths = [
        path.split("/")
        for path in (
            "web/en/a",
            "web/en/b",
            "web/de/a",
            "books/en/c",
            "books/de/c",
            "spam/en/d",
        )
    ]
    leaves_df = table(
        list(zip(paths, [*supply, 900])), "path array<string>, tokens bigint"
    )
    result_df = allocate_leaf_budgets(
        leaves_df, MixtureConfig(LEVELS, 1200, max_epochs=1)
    )
    assert_rows(result_df.select("path", "budget"), zip(paths, [*budgets, 0]))


def test_samples_prefix_of_shuffled_epochs_closest_to_leaf_budget(table):
    rng = random.Random(7)
    config = MixtureConfig(LEVELS, max_epochs=2.5, seed=5)
    level_values = [
        ["web"] * 6 + ["books", "spam", None],
        ["en", "en", "de", None],
        ["hot"] * 5 + ["a", None],
    ]
    docs_df = table(
        [(n, *map(rng.choice, level_values), rng.randint(1, 300)) for n in range(2000)],
        DOC_SCHEMA,
    )
    docs_df = docs_df.withColumn("path", config.path())
    budgets_df = allocate_leaf_budgets(
        docs_df.groupBy("path").agg(F.sum("words").alias("tokens")), config
    )
    epochs_df = docs_df.join(budgets_df, "path").withColumn(
        "epoch", F.explode(F.lit([0, 1, 2]))
    )
    sort_key = F.xxhash64(F.xxhash64(F.lit(5), "doc_id"), F.col("epoch").cast("bigint"))
    expected = []
    for _, rows in itertools.groupby(
        epochs_df.orderBy("path", "epoch", sort_key).collect(), lambda row: row.path
    ):
        cumulative_tokens = 0
        for row in rows:
            expected += [(row.doc_id, row.epoch)] * (
                cumulative_tokens + row.words / 2 <= row.budget
            )
            cumulative_tokens += row.words
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert_rows(
        mix_sources(docs_df.repartition(5), config, F.col("words")).select(
            "doc_id", "epoch"
        ),
        expected,
    )


def test_handles_edge_case_rows(table):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", None), (2, "a", "")]
    rows += [(3, "no words", " "), (4, None, "w " * 200_000)]
    docs_df = table(rows, "doc_id bigint, source string, text string")
    mixed_df = mix_sources(
        docs_df,
        MixtureConfig([MixtureLevel("source")], total_tokens=10**9),
        word_count("text"),
    )
    assert Counter(collect_tuples(mixed_df.select("doc_id", "n_tokens"))) == {
        (1, 2): 4,
        (None, 0): 2,
        (2, 0): 2,
        (4, 200_000): 2,
    }


def test_leaves_with_nulls_at_different_levels_are_distinct(table):
    docs_df = table([(1, "web", None, "x", 10), (2, "web", "x", None, 10)], DOC_SCHEMA)
    assert_rows(
        mix_sources(docs_df, MixtureConfig(LEVELS), F.col("words")).select(
            "doc_id", "epoch"
        ),
        [(1, 0), (2, 0)],
    )


def test_tied_rows_are_sampled_together(table):
    docs_df = table([(n % 20, "web", "en", "a", 10) for n in range(60)], DOC_SCHEMA)
    id_counts = Counter(
        row.doc_id
        for row in mix_sources(
            docs_df, MixtureConfig(LEVELS, 200), F.col("words")
        ).collect()
    )
    assert list(id_counts.values()) == [3] * 7


def test_handles_extra_columns_and_empty_input(table, check_extra_columns):
    docs_df = table([(n, "web", "en", "a", 10) for n in range(9)], DOC_SCHEMA)
    config = MixtureConfig(LEVELS[:1], 50)
    check_extra_columns(
        lambda df: mix_sources(df, config, F.col("words")),
        docs_df,
        ["n_tokens", "epoch"],
    )


def test_rejects_invalid_config():
    for factory in (
        lambda: MixtureLevel("lang", {"en": -1}),
        lambda: MixtureConfig([]),
        lambda: MixtureConfig(LEVELS, max_epochs=0),
    ):
        with pytest.raises(ValueError):
            factory()
