"""Slicing hot keys must distribute the work without changing any result."""

import itertools

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keystrand.operators import scan as running
from keystrand.operators import skew
from keystrand.operators.keyed import find_consecutive_runs, last_per_key, running_total
from keystrand.operators.scan import scan
from keystrand.session import overriding
from keystrand.sources.literals import from_rows, from_sequence
from tests.support import assert_rows, collect_tuples

# Spark's hash skips nulls, so the last two keys collide.
KEYS = st.sampled_from([("hot", "x")] * 3 + [(None, None), ("a", None), (None, "a")])
RECORDS = st.lists(st.tuples(KEYS, st.none() | st.integers(-2, 2)), max_size=60)
MAX_LONG = 2**63 - 1


def scan_sequentially(records):
    for seq, (key, value) in enumerate(records):
        preceding = [v for k, v in records[:seq] if k == key]
        following = [v for k, v in records[seq + 1 :] if k == key]
        preceding_non_null, running_non_null, all_non_null = (
            [v for v in values if v is not None]
            for values in (
                preceding,
                [*preceding, value],
                [*preceding, value, *following],
            )
        )
        yield (
            seq,
            preceding[-1] if preceding else None,
            following[0] if following else None,
            [*reversed(preceding), None, None, None][:3],
            preceding_non_null[-1] if preceding_non_null else None,
            max(preceding_non_null, default=None),
            sum(running_non_null) if running_non_null else None,
            sum(all_non_null) if all_non_null else None,
            len(preceding) + 1,
            preceding[-2] if len(preceding) > 1 else None,
        )


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(records=RECORDS, slice_rows=st.sampled_from([1, 4, 1000]))
@example(
    records=[(("a", None), 1), ((None, "a"), None), ((None, "a"), 2)] * 8, slice_rows=1
)
def test_scan_functions_match_sequential_reference(spark, records, slice_rows):
    df = from_sequence(
        spark,
        [(*key, value) for key, value in records],
        "k1 string, k2 string, v bigint",
    )
    v = F.col("v")
    first_pass = {
        "previous": running.lag(v),
        "following": running.lead(v),
        "recent": running.lag_array(v, 3),
        "latest": running.last_non_null_before(v),
        "highest": running.max_before(v),
        "so_far": running.cumulative_sum(v),
        "whole": running.sum_over_key(v),
        "number": running.row_number(),
    }
    with overriding(spark, {skew.MIN_SLICE_ROWS_SETTING: slice_rows}):
        result_df = scan(
            df,
            ["k1", "k2"],
            ["seq"],
            first_pass,
            {"two_back": running.lag(F.col("previous"))},
        )
    assert_rows(
        result_df.select("seq", *first_pass, "two_back"), scan_sequentially(records)
    )


def test_consecutive_runs_span_slices(spark, tiny_slices):
    values = [1] * 25 + [None] * 3 + [2, 1, 1]
    runs_df = find_consecutive_runs(
        from_sequence(spark, [("k", v) for v in values], "k string, v int"),
        ["k"],
        "seq",
        "v",
    )
    assert_rows(
        runs_df.drop("k"),
        [
            (1, 25, 0, 24, 25),
            (None, 3, 25, 27, 28),
            (2, 1, 28, 28, 29),
            (1, 2, 29, 30, None),
        ],
    )


@pytest.fixture
def a_third_is_hot(spark):
    """Return rows whose hot key is clustered early in the sort order, so equal-width ranges would stay skewed."""
    row_id = F.col("id")
    key = F.when(row_id < 300_000, -1).otherwise(row_id % 5000)
    return spark.range(900_000).select(key.alias("key"), (row_id * row_id).alias("seq"))


def test_slicing_splits_only_hot_key_into_even_slices(a_third_is_hot):
    sliced_df = skew.slice_hot_keys(a_third_is_hot, ["key"], ["seq"])
    slice_sizes = collect_tuples(sliced_df.dropna().groupBy("key", skew.SLICE).count())
    assert {key for key, _, _ in slice_sizes} == {-1}
    assert max(size for *_, size in slice_sizes) < 0.04 * 900_000


def test_slice_planning_scales_to_large_partition_counts(spark, tiny_slices):
    with overriding(spark, {"spark.sql.shuffle.partitions": 4000}):
        sliced_df = skew.slice_hot_keys(spark.range(60_000), [], ["id"])
    slice_ids = [slice_id for _, slice_id in sorted(collect_tuples(sliced_df.dropna()))]
    assert slice_ids == sorted(slice_ids) and len(set(slice_ids)) > 25_000


def test_scan_shuffles_rows_once_with_hot_key_and_broadcast_disabled(
    spark, a_third_is_hot, capsys
):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scan(
            a_third_is_hot, ["key"], ["seq"], {"previous": running.lag(F.col("seq"))}
        ).explain()
    plan = capsys.readouterr().out
    # In explain() output, every line of a join's left branch starts with a colon.
    rows_branch = "\n".join(
        line for line in plan.splitlines() if line.lstrip().startswith(":")
    )
    corrections_branch = plan.partition(rows_branch)[2]
    assert "Broadcast" not in plan
    assert rows_branch.count("Exchange") == 1
    assert (
        "partial_max_by" in corrections_branch
        and corrections_branch.count("Window [") == 1
    )


def test_salted_lookup_join_matches_broadcast_join(
    spark, tiny_slices, monkeypatch, capsys
):
    df = from_sequence(
        spark, [("hot",)] * 30 + [(None,)] * 9 + [("cold",), ("unknown",)], "key string"
    )
    lookup_df = from_rows(
        spark,
        [("hot", 1), (None, 2), ("cold", 3), ("unused", 4)],
        "key string, found int",
    )
    broadcast_rows = collect_tuples(skew.lookup_join(df, ["key"], lookup_df, "seq"))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 3)
    salted_df = skew.lookup_join(df, ["key"], lookup_df, "seq")
    salted_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert_rows(salted_df, broadcast_rows)
    assert [lookup_value for *_, lookup_value in sorted(broadcast_rows)] == [1] * 30 + [
        2
    ] * 9 + [3, None]


def test_wide_rows_are_not_broadcast(spark):
    assert not skew.fits_broadcast(
        spark.range(20).select(F.repeat(F.lit("x"), 1 << 20))
    )


def test_last_per_key_keeps_latest_row_with_null_values(spark):
    df = from_rows(
        spark,
        [("k", None, 1), ("k", 2, None), (None, None, 3)],
        "key string, version int, v int",
    )
    assert_rows(
        last_per_key(df, ["key"], ["version"]), [("k", 2, None), (None, None, 3)]
    )


def collect_running_totals(spark, amounts, data_type="bigint"):
    df = from_sequence(
        spark, [("k", amount) for amount in amounts], f"key string, amount {data_type}"
    )
    return [
        total
        for *_, total in sorted(
            collect_tuples(running_total(df, ["key"], ["seq"], "amount"))
        )
    ]


def test_running_total_is_emitted_for_every_record(spark):
    assert collect_running_totals(spark, range(7)) == [0, 1, 3, 6, 10, 15, 21]
    assert collect_running_totals(spark, [None, 0.5, None, 2], "double") == [
        None,
        0.5,
        0.5,
        2.5,
    ]


def test_slice_sum_may_overflow_when_running_totals_fit(spark, tiny_slices):
    amounts = [-MAX_LONG, MAX_LONG, MAX_LONG, -MAX_LONG] * 6
    assert collect_running_totals(spark, amounts) == list(itertools.accumulate(amounts))
    assert collect_running_totals(spark, [0, *amounts]) == list(
        itertools.accumulate([0, *amounts])
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_running_total_raises_on_overflow(spark, ansi):
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="overflows 64 bits"
    ):
        collect_running_totals(spark, [MAX_LONG, 1, -5])
