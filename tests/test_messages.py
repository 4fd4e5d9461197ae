import random

import pytest

from keystrand.operators import skew
from keystrand.operators.chains import find_chain_roots
from keystrand.operators.lookups import resolve_probe_lookups, current_tables
from keystrand.operators.messages import Dialect, with_header
from keystrand.plans.messages import probe_table_as_of
from keystrand.sources.literals import from_messages
from tests.support import assert_rows, collect_tuples


def collect_lookups(spark, messages, dialect=Dialect()):
    resolved_df = resolve_probe_lookups(
        with_header(from_messages(spark, messages), dialect), dialect
    )
    return [
        lookup
        for _, lookup in sorted(
            collect_tuples(resolved_df.select("seq", "lookup").dropna())
        )
    ]


def test_probe_returns_default_until_update_sets_tag(spark):
    probe = {"35": "P", "141": "ignored"}
    messages = [
        probe,
        {"35": "X", "141": "a"},
        probe,
        {"35": "X"},
        probe,
        {"35": "X", "141": ""},
        probe,
    ]
    assert collect_lookups(spark, messages) == ["red alert", "a", "a", ""]


def test_lookup_tables_are_isolated_per_sender(spark):
    assert collect_lookups(
        spark, [{"35": "X", "49": "1", "141": "a"}, {"35": "P", "49": "2"}]
    ) == ["red alert"]


def test_custom_dialect_overrides_tags_and_type_codes(spark):
    dialect = Dialect(
        type_tag="t",
        update_type="set",
        probe_type="get",
        lookup_tag="v",
        lookup_default="none",
    )
    assert collect_lookups(
        spark, [{"t": "get"}, {"t": "set", "v": "1"}, {"t": "get"}], dialect
    ) == ["none", "1"]


def test_null_sender_has_its_own_lookup_table(spark):
    tables_df = current_tables(from_messages(spark, [{"49": "1049"}, {"35": "X"}]))
    assert_rows(
        tables_df,
        [
            ("1049", "141", "red alert", None),
            (None, "141", "red alert", None),
            (None, "35", "X", 1),
        ],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_long_and_branching_chains_resolve_across_blocks(
    spark, tiny_slices, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng, messages, expected = random.Random(0), [], []
    for seq in range(300):
        parent = (
            seq - 1
            if seq < 150
            else rng.choice([-1, 3, 3, seq - 1, rng.randrange(seq)])
        )
        messages.append({"11": f"order {seq}", "41": f"order {parent}"})
        expected.append(
            (seq, seq, 0)
            if parent < 0
            else (seq, expected[parent][1], expected[parent][2] + 1)
        )
    assert_rows(
        find_chain_roots(from_messages(spark, messages), block_rows=5), expected
    )


def test_self_referencing_message_links_to_previous_message_with_same_id(spark):
    assert_rows(
        find_chain_roots(from_messages(spark, [{"11": "a", "41": "a"}] * 3)),
        [(0, 0, 0), (1, 0, 1), (2, 0, 2)],
    )


def test_probe_table_as_of_handles_skew_without_python_udfs(
    spark, odd_dir, tiny_slices, capsys
):
    probe_table_as_of(spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert "_slice" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
