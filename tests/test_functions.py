import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keystrand.functions import strict_json, tags
from keystrand.functions.text import format_double, format_record
from keystrand.sources.literals import from_messages, from_rows
from tests.sequential import INVALID_JSON, parse_json
from tests.support import assert_rows, collect_tuples

property_test_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)


def test_format_double_matches_python_repr(spark):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [
            rng.integers(0, 2**64, 50_000, dtype=np.uint64).view(np.float64),
            10 ** rng.uniform(-6, 18, 50_000),
            2.0 ** np.arange(-1074, 1024),
            [
                float(f"{digit}e{exponent}")
                for digit in (1, 2, 5, -9)
                for exponent in range(-324, 309)
            ],
            np.arange(100).view(np.float64),
            [
                np.nextafter(boundary, direction)
                for boundary in (1e-4, 1e-3, 1e7, 1e16)
                for direction in (0, np.inf)
            ],
            [0.0, -0.0, np.nan, np.inf, -np.inf, 4294967295.0],
        ]
    ).tolist()
    formatted_df = from_rows(spark, [(value,) for value in values], "x double").select(
        format_double(F.col("x"))
    )
    assert [text for (text,) in collect_tuples(formatted_df)] == [
        repr(value) for value in values
    ]


def test_format_record_includes_all_fields(spark):
    df = from_rows(
        spark,
        [("a|b", None, True, 2**62, 20.0)],
        "s string, n int, b boolean, i bigint, d double",
    )
    assert_rows(
        df.select(format_record(df.schema)),
        [(f"s=a|b|n=None|b=True|i={2**62}|d=20.0",)],
    )
    assert_rows(df.select(format_record(df.schema, {})), [("",)])


def test_encode_line_preserves_entry_order(spark):
    messages_df = from_messages(spark, [{"49": "1049", "35": "X", "1": ""}, {}])
    assert_rows(
        messages_df.select(tags.encode_line(F.col("tags"))),
        [("49=1049|35=X|1=",), ("",)],
    )


def test_encode_line_raises_on_null_value(spark):
    with pytest.raises(Exception, match="cannot be encoded"):
        from_messages(spark, [{"49": "a", "58": None}]).select(
            tags.encode_line(F.col("tags"))
        ).collect()


@property_test_settings
@given(
    lines=st.lists(st.text("ab|=\n\U0001f600", max_size=12), min_size=30, max_size=100)
)
def test_line_parsers_match_python_split(spark, lines):
    line_col = F.col("line")
    actual_df = from_rows(spark, [(text,) for text in lines], "line string").select(
        line_col,
        tags.entries_to_map(tags.decode_line(line_col)),
        tags.get_entry_value(tags.decode_line(line_col), "a"),
        tags.extract_line_value(line_col, "a"),
        tags.extract_line_value(line_col, ""),
    )
    for text, entries, entry_value, line_value, empty_tag_value in collect_tuples(
        actual_df
    ):
        expected = dict(
            token.split("=", 1) for token in text.split("|") if "=" in token
        )
        assert dict(entries) == expected
        assert entry_value == line_value == expected.get("a")
        assert empty_tag_value == expected.get("")


def test_strict_json_matches_python_parser_on_mutated_input(spark):
    # Synthetic inputs: at each position in a valid document, truncate it, delete a character, or insert a symbol.
    valid_json = (
        '[{"id": "a\\"\\\\\\u00e9", "value": -1.5e3, "x": [true, {}]}, "end", null]'
    )
    mutations = [
        valid_json[:i] + suffix
        for i in range(len(valid_json) + 1)
        for suffix in [
            "",
            valid_json[i + 1 :],
            *[symbol + valid_json[i:] for symbol in "\"\\,]}[{0 \t'/+._\0"],
        ]
    ]
    text_col = F.col("text")
    actual_df = from_rows(spark, [(text,) for text in mutations], "text string").select(
        text_col,
        strict_json.parse_document(text_col).isNotNull(),
        F.array_size(strict_json.parse_array(text_col)),
    )
    parsed = [(text, parse_json(text)) for text in mutations]
    expected = [
        (t, value is not INVALID_JSON, len(value) if isinstance(value, list) else None)
        for t, value in parsed
    ]
    assert_rows(actual_df, expected)


def test_strict_json_parses_long_strings_without_truncation(spark):
    body = '[{"id": "' + '\\"x' * 300_000 + '"}]'
    node = strict_json.parse_array(F.col("body"))[0]
    sensor_id = strict_json.as_string(
        strict_json.extract_object_fields(node, ["id"])["id"]
    )
    df = from_rows(spark, [(body,), (body[:-3],)], "body string")
    assert_rows(df.select(F.length(sensor_id)), [(600_000,), (None,)])
