"""Strict JSON parsing built on ``from_json``, which on its own is too permissive for malformed input.

``from_json`` coerces numbers into string fields and ignores trailing content after the first value. Two
preprocessing steps prevent this. First, every string literal is prefixed with a marker, so a value read as text is
a JSON string if and only if it starts with the marker. Second, the document is wrapped in an array and followed by
an unmarked sentinel string, which the parser reaches only if the document is a single complete value.

A *node* is a JSON value in this marked text form. If an object has duplicate keys, the last value is used.

Spark's parser rejects very long numbers and field names, so a document that fails to parse is retried with those
sanitized. The only remaining parser limit is a nesting depth of about 1,000.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_MARKER = "_"
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
# Both patterns consume whole tokens from the end of the previous match, so they never match inside a string.
_LONG_NUMBER = (
    rf'(?s)\G((?:[^"\d-]++|{_LITERAL}|[-+.\deE]{{1,900}}+(?![-+.\deE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+(?:[,\]}]|\z))"
)
_LONG_NAME = (
    rf'(?s)\G((?:[^"]++|"(?:[^"\\]|\\.){{0,9000}}+"|{_LITERAL}(?!\s*+:))*+)'
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)
_MAX_DEPTH = 999
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(text: Column) -> Column:
    """Parse ``text`` into a one-node array, or return null if it is not a single complete JSON value."""
    return _parse_with_sentinel(text, '"end"', F.lit("end"), "array<string>")


def parse_array(text: Column) -> Column:
    """Parse ``text`` into an array of element nodes, or return null if it is not a single complete JSON array."""
    return _parse_with_sentinel(
        text, '["end"]', F.array(F.lit("end")), "array<array<string>>"
    )[0]


def classify_array_error(text: Column) -> Column:
    """Classify why ``text`` failed to parse as an array: ``empty``, ``not_array``, ``too_deep`` or ``malformed``."""
    return (
        F.when(text.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(parse_document(text).isNotNull(), "not_array")
        .when(_is_too_deep(text), "too_deep")
        .otherwise("malformed")
    )


def is_object(node: Column) -> Column:
    """Return whether the node is a JSON object; never null."""
    return F.coalesce(node.startswith("{"), F.lit(False))


def extract_object_fields(node: Column, field_names: Sequence[str]) -> Column:
    """Return the given fields as a struct of nodes, or null if ``node`` is not an object."""

    def build_schema(prefix: str) -> StructType:
        return StructType(
            [StructField(prefix + name, StringType()) for name in field_names]
        )

    return F.from_json(F.when(is_object(node), node), build_schema(_MARKER)).cast(
        build_schema("")
    )


def as_string(node: Column) -> Column:
    """Return the node's text, or null if it is not a JSON string."""
    return F.when(node.startswith(_MARKER), F.substr(node, F.lit(len(_MARKER) + 1)))


def as_double(node: Column) -> Column:
    """Cast a JSON number to double. Return null for any other node, including a quoted number."""
    return node.try_cast("double")


def as_bigint(node: Column) -> Column:
    """Return the node as a bigint, or null if it is not a JSON integer that fits in 64 bits."""
    return node.try_cast("bigint")


def as_integer_text(node: Column) -> Column:
    """Return the text of a JSON integer of any size, or null for any other node."""
    return F.when(node.rlike(r"\A-?[0-9]+\z"), node)


def _parse_with_sentinel(
    text: Column, sentinel_json: str, sentinel: Column, schema: str
) -> Column:
    def parse(json_text: Column) -> Column:
        parsed = F.from_json(
            F.concat(F.lit("["), json_text, F.lit(f",{sentinel_json}]")),
            schema,
            _STRICT_JSON_OPTIONS,
        )
        return _extract_before_sentinel(parsed, sentinel)

    marked = F.regexp_replace(text, _STRING_LITERAL, f'"{_MARKER}$1')
    # Sanitizing is safe: a number quoted without a marker yields the same node, and no requested field has a long name.
    sanitized = F.regexp_replace(
        F.regexp_replace(marked, _LONG_NAME, f'$1"{_MARKER}"'), _LONG_NUMBER, '$1"$2"'
    )
    return F.coalesce(parse(marked), parse(sanitized))


def _is_too_deep(text: Column) -> Column:
    """Return whether the brackets are balanced but nested beyond the parser's depth limit."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    brackets = F.split(
        F.regexp_replace(text, rf'(?s){_LITERAL}|[^"\[\]{{}}]++', ""), ""
    )
    return F.aggregate(
        brackets,
        F.lit([0, 0]),
        update_depth,
        lambda acc: (acc[0] == 0) & (acc[1] > _MAX_DEPTH),
    )


def _extract_before_sentinel(parsed: Column, sentinel: Column) -> Column:
    """Return the first item as a one-element array if the second is ``sentinel``. The lambda avoids parsing twice."""
    return F.transform(
        F.array(parsed),
        lambda pair: F.when(F.get(pair, 1) == sentinel, F.slice(pair, 1, 1)),
    )[0]
