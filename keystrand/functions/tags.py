"""Expressions for tag-value messages, stored as arrays of ``(tag, val)`` entries or ``tag=val|tag=val`` lines.

In both formats, string matching is exact and duplicate tags resolve to the last value. Lines do not support escaping.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(entries: Column) -> Column:
    """Return whether the array and all of its entries, tags and values are non-null; never null."""
    return entries.isNotNull() & F.forall(
        entries, lambda e: e["tag"].isNotNull() & e["val"].isNotNull()
    )


def get_entry_value(entries: Column, tag: str) -> Column:
    """Return the value of ``tag`` in an array of entries, or null if the tag is absent."""
    return F.try_element_at(
        F.filter(entries, lambda entry: entry["tag"] == tag), F.lit(-1)
    )["val"]


def extract_line_value(line: Column, tag: str) -> Column:
    """Extract the value of ``tag`` without decoding the whole line. Return null if the tag is absent."""
    if "|" in tag or "=" in tag:
        raise ValueError(f"a line cannot hold the tag {tag!r}")
    padded = F.concat(F.lit("|"), line)
    tag_prefix = f"|{tag}="
    return F.when(
        padded.contains(tag_prefix),
        F.substring_index(F.substring_index(padded, tag_prefix, -1), "|", 1),
    )


def encode_line(entries: Column) -> Column:
    """Serialize entries to a line in array order. Raise an error on nulls rather than silently dropping an entry."""
    pairs = F.transform(
        entries, lambda entry: F.concat(entry["tag"], F.lit("="), entry["val"])
    )
    return F.when(is_complete(entries), F.array_join(pairs, "|")).otherwise(
        F.raise_error("a message with a null tag or value cannot be encoded")
    )


def decode_line(line: Column) -> Column:
    """Parse a line into ordered ``(tag, pos, val)`` entries, where ``pos`` is the zero-based index among all tokens.

    Each token is split on its first ``=``, and tokens without one are dropped.
    """

    def parse_token(token: Column, pos: Column) -> Column:
        separator_pos = F.instr(token, "=")
        tag = F.substring_index(token, "=", 1)
        val = F.substr(token, separator_pos + 1)
        return F.when(
            separator_pos > 0,
            F.struct(tag.alias("tag"), pos.alias("pos"), val.alias("val")),
        )

    return F.array_compact(F.transform(F.split(line, r"\|"), parse_token))


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate entries by tag, keeping the last occurrence. The result is sorted by tag."""

    def keep_last_per_tag(items: Column) -> Column:
        return F.filter(
            items, lambda item, i: ~item["tag"].eqNullSafe(F.get(items, i + 1)["tag"])
        )["entry"]

    sorted_entries = F.sort_array(
        F.transform(
            entries,
            lambda e, i: F.struct(
                e["tag"].alias("tag"), i.alias("i"), e.alias("entry")
            ),
        )
    )
    # Bind the array to a lambda variable so it is sorted once, rather than once per adjacent-entry comparison.
    return F.transform(F.array(sorted_entries), keep_last_per_tag)[0]


def entries_to_map(entries: Column) -> Column:
    """Convert an array of entries to a map from tag to value."""
    return F.map_from_entries(
        F.transform(
            deduplicate_entries(entries), lambda e: F.struct(e["tag"], e["val"])
        )
    )


def parse_strict_integer(text: Column) -> Column:
    """Parse an optional sign followed by 1 to 18 digits as a bigint. Return null for any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_strict_price(text: Column) -> Column:
    """Parse ``text`` as ``decimal(12,2)`` if it fits without trimming or rounding; otherwise return null."""
    return F.when(
        text.rlike(r"\A[+-]?[0-9]{1,10}(\.[0-9]{1,2})?\z"),
        text.try_cast("decimal(12,2)"),
    )
