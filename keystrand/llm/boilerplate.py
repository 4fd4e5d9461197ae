"""Line-level deduplication by per-host frequency: lines found on many of a host's pages are removed as boilerplate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystrand.llm.frames import (
    join_lookup,
    fingerprint,
    temp_column_name,
    materialize,
    saved_result,
)
from keystrand.operators.skew import lookup_join

# HTML elements that render on a new line, and the HTML entities to decode.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|"
    "nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
_HTML_ENTITIES = {
    "nbsp": " ",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "#39": "'",
    "copy": "©",
    "middot": "·",
    "amp": "&",
}


def drop_boilerplate(
    pages: DataFrame,
    host: str | Column,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages.

    A line must also appear on at least ``min_pages`` pages, so that small hosts do not lose all their content. The
    text column is overwritten, and ``n_lines`` (the original line count) and ``n_dropped`` are added.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Blank lines
    and lines at exactly ``max_ratio`` are kept. A line is counted once per page, but all its occurrences are removed.
    Every row counts as a page, including duplicate rows and rows with null or empty text. Null and empty texts have
    no lines and are left unchanged. Pages with a null host belong to no site and keep all their lines. ``id_column``
    is only used to distribute work and may contain nulls or duplicates.

    Only line hashes are counted, using partial aggregation. Joins salt hot hosts and lines to mitigate skew.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError("max_ratio must lie between 0 and 1")
    host = F.col(host) if isinstance(host, str) else host
    text = F.col(text_column)
    page_key = fingerprint(host, text)
    hosted = pages.where(host.isNotNull()).select(
        page_key,
        id_column,
        F.xxhash64(host),
        F.transform(_split_lines(text), _hash_line),
    )
    boilerplate_positions = _boilerplate_positions(
        hosted.toDF("key", "id", "site", "lines"), max_ratio, min_pages
    )

    lines_column = temp_column_name("lines")
    dropped_column = temp_column_name("dropped")
    joined = join_lookup(
        pages,
        page_key,
        boilerplate_positions,
        lambda match: {
            lines_column: _split_lines(text),
            dropped_column: match["positions"],
        },
        id_column,
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_column) - 1), dropped_column
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.get(lines_column, position)),
        "\n",
    )
    output_columns = {
        text_column: F.when(F.isnull(dropped_column), text).otherwise(cleaned_text),
        "n_lines": F.size(lines_column).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(dropped_column), F.lit(0)).cast("bigint"),
    }
    return joined.withColumns(output_columns).drop(lines_column, dropped_column)


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info, port or trailing dot, or null if it has no host."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def html_to_text(html: Column) -> Column:
    """Convert HTML to plain text with one line per block element, since raw markup has no meaningful line breaks."""
    text = F.regexp_replace(
        html, r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))", ""
    )
    text = F.regexp_replace(text, rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*+>", "\n")
    text = F.regexp_replace(text, r"<[A-Za-z/!][^<>]*+>", "")
    for name, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(f"&{name};"), F.lit(character))
    return F.array_join(F.array_remove(F.split(text, "\n"), ""), "\n")


@saved_result
def _boilerplate_positions(
    hosted: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the positions of the lines to drop for each distinct page that contains boilerplate."""
    hashed_pages = materialize(hosted, "page-lines")
    site_page_counts = hashed_pages.groupBy("site").agg(
        F.count("*").alias("site_pages")
    )
    frequent_lines = (
        hashed_pages.select(
            "site", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
        )
        .groupBy("site", "line")
        .agg(F.count("*").alias("line_pages"))
        .where(F.col("line_pages") >= min_pages)
    )
    line_stats = lookup_join(
        materialize(frequent_lines, "frequent-lines"),
        ["site"],
        site_page_counts,
        spread_by="line",
    )
    boilerplate = materialize(
        line_stats.where(F.col("line_pages") / F.col("site_pages") > max_ratio),
        "boilerplate-lines",
    )
    line_positions = hashed_pages.select(
        "key", "id", "site", F.posexplode("lines").alias("position", "line")
    ).dropna(subset="line")
    matches = lookup_join(
        line_positions, ["site", "line"], boilerplate, spread_by="id"
    ).dropna(subset="line_pages")
    return matches.groupBy("key").agg(F.collect_set("position").alias("positions"))


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(
        F.array().cast("array<string>")
    )


def _hash_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))
