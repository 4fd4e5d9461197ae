import random
from collections import Counter

from pyspark.sql import functions as F

from keystrand.llm.boilerplate import drop_boilerplate, extract_host, html_to_text
from tests.llm.brute_force import generate_text
from tests.support import assert_rows

PAGE_SCHEMA = "doc_id bigint, host string, text string"


def brute_force_boilerplate(
    pages: list[tuple], ratio: float, min_pages: int
) -> list[tuple]:
    pages_per_host = Counter(host for _, host, _ in pages)
    page_lines = [text.split("\n") if text else [] for _, _, text in pages]
    line_sets = [{line.strip(" \t\r") for line in lines} - {""} for lines in page_lines]
    counts = Counter(
        (page[1], line)
        for page, lines in zip(pages, line_sets)
        for line in lines
        if page[1] is not None
    )
    boilerplate = {
        (host, line)
        for (host, line), n in counts.items()
        if n >= min_pages and n / pages_per_host[host] > ratio
    }
    results = []
    for (doc_id, host, text), lines in zip(pages, page_lines):
        kept_lines = [
            line for line in lines if (host, line.strip(" \t\r")) not in boilerplate
        ]
        results.append(
            (
                doc_id,
                host,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def test_drop_boilerplate_matches_brute_force(table):
    rng = random.Random(6)
    pool = [
        "menu",
        " menu\r",
        "Menu",
        "",
        "  ",
        *(generate_text(rng, 3) for _ in range(30)),
    ]
    lines = [
        [
            rng.choice([rng.choice(pool), generate_text(rng, 5)])
            for _ in range(rng.randint(0, 12))
        ]
        for _ in range(300)
    ]
    texts = map("\n".join, lines)
    pages = [
        (n, rng.choice(["hot", "hot", "hot", "a", "b", "", None]), text)
        for n, text in enumerate(texts)
    ]
    pages += [
        pages[0],
        (None, "hot", None),
        (None, "alone", "menu"),
        (1, "hot", "menu\nown line\n" * 100_000),
    ]
    assert_rows(
        drop_boilerplate(table(pages, PAGE_SCHEMA), "host", 0.1),
        brute_force_boilerplate(pages, 0.1, 3),
    )


def test_drops_line_only_above_per_host_ratio(table):
    def make_pages(host, n_shared):
        return [(n, host, f"own {n}" + "\nshared" * (n < n_shared)) for n in range(10)]

    cleaned_df = drop_boilerplate(
        table(make_pages("at", 3) + make_pages("above", 4), PAGE_SCHEMA), "host", 0.3
    )
    assert_rows(
        cleaned_df.groupBy("host").agg(F.sum("n_dropped")), [("at", 0), ("above", 4)]
    )


def test_handles_extra_columns_and_empty_input(table, tiny_slices, check_extra_columns):
    pages_df = table([(n, "a", "menu\nsame") for n in range(40)], PAGE_SCHEMA)
    check_extra_columns(
        lambda df: drop_boilerplate(df, "host"), pages_df, ["n_lines", "n_dropped"]
    )


def test_extracts_host_from_url(table):
    # The URLs and password are dummy test values.
    cases = [
        ("HTTPS://User:pw@WWW.Example.org.:8080/a@b?c#d", "www.example.org"),
        ("//example.org?x=/y", "example.org"),
        ("http://[::1]:80/", "[::1]"),
        *[(url, None) for url in ("/only/a/path", "", None)],
    ]
    assert_rows(
        table([case[:1] for case in cases], "url string").select(
            "url", extract_host(F.col("url"))
        ),
        cases,
    )


def test_converts_html_to_text_lines(table):
    cases = [
        (
            '<script>a="</p>"</script><!-- <p> --><P class=x>one <b>two</b></p>three',
            "one two\nthree",
        ),
        ("<ul><li>3 &amp;lt; 4<br/>5", "3 &lt; 4\n5"),
        ("1 < 2<style>cut off", "1 < 2"),
        ("<" * 100_000, "<" * 100_000),
        (None, None),
    ]
    assert_rows(
        table([case[:1] for case in cases], "html string").select(
            "html", html_to_text(F.col("html"))
        ),
        cases,
    )
