import math
import random
import re
import textwrap
from collections import Counter

import pytest

from keystrand.llm.licence_templates import LicenceTemplate, build_common_templates
from keystrand.llm.licences import scan_licences
from tests.llm.brute_force import apply_random_edits, generate_text
from tests.support import assert_rows

FILE_SCHEMA = "path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def longest_template_text(licence: str) -> str:
    return max(
        (
            template.text
            for template in build_common_templates()
            if template.licence == licence
        ),
        key=len,
    )


def test_detects_declared_licence_or_inherits_from_nearest_ancestor(table):
    # The files and copyright holder are synthetic test data.
    gpl_notice = textwrap.indent(textwrap.fill(longest_template_text("GPL-2.0")), "# ")
    header = f"# Copyright Nobody\n# All rights reserved.\n#\n{gpl_notice}"
    mit_file = f"Copyright Nobody\n\n{textwrap.fill(longest_template_text('MIT'))}"
    bsd_file = longest_template_text("BSD-3-Clause").replace(". ", ".\n\n")
    title = "Apache License\n Version 2.0, January 2004"
    cases = [
        ("repo/LICENSE", mit_file, "MIT", "licence_file", "repo/LICENSE"),
        ("repo/a.py", "x = 1", "MIT", "inherited", "repo/LICENSE"),
        ("repo/a.py", "x = 1", "MIT", "inherited", "repo/LICENSE"),
        ("/repo//./deep/er/b.py", None, "MIT", "inherited", "repo/LICENSE"),
        (
            "repo/deep/gnu.py",
            f"{header}\n\nx = 2",
            "GPL-2.0",
            "header",
            "repo/deep/gnu.py",
        ),
        (
            "repo/deep/license.py",
            APACHE,
            "Apache-2.0",
            "header",
            "repo/deep/license.py",
        ),
        ("repo/deep/LICENSE.md", "ask us", "MIT", "inherited", "repo/LICENSE"),
        (
            "repo/lib/COPYING",
            bsd_file,
            "BSD-3-Clause",
            "licence_file",
            "repo/lib/COPYING",
        ),
        ("repo/lib/x/c.py", "", "BSD-3-Clause", "inherited", "repo/lib/COPYING"),
        ("repo/library/d.py", "y", "MIT", "inherited", "repo/LICENSE"),
        ("both/LICENSE-MIT", MIT, "MIT", "licence_file", "both/LICENSE-MIT"),
        (
            "both/LICENSE-2.0.txt",
            APACHE,
            "Apache-2.0",
            "licence_file",
            "both/LICENSE-2.0.txt",
        ),
        ("both/e.py", "z", "Apache-2.0", "inherited", "both/LICENSE-2.0.txt"),
        ("LICENSE.APACHE/x", "", None, "none", None),
        ("t/LICENSE.APACHE", title, "Apache-2.0", "licence_file", "t/LICENSE.APACHE"),
        (
            "other/long.txt",
            f"{generate_text(random.Random(9), 100_000)}\n{MIT}",
            "MIT",
            "header",
            "other/long.txt",
        ),
        (
            "other/mine.txt",
            "ALL RIGHTS RESERVED",
            "All-Rights-Reserved",
            "header",
            "other/mine.txt",
        ),
        (
            "other/talk.txt",
            "She lost her driving license at MIT under the old bridge in the rain",
            None,
            "none",
            None,
        ),
        (None, MIT, "MIT", "header", None),
        (None, None, None, "none", None),
    ]
    result_df = scan_licences(table([case[:2] for case in cases], FILE_SCHEMA))
    assert_rows(
        result_df.select("path", "text", "licence", "origin", "origin_path"), cases
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_cosine_similarity_matches_brute_force(table, threshold):
    rng = random.Random(10)
    templates = [
        template for template in build_common_templates() if not template.reservation
    ]
    texts = [
        apply_random_edits(rng, rng.choice(templates).text, rng.randint(0, 9))
        for _ in range(150)
    ]
    excerpts = [
        rng.sample(words, rng.randint(1, len(words))) for words in map(str.split, texts)
    ]
    files = [(f"{n}.txt", " ".join(words)) for n, words in enumerate(excerpts)]

    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", text.lower()))

    doc_freq = Counter(term for _, text in files for term in count_terms(text))

    def compute_tfidf(text):
        weights = {
            t: (1 + math.log(n)) * (math.log(151 / (1 + doc_freq[t])) + 1)
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vecs = [compute_tfidf(template.text) for template in templates]
    file_vecs = [compute_tfidf(text) for _, text in files]
    max_cosines = [
        max(sum(w * ref.get(t, 0) for t, w in vec.items()) for ref in template_vecs)
        for vec in file_vecs
    ]
    expected = [
        (path, cosine if cosine >= threshold else None)
        for (path, _), cosine in zip(files, max_cosines)
    ]
    assert_rows(
        scan_licences(table(files, FILE_SCHEMA), templates, threshold).select(
            "path", "cosine"
        ),
        expected,
        1e-8,
    )


def test_handles_extra_columns_and_empty_input(table, check_extra_columns):
    files_df = table([("LICENSE", MIT), ("a/b", "x")], FILE_SCHEMA)
    templates = [LicenceTemplate("MIT", MIT)]
    output_cols = ["licence", "cosine", "origin", "origin_path"]
    check_extra_columns(lambda df: scan_licences(df, templates), files_df, output_cols)
