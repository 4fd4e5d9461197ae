"""Licence detection by sparse TF-IDF cosine similarity to templates, with inheritance from parent directories.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystrand.llm.frames import (
    join_lookup,
    fingerprint,
    temp_column_name,
    materialize,
    saved_result,
    exclusive_running_sum,
)
from keystrand.llm.licence_templates import LicenceTemplate, build_common_templates

MAX_TEMPLATE_BYTES = 4 << 20

# Matches names such as LICENSE, licence.md, COPYING.LESSER and LICENSE-2.0.txt, but not license.py.
_LICENCE_FILE_PATTERN = r"(^|/)(?i:(un)?licen[cs]e|copying|copyright)([-_][^/.]*|[-_][^/]*\d)?(\.[A-Z]{3,})?(\.(txt|md|rst))?$"
_NON_WORD = r"[^\p{L}\p{N}]+"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licences(
    files: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    threshold: float = 0.7,
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Add each file's ``licence``, the match's ``cosine``, its ``origin`` and the ``origin_path`` that declares it.

    Every line and paragraph is a candidate header, regardless of position, and licence files (LICENSE, COPYING, etc.)
    are also matched in full. These passages are compared with the templates as TF-IDF vectors, using document
    frequencies over all files. The highest cosine of at least ``threshold`` determines a file's own licence, with
    origin ``licence_file`` or ``header``. Other files inherit from the best-matching licence file in the nearest
    enclosing directory that has one (``inherited``), or get origin ``none`` and nulls.

    Ties are broken by licence name, then by path. Null and empty texts never match but can inherit. Files with a null
    path can match but never inherit. Paths are split on ``/``, ignoring empty and ``.`` segments. Duplicate rows each
    count as a file and get the same result. Templates are broadcast, so they are limited to ``MAX_TEMPLATE_BYTES``.
    """
    templates = build_common_templates() if templates is None else templates
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and at most at 1")
    if (
        not 0
        < sum(len(template.text.encode()) for template in templates)
        <= MAX_TEMPLATE_BYTES
    ):
        raise ValueError(
            f"templates must hold between 1 and {MAX_TEMPLATE_BYTES} bytes"
        )
    path = F.col(path_column)
    text = F.col(text_column)
    file_texts = files.select(path.alias("path"), text.alias("text"))
    declared = _stated_licences(file_texts, templates, threshold)
    directory_licences = _directory_licences(file_texts.select("path"), declared)

    match_column = temp_column_name("own")

    def build_licence_columns(inherited: Column) -> dict[str, Column]:
        match = F.coalesce(F.col(match_column), inherited)
        declared_origin = F.when(
            path.rlike(_LICENCE_FILE_PATTERN), "licence_file"
        ).otherwise("header")
        origin = (
            F.when(F.isnotnull(match_column), declared_origin)
            .when(inherited.isNotNull(), "inherited")
            .otherwise("none")
        )
        return {
            "licence": match["licence"],
            "cosine": match["cosine"],
            "origin": origin,
            "origin_path": match["path"],
        }

    matched = join_lookup(
        files,
        fingerprint(path, text),
        declared,
        lambda match: {match_column: match},
        path,
    )
    return join_lookup(
        matched,
        _split_directory_path(path),
        directory_licences,
        build_licence_columns,
        path,
    ).drop(match_column)


@saved_result
def _stated_licences(
    files: DataFrame, templates: Sequence[LicenceTemplate], threshold: float
) -> DataFrame:
    """Return ``licence``, ``cosine`` and ``path`` for files that declare a licence, keyed by path and text hash."""
    doc_freqs = (
        files.select(F.explode(F.array_distinct(_tokenize("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    doc_freqs = materialize(doc_freqs, "term-frequencies")
    idf = F.log((1 + files.count()) / (1 + F.coalesce(F.col("count"), F.lit(0)))) + 1
    template_vectors = materialize(
        _build_template_vectors(files.sparkSession, templates, doc_freqs, idf),
        "template-vectors",
    )
    prefilter_terms = _select_prefilter_terms(template_vectors, threshold)

    def has_prefilter_term(column: str) -> Column:
        return F.exists(_tokenize(column), lambda term: term.isin(prefilter_terms))

    full_text = F.array(
        F.when(F.col("path").rlike(_LICENCE_FILE_PATTERN), F.col("text"))
    )
    passage_texts = F.array_distinct(
        F.concat(F.split("text", "\n"), F.split("text", _PARAGRAPH_BREAK), full_text)
    )
    passages = (
        files.where(has_prefilter_term("text"))
        .withColumn("key", fingerprint("path", "text"))
        .select("key", "path", F.explode(passage_texts).alias("text"))
        .where(has_prefilter_term("text"))
        .withColumn("passage", fingerprint("text"))
    )
    passages = materialize(passages, "licence-passages")
    term_freqs = _compute_term_frequencies(
        passages.select("passage", "text").distinct(), "passage"
    )
    weights = term_freqs.join(doc_freqs, "term", "left").select(
        "passage", "term", (F.col("tf") * idf).alias("weight")
    )
    similarities = (
        weights.withColumn(
            "length",
            F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("passage"))),
        )
        .join(F.broadcast(template_vectors), "term")
        .groupBy("passage", "template", "licence", "reservation")
        .agg(
            F.round(F.sum(F.col("weight") / F.col("length") * F.col("unit")), 9).alias(
                "cosine"
            )
        )
        .where(F.col("cosine") >= threshold)
    )
    sort_key = F.struct(
        "reservation", (-F.col("cosine")).alias("loss"), "licence", "cosine"
    )
    best_matches = similarities.groupBy("passage").agg(F.min(sort_key).alias("best"))
    per_file = passages.join(
        materialize(best_matches, "passage-licences"), "passage"
    ).groupBy("key", "path")
    return per_file.agg(F.min("best").alias("best")).select(
        "key", "best.licence", "best.cosine", "path"
    )


def _build_template_vectors(
    spark: SparkSession,
    templates: Sequence[LicenceTemplate],
    doc_freqs: DataFrame,
    idf: Column,
) -> DataFrame:
    """Return one row per template and term, with the L2-normalised TF-IDF weight in ``unit``."""
    rows = [
        F.struct(
            F.lit(i).alias("template"),
            *[F.lit(value).alias(name) for name, value in template._asdict().items()],
        )
        for i, template in enumerate(templates)
    ]
    templates_df = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    term_freqs = _compute_term_frequencies(
        templates_df, "template", "licence", "reservation"
    )
    template_doc_freqs = doc_freqs.join(
        F.broadcast(term_freqs.select("term")), "term", "left_semi"
    )
    weighted = term_freqs.join(
        F.broadcast(template_doc_freqs), "term", "left"
    ).withColumn("weight", F.col("tf") * idf)
    norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    return weighted.select(
        "template",
        "licence",
        "reservation",
        "term",
        (F.col("weight") / norm).alias("unit"),
    )


def _select_prefilter_terms(template_vectors: DataFrame, threshold: float) -> list[str]:
    """Return the prefilter terms. A passage must contain at least one of them to reach the threshold.

    If a passage shares only a template's lowest-weight terms, its cosine is bounded by the norm of that part of the
    template's unit vector. Filtering out passages with none of the remaining terms therefore loses no matches.
    """
    squared = F.col("unit") ** 2
    cumulative = template_vectors.withColumn(
        "so_far",
        exclusive_running_sum(squared, ["template"], ["unit", "term"]) + squared,
    )
    return [
        row.term
        for row in cumulative.where(F.sqrt("so_far") >= threshold - 1e-6)
        .select("term")
        .distinct()
        .collect()
    ]


@saved_result
def _directory_licences(paths: DataFrame, stated: DataFrame) -> DataFrame:
    """Map each directory with files (``key``) to its best licence file, falling back to the nearest ancestor's."""
    sort_key = F.struct((-F.col("cosine")).alias("loss"), "licence", "path", "cosine")
    declared = stated.where(F.col("path").rlike(_LICENCE_FILE_PATTERN))
    declared = declared.groupBy(
        _split_directory_path(F.col("path")).alias("ancestor")
    ).agg(F.min(sort_key).alias("best"))
    directories = (
        paths.where(F.isnotnull("path"))
        .select(_split_directory_path(F.col("path")).alias("key"))
        .distinct()
    )
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size("key")), lambda depth: F.slice("key", 1, depth)
    )
    candidates = directories.withColumn("ancestor", F.explode(ancestors)).join(
        materialize(declared, "licence-files"), "ancestor"
    )
    nearest = candidates.groupBy("key").agg(
        F.max_by("best", F.size("ancestor")).alias("best")
    )
    return nearest.select("key", "best.licence", "best.cosine", "best.path")


def _split_directory_path(path: Column) -> Column:
    """Return the path segments of the file's parent directory."""
    segments = F.split(path, "/")
    return F.filter(
        F.slice(segments, 1, F.array_size(segments) - 1),
        lambda segment: ~segment.isin("", "."),
    )


def _tokenize(column: str) -> Column:
    """Split text into lowercase alphanumeric tokens. A leading or trailing separator produces an empty token."""
    return F.split(F.lower(column), _NON_WORD)


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear (log-scaled) term frequency ``tf`` of each term in each text."""
    terms = texts.select(*keys, F.explode(_tokenize("text")).alias("term")).where(
        F.col("term") != ""
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))
