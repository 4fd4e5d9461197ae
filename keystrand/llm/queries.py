"""Predefined queries ``f(spark, data_dir)`` that each apply one operator to an entire standard table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.llm.boilerplate import drop_boilerplate, extract_host, html_to_text
from keystrand.llm.bpe import Tokenizer, round_trip
from keystrand.llm.embedding_dedup import embedding_duplicates
from keystrand.llm.frames import fingerprint, materialize
from keystrand.llm.jaccard import jaccard_join
from keystrand.llm.mixing import MixtureLevel, MixtureConfig, mix_sources, word_count
from keystrand.llm.neighbours import build_index, find_nearest_neighbours
from keystrand.llm.sharding import assign_shards
from keystrand.llm.substring_dedup import remove_repeats
from keystrand.llm.tables import load
from keystrand.llm.toxicity import score_toxicity, train_toxicity
from keystrand.sources.tables import ensure_parallelism

# Curated sources by domain. All other sources default to web.
DOMAIN_SOURCES = {
    "books": ("src10", "src11", "src12", "src13"),
    "news": ("src14", "src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.25, "news": 0.15, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}


def build_default_mixture_config() -> MixtureConfig:
    """Build a mixture with a corpus-sized token budget, the weights above, uniform sources and at most two epochs."""
    domain_cases = [
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    ]
    domain = F.coalesce(*domain_cases, F.lit("web"))
    return MixtureConfig(
        [
            MixtureLevel(domain, DOMAIN_WEIGHTS),
            MixtureLevel("lang", LANGUAGE_WEIGHTS, default=0.02),
            MixtureLevel("source"),
        ]
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the lowercase BPE tokenizer with end-of-word markers from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return Tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents with the default mixture config, returning one row per document and epoch."""
    mixed_df = mix_sources(
        load(spark, data_dir, "documents"),
        build_default_mixture_config(),
        word_count("text"),
    )
    return mixed_df.select(
        "doc_id",
        "epoch",
        build_default_mixture_config().path()[0].alias("domain"),
        "lang",
        "source",
        "n_tokens",
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's text, dropping lines that appear on over 2% of its host's pages and on at least three."""
    pages = ensure_parallelism(load(spark, data_dir, "pages"))
    texts = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        html_to_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate(
        materialize(texts, "page-texts"), "host", id_column="page_id"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's degree and connected component, linking same-label pairs with cosine >= 0.93."""
    components = embedding_duplicates(
        load(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking pairs with 4-word shingle Jaccard >= 0.85."""
    components = jaccard_join(
        ensure_parallelism(load(spark, data_dir, "documents")), words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = load(spark, data_dir, "documents")
    model = train_toxicity(docs, load(spark, data_dir, "labels").where(~is_held_out()))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(ensure_parallelism(docs), model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return round_trip(
        ensure_parallelism(load(spark, data_dir, "documents")), load_default_tokenizer()
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remaining text."""
    deduplicated_df = remove_repeats(
        ensure_parallelism(load(spark, data_dir, "documents")), length=50
    )
    span_count = F.size("spans").cast("bigint").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_bytes", "n_removed", span_count, digest)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts in the same shard."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    doc_sizes = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        fingerprint("text").alias("content"),
    )
    sharded_df = assign_shards(
        materialize(doc_sizes, "document-sizes"), 40, F.col("size"), F.col("content")
    )
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )
