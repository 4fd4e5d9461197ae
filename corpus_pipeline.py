"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet in the session's shared folder and
read back as the next stage's ``docs``, so losing an executor never recomputes an earlier stage. With ``--stages``
the outputs are persisted in the given folder, and a restarted job resumes after the last completed stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [--stages FOLDER]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.llm.boilerplate import drop_boilerplate
from keystrand.llm.bpe import round_trip
from keystrand.llm.frames import materialize
from keystrand.llm.jaccard import drop_near_duplicates
from keystrand.llm.mixing import mix_sources, word_count
from keystrand.llm.queries import (
    is_held_out,
    build_default_mixture_config,
    load_default_tokenizer,
)
from keystrand.llm.tables import get_column_names, load
from keystrand.llm.toxicity import score_toxicity, train_toxicity
from keystrand.llm.words import WORD_PATTERN
from keystrand.session import get_session
from keystrand.sources.tables import ensure_parallelism
from keystrand.workspace import Folder, publishing

DOCUMENT_COLUMNS = get_column_names("documents")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model fit on the training split of ``labels``.

    Null and empty texts are kept, and nothing is dropped if there are no toxic examples. Duplicate rows are kept or
    dropped together.
    """
    model = train_toxicity(docs, load(spark, sf_dir, "labels").where(~is_held_out()))
    return (
        score_toxicity(ensure_parallelism(docs.select(DOCUMENT_COLUMNS)), model)
        .where("score < 0.5")
        .select(DOCUMENT_COLUMNS)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in over 2% of a source's documents (and at least three), and update ``n_chars``.

    A document is dropped only if it is entirely boilerplate. Documents with null or empty text, or a null source,
    are unchanged. Each duplicate row counts as a separate document.
    """
    cleaned_df = drop_boilerplate(docs.select(DOCUMENT_COLUMNS), host="source")
    is_unchanged = F.col("n_dropped") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = cleaned_df.where(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when their 5-word shingles have a Jaccard similarity of 0.8 or more. Texts that are null or
    have no words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        ensure_parallelism(docs.select(DOCUMENT_COLUMNS)), words=5, threshold=0.8
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample domains, languages and sources to the default mixture weights; a document appears once per epoch.

    A null language or source forms its own group, null and empty texts have zero weight, and duplicate rows are
    kept or dropped together.
    """
    return mix_sources(
        docs.select(DOCUMENT_COLUMNS),
        build_default_mixture_config(),
        word_count("text"),
    ).select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and SHA-256 of the decoded text. Null text is treated as empty."""
    encoded_df = round_trip(
        ensure_parallelism(docs.select(DOCUMENT_COLUMNS)), load_default_tokenizer()
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "ids", digest)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Extra columns are ignored; empty input gives empty output."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def resume(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but persist each stage's output under its name in ``folder`` and skip completed stages.

    An output is published only once fully written. It is never overwritten, so use a new folder for different input.
    """
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = Folder(spark, f"{folder}/{name}")
        if not stage_output.exists():
            with publishing(spark, folder, name) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(stage_output.path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--stages",
        help="a shared folder that keeps each stage's result, to resume from",
    )
    args = parser.parse_args()
    spark = get_session("corpus pipeline")
    encoded_df = (
        resume(spark, args.tables, args.stages)
        if args.stages
        else run(spark, args.tables)
    )
    encoded_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
