"""The standard corpus tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def get_column_names(table: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the standard columns from ``<data_dir>/<table>.parquet`` (a file or directory) without casting them."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(
        get_column_names(table)
    )
