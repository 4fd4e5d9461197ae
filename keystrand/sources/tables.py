"""The standard input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "sensor_readings": "seq bigint, sensor_id string, kind string, reading double, event_ms bigint",
    "sensor_files": "file_id bigint, file_name string, body string",
    "stored_readings": "sensor_id string, ts_key string, kind string, reading double",
    "keyed_amounts": "seq bigint, amount_key string, amount bigint",
    "tagged_messages": "seq bigint, tags array<struct<tag: string, val: string>>",
    "topic_records": (
        "topic string, partition_no int, record_offset bigint, record_key binary, payload binary, "
        "record_ts timestamp_ltz, ts_type int"
    ),
    "shard_records": (
        "shard_id string, sequence_number string, partition_key string, payload binary, arrived_at timestamp_ltz"
    ),
    "stream_shards": (
        "shard_id string, parent_shard_id string, adjacent_parent_shard_id string, "
        "hash_from string, hash_to string"
    ),
    "source_rows": "row_id bigint, row_data string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a folder, with the table's schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table for CPU-heavy work, repartitioning it if needed."""
    return ensure_parallelism(load(spark, data_dir, table))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has too few partitions to keep them busy."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if 2 * df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)
    )


def table_glob(data_dir: str, table: str) -> str:
    """Return the table's path as a glob, since a streaming source only accepts a single file in that form."""
    return f"{data_dir}/{{{table}}}.parquet"


def read_with_table_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet files at ``path`` recursively, using the schema of a standard table."""
    return (
        spark.read.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def stream_with_table_schema(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Call ``read_parquet_stream`` with the schema of a standard table."""
    return read_parquet_stream(spark, folder, SCHEMAS[table], files_per_batch)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first, with at most ``files_per_batch`` per micro-batch."""
    # By default, Spark ignores new files whose timestamp is more than a week older than the latest file's.
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "3650000d",
        "maxFilesPerTrigger": files_per_batch,
    }
    reader_options = {name: value for name, value in options.items() if value}
    return spark.readStream.schema(schema).options(**reader_options).parquet(folder)
