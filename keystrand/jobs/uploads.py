"""Incremental loading of JSON array files into a readings table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.operators.readings import READING_COLUMNS, parse_uploads
from keystrand.operators.scan import row_number, scan
from keystrand.sinks.fan_out import run_concurrently
from keystrand.sources.uploads import UploadSource
from keystrand.workspace import Folder, materialized, publishing


@dataclass(frozen=True)
class ReadingStore:
    """A directory with three tables: loaded readings, processed files and quarantined records.

    Each load commits to all three atomically, so a failed load leaves no partial output and is safe to retry.
    """

    spark: SparkSession
    path: str

    def load(self, uploads: UploadSource) -> None:
        """Load unprocessed files, assigning contiguous ``seq`` values in file order that continue from the last load."""
        num_loads = len(Folder(self.spark, self.path).names("load-"))
        new_files = uploads.read(self.files() if num_loads else None)
        if num_loads and new_files.isEmpty():
            return
        first_seq = self.readings().count() if num_loads else 0
        is_reading = F.col("problem").isNull()
        seq = F.col("number") - 1 + first_seq
        with (
            materialized(parse_uploads(new_files), "parsed-uploads") as parsed,
            publishing(self.spark, self.path, f"load-{num_loads}") as staging_path,
        ):
            numbered = scan(
                parsed.where(is_reading),
                [],
                ["file_id", "pos"],
                {"number": row_number()},
            )
            tables = {
                "readings": numbered.select(
                    "file_id", "pos", seq.alias("seq"), *READING_COLUMNS
                ),
                "quarantine": parsed.where(~is_reading).drop(*READING_COLUMNS),
                "files": new_files.select("file_id", "file_name"),
            }
            run_concurrently(
                self.spark,
                [
                    partial(df.write.parquet, f"{staging_path}/{name}")
                    for name, df in tables.items()
                ],
            )

    def readings(self) -> DataFrame:
        return self._read("readings")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")

    def files(self) -> DataFrame:
        return self._read("files")

    def _read(self, table_name: str) -> DataFrame:
        load_dirs = Folder(self.spark, self.path).names("load-")
        return self.spark.read.parquet(
            *[f"{self.path}/{load_dir}/{table_name}" for load_dir in load_dirs]
        )
