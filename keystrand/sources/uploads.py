"""Read uploaded files from a folder or a table as rows of ``file_id``, ``file_name`` and ``body``."""

import fnmatch
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.functions.text import decode_utf8
from keystrand.sources.literals import from_rows
from keystrand.streaming.intake import FedQuery, Job, Spool
from keystrand.streaming.runner import StreamOptions
from keystrand.workspace import File, Folder

_LISTING_SCHEMA = "file_id bigint, file_name string, unread_as string"


class UploadSource(Protocol):
    def read(self, loaded_files: DataFrame | None = None) -> DataFrame:
        """Read the files, excluding those whose ``file_id`` and ``file_name`` are listed in ``loaded_files``."""


@dataclass(frozen=True)
class UploadTable:
    """Uploads stored in a table with one file per row, which avoids the small files problem."""

    files: DataFrame

    def read(self, loaded_files: DataFrame | None = None) -> DataFrame:
        return (
            self.files
            if loaded_files is None
            else self.files.join(loaded_files, "file_id", "anti")
        )


@dataclass(frozen=True)
class UploadFolder:
    """Uploads stored as individual files under a folder. Files must be added atomically; timestamps are ignored.

    In both batch and streaming mode, new files get IDs in path order, continuing from the last assigned ID. Every
    file produces a row. For skipped files, ``unread_as`` holds the reason: ``empty``, ``other_name`` (no
    case-insensitive match for ``pattern``) or ``hidden_name`` (a name that Spark ignores). Files that are not valid
    UTF-8 have a null body.
    """

    spark: SparkSession
    path: str
    pattern: str = "*.json"
    files_per_batch: int = 10_000

    def read(self, loaded_files: DataFrame | None = None) -> DataFrame:
        files, last_id = self._listing(), 0
        if loaded_files is not None:
            listing_df = from_rows(self.spark, files, "file_name string, size bigint")
            files = sorted(
                File(*row)
                for row in listing_df.join(loaded_files, "file_name", "anti").collect()
            )
            last_id = loaded_files.agg(F.max("file_id")).first()[0] or 0
        return self._load(files, first_id=last_id + 1)

    def start(self, job: Job, options: StreamOptions) -> FedQuery:
        """Run ``job`` on the files as they arrive, at most ``files_per_batch`` at a time."""
        spool = Spool(self.spark, options.checkpoint, f"{_LISTING_SCHEMA}, body string")

        def fetch_new_files() -> Iterator[None]:
            position = spool.position or {"last_id": 0, "files": []}
            listing = self._listing()
            seen_paths = {file.path for file in listing}.intersection(position["files"])
            pending, last_id = [
                file for file in listing if file.path not in seen_paths
            ], position["last_id"]
            while pending or spool.position is None:
                files, pending = (
                    pending[: self.files_per_batch],
                    pending[self.files_per_batch :],
                )
                batch_df, last_id = self._load(
                    files, first_id=last_id + 1
                ), last_id + len(files)
                seen_paths.update(file.path for file in files)
                spool.add(
                    batch_df,
                    lambda _: {"last_id": last_id, "files": sorted(seen_paths)},
                )
                yield

        return spool.start(job, options, fetch_new_files)

    def _listing(self) -> list[File]:
        return sorted(Folder(self.spark, self.path).files())

    def _load(self, files: list[File], first_id: int) -> DataFrame:
        listing = [
            (file_id, file.path, self._why_unread(file))
            for file_id, file in enumerate(files, first_id)
        ]
        listing_df = from_rows(self.spark, listing, _LISTING_SCHEMA)
        if not (
            paths := [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
                for _, path, reason in listing
                if reason is None
            ]
        ):
            return listing_df.withColumn("body", F.lit(None).cast("string"))
        binary_df = self.spark.read.format("binaryFile").load(paths)
        decoded_df = binary_df.select(
            F.col("path").alias("file_name"),
            decode_utf8(F.col("content")).alias("body"),
        )
        return listing_df.join(decoded_df, "file_name", "left")

    def _why_unread(self, file: File) -> str | None:
        name = file.path.rpartition("/")[2]
        if not fnmatch.fnmatchcase(name.lower(), self.pattern.lower()):
            return "other_name"
        if name.startswith(("_", ".")) or name.endswith("._COPYING_"):
            return "hidden_name"
        return None if file.size else "empty"
