"""Named snapshots of a job's state, stored as plain tables that any later run can restore from."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keystrand.sources.tables import read_parquet_stream
from keystrand.streaming.positions import is_from_files, committed_files
from keystrand.workspace import Folder, publishing

_METADATA_FILE = "_snapshot.json"
_RESTORED_FROM = "restored-from"


@dataclass(frozen=True)
class Snapshot:
    """An immutable state table under ``folder``, with the list of input files already processed.

    Unlike a checkpoint, it is independent of parallelism and query plan. It tracks progress only for file sources.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str

    @classmethod
    def latest(cls, spark: SparkSession, folder: str, schema: str) -> "Snapshot":
        """Return the most recently saved snapshot under ``folder``, regardless of its name."""
        if not (sequence_numbers := _list_snapshot_numbers(spark, folder)):
            raise FileNotFoundError(f"{folder} holds no snapshot")
        return cls(
            spark, folder, max(sequence_numbers, key=sequence_numbers.get), schema
        )

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def save(self, state_df: DataFrame, checkpoint: str | None = None) -> None:
        """Write ``state_df`` and the committed file list of a stopped job's ``checkpoint``. Names cannot be reused."""
        files = []
        if checkpoint:
            files = sorted(
                {
                    *committed_files(self.spark, checkpoint),
                    *self._files(f"{checkpoint}/{_RESTORED_FROM}"),
                }
            )
        metadata = {
            "number": max(
                _list_snapshot_numbers(self.spark, self.folder).values(), default=0
            )
            + 1,
            "files": files,
        }
        with publishing(self.spark, self.folder, self.name) as staging_path:
            state_df.write.parquet(staging_path)
            Folder(self.spark, staging_path).write_text(
                _METADATA_FILE, json.dumps(metadata)
            )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def as_stream(self) -> DataFrame:
        """Read the snapshot as a stream that emits all its rows in the job's first micro-batch."""
        return read_parquet_stream(self.spark, self.path, self.schema)

    def unread(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        """Filter already processed files out of ``stream``, and record them for later snapshots of ``checkpoint``."""
        if not (files := self._files(self.path)):
            return stream
        if not Folder(self.spark, f"{checkpoint}/{_RESTORED_FROM}").exists():
            with publishing(self.spark, checkpoint, _RESTORED_FROM) as staging_path:
                Folder(self.spark, staging_path).write_text(
                    _METADATA_FILE, json.dumps({"files": files})
                )
        return stream.where(~is_from_files(files))

    def _files(self, path: str) -> Sequence[str]:
        return _read_metadata(self.spark, path).get("files", ())


def resolve_restore_inputs(
    snapshot: Snapshot | None, stream: DataFrame, checkpoint: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the unprocessed part of ``stream`` and the initial state stream (``None`` without a snapshot)."""
    return (
        (stream, None)
        if snapshot is None
        else (snapshot.unread(stream, checkpoint), snapshot.as_stream())
    )


def _read_metadata(spark: SparkSession, path: str) -> dict:
    return (
        json.loads(Folder(spark, path).read_text(_METADATA_FILE))
        if Folder(spark, f"{path}/{_METADATA_FILE}").exists()
        else {}
    )


def _list_snapshot_numbers(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each snapshot name under ``folder`` to its sequence number, which increases with each save."""
    names = (
        name for name in Folder(spark, folder).names("") if not name.startswith("_")
    )
    return {
        name: number
        for name in names
        if (number := _read_metadata(spark, f"{folder}/{name}").get("number"))
    }
