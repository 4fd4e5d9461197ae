"""Retry-safe tables stored in a shared folder.

Each write is staged in a hidden folder and committed under its batch ID with a single rename. Retrying a
committed batch changes nothing, and no write deletes an earlier one. As with streaming checkpoints, the file
system must rename folders atomically.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keystrand.operators.keyed import last_per_key
from keystrand.sinks.console import format_lines
from keystrand.sources.literals import from_rows
from keystrand.workspace import Folder, publishing

BATCHES_PER_COMPACTION = 100


class _ParquetFolder:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark, self.path = spark, path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table's schema. If no schema was declared, the first write sets it."""
        if self._schema is None:
            self._schema = df.schema.toNullable()
        if sorted(df.columns) != sorted(self._schema.names):
            raise ValueError(
                f"{self.path} has the columns {self._schema.names}, not {df.columns}"
            )
        return df.to(self._schema)

    def _read(self, *paths: str) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        return (
            reader if self._schema is None else reader.schema(self._schema)
        ).parquet(*paths)

    def _highest(self, prefix: str) -> int:
        """Return the highest numeric suffix of the subfolders starting with ``prefix``, or 0 if there are none."""
        return max(
            (
                int(name.removeprefix(prefix))
                for name in Folder(self.spark, self.path).names(prefix)
            ),
            default=0,
        )


class AppendTable(_ParquetFolder):
    """An append-only table that commits each batch exactly once."""

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        _publish_once(self._conform(df), "parquet", self.path, batch_id)

    def read(self) -> DataFrame:
        return self._read(self.path)


class ReplaceTable(_ParquetFolder):
    """A table that each write replaces atomically. Readers see the previous version until the new one commits."""

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        with publishing(
            self.spark, self.path, f"version-{self._highest('version-') + 1}"
        ) as staging_path:
            self._conform(df).write.parquet(staging_path)

    def read(self) -> DataFrame:
        return self._read(f"{self.path}/version-{self._highest('version-')}")


class UpsertTable(_ParquetFolder):
    """A merge-on-read table with one row per key, for jobs that have no database to write to.

    For each key, the row with the greatest ``version`` columns wins, so a batch can safely be replayed at any
    time. Writes store only their own changes, which ``read`` merges and every hundredth write compacts. Null keys
    are treated like any other key, a null version sorts as the oldest, and a row whose ``withdrawn`` column is true
    is a tombstone that deletes its key.

    Set ``unique_batches`` if batches are already deduplicated by key, which avoids a shuffle on each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: Sequence[str],
        withdrawn: str | None = None,
        unique_batches: bool = False,
    ):
        super().__init__(spark, path)
        self._keys = keys
        self._version = version
        self._withdrawn = withdrawn
        self._unique_batches = unique_batches

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        changes = (
            df if self._unique_batches else last_per_key(df, self._keys, self._version)
        )
        _publish_once(self._conform(changes), "parquet", self.path, batch_id)
        if (
            len(Folder(self.spark, self.path).names("batch-")) % BATCHES_PER_COMPACTION
            == 0
        ):
            self.compact()

    def read(self) -> DataFrame:
        latest_df = self._resolve(Folder(self.spark, self.path).names("batch-"))
        return (
            latest_df.where(~F.col(self._withdrawn)).drop(self._withdrawn)
            if self._withdrawn
            else latest_df
        )

    def compact(self) -> None:
        """Merge all committed batches into a new base for later reads. Safe to run concurrently with writes."""
        batches = Folder(self.spark, self.path).names("batch-")
        with publishing(
            self.spark, self.path, f"base-{self._highest('base-') + 1}"
        ) as staging_path:
            # Keep tombstones in the base so that an old batch cannot restore deleted keys.
            self._resolve(batches).write.parquet(f"{staging_path}/rows")
            from_rows(self.spark, zip(batches), "batch string").write.parquet(
                f"{staging_path}/covers"
            )

    def _resolve(self, batches: list[str]) -> DataFrame:
        folders = batches
        if base_version := self._highest("base-"):
            compacted_batches = self.spark.read.parquet(
                f"{self.path}/base-{base_version}/covers"
            )
            new_batches = from_rows(self.spark, zip(batches), "batch string").join(
                compacted_batches, "batch", "anti"
            )
            folders = [
                f"base-{base_version}/rows",
                *(row.batch for row in new_batches.collect()),
            ]
        return last_per_key(
            self._read(*[f"{self.path}/{name}" for name in folders]),
            self._keys,
            self._version,
        )


class TextFolder:
    """Writes each batch exactly once as text files with one line per row. Each file is sorted by ``order``."""

    def __init__(self, path: str, order: Sequence[str] = ()):
        self.path, self._order = path, order

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        _publish_once(format_lines(df, self._order), "text", self.path, batch_id)


def _publish_once(
    df: DataFrame, file_format: str, path: str, batch_id: str | None
) -> None:
    batch_dir = f"batch-{batch_id or uuid.uuid4().hex}"
    if Folder(df.sparkSession, f"{path}/{batch_dir}").exists():
        # Evaluate the batch anyway: a stateful stream only commits its state when its rows are computed.
        df.write.format("noop").mode("append").save()
        return
    with publishing(df.sparkSession, path, batch_dir) as staging_path:
        df.write.format(file_format).save(staging_path)
