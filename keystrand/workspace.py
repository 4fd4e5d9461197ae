"""Shared storage folders accessible to all executors, and file system utilities for jobs."""

import atexit
import functools
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


class File(NamedTuple):
    path: str
    size: int


class Folder:
    """A folder on any file system that Spark is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder is missing."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def files(self) -> Iterator[File]:
        """List all files recursively, including the empty and hidden files that Spark's readers skip."""
        pending_dirs = [self._path]
        while pending_dirs:
            for entry in self._files.listStatus(pending_dirs.pop()):
                if entry.isDirectory():
                    pending_dirs.append(entry.getPath())
                else:
                    yield File(entry.getPath().toString(), entry.getLen())

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as file:
            return file.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._files.create(self._path.suffix(f"/{name}"), False)) as file:
            file.write(text.encode())

    def move_to(self, target: "Folder") -> None:
        """Move the folder with a single rename, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class Scratch(Folder):
    """A folder with a new, unique path that starts with ``path_prefix``. Only scratch folders can be deleted."""

    def __init__(self, spark: SparkSession, path_prefix: str):
        super().__init__(spark, f"{path_prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)


class Intermediate(Scratch):
    """A temporary table in the shared folder, private to this process. It is deleted at exit at the latest."""

    _remaining: set["Intermediate"] = set()

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, f"{get_shared_folder(spark)}/{purpose}")
        self._remaining.add(self)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, so that executor loss does not trigger recomputation."""
        rows.write.parquet(self.path)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path)

    def remove(self) -> None:
        super().remove()
        self._remaining.discard(self)

    @classmethod
    def _remove_remaining(cls) -> None:
        try:
            for table in list(cls._remaining):
                table.remove()
        except (Py4JError, OSError) as error:
            log.warning(
                "%d intermediate tables stay in the shared folder: %s",
                len(cls._remaining),
                error,
            )


atexit.register(Intermediate._remove_remaining)


@contextmanager
def publishing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield the path of a hidden staging folder, and rename it to ``parent/name`` if the block succeeds."""
    staging_folder = Scratch(spark, f"{parent}/_draft")
    try:
        yield staging_folder.path
        staging_folder.move_to(Folder(spark, f"{parent}/{name}"))
    except Exception:
        staging_folder.remove()
        raise


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the session's shared folder, and log it."""
    path = f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    log.info("%s goes to %s", purpose, path)
    return path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` for later reads as an ``Intermediate`` table that is kept until the process exits."""
    return Intermediate(rows.sparkSession, purpose).store(rows)


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as an ``Intermediate`` table that is deleted when the ``with`` block exits."""
    table = Intermediate(rows.sparkSession, purpose)
    try:
        yield table.store(rows)
    finally:
        table.remove()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured for intermediate data. Only local mode falls back to a temporary folder."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder().name


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback folder for local sessions with no shared folder. It is kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="keystrand-", ignore_cleanup_errors=True)
