"""Read-only helpers for inspecting the committed offsets and files in a job's checkpoint."""

import json
import re
from collections.abc import Collection

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from keystrand.workspace import Folder


def committed_offsets(spark: SparkSession, checkpoint: str) -> list[dict]:
    """Return each source's offset after the last committed micro-batch, or an empty list before the first commit."""
    batch_ids = [
        int(name)
        for name in Folder(spark, f"{checkpoint}/commits").names("")
        if name.isdigit()
    ]
    lines = (
        Folder(spark, f"{checkpoint}/offsets")
        .read_text(str(max(batch_ids)))
        .splitlines()
        if batch_ids
        else []
    )
    # The first two lines hold the log version and session settings. A dash marks a source with no data yet.
    return [{} if line == "-" else json.loads(line) for line in lines[2:]]


def committed_files(spark: SparkSession, checkpoint: str) -> list[str]:
    """Return the input files of all committed batches. Spark also holds this list in memory while the job runs."""
    files = set()
    for source_id, offset in enumerate(committed_offsets(spark, checkpoint)):
        source_log = Folder(spark, f"{checkpoint}/sources/{source_id}")
        for name in filter(
            re.compile(r"\d+(\.compact)?").fullmatch,
            source_log.names("") if "logOffset" in offset else (),
        ):
            entries = map(json.loads, source_log.read_text(name).splitlines()[1:])
            files.update(
                entry["path"]
                for entry in entries
                if entry["batchId"] <= offset["logOffset"]
            )
    return sorted(re.sub(r"^(\w+):///", r"\1:/", path) for path in files)


def is_from_files(files: Collection[str]) -> Column:
    """Return a predicate matching rows read from ``files``. Filtering on it lets Spark skip all other files."""
    return F.col("_metadata.file_path").isin(list(files))
