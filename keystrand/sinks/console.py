"""Console sink for inspecting job output."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from keystrand.functions.text import format_record


@dataclass(frozen=True)
class PrintSink:
    """Prints each row to its executor's log, which in local mode is the terminal.

    If ``schema`` is set, rows are first cast to it, as they would be for a declared table.
    """

    order: Sequence[str] = ()
    schema: str | None = None

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        typed_df = df if self.schema is None else df.to(StructType.fromDDL(self.schema))
        format_lines(typed_df, self.order).foreachPartition(_print_lines)


def format_lines(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort each partition by ``order`` and return the ``line`` column, or ``name=value`` pairs if it is absent."""
    sorted_df = df.sortWithinPartitions(*order) if order else df
    return sorted_df.select(
        "line" if "line" in df.columns else format_record(df.schema)
    )


def _print_lines(lines: Iterator[Row]) -> None:
    for (line,) in lines:
        sys.stdout.write(f"{line}\n")
    sys.stdout.flush()
