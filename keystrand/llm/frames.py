"""DataFrame steps that the operators have in common."""

import functools
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keystrand.llm.arrays import byte_lengths, chunk_by_size
from keystrand.operators.skew import salted_join
from keystrand.session import overriding
from keystrand.workspace import Intermediate

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Every task holds several copies of a batch outside the heap, and the operators work in smaller pieces anyway.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}
_INTERMEDIATE_TABLES: ContextVar[list[Intermediate]] = ContextVar("intermediate tables")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Cut the lineage with a table in the shared folder, and let Spark release the shuffle files behind it."""
    table = Intermediate(rows.sparkSession, purpose)
    _INTERMEDIATE_TABLES.get([]).append(table)
    with overriding(rows.sparkSession, _SHUFFLE_CLEANUP_CONF | _SMALL_ARROW_BATCH_CONF):
        return table.store(rows)


def saved_result[**Arguments](
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Save what a function returns, and then remove the tables that it has saved on the way."""

    @functools.wraps(build)
    def run(*arguments: Arguments.args, **options: Arguments.kwargs) -> DataFrame:
        made: list[Intermediate] = []
        try:
            outer = _INTERMEDIATE_TABLES.set(made)
            try:
                result = build(*arguments, **options)
            finally:
                _INTERMEDIATE_TABLES.reset(outer)
            return materialize(result, build.__name__.lstrip("_"))
        finally:
            for table in made:
                table.remove()

    return run


def temp_column_name(stem: str) -> str:
    """A name for a working column that no input has."""
    return f"_{stem}_{uuid.uuid4().int}"


def fingerprint(*columns: str | Column) -> Column:
    """16 bytes that stand for the values. Never null: null is a value like any other."""
    parts = [part for column in columns for part in (F.isnull(column), column)]
    halves = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *parts)), 16, "0") for seed in (1, 2)
    ]
    return F.unhex(F.concat(*halves))


def shuffled_join(
    rows: DataFrame, keys: Sequence[str], table: DataFrame, spread_by: str | Column
) -> DataFrame:
    """``salted_join`` for a table that grows with the corpus, which Spark must not broadcast on a mere estimate."""
    return salted_join(rows, keys, table.hint("merge"), spread_by)


def join_lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    results: Callable[[Column], dict[str, Column]],
    spread_by: str | Column,
    join: Callable[..., DataFrame] = shuffled_join,
) -> DataFrame:
    """Look ``key`` up in the ``key`` column of ``table`` and add the columns that ``results`` makes of the match.

    The match is a struct of the table's other columns, or null. Rows of a hot key are spread by ``spread_by``.
    """
    name = temp_column_name("key")
    match = temp_column_name("match")
    packed = table.select(
        F.col("key").alias(name), F.struct(*table.drop("key").columns).alias(match)
    )
    joined = join(rows.withColumn(name, key), [name], packed, spread_by)
    return joined.withColumns(results(F.col(match))).drop(name, match)


def hash_range_index(draw: Column, ranges: Column | int) -> Column:
    """Which of ``ranges`` equal, ascending ranges a 64-bit hash falls into."""
    return F.floor((F.shiftright(draw, 32) + F.lit(2**31)) / F.lit(2**32) * ranges)


def exclusive_running_sum(
    value: str | Column, keys: Sequence[str], order: Sequence[str | Column]
) -> Column:
    """The sum of ``value`` over the earlier rows of the same keys, which must be few enough for one task."""
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    fields: str,
    piece_bytes: int,
) -> DataFrame:
    """Add the ``fields`` that ``compute`` derives from ``source``, which it gets about ``piece_bytes`` at a time."""
    schema = StructType.fromDDL(fields)
    result = temp_column_name("result")
    names = schema.names

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for piece in chunk_by_size(byte_lengths(batch), piece_bytes):
                yield pa.StructArray.from_arrays(compute(batch[piece]), names)

    # The mark keeps Catalyst from running the function a second time for a filter on its result.
    computed = rows.withColumn(
        result, F.arrow_udf(run, schema).asNondeterministic()(source)
    )
    return computed.withColumns({name: F.col(result)[name] for name in names}).drop(
        result
    )
