from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keystrand.session import overriding
from tests.support import assert_rows, collect_tuples

# Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = [
    "key",
    "id",
    "node",
    "group",
    "size",
    "count",
    "range",
    "lines",
    "tokens",
    "_salt",
    "_place",
    "a.b",
]


@pytest.fixture(autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    with overriding(
        spark,
        {"spark.sql.shuffle.partitions": 3, "spark.sql.leafNodeDefaultParallelism": 3},
    ):
        yield


@pytest.fixture
def table(spark: SparkSession) -> Callable[[list[tuple], str], DataFrame]:
    def create_dataframe(rows: list[tuple], schema: str) -> DataFrame:
        fields = to_arrow_schema(StructType.fromDDL(schema))
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
        )

    return create_dataframe


@pytest.fixture
def check_extra_columns() -> Callable[..., None]:
    """Return a check that extra columns pass through an operator without affecting its result.

    Columns that collide with output columns must be overwritten, and empty input must give an empty
    result with the same schema.
    """

    def check(
        operator: Callable[[DataFrame], DataFrame],
        df: DataFrame,
        output_cols: list[str],
    ) -> None:
        baseline_df = operator(df)
        wide_df = operator(
            df.select(
                "*",
                *[
                    F.lit("extra").alias(name)
                    for name in (*INTERNAL_COLUMN_NAMES, *output_cols)
                ]
            )
        )
        assert sorted(wide_df.columns) == sorted(
            [*df.columns, *INTERNAL_COLUMN_NAMES, *output_cols]
        )
        actual = wide_df.toArrow()
        assert all(
            set(actual[name].to_pylist()) == {"extra"} for name in INTERNAL_COLUMN_NAMES
        )
        assert_rows(
            collect_tuples(actual.select(baseline_df.columns)),
            collect_tuples(baseline_df),
        )
        empty_df = operator(df.limit(0))
        assert empty_df.dtypes == baseline_df.dtypes and empty_df.isEmpty()

    return check
