"""Shared query helpers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.sinks.folders import AppendTable
from keystrand.workspace import new_folder_path


def create_table(
    spark: SparkSession, name: str, schema: str | None = None
) -> AppendTable:
    """Create an empty table in the shared directory."""
    return AppendTable(spark, new_folder_path(spark, name), schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table and read it back."""
    table = create_table(df.sparkSession, name)
    table.write(df)
    return table.read()


def labelled_union(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union the DataFrames by column name, prepending each one's label as ``label_col``."""
    labelled_dfs = [
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
