"""Idempotent JDBC sink for a table in a relational database such as PostgreSQL."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from keystrand.operators.keyed import last_per_key


@dataclass(frozen=True)
class JdbcTable:
    """Sink that upserts into an existing table: executors write a staging table, which is merged in one transaction.

    A row updates the existing row with the same ``keys`` unless the existing ``version`` is greater, so any batch can
    be safely replayed. Columns missing from the batch are left unchanged, and no rows are deleted. Only standard
    SQL is used, including ``MERGE`` (PostgreSQL 15+). Column names are quoted and therefore case-sensitive.

    properties: connection properties such as ``user``, ``password`` and the class name of the ``driver``.
    nullable_keys: key columns compared with null-safe equality. This is slower, so it is opt-in.
    stores_version: if false, the table has no ``version`` column and the last write wins.
    text_type: the database type for long text; it must support comparison.
    connections: the maximum number of concurrent write tasks.
    """

    spark: SparkSession
    url: str
    name: str
    keys: Sequence[str]
    version: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    nullable_keys: Sequence[str] = ()
    stores_version: bool = True
    text_type: str = "TEXT"
    connections: int = 16

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        updates_df = last_per_key(df, self.keys, [self.version])
        if not self.stores_version:
            updates_df = updates_df.drop(self.version)
        staging_table = f"staging_{uuid.uuid4().hex}"
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.properties,
        }
        try:
            updates_df.write.jdbc(self.url, staging_table, properties=options)
            self.execute(*self._apply_statements(staging_table, updates_df.schema))
        finally:
            with suppress(Py4JJavaError):
                self.execute(f"DROP TABLE {staging_table}")

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        java = self.spark._jvm.java
        if "driver" in self.properties:
            driver_registry = (
                self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            driver_registry.register(self.properties["driver"])
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _apply_statements(self, staging_table: str, schema: StructType) -> list[str]:
        def build_key_condition(key: str) -> str:
            source_col = f's."{key}"'
            target_col = f't."{key}"'
            both_null = (
                f" OR ({source_col} IS NULL AND {target_col} IS NULL)"
                if key in self.nullable_keys
                else ""
            )
            return f"({source_col} = {target_col}{both_null})"

        def cast_if_text(name: str) -> str:
            is_text = isinstance(schema[name].dataType, StringType)
            return (
                f'CAST("{name}" AS {self.text_type}) AS "{name}"'
                if is_text
                else f'"{name}"'
            )

        quoted_names = [f'"{name}"' for name in schema.names]
        dedup_table = f"{staging_table}_unique"
        column_list = ", ".join(quoted_names)
        target_version = f't."{self.version}"'
        version_condition = (
            f' AND ({target_version} IS NULL OR {target_version} <= s."{self.version}")'
            if self.stores_version
            else ""
        )
        set_clause = ", ".join(
            f'"{name}" = s."{name}"' for name in schema.names if name not in self.keys
        )
        return [
            f"CREATE TABLE {dedup_table} AS SELECT {column_list} FROM {self.name} WITH NO DATA",
            # Deduplicate, because a retried task may have staged its rows twice.
            f"INSERT INTO {dedup_table} SELECT DISTINCT {', '.join(map(cast_if_text, schema.names))} FROM {staging_table}",
            f"MERGE INTO {self.name} t USING {dedup_table} s ON {' AND '.join(map(build_key_condition, self.keys))} "
            + (
                f"WHEN MATCHED{version_condition} THEN UPDATE SET {set_clause} "
                if set_clause
                else ""
            )
            + f"WHEN NOT MATCHED THEN INSERT ({column_list}) VALUES ({', '.join(f's.{name}' for name in quoted_names)})",
            f"DROP TABLE {dedup_table}",
        ]
