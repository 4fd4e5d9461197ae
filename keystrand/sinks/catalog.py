"""Sink tables registered in the Spark catalog so that SQL can query them by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keystrand.workspace import Folder


@dataclass(frozen=True)
class CatalogTable:
    """Appends to a catalog table. Columns are matched by name, and incompatible values fail the write.

    Writes are not idempotent: a retried batch is appended again. Use ``AppendTable`` for exactly-once streaming.
    """

    spark: SparkSession
    name: str

    @classmethod
    def declare(
        cls, spark: SparkSession, name: str, schema: str, location: str
    ) -> "CatalogTable":
        """Create the Parquet table ``name`` at ``location`` if it is not already in the catalog."""
        if not spark.catalog.tableExists(name):
            Folder(spark, location).create()
            spark.catalog.createTable(
                name, path=location, source="parquet", schema=StructType.fromDDL(schema)
            )
        return cls(spark, name)

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        df.select(*self.read().columns).write.insertInto(self.name)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)
