"""Publication targets: where loaded datasets land and how their rows are counted back.

A target replaces a table with a dataset and counts the rows it then holds.
``JdbcTarget`` writes to a relational database; ``CatalogTarget`` writes
managed Parquet tables registered in the Spark catalog at a shared location,
for clusters whose consumers read tables through Spark or a metastore.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pesolens.sources import jdbc


class Target:
    def replace(self, df: DataFrame, table: str) -> None:
        raise NotImplementedError

    def count(self, spark: SparkSession, table: str) -> int:
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError


@dataclass
class JdbcTarget(Target):
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = jdbc.DEFAULT_BATCH_SIZE

    def replace(self, df: DataFrame, table: str) -> None:
        jdbc.replace_table(df, self.url, table, self.properties, self.batch_size)

    def count(self, spark: SparkSession, table: str) -> int:
        return jdbc.count_rows(spark, self.url, table, self.properties)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return jdbc.read_table(spark, self.url, table, self.properties)


@dataclass
class CatalogTarget(Target):
    """Tables in the Spark catalog, stored as Parquet under ``location/<table>``."""

    location: str
    database: str | None = None

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database else table

    def replace(self, df: DataFrame, table: str) -> None:
        path = f"{self.location.rstrip('/')}/{table}"
        df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(self._name(table))

    def count(self, spark: SparkSession, table: str) -> int:
        spark.catalog.refreshTable(self._name(table))
        return spark.table(self._name(table)).count()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        spark.catalog.refreshTable(self._name(table))
        return spark.table(self._name(table))
