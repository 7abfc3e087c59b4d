"""Source databases: discover the tables and read each one whole, in parallel.

Two kinds of source are supported: a JDBC database (executors read it
directly, split on a numeric column) and a database of the Spark catalog
(for extracts already landed as tables).
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.sinks import write_counted


@dataclass
class JdbcSource:
    """A JDBC database; ``split_columns`` names a numeric column per table to split reads on."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    schema: str = "public"
    split_columns: dict[str, str] = field(default_factory=dict)
    partitions: int = 8

    def list_tables(self, spark: SparkSession) -> list[str]:
        query = ("SELECT table_name FROM information_schema.tables "
                 f"WHERE table_schema = '{self.schema}' AND table_type = 'BASE TABLE'")
        names = (spark.read.format("jdbc").option("url", self.url).options(**self.properties)
                 .option("query", query).load())
        return sorted(r[0] for r in names.collect())

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_jdbc_table(spark, self.url, f"{self.schema}.{table}", self.properties,
                               self.split_columns.get(table), self.partitions)


@dataclass
class CatalogSource:
    """A database of the Spark catalog."""

    database: str

    def list_tables(self, spark: SparkSession) -> list[str]:
        return sorted(t.name for t in spark.catalog.listTables(self.database) if not t.isTemporary)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(f"{self.database}.{table}")


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    split_column: str | None = None, partitions: int = 8) -> DataFrame:
    """Read a whole table; with ``split_column`` the read is split into ranges over executors."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.options(**(properties or {}))
    if split_column:
        bounds = (spark.read.format("jdbc").option("url", url).options(**(properties or {}))
                  .option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}")
                  .load().collect()[0])
        if bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", split_column)
                      .option("lowerBound", str(bounds["lo"])).option("upperBound", str(int(bounds["hi"]) + 1))
                      .option("numPartitions", str(partitions)))
    return reader.load()


def register_landed_tables(spark: SparkSession, database: str, paths: dict[str, str]) -> CatalogSource:
    """Expose landed Parquet extracts as tables of a catalog database."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, path in paths.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    return CatalogSource(database)


def snapshot_database(spark: SparkSession, source, target_dir: str) -> DataFrame:
    """Land every table of ``source`` unchanged under ``target_dir``.

    Returns one row per table: table_name, row_count (counted while writing)
    and column_count.
    """
    report = []
    for name in source.list_tables(spark):
        df = source.read(spark, name)
        rows = write_counted(df, posixpath.join(target_dir.rstrip("/"), name))
        report.append((name, rows, len(df.columns)))
    return spark.createDataFrame(report, "table_name string, row_count bigint, column_count int")
