"""Reading the stored tables of a deployment from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """A database table, read in parallel when partition bounds are given.

    Without bounds Spark reads the whole table through one connection, which
    does not scale; pass a numeric column and its range for parallel scans.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()
