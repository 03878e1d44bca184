"""Intermediate tables of one job, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import scratch_dir


class Stages:
    """Writes intermediate results as Parquet under ``spark.checkpoint.dir``.

    Reading a written table cuts the lineage, survives lost executors and gives
    the optimizer true sizes for choosing joins.  ``drop`` removes a table that
    this object wrote and that no later step reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_dir(spark, name)
        self._written: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(conf).delete(path, True)
