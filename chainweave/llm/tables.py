"""Reading input tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainweave.session import run_dir, ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; makes this package known to Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


class Workspace:
    """A new shared folder for the tables that one run writes and reads again.

    Written tables cut the lineage: a lost executor costs a re-read, not a
    recomputation of everything before.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)
        self.count = 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count:03d}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
