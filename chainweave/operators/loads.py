"""Idempotent loads into Parquet tables.

Parquet has no MERGE or DELETE, so a load appends only the rows whose key the
table does not hold yet (an anti-join against the table's key columns), and a
delete writes the surviving rows to a new location.  Loading the same batch
twice therefore appends nothing the second time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORIGIN_EXISTING = "existing"
ORIGIN_LOADED = "loaded"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet", partition_by=None) -> None:
    """Write ``df`` to ``path``; by default the path must be new, so nothing is ever replaced."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_tables(tables: dict[str, DataFrame], mode: str = "errorifexists", max_parallel: int = 8) -> None:
    """Write several independent tables (path -> frame) as concurrent Spark jobs.

    Each write is its own job; submitting them from separate threads lets the
    scheduler run their stages side by side instead of one after another.
    """
    if len(tables) <= 1:
        for path, df in tables.items():
            write_table(df, path, mode=mode)
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tables))) as pool:
        futures = [pool.submit(write_table, df, path, mode) for path, df in tables.items()]
        for f in futures:
            f.result()


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table whose rows are marked as existing."""
    write_table(df.withColumn("origin", F.lit(ORIGIN_EXISTING)), path)
    return df.sparkSession.read.parquet(path)


def new_rows(table: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key ``table`` does not hold; NULL keys never match."""
    return batch.join(table.select(*keys), keys, "left_anti")


def append_new_keys(spark: SparkSession, path: str, batch: DataFrame, keys: list[str]) -> int:
    """Append the rows of ``batch`` with keys the table at ``path`` lacks; return how many."""
    table = spark.read.parquet(path)
    fresh = new_rows(table, batch, keys).withColumn("origin", F.lit(ORIGIN_LOADED))
    fresh = fresh.select(*table.columns)
    staged = fresh.cache()
    try:
        n = staged.count()
        if n:
            write_table(staged, path, mode="append")
    finally:
        staged.unpersist()
    return n


def delete_by_key(spark: SparkSession, table: DataFrame, column: str, keys: DataFrame, target: str, deleted_path: str):
    """Write ``table`` without the rows whose ``column`` is one of ``keys``.

    Returns the deleted rows (read back from ``deleted_path``) and their count.
    """
    k = keys.select(F.col(keys.columns[0]).alias(column)).where(F.col(column).isNotNull()).distinct()
    write_table(table.join(k, column, "left_semi"), deleted_path)
    write_table(table.join(k, column, "left_anti"), target)
    deleted = spark.read.parquet(deleted_path)
    return deleted, deleted.count()
