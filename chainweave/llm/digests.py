"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainweave.llm.tables import Workspace, read_table
from chainweave.session import shared_dir

SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.encode(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " "), "UTF-8"), 256)


class DigestIndex:
    """One row per distinct text seen so far: its digest and the doc_id that stays.

    The index is a table in the shared folder, bucketed and sorted by digest.  New documents are
    matched with it by a sort-merge join that reads the index without a
    shuffle, and what it lacks is appended, so a run costs its own documents and
    one pass over the index.  The first run to bring a text owns it for good.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int | None = None):
        self.spark, self.table = spark, table
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add(self, docs: DataFrame) -> DataFrame:
        """Append new texts; per row of ``docs``: doc_id, text_sha256, keep_id, group_size, kept.

        ``keep_id`` is the smallest doc_id of the equal texts of the first run
        that had the text, null only if all of them lack one.  ``group_size``
        counts the equal rows of this run.  ``kept`` holds for one row of a
        group, and for none if an earlier run had the text; of rows that repeat
        the kept doc_id any one stays.
        """
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("text_sha256"))
        rows = Workspace(self.spark, "text_digests").keep(rows)
        groups = rows.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size"))
        batch = uuid.uuid4().hex
        new = groups
        if self.spark.catalog.tableExists(self.table):
            new = groups.join(self.spark.table(self.table).hint("merge"), "text_sha256", "left_anti")
        (
            new.select("text_sha256", F.col("first_id").alias("keep_id"), F.lit(batch).alias("batch"))
            .repartition(self.buckets, "text_sha256")
            .write.bucketBy(self.buckets, "text_sha256")
            .sortBy("text_sha256")
            .option("path", f"{shared_dir(self.spark)}/{self.table}")
            .mode("append")
            .saveAsTable(self.table)
        )
        known = groups.join(self.spark.table(self.table).hint("merge"), "text_sha256")
        same = Window.partitionBy("text_sha256", "doc_id").orderBy("text_sha256")
        first = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(same) == 1)
        return rows.join(known, "text_sha256").select(
            "doc_id", "text_sha256", "keep_id", "group_size", (first & (F.col("batch") == batch)).alias("kept")
        )


def _fresh_index(spark: SparkSession) -> DigestIndex:
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}")


def distinct_documents(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """The documents whose text the index (a new one by default) has not seen, one per text, with all their columns."""
    index = index or _fresh_index(docs.sparkSession)
    kept = index.add(docs).filter("kept").select(F.col("text_sha256").alias("kept_sha256"), F.col("doc_id").alias("kept_id"))
    # The row travels as one column, so none of its names can clash.
    rows = docs.select(F.struct("*").alias("row"), text_digest(F.col("text")).alias("row_sha256"))
    match = (F.col("row_sha256") == F.col("kept_sha256")) & F.col("row.doc_id").cast("long").eqNullSafe(F.col("kept_id"))
    return rows.join(kept, match, "left_semi").dropDuplicates(["row_sha256"]).select("row.*")


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all equal texts.

    The lower half of the doc_ids opens an index and the rest, with rows that
    lack one, is matched with it as new data, so the least doc_id owns a text.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    middle = docs.select(F.percentile_approx("doc_id", 0.5)).first()[0]
    early = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    index = _fresh_index(spark)
    rows = index.add(docs.filter(early)).unionByName(index.add(docs.filter(~early)))
    sizes = rows.groupBy("text_sha256", "keep_id").agg(F.count("*").alias("group_size")).drop("keep_id")
    return rows.drop("group_size").join(sizes, "text_sha256").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
