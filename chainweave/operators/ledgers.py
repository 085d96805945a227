"""Completeness ledgers: what was loaded, what is missing, what to fetch again.

Ledgers are derived from stored counts rather than from progress flags set
while publishing, so a ledger row can always be recomputed after a retry.
Ranges of block numbers are compared with ``spark.range`` and anti-joins; gaps
are found per block-number bucket and stitched across bucket edges, so no
window ever spans the whole chain in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainweave.operators.common import scalar_row

BLOB_RETENTION_SLOTS = 131072  # slots of blob sidecars a beacon node keeps before the head

DATA_BLOCK = "block"
DATA_TRANSACTION = "transaction"
DATA_RECEIPT = "receipt"
DATA_BLOB = "blob"


def block_sync_status(blocks: DataFrame, transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """One ledger row per block number.

    Per block hash, transactions (receipts) are processed when the stored rows
    carrying that hash number ``tx_count``.  Sibling blocks at one number keep
    the processed one, else the lowest hash.
    """
    tx_counts = transactions.groupBy("block_hash").agg(F.count(F.lit(1)).alias("stored_txs"))
    receipt_counts = receipts.groupBy("block_hash").agg(F.count(F.lit(1)).alias("stored_receipts"))
    per_hash = (
        blocks.select("block_hash", "block_number", "tx_count")
        .join(tx_counts, "block_hash", "left")
        .join(receipt_counts, "block_hash", "left")
        .select(
            "block_number",
            "block_hash",
            "tx_count",
            (F.coalesce("stored_txs", F.lit(0)) == F.col("tx_count")).alias("transactions_processed"),
            (F.coalesce("stored_receipts", F.lit(0)) == F.col("tx_count")).alias("receipts_processed"),
        )
        .withColumn("processed", F.col("transactions_processed") & F.col("receipts_processed"))
    )
    chosen = per_hash.where(F.col("block_number").isNotNull()).groupBy("block_number").agg(
        F.min(
            F.struct(
                (~F.col("processed")).alias("not_processed"),
                "block_hash",
                "tx_count",
                "transactions_processed",
                "receipts_processed",
                "processed",
            )
        ).alias("c")
    )
    return chosen.select(
        "block_number",
        F.col("c.block_hash").alias("block_hash"),
        F.col("c.tx_count").alias("tx_count"),
        F.lit(True).alias("retrieved"),
        F.col("c.transactions_processed").alias("transactions_processed"),
        F.col("c.receipts_processed").alias("receipts_processed"),
        F.col("c.processed").alias("processed"),
    )


def block_sync_patch(
    ledger: DataFrame, blocks: DataFrame, transactions: DataFrame, receipts: DataFrame, affected: DataFrame
) -> DataFrame:
    """Recompute the ledger rows of ``affected`` block numbers from stored counts.

    Only the transactions and receipts of those blocks are counted.  Other rows
    are kept as they are.  ``patched`` marks the recomputed rows.
    """
    numbers = affected.select(F.col(affected.columns[0]).alias("block_number")).distinct()
    retried = blocks.join(numbers, "block_number", "left_semi")
    hashes = retried.select("block_hash")
    fresh = block_sync_status(
        retried, transactions.join(hashes, "block_hash", "left_semi"), receipts.join(hashes, "block_hash", "left_semi")
    ).withColumn("patched", F.lit(True))
    kept = ledger.join(fresh.select("block_number"), "block_number", "left_anti").withColumn(
        "patched", F.lit(False)
    )
    return kept.unionByName(fresh)


def slot_sync_status(requested: DataFrame, blobs: DataFrame) -> DataFrame:
    """One row per requested slot: listed blob count, stored blobs and flags."""
    stored = blobs.groupBy("slot").agg(F.countDistinct("blob_index").alias("stored_blobs"))
    return requested.join(stored, "slot", "left").select(
        "slot",
        F.col("blob_count").cast("bigint").alias("blob_count"),
        F.coalesce("stored_blobs", F.lit(0)).cast("bigint").alias("stored_blobs"),
        F.lit(True).alias("retrieved"),
        (F.coalesce("stored_blobs", F.lit(0)) == F.col("blob_count")).alias("blobs_processed"),
        (F.coalesce("stored_blobs", F.lit(0)) == F.col("blob_count")).alias("processed"),
    )


def number_bounds(blocks: DataFrame):
    row = scalar_row(blocks, F.min("block_number").alias("lo"), F.max("block_number").alias("hi"))
    return row["lo"], row["hi"]


def number_range(spark: SparkSession, lo: int | None, hi: int | None) -> DataFrame:
    """Every block number from ``lo`` to ``hi`` inclusive (empty when unknown)."""
    if lo is None or hi is None or hi < lo:
        return spark.range(0).select(F.col("id").alias("block_number"))
    return spark.range(lo, hi + 1).select(F.col("id").alias("block_number"))


def retry_ledger(spark: SparkSession, blocks: DataFrame, transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Blocks missing inside the loaded range and transactions without a receipt."""
    lo, hi = number_bounds(blocks)
    present = blocks.select("block_number").where(F.col("block_number").isNotNull())
    missing_blocks = number_range(spark, lo, hi).join(present, "block_number", "left_anti").select(
        F.lit(DATA_BLOCK).alias("data_type"),
        F.col("block_number").alias("block_or_slot"),
        F.lit("").alias("record_id"),
    )
    missing_receipts = transactions.join(receipts.select("tx_hash"), "tx_hash", "left_anti").select(
        F.lit(DATA_RECEIPT).alias("data_type"),
        F.col("block_number").alias("block_or_slot"),
        F.col("tx_hash").alias("record_id"),
    )
    return missing_blocks.unionByName(missing_receipts).distinct()


def block_gaps(blocks: DataFrame, bucket_blocks: int = 100_000) -> DataFrame:
    """Maximal runs of absent block numbers strictly between the lowest and highest present.

    Gaps inside a bucket come from ``lag`` over the bucket; gaps across bucket
    edges come from the (small) table of per-bucket minimum and maximum.
    """
    numbers = (
        blocks.select("block_number")
        .where(F.col("block_number").isNotNull())
        .distinct()
        .withColumn("bucket", F.floor(F.col("block_number") / bucket_blocks))
    )
    in_bucket = Window.partitionBy("bucket").orderBy("block_number")
    inner = (
        numbers.select("block_number", F.lag("block_number").over(in_bucket).alias("prev"))
        .where(F.col("block_number") - F.col("prev") > 1)
        .select((F.col("prev") + 1).alias("gap_start"), (F.col("block_number") - 1).alias("gap_end"))
    )
    edges = numbers.groupBy("bucket").agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi"))
    across_w = Window.orderBy("bucket")
    across = (
        edges.select("lo", F.lag("hi").over(across_w).alias("prev_hi"))
        .where(F.col("lo") - F.col("prev_hi") > 1)
        .select((F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across).select(
        "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("gap_size")
    )


def pending_blocks(spark: SparkSession, ledger: DataFrame, cursor: int | None, head: int | None) -> DataFrame:
    """Numbers from cursor to head (inclusive) without a processed ledger row."""
    done = ledger.where(F.col("processed")).select("block_number")
    return number_range(spark, cursor, head).join(done, "block_number", "left_anti")


def pending_slots(spark: SparkSession, slot_ledger: DataFrame, head: int | None, retention: int = BLOB_RETENTION_SLOTS) -> DataFrame:
    """Slots in the retention window before the head without a processed ledger row."""
    if head is None:
        return spark.range(0).select(F.col("id").alias("slot"))
    start = max(0, head - retention)
    done = slot_ledger.where(F.col("processed")).select("slot")
    return spark.range(start, head + 1).select(F.col("id").alias("slot")).join(done, "slot", "left_anti")


def distinct_retries(retries: DataFrame) -> DataFrame:
    return retries.groupBy("data_type", "block_or_slot", "record_id").agg(
        F.count("entry_id").alias("entry_ids")
    )


def replay_retries(retries: DataFrame, blocks: DataFrame, transactions: DataFrame, receipts: DataFrame, blobs: DataFrame) -> DataFrame:
    """Which retry entries the landed data now satisfies, and which remain.

    Blocks, transactions, receipts and blobs are checked independently, so the
    order in which types are replayed does not change the result.
    """
    entries = distinct_retries(retries).withColumn("record_key", F.lower("record_id"))
    block_hits = (
        entries.where(F.col("data_type") == DATA_BLOCK)
        .join(
            blocks.select(F.col("block_number").alias("block_or_slot")).distinct(), "block_or_slot", "left_semi"
        )
    )

    def hits(data_type: str, stored: DataFrame) -> DataFrame:
        # Entries are few next to what is stored, so stored hashes are first cut down to those that entries name.
        named = retries.where(F.col("data_type") == data_type).select(F.lower("record_id").alias("record_key"))
        found = stored.select(F.col("tx_hash").alias("record_key")).join(named, "record_key", "left_semi")
        return entries.where(F.col("data_type") == data_type).join(found, "record_key", "left_semi")

    tx_hits, receipt_hits = hits(DATA_TRANSACTION, transactions), hits(DATA_RECEIPT, receipts)
    blob_entries = entries.where(F.col("data_type") == DATA_BLOB).withColumn(
        "blob_index", F.col("record_id").try_cast("bigint")
    )
    blob_hits = blob_entries.join(
        blobs.select(F.col("slot").alias("block_or_slot"), "blob_index"), ["block_or_slot", "blob_index"], "left_semi"
    ).drop("blob_index")
    keys = ["data_type", "block_or_slot", "record_id"]
    satisfied = (
        block_hits.unionByName(tx_hits).unionByName(receipt_hits).unionByName(blob_hits)
        .select(*keys, F.lit(True).alias("satisfied"))
    )
    return entries.join(satisfied, keys, "left").select(
        *keys, "entry_ids", F.col("satisfied").isNull().alias("remaining")
    )


def replay_blob_retries(retries: DataFrame, blobs: DataFrame) -> DataFrame:
    """Blob retry entries with the landed blob of that slot and index, if any."""
    wanted = (
        retries.where(F.col("data_type") == DATA_BLOB)
        .select(F.col("block_or_slot").alias("slot"), F.col("record_id").try_cast("bigint").alias("blob_index"))
        .distinct()
    )
    found = blobs.select("slot", "blob_index", "kzg_commitment", F.lit(True).alias("landed"))
    return wanted.join(found, ["slot", "blob_index"], "left").select(
        "slot",
        "blob_index",
        F.col("landed").isNotNull().alias("found"),
        "kzg_commitment",
    )


def completeness_report(
    blocks: DataFrame, ledger: DataFrame, replayed: DataFrame, bucket_blocks: int = 1000
) -> DataFrame:
    """Per bucket of block numbers: present, missing, incomplete, retries remaining."""
    lo, hi = number_bounds(blocks)
    spark = blocks.sparkSession
    if lo is None:
        return spark.createDataFrame(
            [], "bucket bigint, blocks_present bigint, blocks_missing bigint, incomplete bigint, retries_remaining bigint"
        )
    first, last = lo // bucket_blocks, hi // bucket_blocks
    buckets = spark.range(first, last + 1).select(F.col("id").alias("bucket")).withColumn(
        "span",
        F.least(F.lit(hi), (F.col("bucket") + 1) * bucket_blocks - 1)
        - F.greatest(F.lit(lo), F.col("bucket") * bucket_blocks)
        + 1,
    )

    def by_bucket(df: DataFrame, column: str, name: str) -> DataFrame:
        # Rows count in their bucket; the left joins below keep only the buckets of the range.
        return df.groupBy(F.floor(F.col(column) / bucket_blocks).alias("bucket")).agg(F.count(F.lit(1)).alias(name))

    present = by_bucket(blocks.select("block_number").distinct(), "block_number", "blocks_present")
    incomplete = by_bucket(ledger.where(~F.col("processed")), "block_number", "incomplete")
    remaining = by_bucket(
        replayed.where(F.col("remaining") & (F.col("data_type") != DATA_BLOB)), "block_or_slot", "retries_remaining"
    )
    joined = buckets.join(present, "bucket", "left").join(incomplete, "bucket", "left").join(remaining, "bucket", "left")
    return joined.select(
        F.col("bucket").cast("bigint").alias("bucket"),
        F.coalesce("blocks_present", F.lit(0)).cast("bigint").alias("blocks_present"),
        (F.col("span") - F.coalesce("blocks_present", F.lit(0))).cast("bigint").alias("blocks_missing"),
        F.coalesce("incomplete", F.lit(0)).cast("bigint").alias("incomplete"),
        F.coalesce("retries_remaining", F.lit(0)).cast("bigint").alias("retries_remaining"),
    )


def sibling_blocks(blocks: DataFrame, landed_transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Block numbers that landed under more than one hash (a reorganization seen while loading).

    Per such number: the sibling hashes in order, how many transactions were
    landed under two or more of them, and the hash the block ledger keeps.  The
    sibling lists are grouped per number, so each group holds a handful of hashes.
    """
    numbered = blocks.where(F.col("block_number").isNotNull()).select("block_hash", "block_number")
    siblings = numbered.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("sibling_count"), F.sort_array(F.collect_list("block_hash")).alias("block_hashes")
    ).where(F.col("sibling_count") > 1)
    placements = landed_transactions.select("tx_hash", "block_hash").where(F.col("tx_hash").isNotNull()).distinct()
    shared = (
        placements.join(numbered, "block_hash")
        .groupBy("block_number", "tx_hash")
        .agg(F.count(F.lit(1)).alias("homes"))
        .where(F.col("homes") > 1)
        .groupBy("block_number")
        .agg(F.count(F.lit(1)).alias("shared_transactions"))
    )
    return (
        siblings.join(shared, "block_number", "left")
        .join(ledger.select("block_number", F.col("block_hash").alias("kept_hash")), "block_number", "left")
        .select(
            "block_number",
            F.col("sibling_count").cast("bigint").alias("sibling_count"),
            "block_hashes",
            F.coalesce("shared_transactions", F.lit(0)).cast("bigint").alias("shared_transactions"),
            "kept_hash",
        )
    )


def reorg_replacements(blocks: DataFrame, landed_transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """The transactions of dropped sibling blocks that the kept block at their number lacks.

    Their receipts came from the dropped block and have to be fetched again.
    """
    kept = ledger.select("block_number", F.col("block_hash").alias("kept_hash"))
    numbered = blocks.where(F.col("block_number").isNotNull()).select("block_hash", "block_number").join(kept, "block_number")
    # Numbers with one block only have no dropped one, so just the siblings' transactions are compared.
    dropped = numbered.where(F.col("block_hash") != F.col("kept_hash"))
    listed = landed_transactions.select("tx_hash", "block_hash").where(F.col("tx_hash").isNotNull()).distinct()
    lost = dropped.join(listed, "block_hash").withColumnRenamed("block_hash", "dropped_hash")
    held = listed.join(dropped.select(F.col("kept_hash").alias("block_hash")).distinct(), "block_hash", "left_semi")
    return lost.join(held.withColumnRenamed("block_hash", "kept_hash"), ["kept_hash", "tx_hash"], "left_anti").select(
        "block_number", "kept_hash", "dropped_hash", "tx_hash"
    )
