"""Checks that landed blocks, transactions, receipts, logs and blobs agree with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CHECKS = ["parent", "gas", "logs", "receipt", "nonce", "price", "blobs"]
#: Unix time of slot 0, and the seconds that a slot takes.
GENESIS_TIME, SLOT_SECONDS = 1606824023, 12
GAS_PER_BLOB = 131072


def slot_of(timestamp: str) -> Column:
    """The slot of a block by its time."""
    return F.floor((F.col(timestamp) - GENESIS_TIME) / SLOT_SECONDS)


def _judged(check: str, rows: DataFrame, record: str, failed: Column, found: Column, expected: Column) -> DataFrame:
    """One row per judged record; only failures name theirs, so passing rows take next to no space."""

    def of_failures(value: Column, name: str) -> Column:
        return F.when(failed, value.cast("string")).alias(name)

    return rows.select(
        F.lit(check).alias("check_name"),
        failed.alias("failed"),
        of_failures(F.col(record), "record_id"),
        of_failures(found, "found"),
        of_failures(expected, "expected"),
    )


def _parents(blocks: DataFrame) -> DataFrame:
    below = blocks.select((F.col("block_number") + 1).alias("block_number")).distinct()
    named = blocks.select(F.col("block_hash").alias("parent_hash"), F.col("block_number").alias("parent_number"))
    rows = blocks.where("parent_hash IS NOT NULL").join(below, "block_number", "left_semi").join(named, "parent_hash", "left")
    right = F.col("parent_number").eqNullSafe(F.col("block_number") - 1)
    return _judged("parent", rows, "block_hash", ~right, F.col("parent_number"), F.col("block_number") - 1)


def _full_blocks(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Blocks of whose transactions all receipts have landed, with the gas that those used."""
    used = receipts.groupBy("block_hash").agg(
        F.count(F.lit(1)).alias("receipts"), F.count("gas_used").alias("known"), F.sum("gas_used").alias("receipt_gas")
    )
    full = blocks.join(used, "block_hash", "left").where(F.coalesce("receipts", F.lit(0)) == F.col("tx_count"))
    return full.select(
        "block_hash", "gas_used", F.when(F.coalesce("receipts", F.lit(0)) == F.coalesce("known", F.lit(0)), F.coalesce("receipt_gas", F.lit(0))).alias("receipt_gas")
    )


def _log_indexes(full: DataFrame, logs: DataFrame) -> DataFrame:
    indexes = logs.groupBy("block_hash").agg(
        F.countDistinct("log_index").alias("logs"),
        F.min("log_index").alias("first"),
        F.max("log_index").alias("last"),
        F.bool_or(F.col("log_index").isNull()).alias("unknown"),
    )
    rows = full.join(indexes, "block_hash", "left").where(~F.coalesce("unknown", F.lit(False)))
    gaps = F.coalesce((F.col("first") != 0) | (F.col("last") != F.col("logs") - 1), F.lit(False))
    return _judged("logs", rows, "block_hash", gaps, F.concat_ws("-", "first", "last"), F.concat(F.lit("0-"), F.col("logs") - 1))


def _same_parties(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    fields = ["from_address", "to_address", "tx_index"]

    def parties(table: DataFrame, name: str) -> DataFrame:
        return table.dropna(subset=["from_address", "tx_index"]).select("tx_hash", "block_hash", F.struct(*fields).alias(name))

    rows = parties(receipts, "named").join(parties(transactions, "sent"), ["tx_hash", "block_hash"])
    return _judged("receipt", rows, "tx_hash", ~F.col("named").eqNullSafe(F.col("sent")), F.to_json("named"), F.to_json("sent"))


def _nonces(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    rows = transactions.dropna(subset=["from_address", "nonce"]).join(receipts.select("tx_hash"), "tx_hash", "left_semi")
    rows = rows.withColumn("users", F.count(F.lit(1)).over(Window.partitionBy("from_address", "nonce")))
    return _judged("nonce", rows, "tx_hash", F.col("users") > 1, F.col("users"), F.lit(1))


def audited_records(blocks: DataFrame, transactions: DataFrame, receipts: DataFrame, logs: DataFrame, slots: DataFrame) -> DataFrame:
    """One row per check and record judged by it: check_name, failed and, of failures, record_id, found and expected.

    A record that lacks a value its check needs isn't judged.

    - parent: a block's parent is a block one number lower, if any of those landed.
    - gas: the gas of a block is that of its receipts, if they all landed.
    - logs: so do its log indexes run from 0 without gaps.
    - receipt: sender, recipient and place are those of the transaction in the same block.
    - nonce: no sender used a nonce twice.
    - price: the gas price covers the block's base fee.
    - blobs: the blob gas of a block fits the number of blobs in its slot.
    """
    full = _full_blocks(blocks, receipts)
    gas = full.dropna(subset=["gas_used", "receipt_gas"])
    priced = receipts.select("tx_hash", "block_hash", "effective_gas_price").join(blocks.select("block_hash", "base_fee_per_gas"), "block_hash")
    priced = priced.dropna(subset=["effective_gas_price", "base_fee_per_gas"])
    in_slot = blocks.select("block_hash", "blob_gas_used", slot_of("block_timestamp").alias("slot")).join(slots.select("slot", "blob_count"), "slot")
    in_slot = in_slot.dropna(subset=["blob_gas_used", "blob_count"])
    blob_gas = F.col("blob_count") * GAS_PER_BLOB
    price, base_fee = F.col("effective_gas_price"), F.col("base_fee_per_gas")
    return reduce(
        DataFrame.unionByName,
        [
            _parents(blocks),
            _judged("gas", gas, "block_hash", F.col("gas_used") != F.col("receipt_gas"), F.col("gas_used"), F.col("receipt_gas")),
            _log_indexes(full, logs),
            _same_parties(transactions, receipts),
            _nonces(transactions, receipts),
            _judged("price", priced, "tx_hash", price < base_fee, price, base_fee),
            _judged("blobs", in_slot, "block_hash", F.col("blob_gas_used") != blob_gas, F.col("blob_gas_used"), blob_gas),
        ],
    )


def audit_report(records: DataFrame) -> DataFrame:
    """Per check how many records it judged and how many failed; also for checks that judged none."""
    names = records.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, CHECKS))).alias("check_name"))
    counts = records.groupBy("check_name").agg(F.count(F.lit(1)).alias("checked"), F.count_if("failed").alias("failed"))
    return names.join(counts, "check_name", "left").fillna(0, ["checked", "failed"])
