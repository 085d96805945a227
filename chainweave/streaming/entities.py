"""Streaming upkeep of the typed entity tables and the address table.

Blocks, transactions and blobs are typed as they land and appended; no state is
kept for them, so payloads are stored once, in the tables.  Copies are merged by
the batch builders of ``operators.entities`` when a table is read, which gives
the batch tables over everything landed so far, whatever the batch boundaries,
arrival order or restarts.  ``compact`` keeps the cost of reading near the size
of the table.  The address table is a streaming aggregation with one small row
of state per address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave import schemas
from chainweave.functions import quantities as q
from chainweave.operators import addresses as A
from chainweave.operators import entities as E
from chainweave.operators import ledgers as Lg
from chainweave.operators import topics as Tp
from chainweave.streaming.common import (
    batch_sink,
    current_rows,
    distinct_copies,
    landing_stream,
    run_available,
    snapshot,
    written_rows,
)

BLOCKS = "blocks"
TRANSACTIONS = "transactions"
BLOBS = "blobs"
SLOTS = "requested_slots"
ADDRESSES = "addresses"


# The landing time of each appended table's copies, by which they are merged.
LANDED = {BLOCKS: "row_fetched_at", TRANSACTIONS: "fetched_at", BLOBS: "fetched_at", SLOTS: None}


def _writer(df: DataFrame, out_dir: str, table: str, checkpoint_dir: str, mode: str = "append"):
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(batch_sink(out_dir, table))
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{table}")
        .queryName(f"{mode}_{table}")
    )


def compact(spark: SparkSession, out_dir: str, table: str) -> int | None:
    """Write the distinct copies of an appended table once more, for later reads to start from."""
    return snapshot(spark, out_dir, table, lambda *where: distinct_copies(*where, landed=LANDED[table]))


# --- blocks and transactions ---------------------------------------------------


def block_writers(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None):
    """Two queries over landed block responses: the typed blocks and their typed transactions."""
    raw = landing_stream(spark, landing_dir, schemas.NODE_BLOCKS, max_files_per_trigger)
    return [
        _writer(E.normalize_blocks(raw), out_dir, BLOCKS, checkpoint_dir),
        _writer(E.landed_transactions(raw), out_dir, TRANSACTIONS, checkpoint_dir),
    ]


def run_block_streams(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    run_available(*block_writers(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger))


def current_blocks(spark: SparkSession, out_dir: str) -> DataFrame:
    return E.merge_blocks(written_rows(spark, out_dir, BLOCKS))


def current_transactions(spark: SparkSession, out_dir: str) -> DataFrame:
    return E.merge_transactions(written_rows(spark, out_dir, TRANSACTIONS))


# --- blob sidecars and the slot ledger ---------------------------------------------


def blob_writers(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None):
    raw = landing_stream(spark, landing_dir, schemas.BEACON_SIDECARS, max_files_per_trigger)
    return [
        _writer(E.normalize_blob_rows(raw), out_dir, BLOBS, checkpoint_dir),
        _writer(E.normalize_slots(raw), out_dir, SLOTS, checkpoint_dir),
    ]


def run_blob_streams(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    run_available(*blob_writers(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger))


def current_blobs(spark: SparkSession, out_dir: str) -> DataFrame:
    return E.merge_blobs(written_rows(spark, out_dir, BLOBS))


def current_slot_sync(spark: SparkSession, out_dir: str) -> DataFrame:
    """The slot ledger from the requested slots and the blobs stored so far."""
    slots = E.merge_slots(written_rows(spark, out_dir, SLOTS))
    return Lg.slot_sync_status(slots, current_blobs(spark, out_dir))


# --- address state from the message log -------------------------------------------


def message_fold_input(messages: DataFrame) -> DataFrame:
    """Address observations carried by accepted Transaction, Receipt and Address
    messages, in the shape ``addresses.fold_addresses`` takes.

    Redelivered copies carry the same payload, and the fold (maximum, logical
    or, newest state) gives the same row however often a copy repeats, so the
    stream needs no separate deduplication state.
    """
    accepted = Tp.classify_messages(messages).where("valid")
    tx = F.from_json("value", schemas.RAW_TRANSACTION)
    transactions = accepted.where(F.col("topic") == schemas.TOPIC_TRANSACTION).select(tx.alias("t")).select(
        F.lower("t.hash").alias("tx_hash"),
        F.lower("t.from").alias("from_address"),
        F.lower("t.to").alias("to_address"),
        q.quantity_bigint("t.blockNumber").alias("block_number"),
        q.quantity_bigint("t.transactionIndex").alias("tx_index"),
        q.quantity_bigint("t.nonce").alias("nonce"),
    )
    receipts = E.normalize_receipt_rows(
        accepted.where(F.col("topic") == schemas.TOPIC_RECEIPT)
        .select(F.from_json("value", schemas.RAW_RECEIPT_MESSAGE).alias("r"), F.col("ingest_ts").alias("fetched_at"))
        .select("r.*", "fetched_at")
    )
    states = E.normalize_account_states(
        accepted.where(F.col("topic") == schemas.TOPIC_ADDRESS)
        .select(F.from_json("value", schemas.RAW_ACCOUNT_STATE_MESSAGE).alias("a"), F.col("ingest_ts").alias("fetched_at"))
        .select("a.*", "fetched_at")
    ).where("valid_address AND block_number IS NOT NULL")
    return A.address_fold_input(A.address_observations(transactions), A.contract_creations(receipts), states)


STREAM_ADDRESS_COLUMNS = ["address", "nonce", "is_contract", "last_seen", "balance", "tx_count", "balance_block"]


def address_writer(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None):
    """One update-mode aggregation keeping the address table current."""
    messages = landing_stream(spark, landing_dir, schemas.TOPIC_MESSAGES, max_files_per_trigger)
    return _writer(A.fold_addresses(message_fold_input(messages)), out_dir, ADDRESSES, checkpoint_dir, "update")


def run_address_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    run_available(address_writer(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger))


def current_addresses(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_rows(spark, out_dir, ADDRESSES, ["address"])
