"""Jobs: each takes a session and a data folder of landed tables and returns a DataFrame.

Jobs that maintain tables write them under a fresh run folder in the shared
output folder (see ``chainweave.session.shared_dir``) and return what they wrote,
read back, so the returned frame does not recompute the heavy merge.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave import schemas
from chainweave.operators import addresses as A
from chainweave.operators import audits as Au
from chainweave.operators import balances as B
from chainweave.operators import canonical as C
from chainweave.operators import entities as E
from chainweave.operators import ledgers as Lg
from chainweave.operators import loads as Ld
from chainweave.operators import lookups as Lk
from chainweave.operators import reports as R
from chainweave.operators import statements as St
from chainweave.operators import topics as Tp
from chainweave.operators import tracing as Tr
from chainweave.operators.common import midpoint_timestamp, scalar_row
from chainweave.plans import lookups as find
from chainweave.plans.chain import Chain
from chainweave.plans.store import Store, store_changes, store_report
from chainweave.session import run_dir, table_path
from chainweave.sources.landed import Landed, LandedWhere


def _write_and_read(spark: SparkSession, df: DataFrame, folder: str, name: str, partition_by=None) -> DataFrame:
    path = table_path(folder, name)
    Ld.write_table(df, path, partition_by=partition_by)
    return spark.read.parquet(path)


# --- entity ingestion ------------------------------------------------------------

INGEST_BLOCK_COLUMNS = [
    "block_hash", "block_number", "parent_hash", "block_timestamp", "miner", "gas_limit", "gas_used",
    "base_fee_per_gas", "blob_gas_used", "excess_blob_gas", "tx_count", "uncle_count", "withdrawal_count",
]


def _write_all_and_read(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently and read each back."""
    paths = {name: table_path(folder, name) for name in tables}
    Ld.write_tables({paths[name]: df for name, df in tables.items()})
    return {name: spark.read.parquet(paths[name]) for name in tables}


def ingest_blocks(spark: SparkSession, raw_blocks: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the typed blocks, transactions, withdrawals and rejects tables of landed blocks."""
    return _write_all_and_read(
        spark,
        {
            "blocks": E.blocks_table(raw_blocks),
            "transactions": E.transactions_table(raw_blocks),
            "withdrawals": E.withdrawals_table(raw_blocks),
            "rejects": E.block_rejects(raw_blocks),
        },
        folder,
    )


def ingest_node_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Chain(spark, data_dir).landed.blocks()
    return ingest_blocks(spark, raw, run_dir(spark, "ingest_node_blocks"))["blocks"].select(*INGEST_BLOCK_COLUMNS)


def ingest_receipts(spark: SparkSession, raw_receipts: DataFrame, folder: str) -> dict[str, DataFrame]:
    merged = E.merged_receipts(raw_receipts)
    return _write_all_and_read(
        spark,
        {"receipts": E.receipts_table(merged), "logs": E.logs_table(merged), "rejects": E.receipt_rejects(raw_receipts)},
        folder,
    )


def ingest_node_receipts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Chain(spark, data_dir).landed.receipts()
    return ingest_receipts(spark, raw, run_dir(spark, "ingest_node_receipts"))["receipts"].select(*E.RECEIPT_COLUMNS)


def ingest_account_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Chain(spark, data_dir).landed.balances()
    folder = run_dir(spark, "ingest_account_states")
    _write_and_read(spark, E.account_state_rejects(raw), folder, "rejects")
    return _write_and_read(spark, E.account_states_table(raw), folder, "account_states").select(
        *E.ACCOUNT_STATE_COLUMNS
    )


BLOB_OUTPUT = [
    "slot", "blob_index", "blob_bytes", "kzg_commitment", "kzg_proof", "proof_count", "proposer_index",
    "parent_root", "state_root", "body_root",
]


def ingest_blob_sidecars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Chain(spark, data_dir).landed.sidecars()
    folder = run_dir(spark, "ingest_blob_sidecars")
    blobs = _write_and_read(spark, E.blobs_table(raw), folder, "blobs")
    _write_and_read(spark, Lg.slot_sync_status(E.requested_slots(raw), blobs), folder, "slot_sync")
    return blobs.select(*BLOB_OUTPUT)


def ingest_beacon_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Chain(spark, data_dir).landed.beacon_headers()
    folder = run_dir(spark, "ingest_beacon_headers")
    headers = _write_and_read(spark, E.beacon_headers_table(raw), folder, "beacon_headers")
    return headers.drop("signature")


def normalize_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.normalize_blocks(Chain(spark, data_dir).landed.blocks()).select(
        "block_hash", "row_fetched_at", "block_number", "parent_hash", "block_timestamp", "miner", "gas_used",
        "base_fee_per_gas", "uncles", "tx_count",
    )


EXPLODED_TX_COLUMNS = [
    "tx_hash", "block_hash", "block_number", "block_timestamp", "tx_index", "from_address", "to_address", "nonce",
    "value", "value_hex", "gas", "gas_price", "max_fee_per_gas", "max_priority_fee_per_gas", "tx_type",
    "input_bytes",
]


def explode_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).transactions.select(*EXPLODED_TX_COLUMNS)


def normalize_access_lists(transactions: DataFrame) -> DataFrame:
    """One row per storage key of each access-list entry, or per entry without keys."""
    entries = transactions.select("tx_hash", F.posexplode("access_list").alias("entry_pos", "e"))
    return entries.select(
        "tx_hash",
        F.col("entry_pos").cast("bigint").alias("entry_pos"),
        F.col("e.address").alias("address"),
        F.posexplode_outer("e.storage_keys").alias("key_pos", "storage_key"),
    ).select("tx_hash", "entry_pos", F.col("key_pos").cast("bigint").alias("key_pos"), "address", "storage_key")


def normalize_access_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_access_lists(Chain(spark, data_dir).transactions)


def normalize_receipts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).receipts.select(
        "tx_hash", "block_number", "from_address", "to_address", "contract_address", "status", "is_error", "gas_used"
    )


EXPLODED_LOG_COLUMNS = [
    "block_hash", "log_index", "block_number", "tx_hash", "tx_index", "address", "topics", "topic_count", "data_bytes",
]


def explode_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).logs.select(*EXPLODED_LOG_COLUMNS)


def explode_withdrawals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).withdrawals


def normalize_blobs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).blobs.select(
        "slot", "blob_index", "blob_bytes", "kzg_commitment", "proposer_index", "body_root"
    )


def normalize_beacon_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).beacon_headers.select(
        "root", "slot", "canonical", "execution_optimistic", "finalized"
    )


def contract_creations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).creations.drop("tx_index")


def address_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).observations


# --- addresses -------------------------------------------------------------------


def address_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address table, written to the shared folder and read back."""
    chain = Chain(spark, data_dir)
    return _write_and_read(spark, chain.addresses, run_dir(spark, "address_state"), "addresses").select(
        *A.ADDRESS_COLUMNS
    )


def touched_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.touched_addresses(Chain(spark, data_dir).merged_receipt_parties)


def address_last_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.address_last_seen(Chain(spark, data_dir).observations)


def address_nonce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.address_nonce(Chain(spark, data_dir).observations)


def address_is_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return A.address_is_contract(chain.observations, chain.creations)


def address_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.address_balance(Chain(spark, data_dir).account_states)


def _split_block(chain: Chain) -> int | None:
    lo, hi = Lg.number_bounds(chain.blocks)
    return None if lo is None else (lo + hi) // 2


def _address_state_split(chain: Chain, before: bool) -> DataFrame:
    m = _split_block(chain)
    cond = (F.col("block_number") < m) if before else (F.col("block_number") >= m)
    return A.address_state(chain.observations.where(cond), chain.creations.where(cond), chain.account_states.where(cond))


def address_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    folder = run_dir(spark, "address_upsert")
    existing = _write_and_read(spark, _address_state_split(chain, True), folder, "addresses")
    updates = _address_state_split(chain, False)
    merged = _write_and_read(spark, A.address_upsert(existing, updates), folder, "addresses_after")
    return merged.select("address", "nonce", "is_contract", "last_seen", "balance", "balance_block")


def address_update_if_newer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    m = _split_block(chain)
    folder = run_dir(spark, "address_update_if_newer")
    existing = _write_and_read(spark, _address_state_split(chain, True), folder, "addresses")
    updates = A.sender_updates(chain.observations.where(F.col("block_number") >= m))
    return A.address_update_if_newer(existing, updates).select("address", "nonce", "last_seen", "is_contract")


def account_state_asof_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return A.account_state_asof(A.touched_addresses(chain.merged_receipt_parties), chain.account_states)


def first_seen_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return A.first_seen_addresses(chain.observations, chain.creations)


def seen_address_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.seen_before(Chain(spark, data_dir).observations)


def address_profile(addresses: DataFrame, first_seen: DataFrame, flows: DataFrame) -> DataFrame:
    """Per address: its state, first appearance and value totals together."""
    totals = flows.select(
        "address",
        "sent_count",
        "received_count",
        R.q.wei_parts_text(
            F.col("received_hi") - F.col("sent_hi"), F.col("received_lo") - F.col("sent_lo")
        ).alias("net_wei"),
    )
    return (
        addresses.select("address", "nonce", "is_contract", "last_seen")
        .join(first_seen.select("address", "first_block"), "address", "left")
        .join(totals, "address", "left")
        .select(
            "address", "nonce", "is_contract", "last_seen", "first_block",
            F.coalesce("sent_count", F.lit(0)).cast("bigint").alias("sent_count"),
            F.coalesce("received_count", F.lit(0)).cast("bigint").alias("received_count"),
            "net_wei",
        )
    )


def address_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return address_profile(
        chain.addresses, A.first_seen_addresses(chain.observations, chain.creations), R.value_flows(chain.transaction_headers)
    )


# --- lookups ---------------------------------------------------------------------


def search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return find.search(chain, chain.landed.probes())


def nest_children_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return Lk.nest_children(chain.blocks, chain.transaction_headers, chain.logs)


def transaction_by_hash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return find.transaction_by_hash(chain, chain.landed.probes())


def receipt_by_hash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return find.receipt_by_hash(chain, chain.landed.probes())


def block_by_hash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return find.block_by_hash(chain, chain.landed.probes())


def address_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return find.address_lookup(chain, chain.landed.probes())


def get_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    retried = chain.landed.retries().where(F.col("data_type") != Lg.DATA_BLOB)
    return find.ledger_by_number(chain, retried.select("block_or_slot"))


def logs_by_transaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return find.logs_by_transaction(chain, chain.landed.probes())


def receipts_by_sender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lk.receipts_by_sender(Chain(spark, data_dir).receipts)


def recent_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return find.recent_blocks(Chain(spark, data_dir))


def list_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lk.list_records(Chain(spark, data_dir).blocks.select("block_hash", "block_number"), "block_hash", 100)


# --- ledgers ---------------------------------------------------------------------


def block_sync_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    ledger = Lg.block_sync_status(chain.blocks, chain.transaction_headers, chain.receipts)
    return _write_and_read(spark, ledger, run_dir(spark, "block_sync_status"), "block_sync")


def block_sync_patch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ledger built before the later receipts landed, patched for the retried blocks."""
    chain = Chain(spark, data_dir)
    raw_receipts = chain.landed.receipts()
    cut = midpoint_timestamp(raw_receipts, "fetched_at")
    early_receipts = E.receipts_table(E.merged_receipts(raw_receipts.where(F.col("fetched_at") < cut)))
    folder = run_dir(spark, "block_sync_patch")
    stale = _write_and_read(spark, Lg.block_sync_status(chain.blocks, chain.transaction_headers, early_receipts), folder, "block_sync")
    affected = chain.landed.retries().where(F.col("data_type") != Lg.DATA_BLOB).select("block_or_slot")
    patched = Lg.block_sync_patch(stale, chain.blocks, chain.transaction_headers, chain.receipts, affected)
    return _write_and_read(spark, patched, folder, "block_sync_patched")


def slot_sync_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return Lg.slot_sync_status(chain.requested_slots, chain.blobs)


def retry_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return Lg.retry_ledger(spark, chain.blocks, chain.transaction_headers, chain.receipts)


def block_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lg.block_gaps(Chain(spark, data_dir).blocks)


def pending_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    cursor, head = Lg.number_bounds(chain.blocks)
    ledger = Lg.block_sync_status(chain.blocks, chain.transaction_headers, chain.receipts)
    return Lg.pending_blocks(spark, ledger, cursor, head)


def pending_slots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    head = scalar_row(chain.requested_slots, F.max("slot").alias("head"))["head"]
    ledger = Lg.slot_sync_status(chain.requested_slots, chain.blobs)
    return Lg.pending_slots(spark, ledger, head)


def replay_retries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ledger, write what remains and refresh block_sync for the retried blocks."""
    chain = Chain(spark, data_dir)
    folder = run_dir(spark, "replay_retries")
    replayed = _write_and_read(
        spark,
        Lg.replay_retries(chain.landed.retries(), chain.blocks, chain.transaction_headers, chain.receipts, chain.blobs),
        folder,
        "replayed",
    )
    remaining = replayed.where("remaining").select("data_type", "block_or_slot", "record_id")
    keys = ["data_type", "block_or_slot", "record_id"]
    retries = chain.landed.retries()
    still = [retries[k].eqNullSafe(remaining[k]) for k in keys]
    _write_and_read(spark, retries.join(remaining, still, "left_semi"), folder, "retries")
    ledger = Lg.block_sync_status(chain.blocks, chain.transaction_headers, chain.receipts)
    affected = replayed.where(F.col("data_type") != Lg.DATA_BLOB).select("block_or_slot")
    _write_and_read(
        spark, Lg.block_sync_patch(ledger, chain.blocks, chain.transaction_headers, chain.receipts, affected), folder, "block_sync"
    )
    return replayed


def replay_blob_retries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    folder = run_dir(spark, "replay_blob_retries")
    result = _write_and_read(spark, Lg.replay_blob_retries(chain.landed.retries(), chain.blobs), folder, "replayed")
    found = result.where("found").select(
        F.lit(Lg.DATA_BLOB).alias("data_type"), F.col("slot").alias("block_or_slot"), "blob_index"
    )
    retries = chain.landed.retries().withColumn("blob_index", F.col("record_id").try_cast("bigint"))
    remaining = retries.join(found, ["data_type", "block_or_slot", "blob_index"], "left_anti").drop("blob_index")
    _write_and_read(spark, remaining, folder, "retries")
    return result


def reorg_replacements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    ledger = Lg.block_sync_status(chain.blocks, chain.transaction_headers, chain.receipts)
    return Lg.reorg_replacements(chain.blocks, E.landed_transactions(chain.landed.blocks()), ledger)


def sibling_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    ledger = Lg.block_sync_status(chain.blocks, chain.transaction_headers, chain.receipts)
    return Lg.sibling_blocks(chain.blocks, E.landed_transactions(chain.landed.blocks()), ledger)


def completeness_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    ledger = Lg.block_sync_status(chain.blocks, chain.transaction_headers, chain.receipts)
    replayed = Lg.replay_retries(chain.landed.retries(), chain.blocks, chain.transaction_headers, chain.receipts, chain.blobs)
    return Lg.completeness_report(chain.blocks, ledger, replayed)


# --- loads -----------------------------------------------------------------------


def _split_load(spark: SparkSession, raw: DataFrame, build, keys: list[str], job: str, build_batch=None) -> DataFrame:
    """Create a table from rows landed before the midpoint, then load the rest twice."""
    cut = midpoint_timestamp(raw, "fetched_at")
    folder = run_dir(spark, job)
    path = table_path(folder, "table")
    Ld.create_table(build(raw.where(F.col("fetched_at") < cut)), path)
    batch = (build_batch or build)(raw.where(F.col("fetched_at") >= cut))
    staged = _write_and_read(spark, batch, folder, "batch")
    Ld.append_new_keys(spark, path, staged, keys)
    Ld.append_new_keys(spark, path, staged, keys)  # a second load of the same batch appends nothing
    return spark.read.parquet(path)


def load_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Chain(spark, data_dir).landed.blocks()
    table = _split_load(spark, raw, E.blocks_table, ["block_hash"], "load_blocks")
    return table.select("block_hash", "block_number", "tx_count", "origin")


def load_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Chain(spark, data_dir).landed.blocks()
    table = _split_load(
        spark, raw, E.transactions_table, ["tx_hash"], "load_transactions",
        build_batch=lambda df: E.transactions_table(df, prefer="lowest_block"),
    )
    return table.select("tx_hash", "block_hash", "block_number", "origin")


def _receipts_of(raw: DataFrame) -> DataFrame:
    return E.receipts_table(E.merged_receipts(raw))


def _logs_of(raw: DataFrame) -> DataFrame:
    return E.logs_table(E.merged_receipts(raw))


def load_receipts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Chain(spark, data_dir).landed.receipts()
    table = _split_load(spark, raw, _receipts_of, ["tx_hash"], "load_receipts")
    return table.select("tx_hash", "block_number", "status", "origin")


def load_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Chain(spark, data_dir).landed.receipts()
    table = _split_load(spark, raw, _logs_of, ["block_hash", "log_index"], "load_logs")
    return table.select("block_hash", "log_index", "tx_hash", "origin")


def load_blobs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Chain(spark, data_dir).landed.sidecars()
    table = _split_load(spark, raw, E.blobs_table, ["slot", "blob_index"], "load_blobs")
    return table.select("slot", "blob_index", "kzg_commitment", "origin")


def typed_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all typed tables of a folder's landed data and report what the store holds."""
    store = Store(spark, run_dir(spark, "typed_store"))
    store.load(Chain(spark, data_dir))
    return store_report(store.newest())


def refresh_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A store of the earlier half of the landed data, brought up by the later half, and what that changed."""
    cut = midpoint_timestamp(Landed(spark, data_dir).blocks(), "fetched_at")
    is_early = F.coalesce(F.col("fetched_at") < cut, F.lit(False))
    early, late = LandedWhere(spark, data_dir, is_early), LandedWhere(spark, data_dir, ~is_early)
    store = Store(spark, run_dir(spark, "refresh_store"))
    before = store.load(Chain(spark, data_dir, early))
    after = store.refresh(Landed(spark, data_dir), late)
    reported = {
        "blocks": INGEST_BLOCK_COLUMNS,
        "transactions": EXPLODED_TX_COLUMNS,
        "logs": EXPLODED_LOG_COLUMNS,
        "blobs": BLOB_OUTPUT,
        "beacon_headers": [c for c in E.BEACON_HEADER_COLUMNS if c != "signature"],
    }
    return store_changes(before, after, reported)


def delete_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    folder = run_dir(spark, "delete_by_key")
    table = _write_and_read(spark, chain.blocks, folder, "blocks")
    keys = chain.landed.probes().select(F.lower("probe").alias("key"))
    deleted, n = Ld.delete_by_key(
        spark, table, "block_hash", keys, table_path(folder, "blocks_after_delete"), table_path(folder, "deleted")
    )
    return deleted.select("block_hash", F.lit(n).cast("bigint").alias("removed_total"))


# --- the message log -------------------------------------------------------------


def topic_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tp.topic_counts(Chain(spark, data_dir).landed.messages())


def read_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tp.read_topics(Chain(spark, data_dir).landed.messages())


def route_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = Chain(spark, data_dir).landed.messages()
    folder = run_dir(spark, "route_topics")
    _write_and_read(spark, Tp.message_rejects(Tp.classify_messages(messages)), folder, "rejects")
    return Tp.route_topics(messages)


def index_topic_log(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """Load the whole message log into the entity tables under ``folder``, replacing them."""
    classified = Tp.classify_messages(messages)
    firsts = Tp.earliest_messages(classified).persist()
    try:
        written = _write_all_and_read(spark, Tp.decode_all(classified, firsts), folder)
    finally:
        firsts.unpersist()
    loaded = {topic: written[table].count() for topic, table in Tp.ENTITY_TABLES.items()}
    return Tp.topic_report(classified, loaded)


def index_topic_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = Chain(spark, data_dir).landed.messages()
    return index_topic_log(spark, messages, run_dir(spark, "index_topic_log"))


GENERATION = "generation"
COMPLETED = "completed"


def rebuild_from_topics(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """Rebuild every entity table under ``folder`` from a replay of the whole log.

    The rebuild writes a new ``generation=T`` folder, never deletes what the
    folder held, and records the generation as completed once all its tables are
    written.  ``rebuilt_table`` reads the newest completed one, so stale rows go
    from every table at once and a rebuild that died halfway is never read.
    Returns one row per loaded (topic, key).
    """
    folder, generation = folder.rstrip("/"), time.time_ns()
    index_topic_log(spark, messages, f"{folder}/{GENERATION}={generation}")
    Ld.write_table(spark.range(1), f"{folder}/{COMPLETED}/{GENERATION}={generation}")
    loaded = [
        rebuilt_table(spark, folder, table).select(F.lit(topic).alias("topic"), key.alias("entity_key"))
        for topic, table, key in [
            (schemas.TOPIC_BLOCK, "blocks", F.col("block_hash")),
            (schemas.TOPIC_TRANSACTION, "transactions", F.col("tx_hash")),
            (schemas.TOPIC_RECEIPT, "receipts", F.col("tx_hash")),
            (schemas.TOPIC_ADDRESS, "account_states",
             F.concat(F.col("address"), F.lit(":"), F.col("block_number").cast("string"))),
            (schemas.TOPIC_BLOB, "blobs",
             F.concat(F.col("slot").cast("string"), F.lit(":"), F.col("blob_index").cast("string"))),
        ]
    ]
    keys = loaded[0]
    for part in loaded[1:]:
        keys = keys.unionByName(part)
    return keys


def rebuilt_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """An entity table as the newest completed rebuild under ``folder`` left it."""
    folder = folder.rstrip("/")
    newest = scalar_row(spark.read.parquet(f"{folder}/{COMPLETED}"), F.max(GENERATION).alias("newest"))["newest"]
    return spark.read.parquet(table_path(f"{folder}/{GENERATION}={newest}", table))


def rebuild_from_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    folder = run_dir(spark, "rebuild_from_topics")
    # An earlier load from another source sits in the folder; the rebuild supersedes it.
    stale = f"{folder}/{GENERATION}=0"
    _write_and_read(spark, chain.blocks, stale, "blocks")
    return rebuild_from_topics(spark, chain.landed.messages(), folder)


def publish_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    tables = {
        "blocks": chain.blocks,
        "transactions": chain.transactions,
        "receipts": chain.receipts,
        "account_states": chain.account_states,
        "blobs": chain.blobs,
    }
    folder = run_dir(spark, "publish_topics")
    return _write_and_read(spark, Tp.publish_messages(tables), folder, "messages", partition_by=["topic"]).select(
        "topic", "record_key", "value"
    )


# --- reports ---------------------------------------------------------------------


def decode_quantities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = R.decode_quantities(Chain(spark, data_dir).landed.blocks())
    folder = run_dir(spark, "decode_quantities")
    out = _write_and_read(spark, decoded, folder, "decoded")
    _write_and_read(
        spark,
        out.where(F.col("reason").isNotNull()).select(
            F.lit("transaction").alias("entity"), "column_name", "raw_value", "reason"
        ),
        folder,
        "rejects",
    )
    return out


def canonicalize_identifiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.canonicalize_identifiers(Chain(spark, data_dir).landed.receipts())


def identifier_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Chain(spark, data_dir).landed
    return R.identifier_quality_report(landed.receipts(), landed.balances())


def precompile_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.precompile_calls(Chain(spark, data_dir).transaction_headers)


def selector_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.selector_counts(Chain(spark, data_dir).transactions)


def value_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.value_totals(Chain(spark, data_dir).transaction_headers)


def event_signatures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.event_signatures(Chain(spark, data_dir).logs)


def address_daily_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.address_daily_activity(Chain(spark, data_dir).transaction_headers)


def logs_for_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return R.logs_for_addresses(chain.landed.probes(), chain.logs)


def log_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.log_amounts(Chain(spark, data_dir).logs)


def token_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return R.token_flows(chain.landed.probes(), chain.logs)


def trace_funds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    moves = Tr.transfers(chain.transaction_headers, chain.receipts)
    return Tr.trace_funds(moves, Tr.watched_addresses(chain.landed.probes()), run_dir(spark, "trace_funds"))


def _typed(spark: SparkSession, chain: Chain, names: list[str], job: str) -> dict[str, DataFrame]:
    """Typed tables that a job reads more than once, merged and written once."""
    return _write_all_and_read(spark, {name: getattr(chain, name) for name in names}, run_dir(spark, job))


def balance_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    typed = _typed(spark, chain, ["transaction_headers", "receipts", "account_states"], "balance_audit")
    ledger = Lg.block_sync_status(chain.blocks, typed["transaction_headers"], typed["receipts"])
    ledger = _write_and_read(spark, ledger, run_dir(spark, "balance_audit"), "block_sync")
    movements = B.balance_movements(typed["transaction_headers"], typed["receipts"], chain.withdrawals, ledger)
    return B.balance_audit(typed["account_states"], movements, ledger)


def token_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = _typed(spark, Chain(spark, data_dir), ["logs"], "token_balances")["logs"]
    return B.token_balances(logs, B.commonest_signature(logs))


def fee_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return B.fee_history(chain.transaction_headers, chain.receipts, chain.blocks)


def canonical_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed blocks are on the main chain, and where abandoned branches left it."""
    return C.canonical_chain(Chain(spark, data_dir).blocks, run_dir(spark, "canonical_chain"))


def chain_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per check; every failure is a row of the ``findings`` table."""
    chain, folder = Chain(spark, data_dir), run_dir(spark, "chain_audit")
    merged = E.merged_receipts(E.receipt_log_places(chain.landed.receipts()))
    tables = {"blocks": chain.blocks, "transactions": chain.transaction_headers, "receipts": merged}
    typed = _write_all_and_read(spark, tables, folder)
    slots = Lg.slot_sync_status(chain.requested_slots, chain.blobs.select("slot", "blob_index"))
    records = Au.audited_records(
        typed["blocks"], typed["transactions"], typed["receipts"], E.log_places(typed["receipts"]), slots
    )
    records = _write_and_read(spark, records, folder, "records")
    _write_and_read(spark, records.where("failed").drop("failed"), folder, "findings")
    return Au.audit_report(records)


def _main_blocks(blocks: DataFrame, folder: str) -> DataFrame:
    chain = C.canonical_chain(blocks, table_path(folder, "canonical_chain"))
    return chain.where("main").select("block_hash", "block_number")


def account_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements of the addresses among the lookup probes."""
    chain = Chain(spark, data_dir)
    main = _main_blocks(chain.blocks, run_dir(spark, "account_statement"))
    watched = Tr.watched_addresses(chain.landed.probes())
    return St.account_statement(chain.transaction_headers, chain.receipts, chain.withdrawals, main, watched)


def validator_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each validator earned by proposing blocks and was paid out."""
    chain, folder = Chain(spark, data_dir), run_dir(spark, "validator_income")
    blocks = _write_and_read(spark, chain.blocks, folder, "blocks")
    return St.validator_income(chain.beacon_headers, blocks, chain.receipts, chain.withdrawals, _main_blocks(blocks, folder))


def label_forks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    chain = Chain(spark, data_dir)
    return R.label_forks(chain.blocks, chain.landed.forks())


def label_finality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    blocks = Chain(spark, data_dir).blocks
    newest = scalar_row(blocks, F.max("block_timestamp").alias("t"))["t"]
    return R.label_finality(blocks, newest)
