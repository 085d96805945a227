"""Explicit schemas (Spark DDL text) of the landed node responses and message payloads.

Landed tables are always read with these schemas, never inferred, so a column
that goes missing or changes type in the landing zone fails loudly at read time
instead of silently producing NULLs downstream.
"""

from __future__ import annotations

RAW_ACCESS_LIST_ENTRY = "STRUCT<address: STRING, storageKeys: ARRAY<STRING>>"

RAW_TRANSACTION = (
    "STRUCT<hash: STRING, blockHash: STRING, blockNumber: STRING, transactionIndex: STRING, "
    "`from`: STRING, `to`: STRING, nonce: STRING, value: STRING, gas: STRING, gasPrice: STRING, "
    "maxFeePerGas: STRING, maxPriorityFeePerGas: STRING, input: STRING, type: STRING, v: STRING, "
    "r: STRING, s: STRING, yParity: STRING, "
    f"accessList: ARRAY<{RAW_ACCESS_LIST_ENTRY}>>"
)

RAW_WITHDRAWAL = "STRUCT<index: STRING, validatorIndex: STRING, address: STRING, amount: STRING>"

RAW_BLOCK_FIELDS = (
    "number STRING, hash STRING, parentHash STRING, timestamp STRING, miner STRING, "
    "difficulty STRING, gasLimit STRING, gasUsed STRING, baseFeePerGas STRING, blobGasUsed STRING, "
    "excessBlobGas STRING, parentBeaconBlockRoot STRING, receiptsRoot STRING, stateRoot STRING, "
    f"logsBloom STRING, transactions ARRAY<{RAW_TRANSACTION}>, uncles ARRAY<STRING>, "
    f"withdrawals ARRAY<{RAW_WITHDRAWAL}>"
)

RAW_LOG = (
    "STRUCT<address: STRING, blockHash: STRING, blockNumber: STRING, transactionHash: STRING, "
    "transactionIndex: STRING, logIndex: STRING, topics: ARRAY<STRING>, data: STRING>"
)

RAW_RECEIPT_FIELDS = (
    "transactionHash STRING, transactionIndex STRING, blockHash STRING, blockNumber STRING, "
    "`from` STRING, `to` STRING, contractAddress STRING, status STRING, gasUsed STRING, "
    f"cumulativeGasUsed STRING, effectiveGasPrice STRING, logs ARRAY<{RAW_LOG}>"
)

RAW_RECEIPT = (
    "STRUCT<transactionHash: STRING, transactionIndex: STRING, blockHash: STRING, blockNumber: STRING, "
    "`from`: STRING, `to`: STRING, contractAddress: STRING, status: STRING, gasUsed: STRING, "
    f"cumulativeGasUsed: STRING, effectiveGasPrice: STRING, logs: ARRAY<{RAW_LOG}>>"
)

RAW_ACCOUNT_STATE_FIELDS = "address STRING, blockNumber STRING, balance STRING, transactionCount STRING"

RAW_SIGNED_HEADER = (
    "STRUCT<message: STRUCT<slot: STRING, proposer_index: STRING, parent_root: STRING, "
    "state_root: STRING, body_root: STRING>, signature: STRING>"
)

RAW_SIDECAR = (
    f"STRUCT<index: STRING, blob: STRING, signed_block_header: {RAW_SIGNED_HEADER}, "
    "kzg_commitment: STRING, kzg_proof: STRING, kzg_commitment_inclusion_proof: ARRAY<STRING>>"
)

RAW_SIDECARS_FIELDS = f"slot STRING, data ARRAY<{RAW_SIDECAR}>"

RAW_BEACON_HEADERS_FIELDS = (
    "execution_optimistic BOOLEAN, finalized BOOLEAN, "
    f"data ARRAY<STRUCT<root: STRING, canonical: BOOLEAN, header: {RAW_SIGNED_HEADER}>>"
)

LANDED = "fetched_at TIMESTAMP"

# Landed tables: the node answer plus the time it landed.
NODE_BLOCKS = (
    f"{RAW_BLOCK_FIELDS}, {LANDED}"
)
NODE_RECEIPTS = (
    f"{RAW_RECEIPT_FIELDS}, {LANDED}"
)
NODE_BALANCES = (
    f"{RAW_ACCOUNT_STATE_FIELDS}, {LANDED}"
)
BEACON_SIDECARS = (
    f"{RAW_SIDECARS_FIELDS}, {LANDED}"
)
BEACON_HEADER_RESPONSES = (
    f"{RAW_BEACON_HEADERS_FIELDS}, {LANDED}"
)
TOPIC_MESSAGES = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, ingest_ts TIMESTAMP, value STRING"
)
RETRY_ENTRIES = (
    "entry_id BIGINT, data_type STRING, block_or_slot BIGINT, record_id STRING"
)
LOOKUP_KEYS = (
    "probe_id BIGINT, probe STRING"
)
FORK_HEIGHTS = (
    "chain STRING, fork_name STRING, height BIGINT"
)

# Message payloads, as the node spells them (one entity per message).
RAW_BLOCK_MESSAGE = (
    RAW_BLOCK_FIELDS
)
RAW_TRANSACTION_MESSAGE = (
    RAW_TRANSACTION[len("STRUCT<"
):-1])
RAW_RECEIPT_MESSAGE = (
    RAW_RECEIPT_FIELDS
)
RAW_ACCOUNT_STATE_MESSAGE = (
    RAW_ACCOUNT_STATE_FIELDS
)
RAW_BLOB_MESSAGE = (
    f"slot STRING, index STRING, blob STRING, signed_block_header {RAW_SIGNED_HEADER}, "
    "kzg_commitment STRING, kzg_proof STRING, kzg_commitment_inclusion_proof ARRAY<STRING>"
)

REJECTS = (
    "entity STRING, column_name STRING, raw_value STRING, reason STRING"
)

# Message topics, spelled as the producer publishes them.
TOPIC_BLOCK = "Block"
TOPIC_TRANSACTION = "Transaction"
TOPIC_RECEIPT = "Receipt"
TOPIC_ADDRESS = "Address"
TOPIC_BLOB = "Blob"
KNOWN_TOPICS = (TOPIC_BLOCK, TOPIC_TRANSACTION, TOPIC_RECEIPT, TOPIC_ADDRESS, TOPIC_BLOB)
