"""Typed entity tables from landed node responses.

Each landed row is one node answer.  Answers land more than once (redelivery,
re-fetches) and copies differ only in spelling or in fields that were malformed
in one copy, so every entity is keyed by its natural key and copies are merged
column by column: each column takes its first non-NULL decoded value in landing
order (``fetched_at``, ties broken by the value itself, so the merge is
deterministic and independent of row order).

The merge is one hash-partitioned aggregation per entity.  Children (transactions
of a block, logs of a receipt) are exploded from the nested answer, so nothing
is joined back to its parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainweave.functions import identifiers as ids
from chainweave.functions import quantities as q
from chainweave.operators.common import dealt_out


def first_non_null(column: str, order: str = "fetched_at") -> Column:
    """Aggregate: the first non-NULL value of ``column`` in ``order``."""
    c = F.col(column)
    return F.min(F.when(c.isNotNull(), F.struct(F.col(order).alias("o"), c.alias("v"))))["v"].alias(
        column
    )


def _merge(df: DataFrame, keys: list[str], columns: list[str], order: str = "fetched_at", extra=()) -> DataFrame:
    aggs = [first_non_null(c, order) for c in columns if c not in keys]
    return df.groupBy(*keys).agg(*aggs, *extra)


def _size0(c: Column) -> Column:
    return F.coalesce(F.size(c), F.lit(0)).cast("bigint")


def _hex_bytes(c: Column) -> Column:
    """Byte length of ``0x`` hex text."""
    return ((F.length(c) - 2) / 2).cast("bigint")


# --- blocks ----------------------------------------------------------------------

BLOCK_BIGINTS = {
    "number": "block_number",
    "timestamp": "block_timestamp",
    "gasLimit": "gas_limit",
    "gasUsed": "gas_used",
    "blobGasUsed": "blob_gas_used",
    "excessBlobGas": "excess_blob_gas",
}
BLOCK_DECIMALS = {"difficulty": "difficulty", "baseFeePerGas": "base_fee_per_gas"}
BLOCK_IDENTIFIERS = {
    "parentHash": "parent_hash",
    "miner": "miner",
    "parentBeaconBlockRoot": "parent_beacon_block_root",
    "receiptsRoot": "receipts_root",
    "stateRoot": "state_root",
    "logsBloom": "logs_bloom",
}

BLOCK_COLUMNS = [
    "block_hash",
    "block_number",
    "parent_hash",
    "block_timestamp",
    "miner",
    "difficulty",
    "gas_limit",
    "gas_used",
    "base_fee_per_gas",
    "blob_gas_used",
    "excess_blob_gas",
    "parent_beacon_block_root",
    "receipts_root",
    "state_root",
    "logs_bloom",
    "uncles",
]


def normalize_blocks(raw: DataFrame) -> DataFrame:
    """Typed block headers, one row per landed row (no deduplication)."""
    cols = [ids.lower_id("hash").alias("block_hash"), F.col("fetched_at").alias("row_fetched_at")]
    cols += [q.quantity_bigint(r).alias(t) for r, t in BLOCK_BIGINTS.items()]
    cols += [q.quantity_decimal20(r).alias(t) for r, t in BLOCK_DECIMALS.items()]
    cols += [ids.lower_id(r).alias(t) for r, t in BLOCK_IDENTIFIERS.items()]
    cols += [
        F.transform("uncles", F.lower).alias("uncles"),
        # Counting one leaf field lets the scan skip the rest of the nested lists.
        _size0(F.col("transactions.hash")).alias("tx_count"),
        _size0(F.col("uncles")).alias("uncle_count"),
        _size0(F.col("withdrawals.index")).alias("withdrawal_count"),
    ]
    return raw.select(*cols)


def blocks_table(raw: DataFrame) -> DataFrame:
    """One row per lower-cased block hash; sibling blocks at one number both stay."""
    return merge_blocks(normalize_blocks(raw))


def merge_blocks(typed: DataFrame) -> DataFrame:
    """The blocks of typed copies (``normalize_blocks``)."""
    counts = F.min(
        F.struct("row_fetched_at", "tx_count", "uncle_count", "withdrawal_count")
    ).alias("first_copy")
    merged = _merge(
        typed,
        ["block_hash"],
        BLOCK_COLUMNS,
        order="row_fetched_at",
        extra=[counts, F.min("row_fetched_at").alias("first_fetched_at")],
    )
    return merged.select(
        *BLOCK_COLUMNS,
        F.col("first_copy.tx_count").alias("tx_count"),
        F.col("first_copy.uncle_count").alias("uncle_count"),
        F.col("first_copy.withdrawal_count").alias("withdrawal_count"),
        "first_fetched_at",
    )


# --- transactions ----------------------------------------------------------------

TX_FIELDS = [
    "tx_index",
    "from_address",
    "to_address",
    "nonce",
    "value",
    "value_hex",
    "gas",
    "gas_price",
    "max_fee_per_gas",
    "max_priority_fee_per_gas",
    "input",
    "tx_type",
    "v",
    "r",
    "s",
    "y_parity",
    "access_list",
]

TRANSACTION_COLUMNS = [
    "tx_hash",
    "block_hash",
    "block_number",
    "block_timestamp",
    *TX_FIELDS,
    "input_bytes",
]


def _typed_transaction(t: Column) -> list[Column]:
    access = F.transform(
        t["accessList"],
        lambda e: F.struct(
            F.lower(e["address"]).alias("address"),
            F.transform(e["storageKeys"], F.lower).alias("storage_keys"),
        ),
    )
    return [
        F.lower(t["hash"]).alias("tx_hash"),
        q.quantity_bigint(t["transactionIndex"]).alias("tx_index"),
        F.lower(t["from"]).alias("from_address"),
        F.lower(t["to"]).alias("to_address"),
        q.quantity_bigint(t["nonce"]).alias("nonce"),
        q.quantity_decimal38(t["value"]).alias("value"),
        q.quantity_wei_hex(t["value"]).alias("value_hex"),
        q.quantity_bigint(t["gas"]).alias("gas"),
        q.quantity_decimal20(t["gasPrice"]).alias("gas_price"),
        q.quantity_decimal20(t["maxFeePerGas"]).alias("max_fee_per_gas"),
        q.quantity_decimal20(t["maxPriorityFeePerGas"]).alias("max_priority_fee_per_gas"),
        t["input"].alias("input"),
        F.lower(t["type"]).alias("tx_type"),
        F.lower(t["v"]).alias("v"),
        F.lower(t["r"]).alias("r"),
        F.lower(t["s"]).alias("s"),
        F.lower(t["yParity"]).alias("y_parity"),
        access.alias("access_list"),
    ]


def landed_transactions(raw: DataFrame) -> DataFrame:
    """Every transaction of every landed block row, typed, with its block's keys."""
    exploded = raw.select(
        ids.lower_id("hash").alias("block_hash"),
        "fetched_at",
        q.quantity_bigint("number").alias("block_number"),
        q.quantity_bigint("timestamp").alias("block_timestamp"),
        F.explode("transactions").alias("t"),
    )
    return exploded.select("block_hash", "fetched_at", "block_number", "block_timestamp", *_typed_transaction(F.col("t")))


PAYLOADS = ["input", "access_list"]
TX_HEX = ["block_hash", "from_address", "to_address", "r", "s", "input"]
HEADER_FIELDS = [c for c in TX_FIELDS if c not in PAYLOADS]
TX_KEY = ["tx_hash", "block_hash"]


def _merge_copies(copies: DataFrame, fields: list[str], prefer: str) -> DataFrame:
    """Copies merged per block, then one block's transaction for each hash."""
    columns = ["block_number", "block_timestamp", *fields]
    per_block = _merge(copies, TX_KEY, columns, extra=[F.min("fetched_at").alias("landed")])
    order = ["landed", "block_hash"] if prefer == "landed" else ["block_number", "block_hash", "landed"]
    rest = [c for c in columns if c not in order]
    chosen = per_block.groupBy("tx_hash").agg(F.min(F.struct(*order, *rest)).alias("c"))
    return chosen.select("tx_hash", *[F.col(f"c.{name}").alias(name) for name in ["block_hash", *columns]])


def merge_transaction_headers(copies: DataFrame, prefer: str = "landed") -> DataFrame:
    """One row per transaction hash from typed copies (``landed_transactions``), without payloads.

    Copies of one block are merged column by column.  A transaction in two
    sibling blocks keeps the copy of the block that landed first (lowest hash on a
    tie), or with ``prefer="lowest_block"`` the block with the lowest number, then
    hash.  Both levels combine copies before they shuffle them.
    """
    return _merge_copies(copies, HEADER_FIELDS, prefer)


def merge_transactions(copies: DataFrame, prefer: str = "landed") -> DataFrame:
    """One row per transaction hash, payloads included (see ``merge_transaction_headers``).

    Inputs reach hundreds of kilobytes, so copies are dealt out by their hash
    once, and both levels of the merge happen where they are then.  A transaction
    without a hash gets no payload.
    """
    named = F.col("tx_hash").isNotNull() & F.col("block_hash").isNotNull()
    dealt = dealt_out(copies.withColumns({c: F.when(named, F.col(c)) for c in PAYLOADS}), "tx_hash", TX_HEX)
    merged = _merge_copies(dealt, TX_FIELDS, prefer)
    return merged.withColumn("input_bytes", _hex_bytes(F.col("input"))).select(*TRANSACTION_COLUMNS)


def transactions_table(raw: DataFrame, prefer: str = "landed") -> DataFrame:
    """One row per transaction hash."""
    return merge_transactions(landed_transactions(raw), prefer)


def transaction_headers(raw: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """``transactions_table`` without payloads, which are not even read.

    With ``only`` (a ``key`` column of hashes) just those transactions' landed
    copies are decoded and merged; the hash is the merge key, so the rows are
    those of the whole table.
    """
    landed = landed_transactions(raw)
    if only is not None:
        landed = landed.join(only, landed["tx_hash"] == only["key"], "left_semi")
    return merge_transaction_headers(landed)


def withdrawals_table(raw: DataFrame) -> DataFrame:
    """One row per (block hash, withdrawal index); amounts are gwei."""
    rows = raw.select(
        ids.lower_id("hash").alias("block_hash"),
        "fetched_at",
        q.quantity_bigint("number").alias("block_number"),
        q.quantity_bigint("timestamp").alias("block_timestamp"),
        F.explode("withdrawals").alias("w"),
    ).select(
        "block_hash",
        "fetched_at",
        "block_number",
        "block_timestamp",
        q.quantity_bigint(F.col("w.index")).alias("withdrawal_index"),
        q.quantity_bigint(F.col("w.validatorIndex")).alias("validator_index"),
        F.lower(F.col("w.address")).alias("address"),
        q.quantity_decimal20(F.col("w.amount")).alias("amount_gwei"),
    )
    cols = ["block_number", "block_timestamp", "validator_index", "address", "amount_gwei"]
    return _merge(rows, ["block_hash", "withdrawal_index"], cols).select(
        "block_hash", "withdrawal_index", *cols
    )


def _rejects_of(df: DataFrame, entity: str, quantity_columns: dict[str, Column], decoded: dict[str, Column]) -> DataFrame:
    """One row per non-NULL quantity that decoded to NULL."""
    entries = [
        F.struct(
            F.lit(entity).alias("entity"),
            F.lit(name).alias("column_name"),
            raw.alias("raw_value"),
            q.narrow_reason(raw, decoded[name]).alias("reason"),
        )
        for name, raw in quantity_columns.items()
    ]
    return df.select(F.inline(F.array(*entries))).where(F.col("reason").isNotNull())


def block_rejects(raw: DataFrame) -> DataFrame:
    """Rejects of block headers, transactions and withdrawals."""
    header_raw = {r: F.col(r) for r in [*BLOCK_BIGINTS, *BLOCK_DECIMALS]}
    header_dec = {r: q.quantity_bigint(r) for r in BLOCK_BIGINTS}
    header_dec.update({r: q.quantity_decimal20(r) for r in BLOCK_DECIMALS})
    headers = _rejects_of(raw, "block", header_raw, header_dec)

    tx_big = ["transactionIndex", "nonce", "gas"]
    tx_d20 = ["gasPrice", "maxFeePerGas", "maxPriorityFeePerGas"]
    # Zipping only the quantity fields keeps inputs and signatures out of the scan.
    txs = raw.select(F.explode(F.arrays_zip(*[F.col(f"transactions.{c}") for c in [*tx_big, *tx_d20, "value"]])).alias("t"))
    tx_raw = {c: F.col(f"t.{c}") for c in [*tx_big, *tx_d20, "value"]}
    tx_dec = {c: q.quantity_bigint(F.col(f"t.{c}")) for c in tx_big}
    tx_dec.update({c: q.quantity_decimal20(F.col(f"t.{c}")) for c in tx_d20})
    tx_dec["value"] = q.quantity_hex64(F.col("t.value"))
    transactions = _rejects_of(txs, "transaction", tx_raw, tx_dec)

    ws = raw.select(F.explode(F.arrays_zip(*[F.col(f"withdrawals.{c}") for c in ["index", "validatorIndex", "amount"]])).alias("w"))
    w_raw = {c: F.col(f"w.{c}") for c in ["index", "validatorIndex", "amount"]}
    w_dec = {c: q.quantity_bigint(F.col(f"w.{c}")) for c in ["index", "validatorIndex"]}
    w_dec["amount"] = q.quantity_decimal20(F.col("w.amount"))
    withdrawals = _rejects_of(ws, "withdrawal", w_raw, w_dec)
    return headers.unionByName(transactions).unionByName(withdrawals)


# --- receipts and logs -----------------------------------------------------------

RECEIPT_FIELDS = [
    "block_hash",
    "block_number",
    "tx_index",
    "from_address",
    "to_address",
    "contract_address",
    "status",
    "gas_used",
    "cumulative_gas_used",
    "effective_gas_price",
]

RECEIPT_COLUMNS = [
    "tx_hash",
    "block_hash",
    "block_number",
    "tx_index",
    "from_address",
    "to_address",
    "contract_address",
    "status",
    "is_error",
    "gas_used",
    "cumulative_gas_used",
    "effective_gas_price",
    "log_count",
]


def normalize_receipt_rows(raw: DataFrame) -> DataFrame:
    """Typed receipts, one row per landed row, with the landed logs kept nested."""
    return raw.select(
        ids.lower_id("transactionHash").alias("tx_hash"),
        ids.lower_id("blockHash").alias("block_hash"),
        q.quantity_bigint("blockNumber").alias("block_number"),
        q.quantity_bigint("transactionIndex").alias("tx_index"),
        ids.lower_id("from").alias("from_address"),
        ids.lower_id("to").alias("to_address"),
        ids.lower_id("contractAddress").alias("contract_address"),
        q.quantity_bigint("status").alias("status"),
        q.quantity_bigint("gasUsed").alias("gas_used"),
        q.quantity_bigint("cumulativeGasUsed").alias("cumulative_gas_used"),
        q.quantity_decimal20("effectiveGasPrice").alias("effective_gas_price"),
        "logs",
        "fetched_at",
    )


def merged_receipts(raw: DataFrame) -> DataFrame:
    """One row per transaction hash with the logs of its earliest landed copy."""
    typed = normalize_receipt_rows(raw)
    # Ties in landing time go to the lower emitter list first, so a merge over
    # logs cut down to their emitters (``receipt_parties``) picks the same emitters.
    emitters = F.col("logs.address").alias("emitters")
    earliest = F.min(F.struct("fetched_at", emitters, "logs")).alias("earliest")
    # The count needs only the emitter list of the same copy, so receipts
    # without their logs never read log topics or data.
    first_emitters = F.min(F.struct("fetched_at", emitters)).alias("first_emitters")
    merged = _merge(typed, ["tx_hash"], RECEIPT_FIELDS, extra=[earliest, first_emitters])
    return merged.select(
        "tx_hash",
        *RECEIPT_FIELDS,
        F.when(F.col("status").isNotNull(), F.col("status") == 0).alias("is_error"),
        _size0(F.col("first_emitters.emitters")).alias("log_count"),
        F.col("earliest.logs").alias("logs"),
    )


def receipt_parties(raw: DataFrame) -> DataFrame:
    """Landed receipts with each log cut down to its emitter address.

    Jobs that only need who a receipt touched merge these instead of the full
    receipts, so the scan never reads log topics or data.
    """
    return raw.withColumn("logs", F.arrays_zip(F.col("logs.address")))


def receipt_log_places(raw: DataFrame) -> DataFrame:
    """Landed receipts with each log cut down to its emitter, block and index, for ``log_places``."""
    return raw.withColumn("logs", F.arrays_zip("logs.address", "logs.blockHash", "logs.logIndex"))


def log_places(merged: DataFrame) -> DataFrame:
    """The block and index of each log, as in ``logs_table``."""
    rows = merged.select(F.col("block_hash").alias("receipt_block_hash"), F.explode("logs").alias("l"))
    block_hash = F.coalesce(F.lower(F.col("l.blockHash")), F.col("receipt_block_hash"))
    return rows.select(block_hash.alias("block_hash"), q.quantity_bigint(F.col("l.logIndex")).alias("log_index"))


def receipts_table(merged: DataFrame) -> DataFrame:
    return merged.select(*RECEIPT_COLUMNS)


LOG_COLUMNS = [
    "block_hash",
    "log_index",
    "block_number",
    "tx_hash",
    "tx_index",
    "address",
    "topics",
    "data",
    "topic_count",
    "data_bytes",
]


def logs_table(merged: DataFrame) -> DataFrame:
    """One row per log of each receipt's earliest copy, topics in order."""
    rows = merged.select(
        F.col("tx_hash").alias("receipt_tx_hash"),
        F.col("block_hash").alias("receipt_block_hash"),
        F.col("block_number").alias("receipt_block_number"),
        F.col("tx_index").alias("receipt_tx_index"),
        F.explode("logs").alias("l"),
    )
    topics = F.transform(F.col("l.topics"), F.lower)
    return rows.select(
        F.coalesce(F.lower(F.col("l.blockHash")), F.col("receipt_block_hash")).alias("block_hash"),
        q.quantity_bigint(F.col("l.logIndex")).alias("log_index"),
        F.coalesce(q.quantity_bigint(F.col("l.blockNumber")), F.col("receipt_block_number")).alias(
            "block_number"
        ),
        F.col("receipt_tx_hash").alias("tx_hash"),
        F.coalesce(q.quantity_bigint(F.col("l.transactionIndex")), F.col("receipt_tx_index")).alias(
            "tx_index"
        ),
        F.lower(F.col("l.address")).alias("address"),
        topics.alias("topics"),
        F.lower(F.col("l.data")).alias("data"),
        _size0(topics).alias("topic_count"),
        _hex_bytes(F.col("l.data")).alias("data_bytes"),
    )


def receipt_rejects(raw: DataFrame) -> DataFrame:
    big = ["transactionIndex", "blockNumber", "status", "gasUsed", "cumulativeGasUsed"]
    raw_cols = {c: F.col(c) for c in [*big, "effectiveGasPrice"]}
    dec = {c: q.quantity_bigint(c) for c in big}
    dec["effectiveGasPrice"] = q.quantity_decimal20("effectiveGasPrice")
    receipts = _rejects_of(raw, "receipt", raw_cols, dec)
    logs = raw.select(F.explode("logs").alias("l"))
    l_big = ["logIndex", "blockNumber", "transactionIndex"]
    l_raw = {c: F.col(f"l.{c}") for c in l_big}
    l_dec = {c: q.quantity_bigint(F.col(f"l.{c}")) for c in l_big}
    return receipts.unionByName(_rejects_of(logs, "log", l_raw, l_dec))


# --- account states --------------------------------------------------------------

ACCOUNT_STATE_COLUMNS = ["address", "block_number", "balance", "balance_hex", "tx_count"]


def normalize_account_states(raw: DataFrame) -> DataFrame:
    return raw.select(
        ids.lower_id("address").alias("address"),
        ids.is_valid_address("address").alias("valid_address"),
        q.quantity_bigint("blockNumber").alias("block_number"),
        q.quantity_decimal38("balance").alias("balance"),
        q.quantity_wei_hex("balance").alias("balance_hex"),
        q.quantity_bigint("transactionCount").alias("tx_count"),
        "fetched_at",
    )


def account_states_table(raw: DataFrame) -> DataFrame:
    """One observation per (address, block); malformed addresses give no row."""
    typed = normalize_account_states(raw).where("valid_address AND block_number IS NOT NULL")
    return _merge(typed, ["address", "block_number"], ["balance", "balance_hex", "tx_count"]).select(
        *ACCOUNT_STATE_COLUMNS
    )


def account_state_rejects(raw: DataFrame) -> DataFrame:
    address = F.struct(
        F.lit("account_state").alias("entity"),
        F.lit("address").alias("column_name"),
        F.col("address").alias("raw_value"),
        F.when(~ids.is_valid_address("address"), F.lit("malformed_address")).alias("reason"),
    )
    quantities = [
        F.struct(
            F.lit("account_state").alias("entity"),
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            q.narrow_reason(name, decoded).alias("reason"),
        )
        for name, decoded in [
            ("balance", q.quantity_hex64("balance")),
            ("blockNumber", q.quantity_bigint("blockNumber")),
            ("transactionCount", q.quantity_bigint("transactionCount")),
        ]
    ]
    return raw.select(F.inline(F.array(address, *quantities))).where(F.col("reason").isNotNull())


# --- blob sidecars and beacon headers --------------------------------------------

BLOB_FIELDS = [
    "blob",
    "kzg_commitment",
    "kzg_proof",
    "inclusion_proof",
    "proposer_index",
    "parent_root",
    "state_root",
    "body_root",
    "signature",
]

BLOB_COLUMNS = [
    "slot",
    "blob_index",
    "blob",
    "blob_bytes",
    "kzg_commitment",
    "kzg_proof",
    "inclusion_proof",
    "proof_count",
    "proposer_index",
    "parent_root",
    "state_root",
    "body_root",
    "signature",
]


def _hex_payload(c: Column) -> Column:
    body = F.regexp_replace(c, r"\A0x", "")
    return F.when(body.rlike(r"\A([0-9a-fA-F]{2})*\z"), F.unhex(body))


def normalize_blob_rows(raw: DataFrame) -> DataFrame:
    """One typed row per listed sidecar of each landed response."""
    rows = raw.select(q.quantity_bigint("slot").alias("slot"), "fetched_at", F.explode("data").alias("d"))
    header = F.col("d.signed_block_header")
    return rows.select(
        "slot",
        "fetched_at",
        q.quantity_bigint(F.col("d.index")).alias("blob_index"),
        _hex_payload(F.col("d.blob")).alias("blob"),
        F.lower(F.col("d.kzg_commitment")).alias("kzg_commitment"),
        F.lower(F.col("d.kzg_proof")).alias("kzg_proof"),
        F.transform(F.col("d.kzg_commitment_inclusion_proof"), F.lower).alias("inclusion_proof"),
        q.quantity_bigint(header["message"]["proposer_index"]).alias("proposer_index"),
        F.lower(header["message"]["parent_root"]).alias("parent_root"),
        F.lower(header["message"]["state_root"]).alias("state_root"),
        F.lower(header["message"]["body_root"]).alias("body_root"),
        F.lower(header["signature"]).alias("signature"),
    )


def blobs_table(raw: DataFrame) -> DataFrame:
    """One row per (slot, blob index); repeated responses collapse."""
    return merge_blobs(normalize_blob_rows(raw))


def merge_blobs(copies: DataFrame) -> DataFrame:
    """The blobs of typed copies (``normalize_blob_rows``)."""
    merged = _merge(copies, ["slot", "blob_index"], BLOB_FIELDS)
    return merged.select(
        "slot",
        "blob_index",
        "blob",
        F.length("blob").cast("bigint").alias("blob_bytes"),
        "kzg_commitment",
        "kzg_proof",
        "inclusion_proof",
        _size0(F.col("inclusion_proof")).alias("proof_count"),
        "proposer_index",
        "parent_root",
        "state_root",
        "body_root",
        "signature",
    )


def requested_slots(raw: DataFrame) -> DataFrame:
    """One row per requested slot with the largest blob count any copy listed."""
    return merge_slots(normalize_slots(raw))


def normalize_slots(raw: DataFrame) -> DataFrame:
    """The slot and blob count of each landed response."""
    return raw.select(q.quantity_bigint("slot").alias("slot"), _size0(F.col("data.index")).alias("blob_count"))


def merge_slots(copies: DataFrame) -> DataFrame:
    return copies.groupBy("slot").agg(F.max("blob_count").alias("blob_count"))


BEACON_HEADER_COLUMNS = [
    "root",
    "slot",
    "proposer_index",
    "parent_root",
    "state_root",
    "body_root",
    "signature",
    "canonical",
    "execution_optimistic",
    "finalized",
]


def beacon_headers_table(raw: DataFrame) -> DataFrame:
    """One row per lower-cased header root; flags from its latest response."""
    rows = raw.select(
        "execution_optimistic", "finalized", "fetched_at", F.explode("data").alias("d")
    )
    message = F.col("d.header.message")
    typed = rows.select(
        F.lower(F.col("d.root")).alias("root"),
        "fetched_at",
        q.quantity_bigint(message["slot"]).alias("slot"),
        q.quantity_bigint(message["proposer_index"]).alias("proposer_index"),
        F.lower(message["parent_root"]).alias("parent_root"),
        F.lower(message["state_root"]).alias("state_root"),
        F.lower(message["body_root"]).alias("body_root"),
        F.lower(F.col("d.header.signature")).alias("signature"),
        F.col("d.canonical").alias("canonical"),
        "execution_optimistic",
        "finalized",
    )
    fields = BEACON_HEADER_COLUMNS[1:]
    latest = typed.groupBy("root").agg(F.max(F.struct("fetched_at", *fields)).alias("l"))
    return latest.select("root", *[F.col(f"l.{c}").alias(c) for c in fields])
