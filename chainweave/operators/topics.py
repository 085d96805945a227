"""The message log: routing, decoding and loading of topic messages.

Each message carries one entity in the node's JSON spelling.  Routing is a
filter on the topic plus a JSON-object check; decoding reuses the entity
builders, so a block loaded from the log is typed exactly like a landed block.
Redelivered messages (same key, new offset) load once: the copy with the lowest
``ingest_ts`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainweave import schemas
from chainweave.functions import quantities as q
from chainweave.operators import entities as E

REASON_UNKNOWN_TOPIC = "unknown_topic"
REASON_BAD_PAYLOAD = "bad_payload"
ROUTE_REJECTED = "rejected"

KEY_FIELDS = "hash STRING, transactionHash STRING, address STRING, blockNumber STRING, slot STRING, index STRING"


def _is_json_object(c) -> F.Column:
    """Whether the whole text is one JSON object.

    The text is read as the first element of a list that ends in a mark of its
    own.  Text that closes the list or adds elements moves or hides that mark.
    """
    mark = F.xxhash64(c).cast("string")
    listed = F.concat(F.lit("["), c, F.lit(',{"mark":"'), mark, F.lit('"}]'))
    parsed = F.from_json(listed, "array<map<string, string>>", {"allowSingleQuotes": "false"})
    ends = F.get(parsed, F.lit(1))["mark"] == mark
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & ends, F.lit(False))


def entity_key(topic, value) -> F.Column:
    """The lower-cased natural key of a message's entity, as text."""
    k = F.from_json(value, KEY_FIELDS)
    t = F.col(topic) if isinstance(topic, str) else topic
    return (
        F.when(t == schemas.TOPIC_BLOCK, F.lower(k["hash"]))
        .when(t == schemas.TOPIC_TRANSACTION, F.lower(k["hash"]))
        .when(t == schemas.TOPIC_RECEIPT, F.lower(k["transactionHash"]))
        .when(
            t == schemas.TOPIC_ADDRESS,
            F.concat(F.lower(k["address"]), F.lit(":"), q.quantity_bigint(k["blockNumber"]).cast("string")),
        )
        .when(
            t == schemas.TOPIC_BLOB,
            F.concat(
                q.quantity_bigint(k["slot"]).cast("string"), F.lit(":"), q.quantity_bigint(k["index"]).cast("string")
            ),
        )
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its validity, rejection reason and entity key."""
    known = F.col("topic").isin(*schemas.KNOWN_TOPICS)
    is_object = _is_json_object(F.col("value"))
    valid = known & is_object
    reason = F.when(~known, F.lit(REASON_UNKNOWN_TOPIC)).when(~is_object, F.lit(REASON_BAD_PAYLOAD))
    return messages.select(
        "*",
        valid.alias("valid"),
        reason.alias("reason"),
        F.when(valid, entity_key("topic", "value")).alias("entity_key"),
    )


def read_topics(messages: DataFrame) -> DataFrame:
    return classify_messages(messages).select(
        "kafka_partition", "kafka_offset", "topic", "ingest_ts", "valid", "entity_key"
    )


def route_topics(messages: DataFrame) -> DataFrame:
    """One routed row per message; rejected ones carry their reason."""
    c = classify_messages(messages)
    return c.select(
        "kafka_partition",
        "kafka_offset",
        F.when(F.col("valid"), F.col("topic")).otherwise(F.lit(ROUTE_REJECTED)).alias("route"),
        "reason",
    )


def message_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("valid")).select(
        "topic", "kafka_partition", "kafka_offset", "ingest_ts", "value", "reason"
    )


def topic_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("value").alias("distinct_values")
    )


def earliest_messages(classified: DataFrame) -> DataFrame:
    """The lowest-``ingest_ts`` valid message of every (topic, key): one shuffle for all topics."""
    rows = classified.where(F.col("valid") & F.col("entity_key").isNotNull())
    first = rows.groupBy("topic", "entity_key").agg(
        F.min(F.struct("ingest_ts", "kafka_partition", "kafka_offset", "value")).alias("m")
    )
    return first.select(
        "topic", "entity_key", F.col("m.ingest_ts").alias("fetched_at"), F.col("m.value").alias("value")
    )


def earliest_per_key(firsts: DataFrame, topic: str) -> DataFrame:
    """One topic's part of ``earliest_messages``."""
    return firsts.where(F.col("topic") == topic).select("entity_key", "fetched_at", "value")


def _decoded(df: DataFrame, schema: str) -> DataFrame:
    return df.select("fetched_at", F.from_json("value", schema).alias("p")).select("p.*", "fetched_at")


def decode_blocks(firsts: DataFrame) -> DataFrame:
    return E.blocks_table(_decoded(earliest_per_key(firsts, schemas.TOPIC_BLOCK), schemas.RAW_BLOCK_MESSAGE))


def decode_transactions(firsts: DataFrame) -> DataFrame:
    """The transactions; the log gives them no block time (see ``with_block_times``)."""
    raw = earliest_per_key(firsts, schemas.TOPIC_TRANSACTION).select(
        "fetched_at", F.from_json("value", schemas.RAW_TRANSACTION).alias("t")
    )
    t = F.col("t")
    typed = raw.select(
        F.lower(t["blockHash"]).alias("block_hash"),
        q.quantity_bigint(t["blockNumber"]).alias("block_number"),
        F.lit(None).cast("bigint").alias("block_timestamp"),
        *E._typed_transaction(t),
    )
    return typed.select(*E.TRANSACTION_COLUMNS[:-1], E._hex_bytes(F.col("input")).alias("input_bytes"))


def with_block_times(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Loaded transactions with the time of their block, where that is loaded too."""
    times = blocks.select("block_hash", "block_timestamp")
    return transactions.drop("block_timestamp").join(times, "block_hash", "left").select(*transactions.columns)


def decode_receipts(firsts: DataFrame) -> DataFrame:
    """Receipts with their nested logs (see ``entities.merged_receipts``)."""
    return E.merged_receipts(_decoded(earliest_per_key(firsts, schemas.TOPIC_RECEIPT), schemas.RAW_RECEIPT_MESSAGE))


def decode_account_states(firsts: DataFrame) -> DataFrame:
    raw = _decoded(earliest_per_key(firsts, schemas.TOPIC_ADDRESS), schemas.RAW_ACCOUNT_STATE_MESSAGE)
    return E.account_states_table(raw)


def decode_blobs(firsts: DataFrame) -> DataFrame:
    raw = earliest_per_key(firsts, schemas.TOPIC_BLOB).select(
        "fetched_at", F.from_json("value", schemas.RAW_BLOB_MESSAGE).alias("b")
    )
    as_response = raw.select(
        F.col("b.slot").alias("slot"),
        "fetched_at",
        F.array(F.struct(*[F.col(f"b.{f}").alias(f) for f in [
            "index", "blob", "signed_block_header", "kzg_commitment", "kzg_proof", "kzg_commitment_inclusion_proof",
        ]])).alias("data"),
    )
    return E.blobs_table(as_response)


ENTITY_TABLES = {
    schemas.TOPIC_BLOCK: "blocks",
    schemas.TOPIC_TRANSACTION: "transactions",
    schemas.TOPIC_RECEIPT: "receipts",
    schemas.TOPIC_ADDRESS: "account_states",
    schemas.TOPIC_BLOB: "blobs",
}


def decode_entities(firsts: DataFrame) -> dict[str, DataFrame]:
    """The entity tables of messages already unique per (topic, key).

    ``firsts`` has ``topic, entity_key, fetched_at, value`` (see ``earliest_messages``).
    """
    receipts = decode_receipts(firsts)
    return {
        "blocks": decode_blocks(firsts),
        "transactions": decode_transactions(firsts),
        "receipts": E.receipts_table(receipts),
        "logs": E.logs_table(receipts),
        "account_states": decode_account_states(firsts),
        "blobs": decode_blobs(firsts),
    }


def decode_all(classified: DataFrame, firsts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The entity tables one message log loads, plus logs and rejects.

    ``firsts`` is ``earliest_messages(classified)``; callers that write all the
    tables pass it persisted so the deduplication shuffle runs once.
    """
    if firsts is None:
        firsts = earliest_messages(classified)
    tables = decode_entities(firsts)
    tables["transactions"] = with_block_times(tables["transactions"], tables["blocks"])
    return {**tables, "rejects": message_rejects(classified)}


def topic_report(classified: DataFrame, loaded_counts: dict[str, int]) -> DataFrame:
    """Per topic seen: messages read, rejected, and distinct keys loaded."""
    counts = classified.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.sum((~F.col("valid")).cast("int")).cast("bigint").alias("rejected")
    )
    loaded = F.create_map(*[x for t, n in loaded_counts.items() for x in (F.lit(t), F.lit(n).cast("bigint"))])
    return counts.select(
        "topic", "messages", "rejected", F.coalesce(loaded[F.col("topic")], F.lit(0).cast("bigint")).alias("loaded_keys")
    )


# Timestamps keep their microseconds, so a published record decodes back to the same row.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def publish_messages(tables: dict[str, DataFrame]) -> DataFrame:
    """One message per typed record: topic, lower-cased record key and JSON value."""
    def msgs(df: DataFrame, topic: str, key) -> DataFrame:
        value = F.to_json(F.struct(*df.columns), JSON_OPTIONS)
        return df.select(F.lit(topic).alias("topic"), key.alias("record_key"), value.alias("value"))

    parts = [
        msgs(tables["blocks"], schemas.TOPIC_BLOCK, F.col("block_hash")),
        msgs(tables["transactions"], schemas.TOPIC_TRANSACTION, F.col("tx_hash")),
        msgs(tables["receipts"], schemas.TOPIC_RECEIPT, F.col("tx_hash")),
        msgs(
            tables["account_states"],
            schemas.TOPIC_ADDRESS,
            F.concat(F.col("address"), F.lit(":"), F.col("block_number").cast("string")),
        ),
        msgs(
            tables["blobs"],
            schemas.TOPIC_BLOB,
            F.concat(F.col("slot").cast("string"), F.lit(":"), F.col("blob_index").cast("string")),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
