"""Continuous load of the message log into the entity tables.

Two streaming queries share the landing folder:

* the **load** query takes the earliest message of every (topic, key) in a
  batch, decodes it exactly like the batch loader (``plans.jobs.index_topic_log``)
  and writes the entity tables to its own ``batch_id=N`` folders, next to the
  keys and landing times it loaded.  It keeps no state, so a batch costs work
  in proportion to its own size, never to the history loaded so far;
* the **count** query writes, per batch, the messages read and rejected per
  topic and the rejected messages themselves.

A batch replayed after a failure writes a new attempt of its folders; readers
keep the latest committed attempt per batch, so it neither loses nor duplicates
rows.  Of a key that several batches brought, readers keep the copy that landed
first, so the tables equal a batch load of the whole log in any order of arrival.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave import schemas
from chainweave.operators import topics as Tp
from chainweave.operators.loads import write_tables
from chainweave.streaming.common import batch_path, landing_stream, read_batches, run_available

COUNTS_TABLE = "topic_counts"
REJECTS_TABLE = "rejects"
KEYS_TABLE = "loaded_keys"
#: Per entity table, the columns that spell the message key.
KEY_COLUMNS = {
    "blocks": ["block_hash"],
    "transactions": ["tx_hash"],
    "receipts": ["tx_hash"],
    "logs": ["tx_hash"],
    "account_states": ["address", "block_number"],
    "blobs": ["slot", "blob_index"],
}


def load_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Decode the earliest message of every (topic, key) of one batch into the entity tables."""
    # Seven tables read this batch; persisting it runs the deduplication once.
    firsts = Tp.earliest_messages(Tp.classify_messages(batch)).persist()
    tables = {**Tp.decode_entities(firsts), KEYS_TABLE: firsts.select("topic", "entity_key", "fetched_at")}
    try:
        write_tables({batch_path(out_dir, name, batch_id): df for name, df in tables.items()}, mode="errorifexists")
    finally:
        firsts.unpersist()


def count_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Per-topic message and reject counts of one batch, and its rejected messages."""
    classified = Tp.classify_messages(batch).persist()
    try:
        counts = classified.groupBy("topic").agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum((~F.col("valid")).cast("bigint")).alias("rejected"),
        )
        write_tables(
            {
                batch_path(out_dir, COUNTS_TABLE, batch_id): counts,
                batch_path(out_dir, REJECTS_TABLE, batch_id): Tp.message_rejects(classified),
            },
            mode="errorifexists",
        )
    finally:
        classified.unpersist()


def index_writers(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None):
    """The load and count stream writers; start them with ``run_available`` or a trigger."""
    messages = landing_stream(spark, landing_dir, schemas.TOPIC_MESSAGES, max_files_per_trigger)
    ckpt = checkpoint_dir.rstrip("/")
    loads = (
        messages.writeStream.foreachBatch(lambda df, batch_id: load_batch(df, batch_id, out_dir))
        .option("checkpointLocation", f"{ckpt}/loads")
        .queryName("stream_index_loads")
    )
    counts = (
        messages.writeStream.foreachBatch(lambda df, batch_id: count_batch(df, batch_id, out_dir))
        .option("checkpointLocation", f"{ckpt}/counts")
        .queryName("stream_index_counts")
    )
    return [loads, counts]


def run_index_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    run_available(*index_writers(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger))


def _earliest_loads(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """Rows of an entity table, each key from the batch that brought its earliest message."""
    rows = read_batches(spark, out_dir, table)
    if rows is None:
        return None
    topic = next((t for t, name in Tp.ENTITY_TABLES.items() if name == table), schemas.TOPIC_RECEIPT)
    keys = (
        read_batches(spark, out_dir, KEYS_TABLE)
        .where(F.col("topic") == topic)
        .groupBy(F.col("entity_key").alias("chosen_key"))
        .agg(F.min_by("batch_id", F.struct("fetched_at", "batch_id")).alias("chosen_batch"))
    )
    key = F.concat_ws(":", *(F.col(c).cast("string") for c in KEY_COLUMNS[table]))
    return rows.join(keys, (key == F.col("chosen_key")) & (F.col("batch_id") == F.col("chosen_batch")), "left_semi")


def index_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per topic seen: messages read, rejected, and distinct keys loaded so far."""
    counts = read_batches(spark, out_dir, COUNTS_TABLE).groupBy("topic").agg(
        F.sum("messages").cast("bigint").alias("messages"), F.sum("rejected").cast("bigint").alias("rejected")
    )
    loaded_parts = []
    for topic, table in Tp.ENTITY_TABLES.items():
        df = _earliest_loads(spark, out_dir, table)
        if df is not None:
            loaded_parts.append(df.groupBy(F.lit(topic).alias("topic")).agg(F.count(F.lit(1)).alias("loaded_keys")))
    if not loaded_parts:
        return counts.withColumn("loaded_keys", F.lit(0).cast("bigint"))
    loaded = reduce(DataFrame.unionByName, loaded_parts)
    return counts.join(loaded, "topic", "left").select(
        "topic", "messages", "rejected", F.coalesce("loaded_keys", F.lit(0)).cast("bigint").alias("loaded_keys")
    )


def loaded_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One entity table as loaded by all batches so far; blocks may load after their transactions."""
    rows = _earliest_loads(spark, out_dir, table).drop("batch_id")
    return Tp.with_block_times(rows, loaded_table(spark, out_dir, "blocks")) if table == "transactions" else rows
