"""Streaming jobs equal their batch counterparts across micro-batches and a restart.

Each test lands a table again as several files in a fresh folder, the earlier
half before a first run and the later half before a restart from the same
checkpoint, then compares the streaming tables with the batch jobs.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from chainweave.operators import addresses as A
from chainweave.operators.common import midpoint_timestamp
from chainweave.plans import jobs
from chainweave.sources.landed import read_landed
from chainweave.streaming import entities as SE
from chainweave.streaming import index as SI


def _land_and_run(spark, sf_dir, table, order, run):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(root, x) for x in ("landing", "tables", "checkpoints"))
    raw = read_landed(spark, sf_dir, table)
    cut = midpoint_timestamp(raw, order)
    for part in (raw.where(F.col(order) < cut), raw.where(F.col(order) >= cut)):
        part.repartitionByRange(2, order).write.mode("append").parquet(landing)
        run(landing, out, ckpt)
    return out


def _state_folders(out):
    checkpoints = os.path.join(os.path.dirname(out), "checkpoints")
    return [path for path, folders, _ in os.walk(checkpoints) if os.path.basename(path) == "state"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_blocks_equal_batch(spark, sf_small):
    out = _land_and_run(
        spark, sf_small, "node_blocks", "fetched_at",
        lambda l, o, c: SE.run_block_streams(spark, l, o, c, max_files_per_trigger=1),
    )
    cols = jobs.INGEST_BLOCK_COLUMNS
    assert _rows(SE.current_blocks(spark, out).select(*cols)) == _rows(jobs.ingest_node_blocks_job(spark, sf_small).select(*cols))
    tx_cols = jobs.EXPLODED_TX_COLUMNS
    transactions = _rows(jobs.explode_transactions_job(spark, sf_small).select(*tx_cols))
    assert _rows(SE.current_transactions(spark, out).select(*tx_cols)) == transactions
    # A compacted table gives the same rows from fewer copies, and later batches go on top.
    assert SE.compact(spark, out, SE.TRANSACTIONS) is not None and SE.compact(spark, out, SE.BLOCKS) is not None
    assert _rows(SE.current_transactions(spark, out).select(*tx_cols)) == transactions
    assert _rows(SE.current_blocks(spark, out).select(*cols)) == _rows(jobs.ingest_node_blocks_job(spark, sf_small).select(*cols))
    assert _state_folders(out) == [], "typed rows are appended without state"


def test_stream_blobs_equal_batch(spark, sf_small):
    out = _land_and_run(
        spark, sf_small, "beacon_sidecars", "fetched_at",
        lambda l, o, c: SE.run_blob_streams(spark, l, o, c, max_files_per_trigger=1),
    )
    cols = ["slot", "blob_index", "blob_bytes", "kzg_commitment"]
    assert _rows(SE.current_blobs(spark, out).select(*cols)) == _rows(jobs.ingest_blob_sidecars_job(spark, sf_small).select(*cols))
    assert _rows(SE.current_slot_sync(spark, out)) == _rows(jobs.slot_sync_status_job(spark, sf_small))
    assert _state_folders(out) == []


def test_stream_index_equals_batch_load(spark, sf_small):
    out = _land_and_run(
        spark, sf_small, "topic_messages", "ingest_ts",
        lambda l, o, c: SI.run_index_stream(spark, l, o, c, max_files_per_trigger=1),
    )
    assert _rows(SI.index_report(spark, out)) == _rows(jobs.index_topic_log_job(spark, sf_small))
    loaded = SI.loaded_table(spark, out, "receipts")
    assert loaded.count() == loaded.select("tx_hash").distinct().count()
    batch_dir = os.path.join(tempfile.mkdtemp(prefix="batch-index-"), "tables")
    jobs.index_topic_log(spark, read_landed(spark, sf_small, "topic_messages"), batch_dir)
    assert SI.loaded_table(spark, out, "transactions").where("block_timestamp IS NOT NULL").count() > 0
    for table in ("blocks", "blobs", "receipts", "logs", "account_states", "transactions"):
        streamed = SI.loaded_table(spark, out, table)
        batch = spark.read.parquet(os.path.join(batch_dir, table)).select(*streamed.columns)
        assert _rows(streamed) == _rows(batch), table


def test_stream_index_replayed_batch_keeps_its_rows(spark, sf_small, scratch):
    messages = read_landed(spark, sf_small, "topic_messages")
    out = tempfile.mkdtemp(prefix="replay-", dir=scratch)
    SI.load_batch(messages, 0, out)
    SI.count_batch(messages, 0, out)
    before = SI.index_report(spark, out).collect()
    SI.load_batch(messages, 0, out)
    SI.count_batch(messages, 0, out)
    assert sorted(map(tuple, SI.index_report(spark, out).collect())) == sorted(map(tuple, before))


def test_stream_index_keeps_the_earliest_copy(spark, scratch):
    # Made-up messages: unlike copies of one account state and one block, in one batch and in two.
    def message(offset, second, topic, value):
        return 0, offset, topic, value, f"2024-01-01 00:00:{second:02d}"

    def state(balance):
        return f'{{"address": "0x{"a" * 40}", "blockNumber": "0x5", "balance": "{balance}", "nonce": "0x1"}}'

    def block(number):
        return f'{{"hash": "0x{"b" * 64}", "number": "{number}", "timestamp": "0x1"}}'

    out = tempfile.mkdtemp(prefix="earliest-", dir=scratch)
    batches = [
        [message(1, 9, "Address", state("0x9")), message(2, 4, "Address", state("0x4")), message(3, 2, "Block", block("0x2"))],
        [message(4, 7, "Address", state("0x7")), message(5, 1, "Block", block("0x1"))],
    ]
    for i, rows in enumerate(batches):
        raw = spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, topic STRING, value STRING, at STRING")
        SI.load_batch(raw.withColumn("ingest_ts", F.to_timestamp("at")).drop("at"), i, out)
    assert [r["balance"] for r in SI.loaded_table(spark, out, "account_states").collect()] == [4]
    assert [r["block_number"] for r in SI.loaded_table(spark, out, "blocks").collect()] == [1]


def test_stream_address_state_equals_batch_fold(spark, sf_small):
    out = _land_and_run(
        spark, sf_small, "topic_messages", "ingest_ts",
        lambda l, o, c: SE.run_address_stream(spark, l, o, c, max_files_per_trigger=1),
    )
    cols = SE.STREAM_ADDRESS_COLUMNS
    batch = A.fold_addresses(SE.message_fold_input(read_landed(spark, sf_small, "topic_messages")))
    assert _rows(SE.current_addresses(spark, out).select(*cols)) == _rows(batch.select(*cols))
