"""Catching up with a node: what is asked, what lands, and what a second run asks again."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from chainweave.plans.sync import GrowingTables, RpcNode, sync_chain
from chainweave.sources.transports import request_bucket, request_key

ALICE, BOB, TOKEN = ("0x" + c * 40 for c in "abc")


def _hash(n: int) -> str:
    return f"0x{n:064x}"


def _block(number: int, transactions: int) -> dict:
    """A made-up block in the node's spelling; its transactions are numbered 100 * number on."""
    txs = [
        {"hash": _hash(100 * number + i), "from": ALICE, "to": BOB, "nonce": hex(i), "value": "0x5", "blockNumber": hex(number),
         "transactionIndex": hex(i)}
        for i in range(transactions)
    ]
    return {"number": hex(number), "hash": _hash(number), "timestamp": hex(number), "transactions": txs, "uncles": [], "withdrawals": []}


def _receipt(number: int, i: int) -> dict:
    log = {"address": TOKEN, "topics": [], "data": "0x", "logIndex": hex(i)}
    return {"transactionHash": _hash(100 * number + i), "transactionIndex": hex(i), "blockHash": _hash(number), "blockNumber": hex(number),
            "from": ALICE, "to": BOB, "status": "0x1", "gasUsed": "0x5208", "logs": [log] if i else []}


def _answers(blocks, receipts, states, head) -> dict[str, object]:
    found = {request_key("eth_blockNumber", []): hex(head)}
    found |= {request_key("eth_getBlockByNumber", [hex(n), True]): _block(n, size) for n, size in blocks.items()}
    found |= {request_key("eth_getTransactionReceipt", [_hash(100 * n + i)]): _receipt(n, i) for n, i in receipts}
    for address, number in states:
        found[request_key("eth_getBalance", [address, hex(number)])] = "0x10"
        found[request_key("eth_getTransactionCount", [address, hex(number)])] = "0x1"
    return found


def _node(spark, scratch, name, *answers) -> RpcNode:
    folder = os.path.join(scratch, name)
    rows = [(k, json.dumps(v), request_bucket(k)) for k, v in _answers(*answers).items()]
    spark.createDataFrame(rows, "key string, response string, bucket string").write.partitionBy("bucket").parquet(f"{folder}/answers")
    return RpcNode(spark, {"kind": "replay", "folder": f"{folder}/answers"}, f"{folder}/fetched", first_block=7, partitions=2)


def _requests(outcome):
    return {(r["data_type"], r["block_or_slot"], r["record_id"]): r["landed"] for r in outcome.collect()}


def test_runs_ask_for_what_is_missing(spark, scratch):
    tables = GrowingTables(spark, os.path.join(scratch, "synced"))
    # Block 8 and one receipt fail at first, and so does one state.
    states = [(ALICE, 7), (ALICE, 9), (BOB, 9), (TOKEN, 9)]
    first = _node(spark, scratch, "node-1", {7: 1, 9: 2}, [(7, 0), (9, 1)], states, 9)
    entries = spark.createDataFrame(
        [(1, "receipt", 7, _hash(700)), (2, "block", 9, ""), (3, "blob", 5, "0"), (4, "block", 8, "")],
        "entry_id bigint, data_type string, block_or_slot bigint, record_id string",
    )
    got = _requests(sync_chain(first, tables, entries))
    assert got == {
        ("block", 7, ""): True, ("block", 8, ""): False, ("block", 9, ""): True,
        ("receipt", 7, _hash(700)): True, ("receipt", 9, _hash(900)): False, ("receipt", 9, _hash(901)): True,
        ("address", 7, ALICE): True, ("address", 7, BOB): False,
        ("address", 9, ALICE): True, ("address", 9, BOB): True, ("address", 9, TOKEN): True,
    }
    left = {tuple(r) for r in tables.newest("retries").collect()}
    assert left == {key for key, landed in got.items() if not landed} | {("blob", 5, "0")}
    assert {r["block_number"]: r["processed"] for r in tables.newest("block_sync").collect()} == {7: True, 9: False}

    again = _requests(sync_chain(first, tables))
    assert again == {key: False for key, landed in got.items() if not landed}, "a second run asks exactly for what failed"

    # The node recovers and has moved on by one block.
    whole = _node(spark, scratch, "node-2", {7: 1, 8: 0, 9: 2, 10: 0}, [(7, 0), (9, 0), (9, 1)], [*states, (BOB, 7)], 10)
    healed = _requests(sync_chain(whole, tables))
    assert healed == {key: True for key in [*again, ("block", 10, "")]}
    assert {tuple(r) for r in tables.newest("retries").collect()} == {("blob", 5, "0")}
    assert {r["block_number"]: r["processed"] for r in tables.newest("block_sync").collect()} == dict.fromkeys(range(7, 11), True)
    assert sync_chain(whole, tables).count() == 0


def test_failed_requests_are_queued_once(spark, scratch):
    """Made-up entries: 8 and the receipt fail again, 99 lies beyond the head, and one entry of 8 names a record."""
    tables = GrowingTables(spark, os.path.join(scratch, "queued-once"))
    entries = [("block", 8, ""), ("block", 8, ""), ("block", 8, "x"), ("block", 99, ""), ("block", 7, ""), ("receipt", 7, _hash(700))]
    sync_chain(
        _node(spark, scratch, "node-3", {7: 1}, [], [], 9), tables,
        spark.createDataFrame([(i, *e) for i, e in enumerate(entries)], "entry_id bigint, data_type string, block_or_slot bigint, record_id string"),
    )
    left = tables.newest("retries")
    assert sorted(map(tuple, left.collect())) == [("block", 8, ""), ("block", 8, "x"), ("block", 9, ""), ("block", 99, ""), ("receipt", 7, _hash(700))]


def test_landing_twice_adds_nothing(spark, scratch):
    tables = GrowingTables(spark, os.path.join(scratch, "landed-twice"))
    states = spark.createDataFrame([(ALICE, 1, "0x0", 1)], "address string, block_number bigint, balance_hex string, tx_count bigint")
    states = states.withColumn("balance", F.lit(0).cast("decimal(38,0)"))
    assert tables.read("account_states").count() == 0
    for _ in range(2):
        tables.land("account_states", states)
        assert tables.read("account_states").count() == 1
