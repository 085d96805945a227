"""Node sources over the replay transport: fetched rows parse into the landed shapes,
unanswered keys come back as errors, and nothing needs a node."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chainweave.operators import entities as E
from chainweave.sources import node as N
from chainweave.sources.transports import HttpTransport, ReplayTransport, request_bucket, request_key


def _replay_folder(spark, answers: dict[str, str]) -> dict:
    folder = os.path.join(tempfile.mkdtemp(prefix="replay-test-"), "answers")
    rows = [(k, v, request_bucket(k)) for k, v in answers.items()]
    spark.createDataFrame(rows, "key STRING, response STRING, bucket STRING").write.partitionBy("bucket").parquet(folder)
    return {"kind": "replay", "folder": folder}


# Made up for the test: two small blocks in the node's JSON spelling.
BLOCK_A = {"number": "0x10", "hash": "0xAA" + "0" * 62, "parentHash": "0x" + "1" * 64, "timestamp": "0x64",
           "transactions": [{"hash": "0x" + "2" * 64, "from": "0x" + "3" * 40, "to": None, "nonce": "0x1", "value": "0x0"}],
           "uncles": [], "withdrawals": []}
BLOCK_B = {"number": "0x11", "hash": "0x" + "b" * 64, "parentHash": "0xaa" + "0" * 62, "timestamp": "0x70",
           "transactions": [], "uncles": [], "withdrawals": None}


def test_scan_blocks_replay(spark):
    options = _replay_folder(spark, {
        request_key("eth_getBlockByNumber", ["0x10", True]): json.dumps(BLOCK_A),
        request_key("eth_getBlockByNumber", ["0x11", True]): json.dumps(BLOCK_B),
    })
    fetched = N.scan_blocks(N.block_numbers(spark, 16, 18), options, batch_size=2, partitions=2).cache()
    assert fetched.count() == 3
    errors = N.fetch_errors(fetched).collect()
    assert [(r["key"], r["error"]) for r in errors] == [("18", "not found")]
    blocks = E.blocks_table(N.parse_blocks(fetched)).orderBy("block_number").collect()
    assert [(b["block_number"], b["block_hash"], b["tx_count"]) for b in blocks] == [
        (16, "0xaa" + "0" * 62, 1),
        (17, "0x" + "b" * 64, 0),
    ]


def test_account_states_replay(spark):
    address = "0x" + "c" * 40
    options = _replay_folder(spark, {
        request_key("eth_getBalance", [address, "0x10"]): json.dumps("0xde0b6b3a7640000"),
        request_key("eth_getTransactionCount", [address, "0x10"]): json.dumps("0x5"),
    })
    touched = spark.createDataFrame(
        [(16, address), (17, address), (16, "0x12")], "block_number BIGINT, address STRING"
    )
    fetched = N.fetch_account_states(touched, options, partitions=2)
    rows = {r["blockNumber"]: r for r in fetched.collect()}
    assert set(rows) == {"0x10", "0x11"}
    assert rows["0x10"]["balance"] == "0xde0b6b3a7640000" and rows["0x10"]["error"] is None
    assert rows["0x11"]["error"] == "not found"
    states = E.account_states_table(fetched.where(F.col("error").isNull()).drop("error")).collect()
    assert [(s["address"], s["block_number"], str(s["balance"]), s["tx_count"]) for s in states] == [
        (address, 16, "1000000000000000000", 5)
    ]


def test_beacon_header_object_is_wrapped(spark):
    header = {"message": {"slot": "7", "proposer_index": "3", "parent_root": "0x01", "state_root": "0x02", "body_root": "0x03"},
              "signature": "0x04"}
    options = _replay_folder(spark, {
        request_key("GET", ["/eth/v1/beacon/headers/7"]): json.dumps(
            {"execution_optimistic": False, "finalized": True, "data": {"root": "0xAB", "canonical": True, "header": header}}
        ),
    })
    slots = spark.createDataFrame([("7",), ("8",)], "slot STRING")
    parsed = N.parse_beacon_headers(N.scan_beacon_headers(slots, options))
    rows = E.beacon_headers_table(parsed).collect()
    assert [(r["root"], r["slot"], r["finalized"]) for r in rows] == [("0xab", 7, True)]


def test_http_transport_reports_unreachable_node():
    transport = HttpTransport("http://127.0.0.1:9/", timeout=2)
    answers = transport.rpc([("eth_blockNumber", [])])
    assert answers[0][0] is None and answers[0][1].startswith("transport")


def test_recorded_answers_must_be_in_a_mounted_folder():
    assert ReplayTransport("file:///answers").folder == "/answers"
    with pytest.raises(ValueError, match="mounted"):
        ReplayTransport("s3a://bucket/answers")


def test_chain_head_is_asked_from_the_node(spark):
    options = _replay_folder(spark, {request_key("eth_blockNumber", []): '"0x11"'})
    assert N.chain_head(options) == 17
    with pytest.raises(RuntimeError, match="not found"):
        N.chain_head(_replay_folder(spark, {request_key("other", []): '"0x1"'}))


def test_recorded_answers_are_joined_not_read_by_each_task(spark):
    answers = spark.createDataFrame(
        [(request_key("eth_getTransactionByHash", ["0xa"]), '{"hash":"0xa"}'), (request_key("GET", ["/eth/v1/beacon/headers/7"]), "{}")],
        "key string, response string",
    )
    options = {"kind": "recorded", "answers": answers}
    fetched = N.fetch_transactions(spark.createDataFrame([("0xa",), ("0xb",), (None,)], "h string"), options, partitions=2)
    assert {(r["key"], r["response"], r["error"]) for r in fetched.collect()} == {("0xa", '{"hash":"0xa"}', None), ("0xb", None, "not found")}
    assert [r["t"]["hash"] for r in N.parse_transactions(fetched).collect()] == ["0xa"]
    headers = N.scan_beacon_headers(spark.createDataFrame([("7",), ("8",)], "s string"), options)
    assert {(r["key"], r["error"]) for r in headers.collect()} == {("7", None), ("8", "not found")}
