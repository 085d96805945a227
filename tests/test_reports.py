"""Reports without reference SQL, checked against brute-force Python versions."""

from __future__ import annotations

import json
from collections import defaultdict

from chainweave.operators import reports as R
from chainweave.operators import topics as Tp
from chainweave.plans import jobs
from chainweave.plans.chain import Chain

MAX256 = 2**256 - 1


def test_token_flows_sum_exactly(spark):
    # Made up for the test: amounts near 2**256, an address named by two topics of one log, one watched twice.
    one, two = "0x" + "1" * 40, "0x" + "2" * 40
    word = {a: "0x" + "0" * 24 + a[2:] for a in (one, two)}
    most = "0x" + "f" * 64
    probes = spark.createDataFrame([(1, one), (2, two), (3, one.upper().replace("X", "x")), (4, "0x12")], "probe_id BIGINT, probe STRING")
    logs = spark.createDataFrame(
        [("0xb1", 0, "0xe", ["0x0", word[one], word[one]], most), ("0xb1", 1, "0xe", [word[one], word[two]], most),
         ("0xb2", 0, "0xe", [word[one]], "0x" + "7".zfill(64)), ("0xb3", 5, "0xf", [word[two]], "0x1234"),
         ("0xb3", 6, "0xf", None, most), ("0xb3", 7, "0xf", ["0x0"], most)],
        "block_hash STRING, log_index BIGINT, address STRING, topics ARRAY<STRING>, data STRING",
    )
    got = {(r["probe_id"], r["emitter"]): (r["logs"], r["total_amount"]) for r in R.token_flows(probes, logs).collect()}
    assert got == {
        (1, "0xe"): (3, str(2 * MAX256 + 7)),
        (3, "0xe"): (3, str(2 * MAX256 + 7)),
        (2, "0xe"): (1, str(MAX256)),
        (2, "0xf"): (1, None),
    }


def test_token_flows_match_brute_force(spark, sf_mid):
    chain = Chain(spark, sf_mid)
    matches = R.logs_for_addresses(chain.landed.probes(), chain.logs).collect()
    amounts = {(r["block_hash"], r["log_index"]): r["amount"] for r in R.log_amounts(chain.logs).collect()}
    per_log = {(m["probe_id"], m["emitter"], m["block_hash"], m["log_index"]) for m in matches}
    want_logs, want_sum, seen_amount = defaultdict(int), defaultdict(int), defaultdict(bool)
    for probe, emitter, block_hash, log_index in per_log:
        want_logs[(probe, emitter)] += 1
        a = amounts.get((block_hash, log_index))
        if a is not None:
            want_sum[(probe, emitter)] += int(a)
            seen_amount[(probe, emitter)] = True
    got = {(r["probe_id"], r["emitter"]): (r["logs"], r["total_amount"]) for r in jobs.token_flows_job(spark, sf_mid).collect()}
    assert got == {
        k: (n, str(want_sum[k]) if seen_amount[k] else None) for k, n in want_logs.items()
    }


def test_log_amounts_match_python(spark, sf_mid):
    logs = Chain(spark, sf_mid).logs.select("block_hash", "log_index", "data").collect()
    got = {(r["block_hash"], r["log_index"]): r["amount"] for r in jobs.log_amounts_job(spark, sf_mid).collect()}
    for log in logs:
        data = log["data"]
        if data == "0x":
            want = "0"
        elif data is not None and len(data) >= 66 and all(c in "0123456789abcdef" for c in data[2:66]):
            want = str(int(data[2:66], 16))
        else:
            want = None
        assert got[(log["block_hash"], log["log_index"])] == want


def test_published_messages_round_trip(spark, sf_small):
    chain = Chain(spark, sf_small)
    tables = {
        "blocks": chain.blocks,
        "transactions": chain.transactions,
        "receipts": chain.receipts,
        "account_states": chain.account_states,
        "blobs": chain.blobs,
    }
    messages = Tp.publish_messages(tables)
    keys = [(r["topic"], r["record_key"]) for r in messages.select("topic", "record_key").collect()]
    assert len(keys) == len(set(keys))
    for topic, (name, df) in zip(["Block", "Transaction", "Receipt", "Address", "Blob"], tables.items()):
        decoded = spark.createDataFrame([], df.schema)
        values = [r["value"] for r in messages.where(f"topic = '{topic}'").collect()]
        if values:
            decoded = spark.read.schema(df.schema).json(spark.sparkContext.parallelize(values, 1))
        assert sorted(map(repr, decoded.collect())) == sorted(map(repr, df.collect())), name


def test_decode_quantities_rows(spark, sf_small):
    out = jobs.decode_quantities_job(spark, sf_small).collect()
    assert {r["column_name"] for r in out} == {"nonce", "value", "gas", "gas_price"}
    for r in out:
        raw = r["raw_value"]
        if raw is None:
            assert r["decoded"] is None and r["reason"] is None
        elif raw.startswith("0x") and len(raw) > 2 and all(c in "0123456789abcdefABCDEF" for c in raw[2:]):
            assert r["decoded"] == str(int(raw, 16)) and r["reason"] is None
        elif raw.isascii() and raw.isdigit():
            assert r["decoded"] == str(int(raw)) and r["reason"] is None
        else:
            assert r["decoded"] is None and r["reason"] == "malformed"
    assert json.dumps(len(out))
