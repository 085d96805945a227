"""The main chain, audits, statements and validator income against plain Python.

Each is checked on rows made up for the test and on landed tables.
"""

from __future__ import annotations

import os
import random
import uuid
from collections import Counter, defaultdict

import pytest

from chainweave.operators import audits as Au
from chainweave.operators import canonical as C
from chainweave.operators import statements as St
from chainweave.plans import jobs
from chainweave.plans.chain import Chain

BLOCK = "block_hash string, block_number bigint, parent_hash string"


def _dicts(df, *columns):
    return [r.asDict() for r in df.select(*columns or ["*"]).collect()]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# --- the main chain --------------------------------------------------------------


def _main_chain(blocks):
    """Down from the highest number, one at a time."""
    known = {b["block_hash"]: b for b in blocks if None not in (b["block_hash"], b["block_number"])}
    by_number = defaultdict(list)
    for b in known.values():
        by_number[b["block_number"]].append(b["block_hash"])

    def parent(block_hash):
        above = known[block_hash]
        found = known.get(above["parent_hash"])
        return found and found["block_number"] == above["block_number"] - 1 and found["block_hash"] or None

    main = {}
    for number in sorted(by_number, reverse=True):
        above = main.get(number + 1)
        main[number] = parent(above) if above else min(by_number[number])
    rows = []
    for block_hash, b in known.items():
        branch, at = None, block_hash
        if not (is_main := main[b["block_number"]] == block_hash):
            while at and main[known[at]["block_number"]] != at:
                at = parent(at)
            branch = at and known[at]["block_number"]
        rows.append((block_hash, b["block_number"], is_main, branch))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("seed", range(4))
def test_main_chain_of_tangled_blocks(spark, scratch, seed):
    """Made-up blocks: long parallel branches, missing numbers, unknown parents, parents of a wrong number."""
    rng = random.Random(seed)
    rows, before = [], ["none"]
    for number in range(90):
        if rng.random() < 0.08:
            continue
        here = [f"{rng.randrange(10**6):06}-{number}-{i}" for i in range(rng.choice([1, 1, 2, 3]) if seed else 2)]
        for i, block_hash in enumerate(here):
            parent = before[min(i, len(before) - 1)] if rng.random() < 0.95 else rng.choice(["unknown", None, rows[0][0] if rows else None])
            rows.append((block_hash, number, parent))
        before = here
    rows += [("no number", None, before[0]), (None, 5, before[0])]
    blocks = spark.createDataFrame(rows, BLOCK)
    found = _rows(C.canonical_chain(blocks, os.path.join(scratch, f"chain-{uuid.uuid4().hex}"), 4096 if seed % 2 else 7))
    assert found == _main_chain(_dicts(blocks))
    assert any(r[3] is not None for r in found)


def test_main_chain_without_blocks(spark, scratch):
    empty = spark.createDataFrame([], BLOCK)
    assert C.canonical_chain(empty, os.path.join(scratch, "no-chain")).count() == 0


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_main_chain_of_landed_blocks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = _main_chain(_dicts(Chain(spark, data_dir).blocks, "block_hash", "block_number", "parent_hash"))
    assert _rows(jobs.canonical_chain_job(spark, data_dir)) == expected


# --- audits ----------------------------------------------------------------------


def _audit(blocks, transactions, receipts, logs, slots):
    checked, failed = Counter(), set()

    def judge(check, record, right):
        checked[check] += 1
        if not right:
            failed.add((check, record))

    numbers = {b["block_number"] for b in blocks}
    by_hash = {b["block_hash"]: b for b in blocks}
    named, indexes = defaultdict(list), defaultdict(list)
    for r in receipts:
        named[r["block_hash"]].append(r)
    for x in logs:
        indexes[x["block_hash"]].append(x["log_index"])
    blobs = {s["slot"]: s["blob_count"] for s in slots}
    for h, b in by_hash.items():
        if b["parent_hash"] and b["block_number"] is not None and b["block_number"] - 1 in numbers:
            judge("parent", h, (by_hash.get(b["parent_hash"]) or {"block_number": None})["block_number"] == b["block_number"] - 1)
        if len(named[h]) == b["tx_count"]:
            gas = [r["gas_used"] for r in named[h]]
            if None not in gas and b["gas_used"] is not None:
                judge("gas", h, sum(gas) == b["gas_used"])
            if None not in indexes[h]:
                judge("logs", h, sorted(indexes[h]) == list(range(len(indexes[h]))))
        slot = b["block_timestamp"] and (b["block_timestamp"] - 1606824023) // 12
        if None not in (b["blob_gas_used"], blobs.get(slot)):
            judge("blobs", h, b["blob_gas_used"] == 131072 * blobs[slot])
    sent = {t["tx_hash"]: t for t in transactions}
    landed = {r["tx_hash"] for r in receipts}
    nonces = Counter((t["from_address"], t["nonce"]) for t in transactions if t["tx_hash"] in landed)
    for t in transactions:
        if t["tx_hash"] in landed and None not in (t["from_address"], t["nonce"]):
            judge("nonce", t["tx_hash"], nonces[t["from_address"], t["nonce"]] == 1)
    for r in receipts:
        t, b = sent.get(r["tx_hash"]), by_hash.get(r["block_hash"])
        if t and t["block_hash"] == r["block_hash"] and None not in (t["from_address"], r["from_address"], t["tx_index"], r["tx_index"]):
            judge("receipt", r["tx_hash"], all(t[c] == r[c] for c in ("from_address", "to_address", "tx_index")))
        if b and None not in (b["base_fee_per_gas"], r["effective_gas_price"]):
            judge("price", r["tx_hash"], r["effective_gas_price"] >= b["base_fee_per_gas"])
    return sorted((c, checked[c], sum(f[0] == c for f in failed)) for c in Au.CHECKS), failed


def test_audit_finds_each_kind_of_fault(spark):
    """Made-up rows in which every check meets a right record, a wrong one and one that lacks a value."""
    time = 1606824023 + 12 * 7
    blocks = spark.createDataFrame(
        [
            ("b1", 1, None, time, 30, 10, 131072, 2), ("b2", 2, "b1", time + 13, 20, 10, 0, 1), ("b3", 3, "b1", time + 24, 0, None, None, 0),
            ("b4", 4, "b3", None, None, 10, 131072, 5), ("b9", 9, "b4", time + 36, 1, 10, 5, 1), ("c2", 2, "zz", time, 5, 10, 131072, 1),
        ],
        "block_hash string, block_number bigint, parent_hash string, block_timestamp bigint, gas_used bigint, base_fee_per_gas int, blob_gas_used bigint, tx_count bigint",
    )
    transactions = spark.createDataFrame(
        [("t1", "b1", "a", None, 0, 1), ("t2", "b1", "a", "b", 1, 2), ("t3", "b2", "a", "b", 0, 2), ("t4", "b9", None, "b", 0, 2), ("t5", "b4", "a", "b", 0, 2), ("t6", "b1", "c", "b", 0, None)],
        "tx_hash string, block_hash string, from_address string, to_address string, tx_index bigint, nonce bigint",
    )
    receipts = spark.createDataFrame(
        [("t1", "b1", "a", None, 0, 10, 10), ("t2", "b1", "a", None, 1, 20, 9), ("t3", "b2", "a", "b", 0, 21, None), ("t4", "b9", "a", "b", 0, None, 11), ("t6", "c2", "x", "b", 0, 5, 50)],
        "tx_hash string, block_hash string, from_address string, to_address string, tx_index bigint, gas_used bigint, effective_gas_price int",
    )
    logs = spark.createDataFrame([("b1", 0), ("b1", 1), ("b2", 0), ("b2", 2), ("b9", None), ("c2", 1)], "block_hash string, log_index bigint")
    slots = spark.createDataFrame([(7, 1), (8, 1), (10, None)], "slot bigint, blob_count bigint")
    frames = blocks, transactions, receipts, logs, slots
    counts, faults = _audit(*map(_dicts, frames))
    records = Au.audited_records(*frames)
    assert _rows(Au.audit_report(records)) == counts
    assert {tuple(r) for r in records.where("failed").select("check_name", "record_id").collect()} == faults
    assert {check for check, _ in faults} == set(Au.CHECKS)
    empty = Au.audit_report(Au.audited_records(*[f.limit(0) for f in frames]))
    assert _rows(empty) == sorted((c, 0, 0) for c in Au.CHECKS)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_audit_of_landed_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    chain = Chain(spark, data_dir)
    frames = chain.blocks, chain.transaction_headers, chain.receipts, chain.logs.select("block_hash", "log_index"), jobs.slot_sync_status_job(spark, data_dir)
    assert _rows(jobs.chain_audit_job(spark, data_dir)) == _audit(*map(_dicts, frames))[0]


# --- statements and income -------------------------------------------------------


def _statement(transactions, receipts, withdrawals, main, watched):
    outcome, entries = {r["tx_hash"]: r for r in receipts}, defaultdict(list)
    for t in transactions:
        r = outcome.get(t["tx_hash"])
        if r is None or None in (r["block_number"], r["tx_index"]):
            continue
        sender, recipient = t["from_address"], t["to_address"] or r["contract_address"]
        place, value = (r["block_number"], 0, r["tx_index"], t["tx_hash"]), int(t["value_hex"] or "0", 16) if r["status"] == 1 else 0
        entries[sender].append((*place, 0, "fee", t["tx_hash"], None, -(r["gas_used"] or 0) * int(r["effective_gas_price"] or 0)))
        entries[sender].append((*place, 1, "sent", t["tx_hash"], recipient, -value))
        entries[recipient].append((*place, 2, "received", t["tx_hash"], sender, value))
    for w in withdrawals:
        if w["block_hash"] in main:
            place = main[w["block_hash"]], 1, w["withdrawal_index"], "", 0
            entries[w["address"]].append((*place, "withdrawal", None, None, int(w["amount_gwei"] or 0) * 10**9))
    rows = []
    for address in watched:
        total = 0
        for i, (number, *_, kind, tx_hash, other, wei) in enumerate(sorted((e for e in entries[address] if e[-1]), key=lambda e: e[:5]), 1):
            total += wei
            rows.append((address, i, number, kind, tx_hash, other, str(wei), str(total)))
    return sorted(rows, key=repr)


def test_statement_of_large_amounts(spark):
    """Made-up payments, also to oneself and for new contracts, with amounts up to 2**256 - 1."""
    rng, top = random.Random(3), 2**256 - 1
    names = [f"a{i}" for i in range(4)]
    txs = [(f"t{i:03}", rng.choice(names), rng.choice([*names, None]), rng.choice([None, *(f"0x{v:064x}" for v in (0, 7, top, top - 1))])) for i in range(150)]
    receipts = [
        (t[0], rng.choice([None, *range(40)]) if i % 30 == 0 else rng.randrange(40), rng.randrange(3), rng.choice([0, 1, 1, None]), None if t[2] else f"a{i % 6}", rng.choice([None, 0, 21000]))
        for i, t in enumerate(txs[:140])
    ]
    transactions = spark.createDataFrame(txs, "tx_hash string, from_address string, to_address string, value_hex string")
    outcome = spark.createDataFrame(receipts, "tx_hash string, block_number bigint, tx_index bigint, status bigint, contract_address string, gas_used bigint")
    outcome = outcome.selectExpr("*", "cast(1000000007 as decimal(20,0)) as effective_gas_price")
    withdrawals = spark.createDataFrame([(f"h{i % 40}", i, None, rng.choice(names), rng.choice([None, 0, 5])) for i in range(60)], "block_hash string, withdrawal_index bigint, block_number bigint, address string, amount_gwei bigint")
    main = {f"h{n}": n for n in range(0, 40, 2)}
    main_blocks = spark.createDataFrame(list(main.items()), "block_hash string, block_number bigint")
    watched = ["a0", "a2", "a5", "nobody"]
    expected = _statement(_dicts(transactions), _dicts(outcome), _dicts(withdrawals), main, watched)
    for bucket_blocks in (8, 4096):
        found = St.account_statement(transactions, outcome, withdrawals, main_blocks, spark.createDataFrame([(w,) for w in watched], "address string"), bucket_blocks)
        assert _rows(found) == expected
    assert {r[3] for r in expected} == {"fee", "sent", "received", "withdrawal"}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_validator_income(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    chain = Chain(spark, data_dir)
    blocks = {b["block_hash"]: b for b in _dicts(chain.blocks, "block_hash", "block_number", "parent_hash", "block_timestamp", "base_fee_per_gas")}
    main = {r[0] for r in _main_chain(list(blocks.values())) if r[2]}
    first = {}
    for h in sorted(_dicts(chain.beacon_headers), key=lambda h: h["root"]):
        if h["canonical"] and h["slot"] is not None:
            first.setdefault(h["slot"], h["proposer_index"])
    income = defaultdict(lambda: [0, 0, 0, 0, 0])
    for validator in first.values():
        income[validator][0] += 1
    proposer = {}
    for block_hash in main:
        time = blocks[block_hash]["block_timestamp"]
        proposer[block_hash] = first.get(time and (time - 1606824023) // 12)
        income[proposer[block_hash]][1] += 1
    for r in _dicts(chain.receipts):
        base = blocks.get(r["block_hash"], {}).get("base_fee_per_gas")
        if r["block_hash"] in main and None not in (r["gas_used"], r["effective_gas_price"], base):
            income[proposer[r["block_hash"]]][2] += r["gas_used"] * int(r["effective_gas_price"] - base)
    for w in _dicts(chain.withdrawals):
        if w["block_hash"] in main:
            income[w["validator_index"]][3] += 1
            income[w["validator_index"]][4] += int(w["amount_gwei"] or 0)
    income.pop(None, None)
    expected = sorted((v, slots, made, str(tips), n, gwei) for v, (slots, made, tips, n, gwei) in income.items())
    found = sorted((*r[:5], int(r[5])) for r in jobs.validator_income_job(spark, data_dir).collect())
    assert found == expected
    assert any(r[3] != "0" for r in found) and any(r[4] for r in found)
