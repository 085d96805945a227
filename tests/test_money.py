"""Value followed, balances explained, token balances and fees, against plain Python.

Each is checked on rows made up for the test and on the landed tables of a folder.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from chainweave.operators import balances as B
from chainweave.plans import jobs
from chainweave.plans.chain import Chain

TRANSACTION = "tx_hash string, block_number bigint, tx_index bigint, from_address string, to_address string, value_hex string"
RECEIPT = "tx_hash string, status bigint, gas_used bigint, effective_gas_price decimal(20,0)"


def _wei(value):
    return None if value is None else f"0x{value:064x}"


def _dicts(df, *columns):
    return [r.asDict() for r in df.select(*columns).collect()]


# --- exact amounts ---------------------------------------------------------------


# --- following value -------------------------------------------------------------


def _walk(transactions, receipts, watched):
    """One pass over all transfers in chain order."""
    failed = {r["tx_hash"] for r in receipts if r["status"] == 0}
    moves = [
        t for t in transactions
        if t["tx_hash"] not in failed and (t["value_hex"] or "0x0") > _wei(0)
        and None not in (t["from_address"], t["to_address"], t["block_number"], t["tx_index"])
    ]
    hops, rows = dict.fromkeys(watched, 0), []
    for t in sorted(moves, key=lambda t: (t["block_number"], t["tx_index"], t["tx_hash"])):
        sender, recipient = t["from_address"], t["to_address"]
        if sender in hops and recipient not in hops:
            hops[recipient] = hops[sender] + 1
            rows.append((recipient, t["block_number"], t["tx_hash"], sender, hops[recipient]))
    return sorted(rows)


# --- balances explained ----------------------------------------------------------


def _audit(states, transactions, receipts, withdrawals, ledger):
    outcome = {r["tx_hash"]: r for r in receipts}
    moved = defaultdict(int)
    for t in transactions:
        if (r := outcome.get(t["tx_hash"])) is None or t["block_number"] is None:
            continue
        if r["status"] == 1:
            moved[t["to_address"], t["block_number"]] += int(t["value_hex"] or "0", 16)
            moved[t["from_address"], t["block_number"]] -= int(t["value_hex"] or "0", 16)
        moved[t["from_address"], t["block_number"]] -= (r["gas_used"] or 0) * int(r["effective_gas_price"] or 0)
    kept = {r["block_hash"]: r["block_number"] for r in ledger}
    for w in withdrawals:
        if w["block_hash"] in kept:
            moved[w["address"], kept[w["block_hash"]]] += int(w["amount_gwei"] or 0) * 10**9
    done = {r["block_number"] for r in ledger if r["processed"]}
    history = defaultdict(list)
    for s in states:
        if s["balance_hex"]:
            history[s["address"]].append((s["block_number"], int(s["balance_hex"], 16)))
    by_address = defaultdict(list)
    for (address, number), amount in moved.items():
        by_address[address].append((number, amount))
    rows = []
    for address, known in history.items():
        known.sort()
        for (start, before), (end, after) in zip(known, known[1:]):
            explained = sum(a for n, a in by_address[address] if start < n <= end)
            change = after - before
            rows.append((address, start, end, str(change), str(explained), str(change - explained), all(n in done for n in range(start + 1, end + 1))))
    return sorted(rows)


def test_audit_near_the_largest_balances(spark):
    """Made-up states and payments; many blocks a bucket apart, amounts up to 2**256 - 1."""
    rng = random.Random(9)
    top = 2**256 - 1
    addresses = [f"a{i}" for i in range(5)]
    txs = [
        (f"t{i}", rng.randrange(100), 0, rng.choice(addresses), rng.choice([*addresses, None]), _wei(rng.choice([top, top - 1, 0, 7, None])))
        for i in range(200)
    ]
    receipts = [(t[0], rng.choice([0, 1, 1, None]), rng.choice([21000, 2**63 - 1, None]), None) for t in txs[:180]]
    outcome = spark.createDataFrame(receipts, RECEIPT).withColumn("effective_gas_price", F.lit(10**15 + 1).cast("decimal(20,0)"))
    states = [(a, n, _wei(rng.choice([0, top, rng.randrange(top)]))) for a in addresses for n in rng.sample(range(100), 14)]
    states += [("single", 4, _wei(1)), (addresses[0], 200, None), (addresses[0], 300, _wei(5))]
    ledger = [(n, f"h{n}", n % 17 != 3) for n in range(100) if n % 23]
    withdrawals = [(f"h{n}", rng.choice(addresses), n * 10**9) for n in range(0, 100, 3)]
    frames = (
        spark.createDataFrame(states, "address string, block_number bigint, balance_hex string"),
        spark.createDataFrame(txs, TRANSACTION),
        outcome,
        spark.createDataFrame(withdrawals, "block_hash string, address string, amount_gwei bigint"),
        spark.createDataFrame(ledger, "block_number bigint, block_hash string, processed boolean"),
    )
    expected = _audit(*[_dicts(f, "*") for f in frames])
    for bucket_blocks in (8, 4096):
        movements = B.balance_movements(*frames[1:4], frames[4])
        found = B.balance_audit(frames[0], movements, frames[4], bucket_blocks)
        assert sorted(map(tuple, found.collect())) == expected


def test_audit_over_landed_tables(spark, sf_mid):
    chain = Chain(spark, sf_mid)
    ledger = jobs.block_sync_status_job(spark, sf_mid)
    expected = _audit(
        _dicts(chain.account_states, "*"), _dicts(chain.transactions, "tx_hash", "block_number", "from_address", "to_address", "value_hex"),
        _dicts(chain.receipts, "*"), _dicts(chain.withdrawals, "*"), _dicts(ledger, "*"),
    )
    assert sorted(map(tuple, jobs.balance_audit_job(spark, sf_mid).collect())) == expected
    assert expected


# --- token balances and fees -----------------------------------------------------


def _token_balances(logs):
    events = [x for x in logs if len(x["topics"] or []) == 3]
    counts = Counter(x["topics"][0] for x in events)
    signature = min(counts, key=lambda t: (-counts[t], t))
    received, sent, seen = Counter(), Counter(), defaultdict(set)
    for i, x in enumerate(events):
        first, *parties = x["topics"]
        if first != signature or x["address"] is None or not all(len(p) == 66 and p[2:26] == "0" * 24 for p in parties):
            continue
        data = x["data"] or ""
        amount = int(data[2:66], 16) if len(data) >= 66 else 0
        sender, recipient = ((x["address"], "0x" + p[26:]) for p in parties)
        sent[sender] += amount
        received[recipient] += amount
        seen[sender].add(i)
        seen[recipient].add(i)
    return sorted((*k, str(received[k]), str(sent[k]), str(received[k] - sent[k]), len(v)) for k, v in seen.items())


def test_token_balances(spark, sf_mid):
    logs = _dicts(Chain(spark, sf_mid).logs, "address", "topics", "data")
    assert sorted(map(tuple, jobs.token_balances_job(spark, sf_mid).collect())) == _token_balances(logs)


def test_token_transfers_to_oneself(spark):
    """Made-up events: one to the holder itself, one of the largest amount, one that is no transfer."""
    def word(n):
        return f"0x{n:064x}"

    rows = [
        ("t", ["s", word(1), word(1)], word(2**256 - 1)), ("t", ["s", word(1), word(2)], word(2**256 - 1)), ("t", ["s", word(2), word(1)], "0x"),
        ("t", ["s", "0x1" + "0" * 63, word(1)], word(1)), (None, ["s", word(1), word(2)], word(1)), ("t", ["r", word(1), word(2)], word(1)),
    ]
    logs = spark.createDataFrame(rows, "address string, topics array<string>, data string").withColumn("topic_count", F.size("topics"))
    assert B.commonest_signature(logs) == "s"
    assert sorted(map(tuple, B.token_balances(logs, "s").collect())) == _token_balances([dict(zip(("address", "topics", "data"), r)) for r in rows])
    assert B.token_balances(logs.limit(0), B.commonest_signature(logs.limit(0))).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid"])
def test_fee_history(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    chain = Chain(spark, data_dir)
    receipts = {r["tx_hash"]: r for r in _dicts(chain.receipts, "*")}
    base = {b["block_hash"]: b["base_fee_per_gas"] for b in _dicts(chain.blocks, "block_hash", "base_fee_per_gas")}
    hours = defaultdict(lambda: [0, set(), 0, 0, 0, 0, 0])
    for t in _dicts(chain.transactions, "tx_hash", "from_address", "block_timestamp"):
        if t["block_timestamp"] is None:
            continue
        row = hours[t["block_timestamp"] // 3600 * 3600]
        r = receipts.get(t["tx_hash"])
        row[0] += 1
        row[1] |= {t["from_address"]} - {None}
        row[2] += r is None
        if r:
            gas = r["gas_used"] or 0
            row[3] += r["status"] == 0
            row[4] += gas
            row[5] += gas * int(r["effective_gas_price"] or 0)
            row[6] += gas * int(base.get(r["block_hash"]) or 0)
    expected = sorted((h, n, len(s), missing, failed, gas, str(fees), str(burned)) for h, (n, s, missing, failed, gas, fees, burned) in hours.items())
    assert sorted(map(tuple, jobs.fee_history_job(spark, data_dir).collect())) == expected
