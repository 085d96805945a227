"""Message validity, fork labels, replaced blocks and the transaction merge: their rows on made-up input, and their plans."""

from __future__ import annotations

import contextlib
import io
import re
from collections import defaultdict

from pyspark.sql import functions as F

from chainweave.operators import addresses as A
from chainweave.operators import entities as E
from chainweave.operators import ledgers as Lg
from chainweave.operators import reports as R
from chainweave.operators import topics as Tp
from chainweave.operators.common import dealt_out
from chainweave.plans import jobs
from chainweave.plans.chain import Chain


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_whole_json_objects_are_valid(spark):
    """Made-up payloads, some trying to close the list that the check puts around them."""
    good = ['{"hash":"0x1"}', ' {"a":{"b":[1]}} ', "{}"]
    bad = [
        '{"hash":"0x1"}] x', '{"hash":"0x1"},{"mark":"1"}] ', '{"a":1},{"b":2}', '{"a":1}{"b":2}', '[{"a":1}]', '{"a":', "1", '"x"', "null",
        "", None, "{'a':1}",
    ]
    rows = spark.createDataFrame([("Block", v) for v in good + bad], "topic string, value string")
    assert {r["value"] for r in Tp.classify_messages(rows).where("valid").collect()} == set(good)


def test_fork_labels_need_no_nested_loop(spark):
    """Made-up forks: equal heights, one below all blocks, one above them, one not scheduled, spans of several buckets."""
    forks = [("a", "x", 5), ("a", "w", 5), ("a", "y", 3_000_000), ("a", "z", None), ("b", "early", 0), ("b", "late", 9_000_000), ("c", "none", None)]
    blocks = [(f"h{n}", n) for n in (0, 4, 5, 6, 2_999_999, 3_000_000, 4_500_000, 8_999_999)] + [("odd", None)]
    named = {(c, n, h) for c, n, h in forks if h is not None}
    expected = {
        (block, chain, number, max(((h, n) for c, n, h in named if c == chain and number is not None and h <= number), default=(0, None))[1])
        for block, number in blocks for chain in "abc"
    }
    table = spark.createDataFrame(blocks, "block_hash string, block_number bigint")
    found = R.label_forks(table, spark.createDataFrame(forks, "chain string, fork_name string, height bigint"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert "NestedLoop" not in _plan(found) and "Cartesian" not in _plan(found)


def test_reorg_replacements(spark, sf_mid):
    chain = Chain(spark, sf_mid)
    listed = defaultdict(set)
    for r in E.landed_transactions(chain.landed.blocks()).select("tx_hash", "block_hash").collect():
        listed[r["block_hash"]].add(r["tx_hash"])
    kept = {r["block_number"]: r["block_hash"] for r in jobs.block_sync_status_job(spark, sf_mid).collect()}
    expected = {
        (b["block_number"], kept[b["block_number"]], b["block_hash"], tx)
        for b in chain.blocks.where("block_number IS NOT NULL").collect()
        for tx in listed[b["block_hash"]] - listed[kept[b["block_number"]]] - {None}
    }
    assert {tuple(r) for r in jobs.reorg_replacements_job(spark, sf_mid).collect()} == expected
    # Made-up siblings, since few landed ones differ: 0xa is kept, 0xb and 0xc are dropped.
    blocks = spark.createDataFrame([("0xa", 1), ("0xb", 1), ("0xc", 1), ("0xd", 2), ("0xe", None)], "block_hash string, block_number bigint")
    txs = [("t1", "0xa"), ("t1", "0xb"), ("t2", "0xb"), ("t2", "0xb"), ("t2", "0xc"), ("t2", "0xd"), (None, "0xc"), ("t3", "0xe")]
    ledger = spark.createDataFrame([(1, "0xa"), (2, "0xd")], "block_number bigint, block_hash string")
    found = Lg.reorg_replacements(blocks, spark.createDataFrame(txs, "tx_hash string, block_hash string"), ledger)
    assert {tuple(r) for r in found.collect()} == {(1, "0xa", "0xb", "t2"), (1, "0xa", "0xc", "t2")}


def _exchanged_columns(df) -> list[str]:
    """The columns that go into each shuffle of a plan."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode="formatted")
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", text.getvalue())


def test_merged_inputs_are_not_shuffled_again(spark, sf_small):
    """Copies are dealt out in one shuffle, inputs included; what is merged stays where it is."""
    chain = Chain(spark, sf_small)
    (columns,) = _exchanged_columns(chain.transactions.hint("merge"))
    assert "input#" in columns and "access_list#" in columns
    headers = _plan(chain.transaction_headers)
    assert "input:string" not in headers and "accessList" not in headers, "headers read no payload"


def test_hex_text_travels_as_bytes(spark, sf_small):
    """Made-up spellings, many of them no proper hex, come out of the shuffle as they went in."""
    texts = ["0xab01", "0xAB01", "0xabc", "0x", "0x0", "", "x", "ab01", "0xzz", "0Xab", "0x00", "\x00", "\x01ab", "0xé1", " 0xab", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, c string")
    assert [r["c"] for r in dealt_out(rows, "n", ["c"]).orderBy("n").collect()] == texts
    assert "unhex(substr" in _plan(Chain(spark, sf_small).transactions)


def test_emitters_are_shuffled_once(spark):
    """Made-up receipts; t2 has two emitters, one of them twice, and t4 has no receipt."""
    receipts = spark.createDataFrame([("t1", 1, "a", "b"), ("t2", 2, "a", None)], "tx_hash string, block_number bigint, from_address string, to_address string")
    logs = spark.createDataFrame([("t2", "c"), ("t2", "c"), ("t2", "d"), ("t2", None), ("t4", "e")], "tx_hash string, address string")
    touched = A.touched_by(receipts.hint("merge"), logs)
    assert sorted(map(tuple, touched.collect())) == [(1, "a"), (1, "b"), (2, "a"), (2, "c"), (2, "d")]
    assert len(_exchanged_columns(A.touched_by(receipts.hint("merge"), logs))) == 3


def test_a_patch_counts_only_its_blocks(spark, sf_small):
    chain = Chain(spark, sf_small)
    ledger = Lg.block_sync_status(chain.blocks, chain.transaction_headers, chain.receipts)
    some = ledger.orderBy("block_number").limit(3).select("block_number")
    numbers = [r["block_number"] for r in some.collect()]
    patched = Lg.block_sync_patch(ledger, chain.blocks, chain.transaction_headers, chain.receipts, some)
    assert sorted(r["block_number"] for r in patched.where("patched").collect()) == numbers
    assert sorted(map(tuple, patched.drop("patched").collect())) == sorted(map(tuple, ledger.collect()))
    from_keys = chain.ledger_of(some.select(F.col("block_number").alias("key")))
    assert sorted(map(tuple, from_keys.collect())) == sorted(tuple(r) for r in ledger.collect() if r["block_number"] in numbers)
