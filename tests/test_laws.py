"""Laws the jobs promise: results ignore row order, repeated rows and batch splits;
a second load changes nothing; gap ranges expand to exactly the missing numbers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chainweave.operators import addresses as A
from chainweave.operators import entities as E
from chainweave.operators import ledgers as Lg
from chainweave.operators import loads as Ld
from chainweave.operators.common import midpoint_timestamp
from chainweave.plans.chain import Chain
from chainweave.sources.landed import read_landed


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _address_table(raw_blocks, raw_receipts, raw_balances):
    transactions = E.transactions_table(raw_blocks)
    receipts = E.receipts_table(E.merged_receipts(raw_receipts))
    return A.address_state(
        A.address_observations(transactions), A.contract_creations(receipts), E.account_states_table(raw_balances)
    )


def test_address_state_ignores_order_repeats_and_splits(spark, sf_small):
    blocks = read_landed(spark, sf_small, "node_blocks")
    receipts = read_landed(spark, sf_small, "node_receipts")
    balances = read_landed(spark, sf_small, "node_balances")
    base = _rows(_address_table(blocks, receipts, balances))

    shuffled = [df.unionByName(df).orderBy(F.rand(7)) for df in (blocks, receipts, balances)]
    assert _rows(_address_table(*shuffled)) == base

    # The fold of two halves' folds equals the fold of everything.
    cut = F.col("fetched_at") < midpoint_timestamp(receipts, "fetched_at")
    halves = []
    for keep in (cut, ~cut):
        b, r, s = (df.where(keep) for df in (blocks, receipts, balances))
        assert r.count() > 0
        halves.append(A.address_fold_input(
            A.address_observations(E.transactions_table(b)),
            A.contract_creations(E.receipts_table(E.merged_receipts(r))),
            E.account_states_table(s),
        ))
    assert _rows(A.fold_addresses(halves[0].unionByName(halves[1]))) == base


def test_second_load_changes_nothing(spark, sf_small, scratch):
    raw = read_landed(spark, sf_small, "node_blocks")
    path = os.path.join(scratch, "law-load", "blocks")
    table = E.blocks_table(raw).select("block_hash", "block_number", "tx_count")
    Ld.create_table(table.limit(0), path)
    assert Ld.append_new_keys(spark, path, table, ["block_hash"]) == table.count()
    once = _rows(spark.read.parquet(path))
    assert Ld.append_new_keys(spark, path, table, ["block_hash"]) == 0
    assert _rows(spark.read.parquet(path)) == once


def test_gap_ranges_expand_to_missing_numbers(spark, sf_mid):
    blocks = Chain(spark, sf_mid).blocks
    gaps = Lg.block_gaps(blocks, bucket_blocks=16).collect()
    expanded = {n for g in gaps for n in range(g["gap_start"], g["gap_end"] + 1)}
    present = {r["block_number"] for r in blocks.select("block_number").collect() if r["block_number"] is not None}
    assert expanded == set(range(min(present), max(present) + 1)) - present
    assert all(g["gap_size"] == g["gap_end"] - g["gap_start"] + 1 for g in gaps)


def test_completeness_counts_retries_by_bucket(spark):
    # Made up for the test: three loaded blocks in one bucket and retries in and out of its buckets.
    blocks = spark.createDataFrame([("0xa", 1005), ("0xb", 1007), ("0xc", 1010)], "block_hash STRING, block_number BIGINT")
    ledger = spark.createDataFrame([(1005, True), (1007, False), (1010, True)], "block_number BIGINT, processed BOOLEAN")
    replayed = spark.createDataFrame(
        [("block", 1001, True), ("receipt", 1009, True), ("receipt", 1008, False), ("blob", 1003, True), ("block", 2500, True)],
        "data_type STRING, block_or_slot BIGINT, remaining BOOLEAN",
    )
    rows = [tuple(r) for r in Lg.completeness_report(blocks, ledger, replayed).collect()]
    assert rows == [(1, 3, 3, 1, 2)]
