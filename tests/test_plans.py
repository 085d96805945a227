"""Plan checks: table jobs evaluate no Python, lookups push their key into the scan,
and a ledger patch recomputes exactly the retried blocks."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from chainweave.operators import addresses as A
from chainweave.operators import ledgers as Lg
from chainweave.operators import reports as R
from chainweave.plans import jobs
from chainweave.plans.chain import Chain

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")

# Jobs that only read (no tables written on the way), so planning them is cheap.
READ_ONLY_JOBS = [
    "normalize_blocks", "explode_transactions", "normalize_access_lists", "normalize_receipts", "explode_logs",
    "explode_withdrawals", "normalize_blobs", "normalize_beacon_headers", "contract_creations",
    "address_observations", "touched_addresses", "address_last_seen", "address_nonce", "address_is_contract",
    "address_balance", "account_state_asof", "first_seen_addresses", "seen_address_filter", "address_profile",
    "search", "nest_children", "transaction_by_hash", "receipt_by_hash", "block_by_hash", "address_lookup",
    "logs_by_transaction", "receipts_by_sender", "recent_blocks", "list_records", "slot_sync_status",
    "block_gaps", "topic_counts", "read_topics", "canonicalize_identifiers", "identifier_quality_report",
    "precompile_calls", "selector_counts", "value_totals", "logs_for_addresses", "log_amounts", "token_flows",
    "label_forks", "label_finality", "sibling_blocks", "address_daily_activity",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_table_jobs(spark, sf_small, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, sf_small))
    assert not [n for n in PYTHON_NODES if n in plan], plan[:2000]


@pytest.mark.parametrize("name", ["transaction_by_hash", "receipt_by_hash", "logs_by_transaction"])
def test_lookups_find_keys_before_merging(spark, sf_small, name):
    """In the plan tree of the lookup job the key join stands below the first merge of landed copies."""
    frame = getattr(jobs, f"{name}_job")(spark, sf_small)
    tree = frame._jdf.queryExecution().optimizedPlan().toString().splitlines()
    merge = next(i for i, line in enumerate(tree) if "Aggregate" in line and "fetched_at" in line)
    assert any("Join LeftSemi" in line for line in tree[merge:])


def test_patch_recomputes_only_retried_blocks(spark, sf_mid):
    chain = Chain(spark, sf_mid)
    fresh = Lg.block_sync_status(chain.blocks, chain.transactions, chain.receipts)
    stale = fresh.withColumn("processed", F.lit(False)).withColumn("receipts_processed", F.lit(False))
    affected = fresh.orderBy("block_number").limit(5).select("block_number")
    patched = Lg.block_sync_patch(stale, chain.blocks, chain.transactions, chain.receipts, affected)
    wanted = {r["block_number"] for r in affected.collect()}
    cols = ["block_number", "block_hash", "tx_count", "transactions_processed", "receipts_processed", "processed"]
    got = {r["block_number"]: r for r in patched.collect()}
    assert len(got) == fresh.count()
    for r in fresh.collect():
        row = got[r["block_number"]]
        if r["block_number"] in wanted:
            assert row["patched"] and [row[c] for c in cols] == [r[c] for c in cols]
        else:
            assert not row["patched"] and row["processed"] is False


HOT_KEY_FRAMES = {
    "address_state": lambda c: c.addresses,
    "value_totals": lambda c: R.value_totals(c.transactions),
    "touched_addresses": lambda c: A.touched_addresses(c.merged_receipts),
    "first_seen_addresses": lambda c: A.first_seen_addresses(c.observations, c.creations),
    "transactions": lambda c: c.transactions,
}


@pytest.mark.parametrize("name", sorted(HOT_KEY_FRAMES))
def test_hot_keys_are_combined_before_the_shuffle(spark, sf_small, name):
    # A key holding a third of all rows must meet a partial aggregate on the map side.
    plan = _plan(HOT_KEY_FRAMES[name](Chain(spark, sf_small)))
    assert "partial_" in plan, plan[:2000]


def test_top_receipts_per_sender_are_limited_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.receipts_by_sender_job(spark, sf_small))
    assert plan.count("WindowGroupLimit") >= 2, plan[:2000]


def test_scans_read_only_the_nested_fields_they_need(spark, sf_small):
    chain = Chain(spark, sf_small)
    touched = _plan(jobs.touched_addresses_job(spark, sf_small))
    assert "logs:array<struct<address:string>>" in touched and "topics" not in touched
    slots = _plan(jobs.slot_sync_status_job(spark, sf_small))
    assert "blob:" not in slots and "data:array<struct<index:string>>" in slots
    block_scan = [line for line in _plan(chain.blocks).splitlines() if "ReadSchema" in line]
    assert block_scan and all("input:" not in line for line in block_scan), block_scan
