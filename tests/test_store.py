"""The stored tables: whole loads only, equal to the jobs they stand for, and enough for every lookup."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from chainweave.plans import jobs
from chainweave.plans.chain import Chain
from chainweave.plans.store import TABLES, Store, copies_of, landed_before, load_folder, side_by_side, store_changes, store_report
from chainweave.sources.landed import Landed, LandedWhere

from oracle import spark_rows

SAME_ROWS = {
    "blocks": jobs.ingest_node_blocks_job,
    "transactions": jobs.explode_transactions_job,
    "withdrawals": jobs.explode_withdrawals_job,
    "receipts": jobs.ingest_node_receipts_job,
    "logs": jobs.explode_logs_job,
    "account_states": jobs.ingest_account_states_job,
    "blobs": jobs.ingest_blob_sidecars_job,
    "beacon_headers": jobs.ingest_beacon_headers_job,
    "addresses": jobs.address_state_job,
    "block_sync": jobs.block_sync_status_job,
    "slot_sync": jobs.slot_sync_status_job,
    "retries": jobs.retry_ledger_job,
}


class ShuffledTwice(Landed):
    """Every landed row twice, in random order."""

    def table(self, name):
        rows = super().table(name)
        return rows.unionByName(rows).orderBy(F.rand(3))


@pytest.fixture(scope="module")
def store(spark, sf_small, scratch):
    store = Store(spark, os.path.join(scratch, "typed-store"), buckets=4)
    store.load(Chain(spark, sf_small))
    return store


@pytest.mark.parametrize("name", TABLES)
def test_stored_rows_are_those_of_the_job(spark, sf_small, store, name):
    expected = SAME_ROWS[name](spark, sf_small)
    assert spark_rows(store.newest().table(name).select(*expected.columns)) == spark_rows(expected)


def test_joins_on_the_bucketed_key_do_not_shuffle_the_store(spark, store):
    stored = store.newest()
    joined = stored.table("transactions").hint("merge").join(stored.table("receipts"), "tx_hash").select("tx_hash", "gas_used")
    assert "Exchange" not in joined._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_unfinished_loads_are_never_read(spark, sf_small, store, scratch):
    complete = store.newest().load
    stray = load_folder(store.folder, complete + 1)
    spark.range(3).write.parquet(f"{stray}/blocks")
    assert store.newest().load == complete
    with pytest.raises(LookupError):
        Store(spark, os.path.join(scratch, "never-loaded")).newest()


def test_loading_again_changes_nothing(spark, sf_small, store):
    before = store.newest()
    report = spark_rows(store_report(before))
    store.load(Chain(spark, sf_small, ShuffledTwice(spark, sf_small)))
    after = store.newest()
    assert after.load > before.load
    assert spark_rows(store_report(after)) == report
    for name in ("transactions", "addresses", "block_sync"):
        assert spark_rows(after.table(name)) == spark_rows(before.table(name))


def test_a_new_session_finds_the_buckets(spark, store):
    """A session whose catalog doesn't know the tables yet, as after a restart."""
    other = spark.newSession()
    stored = Store(other, store.folder).newest()
    for name in ("blocks", "blobs"):
        other.sql(f"DROP TABLE chain_{stored.load}_{name}")
        description = {r["col_name"]: r["data_type"] for r in _described(other, stored, name)}
        assert description["Num Buckets"] == "4"
        assert stored.table(name).count() > 0


def _described(session, stored, name):
    stored.table(name)
    return session.sql(f"DESCRIBE EXTENDED chain_{stored.load}_{name}").collect()


def test_an_empty_store(spark, sf_small, scratch):
    class Empty(Landed):
        def table(self, name):
            return super().table(name).limit(0)

    store = Store(spark, os.path.join(scratch, "empty-store"), buckets=2)
    store.load(Chain(spark, sf_small, Empty(spark, sf_small)))
    assert {tuple(r) for r in store_report(store.newest()).collect()} == {(name, 0, None, None) for name in TABLES}


def test_refreshed_tables_are_those_of_a_full_load(spark, sf_small, store, scratch):
    """The newest third of the data arrives before the middle one; then all of it arrives once more."""
    first, last = (spark.read.parquet(f"{sf_small}/node_blocks.parquet").selectExpr(f"percentile_approx(unix_micros(fetched_at), {p})").first()[0] for p in (0.4, 0.7))
    landed_at = F.unix_micros("fetched_at")
    early, middle, late = landed_at < first, (landed_at >= first) & (landed_at < last), landed_at >= last
    grown = Store(spark, os.path.join(scratch, "grown-store"), buckets=4)
    begun = grown.load(Chain(spark, sf_small, LandedWhere(spark, sf_small, early)))
    grown.refresh(LandedWhere(spark, sf_small, early | late), LandedWhere(spark, sf_small, late))
    whole = Landed(spark, sf_small)
    complete = grown.refresh(whole, LandedWhere(spark, sf_small, middle))
    expected = store.newest()
    for name in TABLES:
        assert spark_rows(complete.table(name)) == spark_rows(expected.table(name)), name
    assert any(r["added"] and r["unchanged"] for r in store_changes(begun, complete, {}).collect())
    again = store_changes(complete, grown.refresh(whole, whole), {}).collect()
    assert {(r["added"], r["removed"], r["changed"]) for r in again} == {(0, 0, 0)}


def test_loads_are_compared_in_their_buckets(spark, store):
    """Only logs, whose rows aren't told apart by what they are bucketed by, and keys that are NULL are grouped anew."""
    stored = store.newest()
    plan = store_changes(stored, stored, {})._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FullOuter") == len(TABLES) - 1
    joined = stored.table("receipts").hint("merge").join(stored.table("receipts").select("tx_hash"), "tx_hash", "full_outer")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_rows_without_a_key_are_compared_too(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, old int")
    new = spark.createDataFrame([("b", 5), ("c", 6), (None, 7)], "k string, new int")
    expected = {(1, None), (2, 5), (None, 6), (3, 7)}
    for bucketed in (True, False):
        assert {tuple(r) for r in side_by_side(old, new, ["k"], bucketed).collect()} == expected


def test_copies_of_a_batch(spark):
    """Key b landed before the batch, too, and key d only before it."""
    landed = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2), ("c", 2), ("d", 1), (None, 1), (None, 2)], "about string, day int")
    batch = landed.where("day = 2 OR about = 'a'")
    before = landed_before(landed.selectExpr("about AS key"), batch.selectExpr("about AS key"))
    assert [r["key"] for r in before.collect()] == ["b"]
    found = copies_of(landed, batch, "about", before).select("about", "day").collect()
    assert sorted(map(tuple, found)) == [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("c", 2)]
