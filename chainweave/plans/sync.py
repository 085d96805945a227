"""Bringing stored tables up to a node's head in one run.

A run has three rounds: blocks, then the receipts of their transactions, then the
states of the addresses that those receipts touch.  Each round plans its requests
from what has landed before it, so a later run asks exactly for what failed and
what is new.
"""

from __future__ import annotations

import time
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave import schemas
from chainweave.operators import addresses as A
from chainweave.operators import entities as E
from chainweave.operators import ledgers as Lg
from chainweave.sources import node as N

DATA_ADDRESS = "address"
REQUEST = ["data_type", "block_or_slot", "record_id"]

KEYS = {
    "blocks": ["block_hash"],
    "transactions": ["tx_hash"],
    "withdrawals": ["block_hash", "withdrawal_index"],
    "receipts": ["tx_hash"],
    "logs": ["block_hash", "log_index"],
    "account_states": ["address", "block_number"],
}


class Node(Protocol):
    """What a run asks a node for.

    Answers are typed tables by name; what the node can't answer is missing from
    them.  They land in the order given, so the table that counts as the answer
    comes last and never lands without its details.
    """

    def bounds(self) -> tuple[int | None, int | None]:
        """The lowest block number to hold, and the node's head."""

    def blocks(self, numbers: DataFrame) -> dict[str, DataFrame]:
        """transactions and blocks, from a ``block_number`` column."""

    def receipts(self, hashes: DataFrame) -> dict[str, DataFrame]:
        """logs and receipts, from a ``tx_hash`` column."""

    def account_states(self, touched: DataFrame) -> dict[str, DataFrame]:
        """account_states, from ``address`` and ``block_number`` columns."""


class RpcNode:
    """A node that answers over JSON-RPC; every answer is written to ``folder`` before it is used."""

    def __init__(self, spark: SparkSession, options: dict, folder: str, first_block: int = 0, partitions: int | None = None):
        self.spark, self.options, self.folder = spark, options, folder.rstrip("/")
        self.first_block, self.partitions = first_block, partitions

    def _land(self, fetched: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}/fetch={time.time_ns()}"
        fetched.write.parquet(path)
        return self.spark.read.parquet(path)

    def bounds(self) -> tuple[int | None, int | None]:
        return self.first_block, N.chain_head(self.options)

    def blocks(self, numbers: DataFrame) -> dict[str, DataFrame]:
        raw = N.parse_blocks(self._land(N.scan_blocks(numbers, self.options, partitions=self.partitions), "blocks"))
        return {
            "withdrawals": E.withdrawals_table(raw),
            "transactions": E.transactions_table(raw),
            "blocks": E.blocks_table(raw),
        }

    def receipts(self, hashes: DataFrame) -> dict[str, DataFrame]:
        raw = N.parse_receipts(self._land(N.fetch_receipts(hashes, self.options, partitions=self.partitions), "receipts"))
        merged = E.merged_receipts(raw)
        return {"logs": E.logs_table(merged), "receipts": E.receipts_table(merged)}

    def account_states(self, touched: DataFrame) -> dict[str, DataFrame]:
        fetched = N.fetch_account_states(touched, self.options, partitions=self.partitions)
        raw = self._land(fetched, "account_states").where(F.col("error").isNull())
        return {"account_states": E.account_states_table(raw)}


class GrowingTables:
    """Typed tables under one folder that only ever gain parts.

    A landing adds the rows whose key is new as one part, which is there whole or
    not at all.  Tables that are replaced, such as the ledger, are read from
    their newest part.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _empty(self, name: str) -> DataFrame:
        def none(schema: str) -> DataFrame:
            return self.spark.createDataFrame([], schema)

        if name in ("blocks", "transactions", "withdrawals"):
            build = {"blocks": E.blocks_table, "transactions": E.transactions_table, "withdrawals": E.withdrawals_table}
            return build[name](none(schemas.NODE_BLOCKS))
        if name in ("receipts", "logs"):
            build = {"receipts": E.receipts_table, "logs": E.logs_table}
            return build[name](E.merged_receipts(none(schemas.NODE_RECEIPTS)))
        return E.account_states_table(none(schemas.NODE_BALANCES))

    def _parts(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.folder}/{name}")
        except AnalysisException:
            return None

    def read(self, name: str) -> DataFrame:
        """All rows that have landed; an empty table before the first landing."""
        parts = self._parts(name)
        return self._empty(name) if parts is None else parts.drop("part")

    def land(self, name: str, rows: DataFrame) -> DataFrame:
        """Add the rows of an answer whose key hasn't landed yet, and return them."""
        landed = self.read(name)
        new = rows.join(landed.select(*KEYS[name]), KEYS[name], "left_anti").select(*landed.columns)
        return self.replace(name, new)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the newest part and return it.

        Most of a table is hashes in hex, which zstd stores in half the room.
        """
        path = f"{self.folder}/{name}/part={time.time_ns()}"
        rows.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def newest(self, name: str) -> DataFrame | None:
        parts = self._parts(name)
        if parts is None:
            return None
        last = parts.agg(F.max("part")).first()[0]
        return parts.where(F.col("part") == last).drop("part")


def _request(rows: DataFrame, data_type: str, number: str, record: F.Column) -> DataFrame:
    return rows.select(F.lit(data_type).alias("data_type"), F.col(number).alias("block_or_slot"), record.alias("record_id"))


def _missing_blocks(tables: GrowingTables, node: Node) -> DataFrame:
    numbers = Lg.number_range(tables.spark, *node.bounds())
    missing = numbers.join(tables.read("blocks").select("block_number"), "block_number", "left_anti")
    return _request(missing, Lg.DATA_BLOCK, "block_number", F.lit(""))


def _missing_receipts(tables: GrowingTables) -> DataFrame:
    missing = tables.read("transactions").join(tables.read("receipts").select("tx_hash"), "tx_hash", "left_anti")
    return _request(missing, Lg.DATA_RECEIPT, "block_number", F.col("tx_hash"))


def _missing_states(tables: GrowingTables) -> DataFrame:
    touched = A.touched_by(tables.read("receipts"), tables.read("logs"))
    states = tables.read("account_states").select("address", "block_number")
    return _request(touched.join(states, ["address", "block_number"], "left_anti"), DATA_ADDRESS, "block_number", F.col("address"))


def _update_retries(tables: GrowingTables, entries: DataFrame, outcome: DataFrame) -> None:
    """Retire entries whose record has landed and add the requests that failed."""
    no_blobs = tables.spark.createDataFrame([], "slot bigint, blob_index bigint")
    # A missing state is asked for again by every run, so this run's outcome replaces its entries.
    earlier = entries.where(F.col("data_type") != DATA_ADDRESS)
    checked = Lg.replay_retries(earlier, tables.read("blocks"), tables.read("transactions"), tables.read("receipts"), no_blobs)
    remaining = checked.where("remaining").select(*REQUEST)
    failed = outcome.where("NOT landed").select(*REQUEST)
    # Every missing number between the lowest and the highest request was asked for, so entries there are among the
    # failed requests already.  Only the others are compared, since missing numbers may outnumber all that is stored.
    numbered = F.col("data_type") == Lg.DATA_BLOCK
    asked = outcome.where(numbered).agg(F.min("block_or_slot").alias("lo"), F.max("block_or_slot").alias("hi")).first()
    repeated = numbered & (F.col("record_id") == "") & F.col("block_or_slot").between(asked["lo"], asked["hi"])
    others = remaining.where(~F.coalesce(repeated, F.lit(False))).unionByName(failed.where(~numbered)).distinct()
    tables.replace("retries", failed.where(numbered).unionByName(others))


def _update_ledger(tables: GrowingTables, outcome: DataFrame) -> None:
    """Recount the blocks for which something landed; all of them if there is no ledger yet."""
    stored = [tables.read(name) for name in ("blocks", "transactions", "receipts")]
    ledger = tables.newest("block_sync")
    if ledger is None:
        ledger = Lg.block_sync_status(*stored)
    else:
        ledger = Lg.block_sync_patch(ledger, *stored, outcome.where("landed").select("block_or_slot")).drop("patched")
    tables.replace("block_sync", ledger)


def sync_chain(node: Node, tables: GrowingTables, retries: DataFrame | None = None) -> DataFrame:
    """Fetch and land what ``tables`` lack up to the node's head; one row per request.

    ``landed`` tells whether the node answered.  Failed requests become retry
    entries; those of ``retries`` (by default what the last run left) whose record
    has landed are retired, and the block ledger is brought up to date.
    """
    rounds = {
        Lg.DATA_BLOCK: (
            lambda: _missing_blocks(tables, node),
            lambda asked: node.blocks(asked.select(F.col("block_or_slot").alias("block_number"))),
        ),
        Lg.DATA_RECEIPT: (
            lambda: _missing_receipts(tables),
            lambda asked: node.receipts(asked.select(F.col("record_id").alias("tx_hash"))),
        ),
        DATA_ADDRESS: (
            lambda: _missing_states(tables),
            lambda asked: node.account_states(
                asked.select(F.col("record_id").alias("address"), F.col("block_or_slot").alias("block_number"))
            ),
        ),
    }
    requests, answers = [], []
    for data_type, (missing, ask) in rounds.items():
        # Requests are written before anything lands, since landing changes what is missing.
        asked = tables.replace(f"requests/{data_type}", missing())
        requests.append(asked)
        # Nothing that is asked for had landed before, so what lands now tells which requests were answered.
        answers.append([tables.land(name, rows) for name, rows in ask(asked).items()][-1])
    blocks, receipts, states = requests
    numbers = answers[0].select(F.col("block_number").alias("block_or_slot")).distinct()
    hashes = answers[1].select(F.col("tx_hash").alias("record_id"))
    pairs = answers[2].select(F.col("address").alias("record_id"), F.col("block_number").alias("block_or_slot"))
    landed = F.lit(True).alias("landed")
    outcome = (
        blocks.join(numbers.select("*", landed), "block_or_slot", "left").select(*REQUEST, "landed")
        .unionByName(receipts.join(hashes.select("*", landed), "record_id", "left").select(*REQUEST, "landed"))
        .unionByName(states.join(pairs.select("*", landed), ["record_id", "block_or_slot"], "left").select(*REQUEST, "landed"))
    )
    outcome = tables.replace("outcomes", outcome.withColumn("landed", F.coalesce("landed", F.lit(False))))
    if retries is None:
        retries = tables.newest("retries")
    if retries is None:
        retries = outcome.limit(0)
    entries = retries if "entry_id" in retries.columns else retries.withColumn("entry_id", F.lit(None).cast("bigint"))
    _update_retries(tables, entries, outcome)
    _update_ledger(tables, outcome)
    return outcome
