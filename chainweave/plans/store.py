"""Typed tables that stay: loaded once from landed data, then read by lookups and reports.

A load writes every table to a new folder and is recorded as complete only when
all of them are there, so a reader sees a whole load or the one before it.
Tables are bucketed by the columns their rows are merged on.  The merge leaves
rows dealt out that way, so writing buckets costs no further shuffle, and joins
on those columns need none on the stored side.

A refresh brings newly landed data in.  It merges anew only what the new rows
name, from all of its landed copies, and carries every other row over, so the
result is that of a full load, whatever order data lands in.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainweave.functions import quantities as q
from chainweave.functions.identifiers import lower_id
from chainweave.operators import addresses as A
from chainweave.operators import entities as E
from chainweave.operators import ledgers as Lg
from chainweave.operators.loads import write_tables
from chainweave.plans.chain import Chain
from chainweave.sources.landed import Landed


@dataclass(frozen=True)
class Kind:
    """What a stored table is bucketed by, and which column tells how far along the chain its rows are."""

    keys: tuple[str, ...]
    position: str = "block_number"
    row: tuple[str, ...] = ()  # what tells its rows apart, if not the columns it is bucketed by


TABLES = {
    "blocks": Kind(("block_hash",)),
    "transactions": Kind(("tx_hash",)),
    "withdrawals": Kind(("block_hash", "withdrawal_index")),
    "receipts": Kind(("tx_hash",)),
    "logs": Kind(("tx_hash",), row=("block_hash", "log_index")),
    "account_states": Kind(("address", "block_number")),
    "blobs": Kind(("slot", "blob_index"), "slot"),
    "beacon_headers": Kind(("root",), "slot"),
    "addresses": Kind(("address",), "last_seen"),
    "block_sync": Kind(("block_number",)),
    "slot_sync": Kind(("slot",), "slot"),
    "retries": Kind(("data_type", "block_or_slot", "record_id"), "block_or_slot"),
}


#: Which field says what a landed row is about, and how it is read.
SUBJECTS = {
    "node_blocks": ("hash", lower_id),
    "node_receipts": ("transactionHash", lower_id),
    "node_balances": ("address", lower_id),
    "beacon_sidecars": ("slot", q.quantity_bigint),
    "beacon_header_responses": ("data.root", lower_id),
}


def _subjects(landed: Landed, table: str) -> DataFrame:
    """Landed rows with their subject as ``about``; a response with several headers gives one row for each."""
    rows, (field, read) = landed.table(table), SUBJECTS[table]
    if table == "beacon_header_responses":
        rows = rows.withColumn("data", F.explode("data")).withColumn("about", read(field))
        return rows.withColumn("data", F.array("data"))
    return rows.withColumn("about", read(field))


def landed_before(landed: DataFrame, batch: DataFrame) -> DataFrame:
    """The keys of a batch with more rows in ``landed``, which holds the batch: some landed before it."""
    rows = landed.select("key", F.lit(1).alias("n")).unionByName(batch.select("key", F.lit(-1).alias("n")))
    counts = rows.where("key IS NOT NULL").groupBy("key").agg(F.sum("n").alias("earlier"), F.min("n").alias("lowest"))
    return counts.where("earlier > 0 AND lowest < 0").select("key")


def copies_of(landed: DataFrame, batch: DataFrame, column: str, before: DataFrame) -> DataFrame:
    """All landed rows about what a batch names in ``column``.

    Only for the few keys in ``before`` are there rows besides the batch's own,
    so the rest of the landed data is passed over without a shuffle.
    """
    new = batch.where(F.col(column).isNotNull()).join(before, F.col(column) == F.col("key"), "left_anti")
    return new.unionByName(landed.join(before, F.col(column) == F.col("key"), "left_semi"))


def _sent(landed: Landed) -> DataFrame:
    """The hashes of landed transactions, as often as they landed."""
    return landed.blocks().select(F.explode("transactions.hash").alias("hash")).select(F.lower("hash").alias("key"))


class CopiesOf(Landed):
    """Everything that has landed about the subjects of a batch; ``folder`` gets what landed before it, too."""

    def __init__(self, landed: Landed, batch: Landed, folder: str):
        super().__init__(landed.spark, landed.data_dir)
        self.landed, self.batch, self.folder = landed, batch, folder
        again = {name: landed_before(self._about(landed, name), self._about(batch, name)) for name in SUBJECTS}
        again["transactions"] = landed_before(_sent(landed), _sent(batch))
        write_tables({f"{folder}/{name}": keys for name, keys in again.items()})

    def _about(self, landed: Landed, name: str) -> DataFrame:
        return _subjects(landed, name).select(F.col("about").alias("key"))

    def _before(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def keys(self, name: str) -> DataFrame:
        return self._about(self.batch, name).distinct()

    def table(self, name: str) -> DataFrame:
        return copies_of(_subjects(self.landed, name), _subjects(self.batch, name), "about", self._before(name)).drop("about")

    def transactions(self) -> DataFrame:
        """The typed copies of the batch's transactions, from whichever block they landed in."""
        landed, batch = (E.landed_transactions(rows.blocks()) for rows in (self.landed, self.batch))
        return copies_of(landed, batch, "tx_hash", self._before("transactions"))


class StoredChain:
    """The tables of one complete load.

    Lookups take this or a ``Chain`` of landed data, with the same rows as result.
    """

    def __init__(self, spark: SparkSession, folder: str, load: int, layout: dict[str, tuple[int, StructType]]):
        self.spark, self.folder, self.load, self.layout = spark, folder, load, layout

    def table(self, name: str) -> DataFrame:
        """A stored table with its buckets, made known to this session when first asked for."""
        known_as = table_name(self.load, name)
        if not self.spark.catalog.tableExists(known_as):
            buckets, schema = self.layout[name]
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
            keys = ", ".join(TABLES[name].keys)
            self.spark.sql(
                f"CREATE TABLE {known_as} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys})"
                f" INTO {buckets} BUCKETS LOCATION '{load_folder(self.folder, self.load)}/{name}'"
            )
        return self.spark.table(known_as)

    def _of(self, name: str, column: str, keys: DataFrame) -> DataFrame:
        table = self.table(name)
        return table.join(keys, table[column] == keys["key"], "left_semi")

    @property
    def blocks(self) -> DataFrame:
        return self.table("blocks")

    @property
    def receipts(self) -> DataFrame:
        return self.table("receipts")

    def transactions_of(self, keys: DataFrame) -> DataFrame:
        return self._of("transactions", "tx_hash", keys)

    def transactions_in(self, keys: DataFrame) -> DataFrame:
        return self._of("transactions", "block_hash", keys)

    def blocks_of(self, keys: DataFrame) -> DataFrame:
        return self._of("blocks", "block_hash", keys)

    def receipts_of(self, keys: DataFrame) -> DataFrame:
        return self._of("receipts", "tx_hash", keys)

    def logs_of(self, keys: DataFrame) -> DataFrame:
        return self._of("logs", "tx_hash", keys)

    def addresses_of(self, keys: DataFrame) -> DataFrame:
        return self._of("addresses", "address", keys)

    def ledger_of(self, keys: DataFrame) -> DataFrame:
        return self._of("block_sync", "block_number", keys)


def load_folder(folder: str, load: int) -> str:
    return f"{folder}/load={load}"


def table_name(load: int, name: str) -> str:
    return f"chain_{load}_{name}"


class Store:
    """Loads of typed tables under one folder, of which readers get the newest complete one."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, load: int, tables: dict[str, DataFrame]) -> None:
        """Write tables as jobs side by side."""

        def write(name: str) -> None:
            keys = TABLES[name].keys
            writer = tables[name].write.bucketBy(self.buckets, *keys).sortBy(*keys)
            writer.option("path", f"{load_folder(self.folder, load)}/{name}").saveAsTable(table_name(load, name))

        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(write, tables))

    def load(self, chain: Chain) -> StoredChain:
        """Store the typed tables of landed data, then what is derived from them."""
        load = time.time_ns()
        typed = {
            "blocks": chain.blocks,
            "transactions": chain.transactions,
            "withdrawals": chain.withdrawals,
            "receipts": chain.receipts,
            "logs": chain.logs,
            "account_states": chain.account_states,
            "blobs": chain.blobs,
            "beacon_headers": chain.beacon_headers,
        }
        self._write(load, typed)
        stored = {name: self.spark.table(table_name(load, name)) for name in typed}
        blocks, transactions, receipts = stored["blocks"], stored["transactions"], stored["receipts"]
        derived = {
            "addresses": Chain.addresses_from(transactions, receipts, stored["account_states"]),
            "block_sync": Lg.block_sync_status(blocks, transactions, receipts),
            "slot_sync": Lg.slot_sync_status(chain.requested_slots, stored["blobs"]),
            "retries": Lg.retry_ledger(self.spark, blocks, transactions, receipts),
        }
        self._write(load, derived)
        return self._complete(load)

    def refresh(self, landed: Landed, batch: Landed) -> StoredChain:
        """Bring the stored tables up to ``landed``, all data landed so far, of which ``batch`` is new.

        Applying a batch again changes nothing, and readers get all of it or
        nothing.  Landed rows that don't say what they are about wait for a load.
        """
        before, load = self.newest(), time.time_ns()
        copies = CopiesOf(landed, batch, f"{load_folder(self.folder, load)}/landed_before")
        fresh = Chain(self.spark, landed.data_dir, copies)
        blocks, receipts, slots = (copies.keys(t) for t in ("node_blocks", "node_receipts", "beacon_sidecars"))
        sent = _sent(batch).distinct()

        def brought_up(name: str, keys: DataFrame, rows: DataFrame) -> DataFrame:
            """A stored table with ``rows`` in place of those whose first key column is among ``keys``."""
            stored = before.table(name)
            kept = stored.join(keys, stored[TABLES[name].keys[0]] == keys["key"], "left_anti")
            return kept.unionByName(rows)

        typed = {
            "blocks": brought_up("blocks", blocks, fresh.blocks),
            "transactions": brought_up("transactions", sent, E.merge_transactions(copies.transactions())),
            "withdrawals": brought_up("withdrawals", blocks, fresh.withdrawals),
            "receipts": brought_up("receipts", receipts, fresh.receipts),
            "logs": brought_up("logs", receipts, fresh.logs),
            "account_states": brought_up("account_states", copies.keys("node_balances"), fresh.account_states),
            "blobs": brought_up("blobs", slots, fresh.blobs),
            "beacon_headers": brought_up("beacon_headers", copies.keys("beacon_header_responses"), fresh.beacon_headers),
            "slot_sync": brought_up("slot_sync", slots, Lg.slot_sync_status(fresh.requested_slots, fresh.blobs)),
        }
        self._write(load, typed)
        after = {name: self.spark.table(table_name(load, name)) for name in typed}

        def changed(table: str, keys: DataFrame, *columns: str) -> DataFrame:
            """What the given columns held and now hold where ``table`` was brought up."""
            both = before.table(table).select("tx_hash", *columns).unionByName(after[table].select("tx_hash", *columns))
            return both.join(keys, F.col("tx_hash") == F.col("key"), "left_semi").select(F.explode(F.array(*columns)).alias("key"))

        numbers = batch.blocks().select(q.quantity_bigint("number").alias("key")).unionByName(changed("receipts", receipts, "block_number"))
        moved = changed("transactions", sent, "from_address", "to_address").unionByName(changed("receipts", receipts, "contract_address"))
        touched = moved.unionByName(copies.keys("node_balances")).where("key IS NOT NULL").distinct()

        def of_touched(rows: DataFrame, column: str = "address") -> DataFrame:
            return rows.join(touched, rows[column] == touched["key"], "left_semi")

        addresses = A.address_state(
            of_touched(A.address_observations(after["transactions"])),
            of_touched(A.contract_creations(after["receipts"]), "contract_address"),
            of_touched(after["account_states"]),
        )
        chain = after["blocks"], after["transactions"], after["receipts"]
        derived = {
            "addresses": brought_up("addresses", touched, addresses),
            "block_sync": Lg.block_sync_patch(before.table("block_sync"), *chain, numbers).drop("patched"),
            "retries": Lg.retry_ledger(self.spark, *chain),
        }
        self._write(load, derived)
        return self._complete(load)

    def _complete(self, load: int) -> StoredChain:
        """Record a load whose tables are all written; from here on readers get it."""
        layout = {name: (self.buckets, self.spark.table(table_name(load, name)).schema) for name in TABLES}
        rows = [(name, buckets, schema.json()) for name, (buckets, schema) in layout.items()]
        record = self.spark.createDataFrame(rows, "table_name string, buckets int, columns string")
        record.coalesce(1).write.parquet(f"{self.folder}/completed/load={load}")
        return StoredChain(self.spark, self.folder, load, layout)

    def newest(self) -> StoredChain:
        """The newest complete load; a LookupError if there is none yet."""
        try:
            records = self.spark.read.parquet(f"{self.folder}/completed")
        except AnalysisException as error:
            raise LookupError(f"no complete load in {self.folder}") from error
        load = records.agg(F.max("load")).first()[0]
        layout = {
            row["table_name"]: (row["buckets"], StructType.fromJson(json.loads(row["columns"])))
            for row in records.filter(F.col("load") == load).collect()
        }
        return StoredChain(self.spark, self.folder, load, layout)


def store_report(stored: StoredChain) -> DataFrame:
    """Per stored table its number of rows and the lowest and highest position on the chain."""
    parts = []
    for name, kind in TABLES.items():
        position = F.col(kind.position).cast("bigint")
        parts.append(
            stored.table(name).agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.min(position).alias("lowest"),
                F.max(position).alias("highest"),
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def side_by_side(old: DataFrame, new: DataFrame, keys: list[str], bucketed: bool) -> DataFrame:
    """The ``old`` and ``new`` values of each key, NULL where a side lacks it.

    Rows of bucketed tables meet in their buckets, without a shuffle.  That
    leaves out keys that are NULL, which only grouping matches.
    """
    nothing = F.lit(None)

    def grouped(old: DataFrame, new: DataFrame) -> DataFrame:
        rows = old.withColumn("new", nothing).unionByName(new.withColumn("old", nothing))
        return rows.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new")).select("old", "new")

    if not bucketed:
        return grouped(old, new)
    named = reduce(Column.__and__, [F.col(key).isNotNull() for key in keys])
    joined = old.where(named).join(new.where(named), keys, "full_outer").select("old", "new")
    return joined.unionByName(grouped(old.where(~named), new.where(~named)))


def store_changes(before: StoredChain, after: StoredChain, columns: dict[str, list[str]]) -> DataFrame:
    """Per stored table how many rows were added, removed, changed and left as they were.

    ``columns`` names the ones to compare, by table; all of them where it names none.
    """
    parts = []
    for name, kind in TABLES.items():
        keys = list(kind.row or kind.keys)
        compared = F.struct(*columns.get(name, before.table(name).columns))
        old, new = before.table(name).select(*keys, compared.alias("old")), after.table(name).select(*keys, compared.alias("new"))
        rows = side_by_side(old, new, keys, bucketed=not kind.row)
        was, is_now = F.col("old").isNotNull(), F.col("new").isNotNull()
        parts.append(
            rows.agg(
                F.lit(name).alias("table_name"),
                F.count_if(~was).alias("added"),
                F.count_if(~is_now).alias("removed"),
                F.count_if(was & is_now & (F.col("old") != F.col("new"))).alias("changed"),
                F.count_if(was & is_now & (F.col("old") == F.col("new"))).alias("unchanged"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
