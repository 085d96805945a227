"""The typed tables of one data folder, defined lazily from its landed tables.

Nothing here runs until a job asks for a result; each property is only a
DataFrame definition, so a job that needs receipts never plans the blocks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave.functions import quantities as q
from chainweave.functions.identifiers import lower_id
from chainweave.operators import addresses as A
from chainweave.operators import entities as E
from chainweave.operators import ledgers as Lg
from chainweave.sources.landed import Landed


class Chain:
    def __init__(self, spark: SparkSession, data_dir: str, landed: Landed | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.landed = landed or Landed(spark, data_dir)

    @cached_property
    def blocks(self) -> DataFrame:
        return E.blocks_table(self.landed.blocks())

    @cached_property
    def transactions(self) -> DataFrame:
        return E.transactions_table(self.landed.blocks())

    @cached_property
    def transaction_headers(self) -> DataFrame:
        """The transactions without their inputs and access lists, which are not read."""
        return E.transaction_headers(self.landed.blocks())

    def transactions_of(self, keys: DataFrame) -> DataFrame:
        """The transactions whose hash is among ``keys`` (a ``key`` column), found before any merge, without payloads."""
        return E.transaction_headers(self.landed.blocks(), only=keys)

    def transactions_in(self, keys: DataFrame) -> DataFrame:
        """Every transaction with a copy in the blocks whose hash is among ``keys``."""
        raw = self.landed.blocks().select(lower_id("hash").alias("block_hash"), F.explode("transactions.hash").alias("hash"))
        inside = raw.join(keys, raw["block_hash"] == keys["key"], "left_semi")
        return self.transactions_of(inside.select(F.lower("hash").alias("key")).distinct())

    def blocks_of(self, keys: DataFrame) -> DataFrame:
        """The blocks whose hash is among ``keys``."""
        raw = self.landed.blocks()
        return E.blocks_table(raw.join(keys, lower_id("hash") == keys["key"], "left_semi"))

    def merged_receipts_of(self, keys: DataFrame) -> DataFrame:
        """Merged receipts of the transactions whose hash is among ``keys``."""
        raw = self.landed.receipts()
        return E.merged_receipts(raw.join(keys, lower_id("transactionHash") == keys["key"], "left_semi"))

    def receipts_of(self, keys: DataFrame) -> DataFrame:
        """The receipts of the transactions whose hash is among ``keys``."""
        return E.receipts_table(self.merged_receipts_of(keys))

    def logs_of(self, keys: DataFrame) -> DataFrame:
        """The logs of the transactions whose hash is among ``keys``."""
        return E.logs_table(self.merged_receipts_of(keys))

    def addresses_of(self, keys: DataFrame) -> DataFrame:
        """The state of the addresses among ``keys``, folded only from what names them.

        A transaction counts if any landed copy of it names an address, because
        its copies are merged before it is observed.
        """

        def naming(rows: DataFrame) -> DataFrame:
            found = rows.join(keys, F.lower(rows["address"]) == keys["key"], "left_semi")
            return found.select(F.lower("hash").alias("key")).distinct()

        sent = self.landed.blocks().select(F.explode(F.arrays_zip("transactions.hash", "transactions.from", "transactions.to")).alias("t"))
        parties = sent.select("t.hash", F.explode(F.array("t.from", "t.to")).alias("address"))
        created = self.landed.receipts().select(F.col("transactionHash").alias("hash"), F.col("contractAddress").alias("address"))
        states = self.landed.balances()
        found = self.addresses_from(
            self.transactions_of(naming(parties)),
            self.receipts_of(naming(created)),
            E.account_states_table(states.join(keys, lower_id("address") == keys["key"], "left_semi")),
        )
        return found.join(keys, found["address"] == keys["key"], "left_semi")

    def ledger_of(self, keys: DataFrame) -> DataFrame:
        """The ledger rows of the block numbers among ``keys``, counting only those blocks' rows."""
        raw = self.landed.blocks()
        hashes = raw.join(keys, q.quantity_bigint("number") == keys["key"], "left_semi").select(lower_id("hash").alias("key")).distinct()
        receipts = self.landed.receipts()
        inside = receipts.join(hashes, lower_id("blockHash") == hashes["key"], "left_semi")
        ledger = Lg.block_sync_status(
            self.blocks_of(hashes),
            self.transactions_in(hashes),
            self.receipts_of(inside.select(lower_id("transactionHash").alias("key")).distinct()),
        )
        return ledger.join(keys, ledger["block_number"] == keys["key"], "left_semi")

    @cached_property
    def withdrawals(self) -> DataFrame:
        return E.withdrawals_table(self.landed.blocks())

    @cached_property
    def merged_receipts(self) -> DataFrame:
        return E.merged_receipts(self.landed.receipts())

    @cached_property
    def merged_receipt_parties(self) -> DataFrame:
        """Merged receipts whose logs carry only the emitter address."""
        return E.merged_receipts(E.receipt_parties(self.landed.receipts()))

    @cached_property
    def receipts(self) -> DataFrame:
        return E.receipts_table(self.merged_receipts)

    @cached_property
    def logs(self) -> DataFrame:
        return E.logs_table(self.merged_receipts)

    @cached_property
    def account_states(self) -> DataFrame:
        return E.account_states_table(self.landed.balances())

    @cached_property
    def blobs(self) -> DataFrame:
        return E.blobs_table(self.landed.sidecars())

    @cached_property
    def requested_slots(self) -> DataFrame:
        return E.requested_slots(self.landed.sidecars())

    @cached_property
    def beacon_headers(self) -> DataFrame:
        return E.beacon_headers_table(self.landed.beacon_headers())

    @cached_property
    def observations(self) -> DataFrame:
        return A.address_observations(self.transaction_headers)

    @cached_property
    def creations(self) -> DataFrame:
        return A.contract_creations(self.receipts)

    @cached_property
    def addresses(self) -> DataFrame:
        return self.addresses_from(self.transaction_headers, self.receipts, self.account_states)

    @staticmethod
    def addresses_from(transactions: DataFrame, receipts: DataFrame, account_states: DataFrame) -> DataFrame:
        """The address table of given typed tables."""
        return A.address_state(A.address_observations(transactions), A.contract_creations(receipts), account_states)
