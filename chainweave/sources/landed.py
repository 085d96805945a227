"""Readers for landed node responses, the message log and the small dimension tables.

Every table is read with its explicit raw schema.  Callers select the columns
they need; Catalyst prunes the Parquet read down to them (nested fields
included) and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from chainweave import schemas

LANDED_TABLES = {
    "node_blocks": schemas.NODE_BLOCKS,
    "node_receipts": schemas.NODE_RECEIPTS,
    "node_balances": schemas.NODE_BALANCES,
    "beacon_sidecars": schemas.BEACON_SIDECARS,
    "beacon_header_responses": schemas.BEACON_HEADER_RESPONSES,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "retry_entries": schemas.RETRY_ENTRIES,
    "lookup_keys": schemas.LOOKUP_KEYS,
    "fork_heights": schemas.FORK_HEIGHTS,
}


def read_landed(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One landed table under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    schema = LANDED_TABLES[name]
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    return spark.read.schema(schema).format(fmt).load(path)


class Landed:
    """The landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.data_dir, name)

    def blocks(self) -> DataFrame:
        return self.table("node_blocks")

    def receipts(self) -> DataFrame:
        return self.table("node_receipts")

    def balances(self) -> DataFrame:
        return self.table("node_balances")

    def sidecars(self) -> DataFrame:
        return self.table("beacon_sidecars")

    def beacon_headers(self) -> DataFrame:
        return self.table("beacon_header_responses")

    def messages(self) -> DataFrame:
        return self.table("topic_messages")

    def retries(self) -> DataFrame:
        return self.table("retry_entries")

    def probes(self) -> DataFrame:
        return self.table("lookup_keys")

    def forks(self) -> DataFrame:
        return self.table("fork_heights")


class LandedWhere(Landed):
    """The landed node answers that meet a condition, such as those of some days."""

    def __init__(self, spark: SparkSession, data_dir: str, condition: Column):
        super().__init__(spark, data_dir)
        self.condition = condition

    def table(self, name: str) -> DataFrame:
        return super().table(name).where(self.condition)
