"""Node sources: fetch blocks, receipts, transactions, account states, blob
sidecars and beacon headers on the executors.

Every source takes a DataFrame of keys (block numbers, hashes, addresses at
blocks, slots), spreads the distinct keys over ``partitions`` tasks and fetches
them with ``mapInPandas`` in JSON-RPC batches of ``batch_size``.  The number of
tasks bounds the load on the node.  A fetch returns one row per key:

``request_key, response, error, fetched_at``

and the parse step turns responses into rows of the landed tables' raw shape,
so fetched data flows into the same ingest jobs as landed data, while rows
with an ``error`` feed the retry ledger.  Fetch each key once and land the
result: task retries and reused DataFrames would otherwise call the node again.

With ``{"kind": "recorded", "answers": table}`` no node is asked: the requests
are joined with a table of recorded answers (``key``, ``response``; one row per
request key), so no task holds more than its own share of them.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave import schemas
from chainweave.session import ship_package
from chainweave.sources.transports import NOT_FOUND, request_key, transport_from_options

FETCH_SCHEMA = "key STRING, request_key STRING, response STRING, error STRING, fetched_at TIMESTAMP"


def _utc_now():
    """Landing time as a zone-aware instant, so any session time zone reads it right."""
    return pd.Timestamp(dt.datetime.now(dt.timezone.utc))


def _rpc_fetcher(options: dict, method: str, params_of, batch_size: int):
    """mapInPandas function: ``key`` column in, one fetch row per key out."""

    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_from_options(options)
        for frame in frames:
            keys = frame["key"].tolist()
            for start in range(0, len(keys), batch_size):
                chunk = keys[start:start + batch_size]
                calls = [(method, params_of(k)) for k in chunk]
                answers = transport.rpc(calls)
                now = _utc_now()
                yield pd.DataFrame(
                    {
                        "key": chunk,
                        "request_key": [request_key(m, p) for m, p in calls],
                        "response": [a for a, _ in answers],
                        "error": [e for _, e in answers],
                        "fetched_at": [now] * len(chunk),
                    }
                )

    return fetch


def _rest_fetcher(options: dict, path_of):
    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_from_options(options)
        for frame in frames:
            keys = frame["key"].tolist()
            answers = [transport.get(path_of(k)) for k in keys]
            now = _utc_now()
            yield pd.DataFrame(
                {
                    "key": keys,
                    "request_key": [request_key("GET", [path_of(k)]) for k in keys],
                    "response": [a for a, _ in answers],
                    "error": [e for _, e in answers],
                    "fetched_at": [now] * len(keys),
                }
            )

    return fetch


def _spread(keys: DataFrame, partitions: int | None) -> DataFrame:
    """Distinct non-NULL keys as one ``key`` column, spread over the fetch tasks."""
    k = keys.select(F.col(keys.columns[0]).cast("string").alias("key")).where(F.col("key").isNotNull()).distinct()
    return k.repartition(partitions) if partitions else k


def _recorded(keys: DataFrame, answers: DataFrame, request_of) -> DataFrame:
    """One fetch row per key from recorded answers; a request that was never recorded is not found."""

    def requests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"key": frame["key"], "request_key": [request_of(k) for k in frame["key"]]})

    asked = keys.mapInPandas(requests, "key STRING, request_key STRING")
    found = answers.select(F.col("key").alias("request_key"), "response")
    return asked.join(found, "request_key", "left").select(
        "key",
        "request_key",
        "response",
        F.when(F.col("response").isNull(), NOT_FOUND).alias("error"),
        F.current_timestamp().alias("fetched_at"),
    )


def fetch_rpc(keys: DataFrame, options: dict, method: str, params_of, batch_size: int = 50, partitions: int | None = None) -> DataFrame:
    ship_package(keys.sparkSession)
    if options.get("kind") == "recorded":
        return _recorded(_spread(keys, partitions), options["answers"], lambda k: request_key(method, params_of(k)))
    return _spread(keys, partitions).mapInPandas(_rpc_fetcher(options, method, params_of, batch_size), FETCH_SCHEMA)


def fetch_rest(keys: DataFrame, options: dict, path_of, partitions: int | None = None) -> DataFrame:
    ship_package(keys.sparkSession)
    if options.get("kind") == "recorded":
        return _recorded(_spread(keys, partitions), options["answers"], lambda k: request_key("GET", [path_of(k)]))
    return _spread(keys, partitions).mapInPandas(_rest_fetcher(options, path_of), FETCH_SCHEMA)


def _json_string(c: str):
    """A JSON string literal (an RPC result such as ``"0x1a"``) as plain text."""
    return F.get_json_object(F.concat(F.lit('{"v":'), F.col(c), F.lit("}")), "$.v")


def fetch_errors(fetched: DataFrame) -> DataFrame:
    return fetched.where(F.col("error").isNotNull()).select("key", "request_key", "error", "fetched_at")


# --- request parameters (the node's method names and argument spellings) ---------


def _block_number_params(key: str) -> list:
    return [hex(int(key)), True]


def _hash_params(key: str) -> list:
    return [key]


def _blob_path(slot: str) -> str:
    return f"/eth/v1/beacon/blob_sidecars/{slot}"


def _header_path(slot: str) -> str:
    return "/eth/v1/beacon/headers/head" if slot == "head" else f"/eth/v1/beacon/headers/{slot}"


# --- sources -----------------------------------------------------------------------


def block_numbers(spark: SparkSession, first: int, last: int) -> DataFrame:
    """The inclusive range of block numbers ``[first, last]`` as keys."""
    return spark.range(first, last + 1).select(F.col("id").alias("block_number"))


def chain_head(options: dict) -> int:
    """The number of the node's newest block (``eth_blockNumber``): one request, made where this is called."""
    [(answer, error)] = transport_from_options(options).rpc([("eth_blockNumber", [])])
    if error is not None:
        raise RuntimeError(f"the node gave no newest block: {error}")
    return int(json.loads(answer), 16)


def scan_blocks(numbers: DataFrame, options: dict, batch_size: int = 20, partitions: int | None = None) -> DataFrame:
    """``eth_getBlockByNumber`` with full transactions, per block number."""
    return fetch_rpc(numbers, options, "eth_getBlockByNumber", _block_number_params, batch_size, partitions)


def parse_blocks(fetched: DataFrame) -> DataFrame:
    """Fetched blocks in the landed ``node_blocks`` shape."""
    ok = fetched.where(F.col("error").isNull())
    return ok.select(F.from_json("response", schemas.RAW_BLOCK_FIELDS).alias("b"), "fetched_at").select("b.*", "fetched_at")


def scan_receipts(block_hashes: DataFrame, options: dict, batch_size: int = 20, partitions: int | None = None) -> DataFrame:
    """``eth_getBlockReceipts`` per block hash: all receipts of the block."""
    return fetch_rpc(block_hashes, options, "eth_getBlockReceipts", _hash_params, batch_size, partitions)


def parse_block_receipts(fetched: DataFrame) -> DataFrame:
    """Fetched receipt lists in the landed ``node_receipts`` shape, one row per receipt."""
    ok = fetched.where(F.col("error").isNull())
    lists = ok.select(F.from_json("response", f"ARRAY<{schemas.RAW_RECEIPT}>").alias("rs"), "fetched_at")
    return lists.select(F.explode("rs").alias("r"), "fetched_at").select("r.*", "fetched_at")


def fetch_transactions(tx_hashes: DataFrame, options: dict, batch_size: int = 50, partitions: int | None = None) -> DataFrame:
    """``eth_getTransactionByHash`` per transaction hash."""
    return fetch_rpc(tx_hashes, options, "eth_getTransactionByHash", _hash_params, batch_size, partitions)


def parse_transactions(fetched: DataFrame) -> DataFrame:
    ok = fetched.where(F.col("error").isNull())
    return ok.select(F.from_json("response", schemas.RAW_TRANSACTION).alias("t"), "fetched_at")


def fetch_receipts(tx_hashes: DataFrame, options: dict, batch_size: int = 50, partitions: int | None = None) -> DataFrame:
    """``eth_getTransactionReceipt`` per transaction hash."""
    return fetch_rpc(tx_hashes, options, "eth_getTransactionReceipt", _hash_params, batch_size, partitions)


def parse_receipts(fetched: DataFrame) -> DataFrame:
    ok = fetched.where(F.col("error").isNull())
    return ok.select(F.from_json("response", schemas.RAW_RECEIPT_FIELDS).alias("r"), "fetched_at").select("r.*", "fetched_at")


def _address_at_block(key: str) -> list:
    address, number = key.split("@")
    return [address, hex(int(number))]


def fetch_account_states(touched: DataFrame, options: dict, batch_size: int = 50, partitions: int | None = None) -> DataFrame:
    """Balance and transaction count of each (address, block_number) pair.

    Addresses that are not 42 characters long are not asked for.  Returns the
    landed ``node_balances`` shape plus an ``error`` column (NULL when both
    calls answered).
    """
    pairs = touched.where(F.length("address") == 42).select(
        F.concat(F.col("address"), F.lit("@"), F.col("block_number").cast("string")).alias("key")
    ).distinct()
    if partitions:
        pairs = pairs.repartition(partitions)
    balance = fetch_rpc(pairs, options, "eth_getBalance", _address_at_block, batch_size)
    count = fetch_rpc(pairs, options, "eth_getTransactionCount", _address_at_block, batch_size)
    b = balance.select("key", F.col("response").alias("b"), F.col("error").alias("be"), "fetched_at")
    c = count.select("key", F.col("response").alias("c"), F.col("error").alias("ce"))
    joined = b.join(c, "key", "full_outer")
    return joined.select(
        F.split("key", "@")[0].alias("address"),
        F.concat(F.lit("0x"), F.lower(F.conv(F.split("key", "@")[1], 10, 16))).alias("blockNumber"),
        _json_string("b").alias("balance"),
        _json_string("c").alias("transactionCount"),
        "fetched_at",
        F.coalesce("be", "ce").alias("error"),
    )


def scan_blob_sidecars(slots: DataFrame, options: dict, partitions: int | None = None) -> DataFrame:
    """Blob sidecars of each slot from the beacon node."""
    return fetch_rest(slots, options, _blob_path, partitions)


def parse_blob_sidecars(fetched: DataFrame) -> DataFrame:
    """The landed ``beacon_sidecars`` shape; a body without ``data`` gives NULL data."""
    ok = fetched.where(F.col("error").isNull())
    body = F.from_json("response", f"data ARRAY<{schemas.RAW_SIDECAR}>")
    return ok.select(F.col("key").alias("slot"), body["data"].alias("data"), "fetched_at")


def scan_beacon_headers(slots: DataFrame, options: dict, partitions: int | None = None) -> DataFrame:
    """Beacon headers by slot; the key ``head`` asks for the head header."""
    return fetch_rest(slots, options, _header_path, partitions)


def parse_beacon_headers(fetched: DataFrame) -> DataFrame:
    """The landed ``beacon_header_responses`` shape.

    The by-slot endpoint answers one object where the list endpoint answers an
    array; a single object is wrapped into a one-element list.
    """
    ok = fetched.where(F.col("error").isNull())
    header = "STRUCT<root: STRING, canonical: BOOLEAN, header: " + schemas.RAW_SIGNED_HEADER + ">"
    as_list = F.from_json("response", f"execution_optimistic BOOLEAN, finalized BOOLEAN, data ARRAY<{header}>")
    as_object = F.from_json("response", f"data {header}")
    data_is_object = F.get_json_object("response", "$.data").startswith("{")
    return ok.select(
        as_list["execution_optimistic"].alias("execution_optimistic"),
        as_list["finalized"].alias("finalized"),
        F.when(data_is_object, F.array(as_object["data"])).otherwise(as_list["data"]).alias("data"),
        "fetched_at",
    )
