"""Reports over the typed and landed tables, all in built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainweave.functions import identifiers as ids
from chainweave.functions import quantities as q
from chainweave.operators.common import scalar_row

DECODED_TX_COLUMNS = {"nonce": "nonce", "value": "value", "gas": "gas", "gas_price": "gasPrice"}


def decode_quantities(raw_blocks: DataFrame) -> DataFrame:
    """Raw text and exact decoded value of four transaction quantities, per landed row."""
    txs = raw_blocks.select(F.explode("transactions").alias("t"))
    entries = [
        F.struct(
            F.lower(F.col("t.hash")).alias("tx_hash"),
            F.lit(name).alias("column_name"),
            F.col(f"t.{raw}").alias("raw_value"),
            q.quantity_decimal_text(F.col(f"t.{raw}")).alias("decoded"),
            q.quantity_reason(F.col(f"t.{raw}")).alias("reason"),
        )
        for name, raw in DECODED_TX_COLUMNS.items()
    ]
    return txs.select(F.inline(F.array(*entries)))


IDENTIFIER_COLUMNS = {"from": ids.ADDRESS_DIGITS, "to": ids.ADDRESS_DIGITS, "transactionHash": ids.HASH_DIGITS}


def canonicalize_identifiers(raw_receipts: DataFrame) -> DataFrame:
    """Strict and lenient canonical forms of each receipt's parties and hash."""
    entries = [
        F.struct(
            F.lower("transactionHash").alias("row_tx_hash"),
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            ids.strict_identifier(name, width).alias("strict"),
            ids.lenient_identifier(name, width).alias("lenient"),
        )
        for name, width in IDENTIFIER_COLUMNS.items()
    ]
    return raw_receipts.select(F.inline(F.array(*entries)))


def _quality_reason(c, width: int, is_address: bool):
    col = F.col(c)
    rest = F.substring(col, 3, 1 << 30)
    chain = F.when(F.lit(is_address) & col.endswith(".eth"), F.lit("valid")) if is_address else None
    checks = [
        (~col.startswith("0x"), "prefix"),
        (F.length(rest) != width, "length"),
        (~rest.rlike(r"\A[0-9a-fA-F]*\z"), "digits"),
    ]
    for cond, label in checks:
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain.otherwise(F.lit("valid"))


def identifier_quality_report(raw_receipts: DataFrame, raw_balances: DataFrame) -> DataFrame:
    """Bad identifiers per table, column and first failing check."""
    specs = [
        ("node_receipts", raw_receipts, "from", ids.ADDRESS_DIGITS, True),
        ("node_receipts", raw_receipts, "to", ids.ADDRESS_DIGITS, True),
        ("node_receipts", raw_receipts, "contractAddress", ids.ADDRESS_DIGITS, True),
        ("node_receipts", raw_receipts, "transactionHash", ids.HASH_DIGITS, False),
        ("node_balances", raw_balances, "address", ids.ADDRESS_DIGITS, True),
    ]
    parts = []
    for table, df, column, width, is_address in specs:
        parts.append(
            df.where(F.col(column).isNotNull()).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                _quality_reason(column, width, is_address).alias("reason"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name", "column_name", "reason").agg(F.count(F.lit(1)).alias("n"))


PRECOMPILE_PREFIX = "0x" + "0" * 36  # addresses at or below 0xffff share this prefix


def precompile_calls(transactions: DataFrame) -> DataFrame:
    """Transactions sent to an address at or below 0xffff (the zero address included)."""
    return transactions.where(
        ids.is_valid_address("to_address") & F.col("to_address").startswith(PRECOMPILE_PREFIX)
    ).select("tx_hash", "to_address", "block_number")


def selector_counts(transactions: DataFrame) -> DataFrame:
    """Calls and distinct senders per recipient and four-byte selector."""
    calls = transactions.where(
        F.col("to_address").isNotNull() & F.col("input").rlike(r"\A0x[0-9a-fA-F]{8}")
    ).select("to_address", F.lower(F.substring("input", 1, 10)).alias("selector"), "from_address")
    return calls.groupBy("to_address", "selector").agg(
        F.count(F.lit(1)).alias("calls"), F.countDistinct("from_address").alias("senders")
    )


def value_flows(transactions: DataFrame) -> DataFrame:
    """Per address: exact sent, received and net value, and values too large to sum."""
    sent = F.struct(
        F.col("from_address").alias("address"),
        F.lit(-1).alias("sign"),
        "value",
        "value_hex",
    )
    received = F.struct(
        F.col("to_address").alias("address"),
        F.lit(1).alias("sign"),
        "value",
        "value_hex",
    )
    rows = transactions.select(F.inline(F.array(sent, received))).where(F.col("address").isNotNull())
    rows = rows.select(
        "address",
        "sign",
        q.wei_high("value").alias("hi"),
        q.wei_low("value").alias("lo"),
        (F.col("value").isNull() & F.col("value_hex").isNotNull()).cast("int").alias("too_large"),
    )
    is_sent, is_received = F.col("sign") < 0, F.col("sign") > 0
    return rows.groupBy("address").agg(
        F.coalesce(F.sum(F.when(is_sent, F.col("hi"))), F.lit(0)).alias("sent_hi"),
        F.coalesce(F.sum(F.when(is_sent, F.col("lo"))), F.lit(0)).alias("sent_lo"),
        F.coalesce(F.sum(F.when(is_received, F.col("hi"))), F.lit(0)).alias("received_hi"),
        F.coalesce(F.sum(F.when(is_received, F.col("lo"))), F.lit(0)).alias("received_lo"),
        F.sum("too_large").cast("bigint").alias("too_large"),
        F.sum(is_sent.cast("int")).cast("bigint").alias("sent_count"),
        F.sum(is_received.cast("int")).cast("bigint").alias("received_count"),
    )


def value_totals(transactions: DataFrame) -> DataFrame:
    """Sent, received and net value per address in wei and ether, as exact text."""
    flows = value_flows(transactions)
    net_hi = F.col("received_hi") - F.col("sent_hi")
    net_lo = F.col("received_lo") - F.col("sent_lo")
    return flows.select(
        "address",
        q.wei_parts_text("sent_hi", "sent_lo").alias("sent_wei"),
        q.wei_parts_text("received_hi", "received_lo").alias("received_wei"),
        q.wei_parts_text(net_hi, net_lo).alias("net_wei"),
        q.wei_parts_text(net_hi, net_lo, fraction=True).alias("net_ether"),
        "too_large",
    )


def address_daily_activity(transactions: DataFrame) -> DataFrame:
    """Per address and UTC day: transactions sent and received and the exact wei moved.

    The day comes from the block time by integer arithmetic, so it does not
    depend on the session time zone.  Sums are kept in two exact parts (see
    ``quantities.wei_parts_text``); values too large for DECIMAL(38,0) are
    counted in ``too_large`` instead of summed.
    """
    day = F.date_from_unix_date(F.floor(F.col("block_timestamp") / 86400).cast("int"))
    sides = [
        F.struct(F.col("from_address").alias("address"), F.lit(-1).alias("sign"), "value", "value_hex", day.alias("day")),
        F.struct(F.col("to_address").alias("address"), F.lit(1).alias("sign"), "value", "value_hex", day.alias("day")),
    ]
    rows = transactions.select(F.inline(F.array(*sides))).where(F.col("address").isNotNull()).select(
        "address",
        "day",
        "sign",
        q.wei_high("value").alias("hi"),
        q.wei_low("value").alias("lo"),
        (F.col("value").isNull() & F.col("value_hex").isNotNull()).cast("bigint").alias("too_large"),
    )
    is_sent, is_received = F.col("sign") < 0, F.col("sign") > 0
    sums = rows.groupBy("address", "day").agg(
        F.sum(is_sent.cast("bigint")).alias("sent_count"),
        F.sum(is_received.cast("bigint")).alias("received_count"),
        F.coalesce(F.sum(F.when(is_sent, F.col("hi"))), F.lit(0)).alias("sent_hi"),
        F.coalesce(F.sum(F.when(is_sent, F.col("lo"))), F.lit(0)).alias("sent_lo"),
        F.coalesce(F.sum(F.when(is_received, F.col("hi"))), F.lit(0)).alias("received_hi"),
        F.coalesce(F.sum(F.when(is_received, F.col("lo"))), F.lit(0)).alias("received_lo"),
        F.sum("too_large").alias("too_large"),
    )
    return sums.select(
        "address",
        "day",
        F.col("sent_count").cast("bigint").alias("sent_count"),
        F.col("received_count").cast("bigint").alias("received_count"),
        q.wei_parts_text("sent_hi", "sent_lo").alias("sent_wei"),
        q.wei_parts_text("received_hi", "received_lo").alias("received_wei"),
        F.col("too_large").cast("bigint").alias("too_large"),
    )


def event_signatures(logs: DataFrame) -> DataFrame:
    """Per emitting contract and first topic (the event signature): how often it was emitted,
    by how many transactions, and in which block range.  Logs without topics group under
    a NULL signature.  A hot token contract meets a partial aggregate before the shuffle."""
    return logs.groupBy(F.col("address").alias("emitter"), F.try_element_at("topics", F.lit(1)).alias("signature")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.countDistinct("tx_hash").alias("transactions"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def watched_words(probes: DataFrame) -> DataFrame:
    """Probes that are addresses, as the 32-byte topic word that names them."""
    key = ids.probe_key("probe")
    return probes.where(key.rlike(r"\A0x[0-9a-f]{40}\z")).select(
        "probe_id", ids.pad32_address(key).alias("word")
    )


def logs_for_addresses(probes: DataFrame, logs: DataFrame) -> DataFrame:
    """Logs with a topic that names a watched address, one row per matching topic."""
    words = watched_words(probes)
    topics = logs.select("block_hash", "log_index", "address", F.posexplode("topics").alias("topic_pos", "topic"))
    return topics.join(words, topics["topic"] == words["word"], "inner").select(
        "probe_id",
        "block_hash",
        "log_index",
        F.col("topic_pos").cast("bigint").alias("topic_pos"),
        F.col("address").alias("emitter"),
    )


def first_data_word(data: str) -> Column:
    """The first 32-byte word of a log's data as 64 hex digits; ``0x`` is 0, anything shorter or malformed NULL."""
    word = F.when(F.col(data) == "0x", F.lit("0" * 64)).when(F.length(data) >= 66, F.substring(data, 3, 64))
    return F.when(word.rlike(r"\A[0-9a-f]{64}\z"), word)


def log_amounts(logs: DataFrame) -> DataFrame:
    """The first 32-byte word of each log's data as an exact amount; ``0x`` is 0."""
    return logs.select("block_hash", "log_index", first_data_word("data").alias("word_hex")).select(
        "block_hash",
        "log_index",
        "word_hex",
        q.hex64_to_decimal_text("word_hex").alias("amount"),
        q.hex64_to_decimal38("word_hex").alias("amount_dec"),
    )


# Exact sums of 256-bit amounts: decimal text cut into five 18-digit limbs,
# summed limb by limb, carries settled afterwards.
_LIMBS = 5
_LIMB_DIGITS = 18


def _limb(text, i: int):
    padded = F.lpad(text, _LIMBS * _LIMB_DIGITS, "0")
    return F.substring(padded, 1 + _LIMB_DIGITS * (_LIMBS - 1 - i), _LIMB_DIGITS).cast("decimal(38,0)")


def exact_text_sum(df: DataFrame, keys: list[str], text_column: str, name: str, extra=()) -> DataFrame:
    """Group ``df`` by ``keys`` and sum a column of non-negative integer text exactly."""
    limb_aggs = [F.sum(_limb(F.col(text_column), i)).alias(f"_l{i}") for i in range(_LIMBS)]
    summed = df.groupBy(*keys).agg(*limb_aggs, F.count(text_column).alias("_n"), *extra)
    base = F.lit(str(10**_LIMB_DIGITS)).cast("decimal(38,0)")
    # Settle carries one limb per projection, so no expression is copied.
    summed = summed.withColumn("_carry", F.lit(0).cast("decimal(38,0)"))
    for i in range(_LIMBS):
        summed = summed.withColumn("_t", (F.col(f"_l{i}") + F.col("_carry")).cast("decimal(38,0)"))
        summed = summed.withColumn(f"_p{i}", F.pmod("_t", base).cast("decimal(38,0)"))
        summed = summed.withColumn("_carry", ((F.col("_t") - F.col(f"_p{i}")) / base).cast("decimal(38,0)"))
    text = F.concat(
        F.col("_carry").cast("string"),
        *[F.lpad(F.col(f"_p{i}").cast("string"), _LIMB_DIGITS, "0") for i in reversed(range(_LIMBS))],
    )
    text = F.regexp_replace(text, r"^0+(?=[0-9])", "")
    out_cols = [c for c in summed.columns if not c.startswith("_")]
    return summed.select(*out_cols, F.when(F.col("_n") > 0, text).alias(name))


def token_flows(probes: DataFrame, logs: DataFrame) -> DataFrame:
    """Per watched address and emitting contract: matching logs and their exact total amount.

    ``logs`` has one row per log; a log counts once however many of its topics
    name the address.  Logs are totalled per distinct address before the probes
    that watch it join, so an address watched often is totalled once, and only
    matching logs have their amount decoded.
    """
    watched = watched_words(probes)
    named = logs.select(
        F.col("address").alias("emitter"), first_data_word("data").alias("word_hex"), F.explode(F.array_distinct("topics")).alias("word")
    )
    matching = named.join(watched.select("word").distinct(), "word", "left_semi")
    amounts = matching.select("word", "emitter", q.hex64_to_decimal_text("word_hex").alias("amount"))
    totals = exact_text_sum(amounts, ["word", "emitter"], "amount", "total_amount", extra=[F.count(F.lit(1)).alias("logs")])
    return watched.join(totals, "word").select("probe_id", "emitter", "logs", "total_amount")


FORK_BUCKET_BLOCKS = 1 << 20
NO_NUMBER = -1


def label_forks(blocks: DataFrame, forks: DataFrame) -> DataFrame:
    """Each block labelled, per chain, with the latest named fork at or below it.

    Each fork covers the heights up to the next one of its chain; below the
    first, and for blocks without a number, the name is NULL.  Covered heights are
    cut into buckets, so a block meets only the forks of its own bucket.
    """
    lowest, highest = scalar_row(blocks, F.min("block_number"), F.max("block_number"))
    lowest, highest = (0, -1) if lowest is None else (lowest, highest)
    unnamed = forks.select("chain").distinct().withColumns({"height": F.lit(None).cast("bigint"), "fork_name": F.lit(None).cast("string")})
    named = forks.where(F.col("height").isNotNull()).select("chain", "height", "fork_name")
    in_order = Window.partitionBy("chain").orderBy(F.col("height").asc_nulls_first(), "fork_name")
    spans = unnamed.unionByName(named).withColumn("next_height", F.lead("height").over(in_order)).select(
        "chain",
        "fork_name",
        F.greatest("height", F.lit(lowest)).alias("first"),
        F.least(F.col("next_height") - 1, F.lit(highest)).alias("last"),
    )
    first_bucket, last_bucket = (F.floor(F.col(c) / FORK_BUCKET_BLOCKS) for c in ("first", "last"))
    covered = spans.where("first <= last").withColumn("bucket", F.explode(F.sequence(first_bucket, last_bucket)))
    unplaced = unnamed.select("chain", "fork_name", *[F.lit(NO_NUMBER).cast("bigint").alias(c) for c in ("first", "last", "bucket")])
    number = F.coalesce("block_number", F.lit(NO_NUMBER))
    rows = blocks.select("block_hash", "block_number").withColumn("bucket", F.floor(number / FORK_BUCKET_BLOCKS))
    return rows.join(covered.unionByName(unplaced), "bucket").where(number.between(F.col("first"), F.col("last"))).select(
        "block_hash", "chain", "block_number", "fork_name"
    )


FINALITY_SECONDS = 300


def label_finality(blocks: DataFrame, newest_timestamp: int | None) -> DataFrame:
    """UTC time text and whether a block is at least 300 s older than the newest block."""
    dated = blocks.where(F.col("block_timestamp").isNotNull())
    # date_format renders in the session time zone; shift the instant so the text is UTC in any session.
    session_zone = blocks.sparkSession.conf.get("spark.sql.session.timeZone")
    utc_wall_clock = F.to_utc_timestamp(F.timestamp_seconds("block_timestamp"), session_zone)
    return dated.select(
        "block_hash",
        F.date_format(utc_wall_clock, "yyyy-MM-dd HH:mm:ss").alias("utc_time"),
        (F.lit(newest_timestamp) - F.col("block_timestamp") >= FINALITY_SECONDS).alias("is_final"),
    )
