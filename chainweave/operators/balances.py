"""Balances checked against, or built from, what moved on the chain.

Histories are cut into buckets of block numbers.  Within a bucket a window finds
the neighbouring state, and what lies beyond comes from one summary row per
address and bucket, so no task sorts the whole history of a busy address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainweave.functions import amounts
from chainweave.operators.reports import first_data_word

BUCKET_BLOCKS = 4096
GWEI_ZEROS = "0" * 9
PADDED_ADDRESS = r"\A0x0{24}[0-9a-f]{40}\z"


def _bucket(column: str, bucket_blocks: int) -> Column:
    return F.floor(F.col(column) / bucket_blocks)


def balance_spans(states: DataFrame, bucket_blocks: int = BUCKET_BLOCKS) -> DataFrame:
    """Each state of an address with the one before it: from_block, to_block and both balances."""
    known = states.where("block_number IS NOT NULL AND balance_hex IS NOT NULL").select(
        "address", _bucket("block_number", bucket_blocks).alias("bucket"), F.struct("block_number", "balance_hex").alias("state")
    )
    lasts = known.groupBy("address", "bucket").agg(F.max("state").alias("last"))
    earlier = Window.partitionBy("address").orderBy("bucket")
    lasts = lasts.select("address", "bucket", F.lag("last").over(earlier).alias("carried"))
    within = Window.partitionBy("address", "bucket").orderBy("state.block_number")
    pairs = known.withColumn("before", F.lag("state").over(within)).join(lasts, ["address", "bucket"])
    before = F.coalesce("before", "carried")
    return pairs.where(before.isNotNull()).select(
        "address",
        before["block_number"].alias("from_block"),
        F.col("state.block_number").alias("to_block"),
        before["balance_hex"].alias("from_hex"),
        F.col("state.balance_hex").alias("to_hex"),
    )


def balance_movements(transactions: DataFrame, receipts: DataFrame, withdrawals: DataFrame, ledger: DataFrame) -> DataFrame:
    """What changed balances: address, block_number, sign and amount as text.

    Values of transactions that succeeded, the fees of all with a receipt, and
    the withdrawals of the blocks that the ledger keeps.
    """
    outcome = receipts.select("tx_hash", "status", amounts.product_text("gas_used", "effective_gas_price").alias("fee"))
    paid = transactions.select("tx_hash", "block_number", "from_address", "to_address", "value_hex").join(outcome, "tx_hash")
    value = F.when(F.col("status") == 1, amounts.wei_text("value_hex"))
    paid = paid.select("block_number", "from_address", "to_address", value.alias("value"), "fee")

    def entry(address: str, sign: int, amount: str) -> Column:
        return F.struct(F.col(address).alias("address"), F.lit(sign).alias("sign"), F.col(amount).alias("amount"))

    entries = F.array(entry("to_address", 1, "value"), entry("from_address", -1, "value"), entry("from_address", -1, "fee"))
    moved = paid.select("block_number", F.inline(entries))
    kept = withdrawals.join(ledger.select("block_hash", F.col("block_number").alias("kept_number")), "block_hash")
    wei = F.concat(F.col("amount_gwei").cast("string"), F.lit(GWEI_ZEROS))
    credited = kept.select(F.col("kept_number").alias("block_number"), "address", F.lit(1).alias("sign"), wei.alias("amount"))
    return moved.unionByName(credited).where("address IS NOT NULL AND block_number IS NOT NULL AND amount IS NOT NULL")


def _explained(spans: DataFrame, movements: DataFrame, bucket_blocks: int) -> DataFrame:
    """Total movements of each address per span, by the span's last block."""
    per_block = movements.groupBy("address", "block_number").agg(*amounts.total("moved", "amount", F.col("sign")))
    # The first state ends what came before any span.
    ends = spans.select("address", F.explode(F.array("from_block", "to_block")).alias("end"))
    ends = ends.withColumn("block_number", F.col("end"))
    rows = per_block.unionByName(ends, allowMissingColumns=True).withColumn("bucket", _bucket("block_number", bucket_blocks))
    rows = rows.withColumn("is_end", F.col("end").isNotNull())
    later = Window.partitionBy("address").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    next_ends = rows.groupBy("address", "bucket").agg(F.min("end").alias("next_end"))
    next_ends = next_ends.select("address", "bucket", F.min("next_end").over(later).alias("next_end"))
    # Downwards, with the end of a span before the movements of its last block.
    within = Window.partitionBy("address", "bucket").orderBy(F.desc("block_number"), F.desc("is_end"))
    within = within.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.min("end").over(within)).where("NOT is_end").join(next_ends, ["address", "bucket"])
    return placed.groupBy("address", F.coalesce("end", "next_end").alias("to_block")).agg(*amounts.total_again("moved"))


def _processed_up_to(ledger: DataFrame, numbers: DataFrame, bucket_blocks: int) -> DataFrame:
    """How many blocks up to each of the given numbers the ledger has as processed."""
    done = ledger.where("processed").select("block_number", F.lit(1).alias("done"))
    asked = numbers.select("block_number", F.lit(0).alias("done"))
    rows = done.unionByName(asked).groupBy("block_number").agg(F.max("done").alias("done"))
    rows = rows.withColumn("bucket", _bucket("block_number", bucket_blocks))
    per_bucket = rows.groupBy("bucket").agg(F.sum("done").alias("in_bucket"))
    # One row per bucket of the whole chain: a few thousand.
    earlier = F.sum("in_bucket").over(Window.orderBy("bucket")) - F.col("in_bucket")
    per_bucket = per_bucket.select("bucket", earlier.alias("earlier"))
    within = Window.partitionBy("bucket").orderBy("block_number")
    counted = rows.withColumn("so_far", F.sum("done").over(within)).join(per_bucket, "bucket")
    return counted.select("block_number", (F.col("earlier") + F.col("so_far")).alias("processed_blocks"))


def balance_audit(states: DataFrame, movements: DataFrame, ledger: DataFrame, bucket_blocks: int = BUCKET_BLOCKS) -> DataFrame:
    """Between each two successive states of an address: how its balance changed and what explains it.

    ``unexplained_wei`` is what the movements don't account for, such as
    transfers between contracts.  ``complete`` tells whether every block of the
    span is processed, so that nothing else can be missing.
    """
    spans = balance_spans(states, bucket_blocks)
    explained = _explained(spans, movements, bucket_blocks)
    ends = F.explode(F.array("from_block", "to_block")).alias("block_number")
    counts = _processed_up_to(ledger, spans.select(ends).distinct(), bucket_blocks)
    at_start = counts.select(F.col("block_number").alias("from_block"), F.col("processed_blocks").alias("at_start"))
    at_end = counts.select(F.col("block_number").alias("to_block"), F.col("processed_blocks").alias("at_end"))
    rows = spans.join(explained, ["address", "to_block"], "left").join(at_start, "from_block").join(at_end, "to_block")
    rows = rows.withColumns({"from_text": amounts.wei_text("from_hex"), "to_text": amounts.wei_text("to_hex")})
    rows = rows.withColumns(
        {f"change_{i}": (amounts.limb("to_text", i) - amounts.limb("from_text", i)).cast(amounts.DEC38) for i in range(amounts.LIMBS)}
    )
    rows = rows.withColumns(amounts.minus("unexplained", "change", "moved"))
    rows = rows.withColumns({f"moved_{i}": F.coalesce(f"moved_{i}", F.lit(0)).cast(amounts.DEC38) for i in range(amounts.LIMBS)})
    return amounts.with_texts(rows, ["change", "moved", "unexplained"]).select(
        "address",
        "from_block",
        "to_block",
        F.col("change").alias("change_wei"),
        F.col("moved").alias("explained_wei"),
        F.col("unexplained").alias("unexplained_wei"),
        (F.col("at_end") - F.col("at_start") == F.col("to_block") - F.col("from_block")).alias("complete"),
    )


def commonest_signature(logs: DataFrame) -> str | None:
    """The event signature that most logs with three topics have; the lowest of several."""
    counts = logs.where("topic_count = 3").groupBy(F.col("topics")[0].alias("signature")).count()
    first = counts.where("signature IS NOT NULL").orderBy(F.desc("count"), "signature").first()
    return first and first["signature"]


def token_balances(logs: DataFrame, signature: str | None) -> DataFrame:
    """Per token contract and holder, what transfer events say was received, sent and is held.

    A transfer event has three topics: its signature, the sender and the
    recipient.  The balance is negative where earlier events are missing.
    """
    sender, recipient = F.col("topics")[1], F.col("topics")[2]
    events = logs.where(
        (F.col("topic_count") == 3)
        & (F.col("topics")[0] == signature)
        & F.col("address").isNotNull()
        & sender.rlike(PADDED_ADDRESS)
        & recipient.rlike(PADDED_ADDRESS)
    ).select(
        F.col("address").alias("token"), sender.alias("sender"), recipient.alias("recipient"), first_data_word("data").alias("word")
    )

    def side(word: str, received: Column, sent: Column) -> Column:
        address = F.concat(F.lit("0x"), F.substring(word, 27, 40))
        return F.struct(address.alias("holder"), received.cast("int").alias("gets"), sent.cast("int").alias("gives"))

    to_self = F.col("sender") == F.col("recipient")
    sides = F.when(to_self, F.array(side("sender", F.lit(True), F.lit(True)))).otherwise(
        F.array(side("sender", F.lit(False), F.lit(True)), side("recipient", F.lit(True), F.lit(False)))
    )
    amount = amounts.wei_text(F.concat(F.lit("0x"), F.col("word")))
    rows = events.select("token", sides.alias("sides"), amount.alias("amount")).select("token", "amount", F.inline("sides"))
    held = rows.groupBy("token", "holder").agg(
        *amounts.total("received", "amount", F.col("gets")),
        *amounts.total("sent", "amount", F.col("gives")),
        F.count(F.lit(1)).alias("transfers"),
    )
    held = held.withColumns(amounts.minus("balance", "received", "sent"))
    return amounts.with_texts(held, ["received", "sent", "balance"]).select(
        "token", "holder", "received", "sent", "balance", "transfers"
    )


def fee_history(transactions: DataFrame, receipts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per UTC hour: transactions, their senders and failures, gas, and fees paid and burned."""
    base = blocks.select("block_hash", "base_fee_per_gas")
    outcome = receipts.select("tx_hash", "block_hash", "status", "gas_used", "effective_gas_price", F.lit(True).alias("landed"))
    rows = (
        transactions.where("block_timestamp IS NOT NULL")
        .select("tx_hash", "from_address", (F.col("block_timestamp") - F.pmod("block_timestamp", F.lit(3600))).alias("hour_start"))
        .join(outcome, "tx_hash", "left")
        .join(base, "block_hash", "left")
        .withColumn("fee", amounts.product_text("gas_used", "effective_gas_price"))
        .withColumn("burned", amounts.product_text("gas_used", "base_fee_per_gas"))
    )
    hours = rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("from_address").alias("senders"),
        F.count_if(F.col("landed").isNull()).alias("no_receipt"),
        F.count_if(F.col("status") == 0).alias("failed"),
        F.coalesce(F.sum(F.col("gas_used").cast("decimal(28,0)")), F.lit(0)).cast(amounts.DEC38).alias("gas_used"),
        *amounts.total("fees_wei", "fee"),
        *amounts.total("burned_wei", "burned"),
    )
    return amounts.with_texts(hours, ["fees_wei", "burned_wei"]).select(
        "hour_start", "transactions", "senders", "no_receipt", "failed", "gas_used", "fees_wei", "burned_wei"
    )
