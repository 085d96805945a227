"""What moved the ether of watched addresses, and what validators earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainweave.functions import amounts
from chainweave.operators.audits import slot_of
from chainweave.operators.balances import BUCKET_BLOCKS, GWEI_ZEROS

#: Entries of one transaction in this order.
KINDS = ["fee", "sent", "received"]
PLACE = ["block_number", "is_withdrawal", "position", "tx_hash", "part"]


def _payments(transactions: DataFrame, receipts: DataFrame, watched: DataFrame) -> DataFrame:
    """Fees paid, and values sent and received by transactions that succeeded."""
    outcome = receipts.select("tx_hash", "block_number", "tx_index", "status", "contract_address", "gas_used", "effective_gas_price")
    rows = (
        transactions.select("tx_hash", "from_address", "to_address", "value_hex")
        .join(outcome.dropna(subset=["block_number", "tx_index"]), "tx_hash")
        .withColumn("recipient", F.coalesce("to_address", "contract_address"))
    )

    def entry(kind: str, address: str, counterparty: Column) -> Column:
        part = F.lit(KINDS.index(kind)).alias("part")
        return F.struct(F.lit(kind).alias("kind"), part, F.col(address).alias("address"), counterparty.alias("counterparty"))

    nobody = F.lit(None).cast("string")
    paid = F.array(entry("fee", "from_address", nobody))
    moved = F.array(entry("sent", "from_address", F.col("recipient")), entry("received", "recipient", F.col("from_address")))
    entries = F.when(F.col("status") == 1, F.concat(paid, moved)).otherwise(paid)
    rows = rows.select("tx_hash", "block_number", "tx_index", "value_hex", "gas_used", "effective_gas_price", F.inline(entries))
    # Amounts are only written out for the entries that stay.
    amount = F.when(F.col("kind") == "fee", amounts.product_text("gas_used", "effective_gas_price")).otherwise(amounts.wei_text("value_hex"))
    return rows.join(watched, "address", "left_semi").select(
        "address", "block_number", F.lit(False).alias("is_withdrawal"), F.col("tx_index").alias("position"), "tx_hash", "part", "kind",
        "counterparty", F.when(F.col("kind") == "received", 1).otherwise(-1).alias("sign"), amount.alias("amount"),
    )


def _credits(withdrawals: DataFrame, main_blocks: DataFrame, watched: DataFrame) -> DataFrame:
    """Withdrawals in blocks of the main chain."""
    rows = withdrawals.drop("block_number").join(watched, "address", "left_semi").join(main_blocks, "block_hash")
    nothing = F.lit(None).cast("string")
    return rows.where("withdrawal_index IS NOT NULL").select(
        "address", "block_number", F.lit(True).alias("is_withdrawal"), F.col("withdrawal_index").alias("position"), nothing.alias("tx_hash"),
        F.lit(0).alias("part"), F.lit("withdrawal").alias("kind"), nothing.alias("counterparty"), F.lit(1).alias("sign"),
        F.concat(F.col("amount_gwei").cast("string"), F.lit(GWEI_ZEROS)).alias("amount"),
    )


def account_statement(
    transactions: DataFrame, receipts: DataFrame, withdrawals: DataFrame, main_blocks: DataFrame, watched: DataFrame, bucket_blocks: int = BUCKET_BLOCKS
) -> DataFrame:
    """For each watched address its payments, fees and withdrawals in chain order, with a running total.

    ``main_blocks`` has block_hash and block_number.  Amounts of nothing make no
    entry.  Entries are numbered and added up within buckets of block numbers,
    on top of one total per earlier bucket, so no task sorts a whole history.
    """
    entries = _payments(transactions, receipts, watched).unionByName(_credits(withdrawals, main_blocks, watched))
    entries = entries.withColumn("amount", F.regexp_replace("amount", r"\A0+", "")).where("amount != ''")
    entries = entries.withColumn("bucket", F.floor(F.col("block_number") / bucket_blocks))
    limbs = range(amounts.LIMBS)
    entries = entries.withColumns({f"moved_{i}": (F.col("sign") * amounts.limb("amount", i)).cast(amounts.DEC38) for i in limbs})
    earlier = Window.partitionBy("address").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = entries.groupBy("address", "bucket").agg(F.count(F.lit(1)).alias("entries"), *amounts.total_again("moved"))
    before = buckets.select(
        "address",
        "bucket",
        F.coalesce(F.sum("entries").over(earlier), F.lit(0)).alias("entries_before"),
        *[F.coalesce(F.sum(f"moved_{i}").over(earlier), F.lit(0)).alias(f"before_{i}") for i in limbs],
    )
    within = Window.partitionBy("address", "bucket").orderBy(*PLACE)
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    rows = entries.withColumn("place", F.row_number().over(within))
    rows = rows.withColumns({f"so_far_{i}": F.sum(f"moved_{i}").over(so_far) for i in limbs}).join(before, ["address", "bucket"])
    rows = rows.withColumns({f"running_{i}": (F.col(f"so_far_{i}") + F.col(f"before_{i}")).cast(amounts.DEC38) for i in limbs})
    return amounts.with_texts(rows, ["running"]).select(
        "address",
        (F.col("entries_before") + F.col("place")).alias("entry_no"),
        "block_number",
        "kind",
        "tx_hash",
        "counterparty",
        F.concat(F.when(F.col("sign") < 0, "-").otherwise(""), "amount").alias("amount_wei"),
        F.col("running").alias("running_wei"),
    )


def validator_income(
    headers: DataFrame, blocks: DataFrame, receipts: DataFrame, withdrawals: DataFrame, main_blocks: DataFrame
) -> DataFrame:
    """Per validator the slots it proposed, the tips of the main blocks in them, and its withdrawals.

    Of several canonical headers of a slot the one with the lowest root counts.
    A tip is what a transaction paid per gas beyond the block's base fee.
    """
    proposers = headers.where("canonical AND slot IS NOT NULL").groupBy("slot").agg(F.min(F.struct("root", "proposer_index")).alias("h"))
    proposers = proposers.select("slot", F.col("h.proposer_index").alias("validator_index")).where("validator_index IS NOT NULL")
    main = main_blocks.select("block_hash")
    proposed = blocks.select("block_hash", "base_fee_per_gas", slot_of("block_timestamp").alias("slot")).join(main, "block_hash").join(proposers, "slot")
    tipped = receipts.select("block_hash", "gas_used", "effective_gas_price").join(proposed, "block_hash")
    tipped = tipped.dropna(subset=["gas_used", "effective_gas_price", "base_fee_per_gas"])
    tips = tipped.groupBy("validator_index").agg(
        *amounts.total("paid", amounts.product_text("gas_used", "effective_gas_price")),
        *amounts.total("burned", amounts.product_text("gas_used", "base_fee_per_gas")),
    )
    paid_out = withdrawals.where("validator_index IS NOT NULL").join(main, "block_hash").groupBy("validator_index").agg(
        F.count(F.lit(1)).alias("withdrawals"), F.sum(F.col("amount_gwei").cast("decimal(28,0)")).cast(amounts.DEC38).alias("withdrawn_gwei")
    )
    rows = (
        proposers.groupBy("validator_index").agg(F.count(F.lit(1)).alias("slots"))
        .join(proposed.groupBy("validator_index").agg(F.count(F.lit(1)).alias("blocks")), "validator_index", "left")
        .join(tips, "validator_index", "left")
        .join(paid_out, "validator_index", "full_outer")
        .withColumns(amounts.minus("tips_wei", "paid", "burned"))
    )
    nothing = F.lit(0)
    return amounts.with_texts(rows, ["tips_wei"]).select(
        "validator_index",
        *[F.coalesce(c, nothing).cast("bigint").alias(c) for c in ("slots", "blocks")],
        "tips_wei",
        F.coalesce("withdrawals", nothing).cast("bigint").alias("withdrawals"),
        F.coalesce("withdrawn_gwei", nothing).cast(amounts.DEC38).alias("withdrawn_gwei"),
    )
