"""Per-address state folded from observations.

An address is observed as a transaction sender (with its nonce), a recipient,
a created contract, or in a fetched account state (balance and transaction
count at a block).  The address table folds all observations with aggregates
that ignore arrival order and duplicates (max, bool_or, max over an ordering
struct), so partial aggregation before the shuffle is valid and a hot address
(a busy contract, an exchange) is combined map-side instead of landing whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainweave.functions.identifiers import ZERO_ADDRESS

ROLE_SENDER = "sender"
ROLE_RECIPIENT = "recipient"
ROLE_CONTRACT = "contract"

ADDRESS_COLUMNS = [
    "address",
    "nonce",
    "is_contract",
    "last_seen",
    "balance",
    "balance_hex",
    "tx_count",
    "balance_block",
]


def address_observations(transactions: DataFrame) -> DataFrame:
    """Two rows per transaction: the sender with its nonce, the recipient without."""
    sender = F.struct(
        F.col("tx_hash"),
        F.lit(ROLE_SENDER).alias("role"),
        F.col("from_address").alias("address"),
        F.col("block_number"),
        F.col("tx_index"),
        F.col("nonce"),
    )
    recipient = F.struct(
        F.col("tx_hash"),
        F.lit(ROLE_RECIPIENT).alias("role"),
        F.col("to_address").alias("address"),
        F.col("block_number"),
        F.col("tx_index"),
        F.lit(None).cast("bigint").alias("nonce"),
    )
    return transactions.select(F.inline(F.array(sender, recipient))).where(F.col("address").isNotNull())


def contract_creations(receipts: DataFrame) -> DataFrame:
    """Receipts that name a created contract, failed ones included."""
    return receipts.where(F.col("contract_address").isNotNull()).select(
        "tx_hash", "contract_address", "block_number", "from_address", "status", "tx_index"
    )


def address_last_seen(observations: DataFrame) -> DataFrame:
    return (
        observations.where(F.col("role") == ROLE_RECIPIENT)
        .groupBy("address")
        .agg(F.max("block_number").alias("last_seen"))
    )


def address_nonce(observations: DataFrame) -> DataFrame:
    return (
        observations.where(F.col("role") == ROLE_SENDER)
        .groupBy("address")
        .agg(F.max("nonce").alias("nonce"), F.max("block_number").alias("last_sent"))
    )


def address_is_contract(observations: DataFrame, creations: DataFrame) -> DataFrame:
    seen = observations.select("address", F.lit(False).alias("is_contract"))
    created = creations.select(F.col("contract_address").alias("address"), F.lit(True).alias("is_contract"))
    return seen.unionByName(created).groupBy("address").agg(F.bool_or("is_contract").alias("is_contract"))


def _state_key(df: DataFrame) -> DataFrame:
    """Ordering struct that picks the newest state: block, then balance_hex, then tx_count."""
    return df.select(
        "address",
        "block_number",
        F.struct(
            F.col("block_number").alias("block"),
            "balance_hex",
            "tx_count",
            "balance",
        ).alias("state"),
    )


def address_balance(account_states: DataFrame) -> DataFrame:
    """Newest balance and transaction count per address; late older states never win."""
    newest = _state_key(account_states).groupBy("address").agg(F.max("state").alias("s"))
    return newest.select(
        "address",
        F.col("s.balance").alias("balance"),
        F.col("s.balance_hex").alias("balance_hex"),
        F.col("s.tx_count").alias("tx_count"),
        F.col("s.block").alias("balance_block"),
    )


def address_fold_input(observations: DataFrame, creations: DataFrame, account_states: DataFrame) -> DataFrame:
    """All observations in one shape: address, block, nonce, contract flag, state."""
    empty_state = F.lit(None).cast(
        "struct<block:bigint,balance_hex:string,tx_count:bigint,balance:decimal(38,0)>"
    )
    obs = observations.select(
        "address", "block_number", "nonce", F.lit(False).alias("is_contract"), empty_state.alias("state")
    )
    created = creations.select(
        F.col("contract_address").alias("address"),
        "block_number",
        F.lit(None).cast("bigint").alias("nonce"),
        F.lit(True).alias("is_contract"),
        empty_state.alias("state"),
    )
    states = _state_key(account_states).select(
        "address",
        "block_number",
        F.lit(None).cast("bigint").alias("nonce"),
        F.lit(False).alias("is_contract"),
        "state",
    )
    return obs.unionByName(created).unionByName(states).where(F.col("address").isNotNull())


def fold_addresses(rows: DataFrame) -> DataFrame:
    """The address table from folded observations (see ``address_fold_input``)."""
    folded = rows.groupBy("address").agg(
        F.max("nonce").alias("nonce"),
        F.bool_or("is_contract").alias("is_contract"),
        F.max("block_number").alias("last_seen"),
        F.max("state").alias("s"),
    )
    return folded.select(
        "address",
        "nonce",
        "is_contract",
        "last_seen",
        F.col("s.balance").alias("balance"),
        F.col("s.balance_hex").alias("balance_hex"),
        F.col("s.tx_count").alias("tx_count"),
        F.col("s.block").alias("balance_block"),
    )


def address_state(observations: DataFrame, creations: DataFrame, account_states: DataFrame) -> DataFrame:
    """One row per address: highest nonce, contract flag, last block seen, newest state."""
    return fold_addresses(address_fold_input(observations, creations, account_states))


def address_upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert unknown addresses whole; for known ones take only nonce and contract flag."""
    e = existing.alias("e")
    u = updates.alias("u")
    joined = e.join(u, F.col("e.address") == F.col("u.address"), "full_outer")
    known = F.col("e.address").isNotNull()
    updated = F.col("u.address").isNotNull()

    def pick(name: str, from_update: bool):
        if from_update:
            return F.when(updated, F.col(f"u.{name}")).otherwise(F.col(f"e.{name}")).alias(name)
        return F.when(known, F.col(f"e.{name}")).otherwise(F.col(f"u.{name}")).alias(name)

    return joined.select(
        F.coalesce(F.col("e.address"), F.col("u.address")).alias("address"),
        pick("nonce", True),
        pick("is_contract", True),
        *[pick(c, False) for c in ADDRESS_COLUMNS if c not in ("address", "nonce", "is_contract")],
    )


def sender_updates(observations: DataFrame) -> DataFrame:
    """Per sender: highest nonce and highest block among its sender observations."""
    return (
        observations.where(F.col("role") == ROLE_SENDER)
        .groupBy("address")
        .agg(F.max("nonce").alias("nonce"), F.max("block_number").alias("last_seen"))
    )


def address_update_if_newer(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Set nonce and last-seen where the update is strictly newer; never insert."""
    u = updates.select(
        "address", F.col("nonce").alias("u_nonce"), F.col("last_seen").alias("u_last_seen")
    )
    joined = existing.join(u, "address", "left")
    newer = F.col("u_last_seen").isNotNull() & (
        F.col("last_seen").isNull() | (F.col("u_last_seen") > F.col("last_seen"))
    )
    out = [
        F.when(newer, F.col("u_nonce")).otherwise(F.col("nonce")).alias("nonce"),
        F.when(newer, F.col("u_last_seen")).otherwise(F.col("last_seen")).alias("last_seen"),
    ]
    rest = [c for c in existing.columns if c not in ("nonce", "last_seen")]
    return joined.select(*rest, *out)


def first_seen_addresses(observations: DataFrame, creations: DataFrame) -> DataFrame:
    """Where each address first appears: lowest (block, tx index, role), senders first.

    A block number that can't be read counts only if the address has no other.
    """
    rank = (
        F.when(F.col("role") == ROLE_SENDER, 0).when(F.col("role") == ROLE_RECIPIENT, 1).otherwise(2)
    )
    obs = observations.select("address", "block_number", "tx_index", "role", "tx_hash")
    created = creations.select(
        F.col("contract_address").alias("address"),
        "block_number",
        "tx_index",
        F.lit(ROLE_CONTRACT).alias("role"),
        "tx_hash",
    )
    rows = obs.unionByName(created).where(F.col("address").isNotNull())
    first = rows.groupBy("address").agg(
        F.min(F.struct(F.isnull("block_number").alias("unplaced"), "block_number", "tx_index", rank.alias("rank"), "tx_hash", "role")).alias("f")
    )
    return first.select(
        "address",
        F.col("f.block_number").alias("first_block"),
        F.col("f.tx_hash").alias("first_tx_hash"),
        F.col("f.role").alias("first_role"),
    )


def touched_addresses(merged_receipts: DataFrame) -> DataFrame:
    """Per block, the distinct receipt senders, recipients and log emitters.

    The zero address and NULL are excluded; created contracts, miners and
    withdrawal targets only count when they also appear in one of those roles.
    """
    emitters = F.coalesce(F.transform("logs", lambda l: F.lower(l["address"])), F.array())
    parties = F.concat(F.array("from_address", "to_address"), emitters)
    rows = merged_receipts.select("block_number", F.explode(parties).alias("address"))
    return (
        rows.where(F.col("address").isNotNull() & (F.col("address") != ZERO_ADDRESS))
        .select("block_number", "address")
        .distinct()
    )


def touched_by(receipts: DataFrame, logs: DataFrame) -> DataFrame:
    """``touched_addresses`` from the typed receipts and logs tables."""
    parties = receipts.select("block_number", F.explode(F.array("from_address", "to_address")).alias("address"))
    # Emitters are gathered per transaction, so each hash is shuffled once and the join needs no other shuffle of them.
    emitters = logs.groupBy("tx_hash").agg(F.collect_set("address").alias("emitters"))
    emitting = emitters.join(receipts.select("tx_hash", "block_number"), "tx_hash")
    touched = parties.unionByName(emitting.select("block_number", F.explode("emitters").alias("address")))
    return touched.where(F.col("address").isNotNull() & (F.col("address") != ZERO_ADDRESS)).distinct()


def account_state_asof(probes: DataFrame, account_states: DataFrame, bucket_blocks: int = 4096) -> DataFrame:
    """For each (block_number, address) probe, the address's newest state at or before the block.

    An as-of join without a global sort: block numbers are cut into buckets.
    The newest state of every earlier bucket is carried forward over the
    (address, bucket) summaries, which are small, and within a bucket a window
    over probes and states finds the newest state so far.  No task holds more
    than one bucket of one address, however hot the address is.
    """
    state = F.struct(
        F.col("block_number").alias("block"), "balance_hex", "tx_count", "balance"
    )
    states = account_states.select(
        "address", "block_number", (F.col("block_number") / bucket_blocks).cast("bigint").alias("bucket"),
        state.alias("state"),
    )
    probe_rows = probes.select(
        "address", "block_number", (F.col("block_number") / bucket_blocks).cast("bigint").alias("bucket")
    ).distinct()

    # Newest state of each (address, bucket), and for every bucket that holds a
    # probe, the newest state of all earlier buckets.
    bucket_last = states.groupBy("address", "bucket").agg(F.max("state").alias("last"))
    keys = probe_rows.select("address", "bucket").distinct()
    summary = keys.join(bucket_last, ["address", "bucket"], "full_outer")
    by_bucket = Window.partitionBy("address").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "address", "bucket", F.max("last").over(by_bucket).alias("carry_in")
    )

    # Within a bucket: states sort before probes at the same block.
    tagged = states.select("address", "bucket", "block_number", F.lit(0).alias("kind"), "state").unionByName(
        probe_rows.select(
            "address", "bucket", "block_number", F.lit(1).alias("kind"),
            F.lit(None).cast(states.schema["state"].dataType).alias("state"),
        )
    )
    in_bucket = Window.partitionBy("address", "bucket").orderBy("block_number", "kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    newest = tagged.select(
        "address", "bucket", "block_number", "kind", F.max("state").over(in_bucket).alias("so_far")
    ).where(F.col("kind") == 1)
    result = newest.join(carried, ["address", "bucket"], "left").select(
        "block_number",
        "address",
        F.coalesce("so_far", "carry_in").alias("s"),
    )
    return result.select(
        "block_number",
        "address",
        F.col("s.block").alias("state_block"),
        F.col("s.balance").alias("balance"),
        F.col("s.tx_count").alias("tx_count"),
    )


def seen_before(observations: DataFrame) -> DataFrame:
    """Flag each observation as new or seen before, in chain order (senders first).

    Exact: the first observation of every address is found with a grouped
    minimum (combined map-side, so a hot address costs one row per task), and
    each observation is compared with it.  An exact answer has no false
    positives, which is within any error a membership filter would allow.
    """
    rank = F.when(F.col("role") == ROLE_SENDER, 0).otherwise(1)
    order = F.struct(F.isnull("block_number").alias("unplaced"), "block_number", "tx_index", rank.alias("rank"), "tx_hash")
    rows = observations.select("tx_hash", "role", "address", order.alias("o"))
    first = rows.groupBy("address").agg(F.min("o").alias("first"))
    joined = rows.join(first, "address", "left")
    return joined.select(
        "tx_hash", "role", "address", (F.col("o") != F.col("first")).alias("seen_before")
    )
