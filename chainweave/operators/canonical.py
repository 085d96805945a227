"""The main chain among landed blocks, and where abandoned branches left it.

Which block is main follows from the one above it, down from the head.  Nearly
every number has one landed block that all blocks above it name as their parent;
that block is main whatever lies above.  So the chain falls into short stretches
between such blocks, and only the blocks in between have to be followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_BLOCKS = 4096


def _keep(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _lowest_up_to(numbers: DataFrame, asked: DataFrame, bucket_blocks: int) -> DataFrame:
    """Per asked number the lowest hash at the highest landed number up to it.

    Within a bucket of numbers a window finds it; what lies further down comes
    from one row per bucket, a few thousand for the whole chain.
    """
    rows = numbers.select("block_number", "lowest", F.lit(False).alias("asked")).unionByName(
        asked.select("block_number", F.lit(None).cast("string").alias("lowest"), F.lit(True).alias("asked"))
    )
    rows = rows.withColumn("bucket", F.floor(F.col("block_number") / bucket_blocks))
    landed = F.when(F.col("lowest").isNotNull(), F.struct("block_number", "lowest"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("bucket").agg(F.max(landed).alias("last")).select(
        "bucket", F.last("last.lowest", ignorenulls=True).over(earlier).alias("carried")
    )
    within = Window.partitionBy("bucket").orderBy("block_number", "asked").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("found", F.last("lowest", ignorenulls=True).over(within)).where("asked").join(carried, "bucket")
    return found.select("block_number", F.coalesce("found", "carried").alias("lowest"))


def _linked(blocks: DataFrame, bucket_blocks: int) -> DataFrame:
    """Blocks with their landed ``parent``, the block that is main ``below`` them if they are, and whether they are main for sure."""
    parents = blocks.select(F.col("block_hash").alias("parent_hash"), F.col("block_number").alias("parent_number"))
    is_parent = F.col("parent_number") == F.col("block_number") - 1
    linked = blocks.join(parents, "parent_hash", "left").select("block_hash", "block_number", F.when(is_parent, F.col("parent_hash")).alias("parent"))
    numbers = linked.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("siblings"), F.min("block_hash").alias("lowest"), F.bool_and(F.col("parent").isNotNull()).alias("all_linked")
    )
    above = numbers.select((F.col("block_number") - 1).alias("block_number"), F.col("all_linked").alias("named"))
    sure = (F.col("siblings") == 1) & F.coalesce("named", F.lit(True))
    numbers_known = numbers.join(above, "block_number", "left").select("block_number", sure.alias("sure"))
    # Without its parent a block ends the chain: the number below it has no main block, and the next one starts anew.
    loose = linked.where("parent IS NULL").select((F.col("block_number") - 2).alias("block_number")).distinct()
    restarts = _lowest_up_to(numbers, loose, bucket_blocks).select((F.col("block_number") + 2).alias("block_number"), F.col("lowest").alias("restart"))
    return (
        linked.join(numbers_known, "block_number")
        .join(restarts, "block_number", "left")
        .select("block_hash", "block_number", "parent", F.coalesce("parent", "restart").alias("below"), "sure")
    )


def _followed(linked: DataFrame, folder: str) -> DataFrame:
    """Hashes of the main blocks that aren't main for sure.

    They are reached from the head or from a sure block by going ``below``.  Each
    round doubles the length of a step, so a branch of n blocks takes log2(n).
    """
    spark = linked.sparkSession
    unsure = linked.where("NOT sure").select(F.col("block_hash").alias("below"))
    steps = _keep(linked.select("block_hash", "below").join(unsure, "below").select("block_hash", "below"), f"{folder}/steps/0")
    lowest_first = F.struct(F.col("block_number"), F.col("block_hash"))
    top = linked.join(linked.agg(F.max("block_number").alias("block_number")), "block_number", "left_semi")
    head = top.agg(F.min(lowest_first).alias("head")).select(F.col("head.block_hash").alias("block_hash")).where("block_hash IS NOT NULL")
    starts = linked.where("sure").select("block_hash").join(steps.select("block_hash"), "block_hash", "left_semi")
    _keep(head.unionByName(starts).distinct(), f"{folder}/reached/round=0")
    done = 0
    while True:
        done += 1
        reached = spark.read.parquet(f"{folder}/reached").select("block_hash")
        onward = reached.join(steps, "block_hash").select(F.col("below").alias("block_hash"))
        if _keep(onward, f"{folder}/reached/round={done}").isEmpty():
            return spark.read.parquet(f"{folder}/reached").select("block_hash").distinct()
        further = steps.select(F.col("block_hash").alias("below"), F.col("below").alias("further"))
        steps = _keep(steps.join(further, "below").select("block_hash", F.col("further").alias("below")), f"{folder}/steps/{done}")


def _branches(marked: DataFrame, folder: str) -> DataFrame:
    """Per abandoned block the number of the first main block among its ancestors, or NULL."""
    parents = marked.select(F.col("block_hash").alias("parent"), F.col("main").alias("parent_main"))
    abandoned = marked.where("NOT main").join(parents, "parent", "left")

    def parent_is(main: bool, value: Column) -> Column:
        return F.when(F.col("parent_main") == main, value)

    ways = abandoned.select(
        "block_hash", parent_is(False, F.col("parent")).alias("ahead"), parent_is(True, F.col("block_number") - 1).alias("branch_number")
    )
    done = 0
    while not (ways := _keep(ways, f"{folder}/{done}")).where("ahead IS NOT NULL").isEmpty():
        ahead = ways.select(F.col("block_hash").alias("ahead"), F.col("ahead").alias("further"), F.col("branch_number").alias("found"))
        ways = ways.join(ahead, "ahead", "left").select(
            "block_hash", F.col("further").alias("ahead"), F.coalesce("branch_number", "found").alias("branch_number")
        )
        done += 1
    return ways.select("block_hash", "branch_number")


def canonical_chain(blocks: DataFrame, folder: str, bucket_blocks: int = BUCKET_BLOCKS) -> DataFrame:
    """Per landed block whether it is on the main chain, and the number at which its branch left that.

    Going down from the highest number, a main block's parent is main.  Where it
    hasn't landed, its number has no main block, and the chain goes on with the
    lowest hash at the next landed number below.  Blocks without a hash or number
    are left out.  ``folder`` is a new one for the steps' results.
    """
    known = blocks.select("block_hash", "block_number", "parent_hash").dropna(subset=["block_hash", "block_number"])
    linked = _keep(_linked(_keep(known, f"{folder}/blocks"), bucket_blocks), f"{folder}/linked")
    followed = _followed(linked, folder).withColumn("followed", F.lit(True))
    main = F.col("sure") | F.coalesce("followed", F.lit(False))
    marked = linked.join(followed, "block_hash", "left").select("block_hash", "block_number", "parent", main.alias("main"))
    marked = _keep(marked, f"{folder}/marked")
    return marked.join(_branches(marked, f"{folder}/branches"), "block_hash", "left").select(
        "block_hash", "block_number", "main", "branch_number"
    )
