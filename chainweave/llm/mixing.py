"""Mixing document sources to target weights, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainweave.llm.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE, MOST_EPOCHS = 1.5, 2
SLICE_ROWS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _targets(slices: DataFrame, weights: Sequence[float], share: float, epochs: int) -> DataFrame:
    """Per source its size and target: shares by weight, no source above ``epochs`` times its size.

    What a capped source can't take is shared again by weight.  That ends where
    every target is the smaller of its cap and one common level times its
    weight; sources enter by the level at which they are full.
    """
    by_name = Window.orderBy(F.col("mix_source").asc_nulls_last())
    full = Window.orderBy("full_at", F.col("mix_source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    return (
        slices.groupBy("mix_source")
        .agg(F.sum("slice_size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(epochs))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * float(share))
        .withColumn("before", F.sum("cap").over(full) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("before")) / F.col("open"))
        # The first source that the level doesn't fill sets it for all after it.
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(Window.partitionBy())["level"])
        .withColumn("target", F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("level") * F.col("weight"))))
        .select("mix_source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    epochs: int = MOST_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """How many words of each document a weighted mix of its sources takes.

    Sources in code-point order, null last, get the ``weights`` in turn and
    share ``share`` times all words.  Every document of a source is taken for
    each whole epoch that its target holds; for the rest, documents are taken in
    hash-random order until the target is met, the last one in part.  A
    document's ``taken`` never exceeds ``epochs`` times its size.

    Returns the input with mix_size, mix_source_size, mix_target and mix_taken.
    A null text has no words; repeated rows count as documents of their own.
    Input columns whose names start with ``mix_`` are refused with a ValueError.
    The order depends on doc_id, text and ``seed`` only, so reruns agree.

    A source's order is cut into slices of about 4,096 documents by the leading
    bits of their keys, so no task sorts a whole source.
    """
    if not 0 <= share <= epochs:
        raise ValueError("the share must be at most the number of epochs")
    if names := [c for c in docs.columns if c.lower().startswith("mix_")]:
        raise ValueError(f"columns are taken: {names}")
    slices_wanted = max(1, docs.select(F.count("*")).first()[0] // SLICE_ROWS)
    keyed = docs.withColumns(
        {
            "mix_source": F.col("source"),
            "mix_size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
            "mix_key": F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    ).withColumn("mix_slice", F.pmod(F.shiftright("mix_key", 20), F.lit(slices_wanted)))
    slices = keyed.groupBy("mix_source", "mix_slice").agg(F.sum("mix_size").alias("slice_size"))
    in_source = Window.partitionBy("mix_source").orderBy("mix_slice")
    placed = slices.withColumn("ahead", F.sum("slice_size").over(in_source) - F.col("slice_size"))
    targets = _targets(slices, weights, share, epochs)
    plan = placed.join(targets, placed["mix_source"].eqNullSafe(targets["mix_source"])).select(
        placed["mix_source"].alias("mix_plan_source"),
        F.col("mix_slice").alias("mix_plan_slice"),
        F.col("ahead").alias("mix_ahead"),
        F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
    )
    in_slice = Window.partitionBy("mix_source", "mix_slice").orderBy("mix_key", "doc_id")
    order = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.floor(F.col("mix_target") / F.greatest("mix_source_size", F.lit(1)))
    rest = F.floor(F.col("mix_target") - whole * F.col("mix_source_size")) - F.col("mix_ahead") - F.col("mix_before")
    return (
        keyed.withColumn("mix_before", F.sum("mix_size").over(order) - F.col("mix_size"))
        .join(plan, F.col("mix_source").eqNullSafe(F.col("mix_plan_source")) & (F.col("mix_slice") == F.col("mix_plan_slice")))
        .withColumn("mix_taken", (whole * F.col("mix_size") + F.greatest(F.lit(0), F.least("mix_size", rest))).cast("long"))
        .select(*docs.columns, "mix_size", "mix_source_size", "mix_target", "mix_taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with the columns of the input.

    A document taken in part is there once more when at least half is taken.
    """
    mixed = mix_sources(docs, **options)
    times = F.floor(F.col("mix_taken") / F.greatest("mix_size", F.lit(1)) + 0.5).cast("int")
    return mixed.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(1), times))).select(*docs.columns)


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    # Size and key are computed where the text is read, so no shuffle carries it.
    return mix_sources(docs).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        F.col("mix_taken").alias("taken"),
    )
