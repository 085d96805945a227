"""Nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainweave.llm.tables import read_table

BITS, PART = 64, 8
RADIUS = 31
FIT_ROWS = 10_000
BLOCK_ROWS, BLOCK_QUERIES = 8192, 1024

_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


@dataclass(frozen=True)
class BinaryCodes:
    """Centre, principal axes and a learned rotation; a code is the signs of the result."""

    centre: np.ndarray
    turn: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, rounds: int = 30, seed: int = 5) -> BinaryCodes:
        """Rotate the principal components so that their signs lose least."""
        centre = vectors.mean(0)
        flat = vectors - centre
        axes = np.linalg.eigh(flat.T @ flat)[1][:, ::-1][:, :BITS]
        rng = np.random.default_rng(seed)
        if axes.shape[1] < BITS:  # few dimensions: every axis is used more than once
            axes = axes @ rng.normal(size=(axes.shape[1], BITS))
        turn, low = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0], flat @ axes
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(low @ turn).T @ low)
            turn = (left @ right).T
        return cls(centre, axes @ turn)

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of BITS / 8 bytes."""
        return np.packbits((vectors - self.centre) @ self.turn > 0, axis=1)


class CodeIndex:
    """Codes filed under each of their byte-wide parts.

    If two codes differ in at most r bits, one of the m parts differs in at most
    r // m of them (in one less for all but the first r % m + 1 parts), so
    probing every part value that near finds all codes within r.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(codes[self.order[:, p], p], np.arange(257)) for p in range(codes.shape[1])]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code is at most ``radius`` bits from ``code``."""
        parts = len(code)
        seen = np.zeros(len(self.codes), bool)
        for p in range(parts):
            near = radius // parts - (p > radius % parts)
            if near < 0:
                continue
            starts = self.starts[p]
            for value in np.flatnonzero(_ONES[np.arange(256) ^ code[p]] <= near):
                seen[self.order[starts[value] : starts[value + 1], p]] = True
        found = np.flatnonzero(seen)
        return found[_ONES[self.codes[found] ^ code].sum(1) <= radius]


def _search(codes: BinaryCodes, k: int, radius: int):
    """The best k of one block of vectors for each query sent to it."""

    def run(key, queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(queries):
            ids, vectors = block["vec_id"].to_numpy(), np.stack(block["vector"])
            index = CodeIndex(codes(vectors))
            wanted = np.stack(queries["vector"])
            for query, vector, code in zip(queries["query_id"], wanted, codes(wanted)):
                reach, enough = radius, min(k + 1, len(ids))
                while len(rows := index.within(code, reach)) < enough:
                    reach += 4  # too few so near: look further
                rows = rows[ids[rows] != query]
                far = np.sqrt(((vectors[rows] - vector) ** 2).sum(1))
                best = np.lexsort((ids[rows], far))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows[best]], "score": far[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def nearest_neighbours(
    table: DataFrame, query: str = "vec_id % 100 = 0", k: int = 10, radius: int = RADIUS, fit_rows: int = FIT_ROWS
) -> DataFrame:
    """For each row of ``table`` that ``query`` selects its k nearest others: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance in double precision; equal distances rank
    by vec_id.  All vectors within ``radius`` bits of the query's code are
    compared, further ones if those are too few.  Rows without a vec_id, null or
    zero vectors, and those with a missing or non-finite component or another
    number of components than most take no part; of rows that repeat a vec_id
    each is a candidate.  Codes are fitted on at most ``fit_rows`` vectors,
    chosen by hash.

    Vectors are indexed in blocks of about 8,192, and every block answers all
    queries for itself, so neither common vectors nor common codes burden one task.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        table.filter("vec_id is not null and embedding is not null")
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .filter(finite & F.exists("vector", lambda x: x != 0))
    )
    sizes = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").toPandas()
    if not len(sizes):
        return rows.select(
            F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    rows = rows.filter(F.size("vector") == int(sizes["width"][0]))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fit_rows).select("vector").toPandas()
    codes = BinaryCodes.fit(np.stack(sample["vector"]))
    blocks = -(-int(sizes["count"][0]) // BLOCK_ROWS)
    asked = rows.filter(query).select(F.col("vec_id").alias("query_id"), "vector")
    groups = -(-asked.count() // BLOCK_QUERIES)
    part = F.pmod(F.xxhash64("query_id"), F.lit(max(1, groups)))
    asked = asked.withColumns({"part": part, "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    filed = rows.withColumns(
        {"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "part": F.explode(F.sequence(F.lit(0), F.lit(max(1, groups) - 1)))}
    ).withColumn("part", F.col("part").cast("long"))
    found = (
        asked.groupBy("part", "block")
        .cogroup(filed.groupBy("part", "block"))
        .applyInPandas(_search(codes, k, radius), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))
