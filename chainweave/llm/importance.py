"""Importance resampling: draw the documents whose words resemble a target corpus.

Features are runs of words, hashed into buckets by CRC-32.  A document weighs as
much as its features are over-represented in the target; random noise on top of
the weights turns taking the highest scores into drawing without replacement.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainweave.llm.tables import Workspace, read_table

BUCKETS, LONGEST_RUN = 10_000, 1
LEAST_WORDS, PERCENT, SEED = 20, 10, 2024
# A feature is frequent from this share of all features on, so at most 50,000 are.
FREQUENT_SHARE, FREQUENT_BYTES = 1 / 50_000, 64

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters A-Z (lower-cased), digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(_FOLD).split() if text else []


class _CrcStates(dict):
    """CRC-32 of each frequent word; that of any other is worked out when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class FeatureBuckets:
    """The buckets of a text's features: looked up for frequent ones, computed for the rest.

    A pair's CRC continues from the state of its first word, so only pairs that
    are themselves frequent need an entry.  What is frequent decides the speed,
    never a bucket.
    """

    def __init__(self, frequent: Iterable[bytes], buckets: int, longest: int):
        self.buckets, self.longest = buckets, longest
        self.states, self.pairs = _CrcStates(), {}
        for feature in frequent:
            first, space, second = feature.partition(b" ")
            if space:
                self.pairs[first, second] = crc32(feature)
            else:
                self.states[feature] = crc32(feature)

    def of(self, words: list[bytes]) -> np.ndarray:
        found = list(map(self.states.__getitem__, words))
        if self.longest == 2:
            known = map(self.pairs.get, zip(words, words[1:]))
            found += [crc32(b" " + b, s) if k is None else k for k, b, s in zip(known, words[1:], found)]
        return np.array(found, np.int64) % self.buckets


def _frequent_features(texts: DataFrame, longest: int, share: float) -> list[bytes]:
    """Features with at least ``share`` of all occurrences, counted over every text.

    Each task keeps the features frequent in what it has read, so rare ones never
    leave it.  One that is frequent in a few tasks only may be missed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = Counter(), 0
        for batch in batches:
            for text in batch["text"].to_pylist():
                words = words_of(text)
                counts.update(words)
                if longest == 2:
                    counts.update(map(b" ".join, zip(words, words[1:])))
                seen += longest * len(words)
                if len(counts) > 8 / share:
                    counts = Counter({f: n for f, n in counts.items() if n >= share * seen / 2})
        kept = [(f, n) for f, n in counts.items() if n >= share * seen / 2 and len(f) <= FREQUENT_BYTES]
        # The row without a feature tells how many this task has read.
        features, numbers = zip(*kept, (None, seen))
        yield pa.record_batch([pa.array(features, pa.binary()), pa.array(numbers, pa.int64())], ["feature", "n"])

    counts = texts.mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    counts = Workspace(texts.sparkSession, "frequent_features").keep(counts)
    total = counts.filter("feature IS NULL").agg(F.sum("n")).first()[0] or 0
    frequent = counts.filter(F.col("feature").isNotNull() & (F.col("n") >= share * total))
    return [bytes(row["feature"]) for row in frequent.collect()]


def _bucket_totals(texts: DataFrame, buckets) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, totals = buckets.value, np.zeros(buckets.value.buckets, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                np.add.at(totals, features.of(words_of(text)), 1)
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(buckets.value.buckets, np.int64)
    totals[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the log of its smoothed share in the target over that in the corpus."""
    size, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def _noise(seed: int, identity: object) -> int:
    """1000 times a Gumbel-distributed number that depends on the seed and the document only."""
    h = int(hashlib.sha256(f"{seed}:{identity}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _ranked(scored: DataFrame, least_words: int, percent: int) -> DataFrame:
    """``scored`` with the rank of each drawn document.

    Scores are whole numbers within a narrow range, so their counts tell where
    each score's ranks begin and only documents of one score are sorted together.
    """
    able = F.col("n_words") >= least_words
    wanted = scored.filter(able).count() * percent // 100
    counts = scored.filter(able).groupBy("score").agg(F.count("*").alias("n"))
    ahead = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    starts = counts.select(F.col("score").alias("drawn_score"), ahead.alias("ahead")).filter(F.col("ahead") < wanted)
    placed = scored.join(F.broadcast(starts), able & (F.col("score") == F.col("drawn_score")), "left")
    within = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "tie"))
    drawn = placed.filter("ahead IS NOT NULL").withColumn("rank", (F.col("ahead") + within).cast("long"))
    rest = placed.filter("ahead IS NULL").withColumn("rank", F.lit(None).cast("long"))
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return drawn.unionByName(rest).select(*[c for c in scored.columns if c not in ("tie", "n_words")], rank)


def resample(
    docs: DataFrame,
    target: DataFrame,
    buckets: int = BUCKETS,
    longest: int = LONGEST_RUN,
    least_words: int = LEAST_WORDS,
    percent: int = PERCENT,
    seed: int = SEED,
    texts: bool = False,
) -> DataFrame:
    """Draw ``percent`` % of the documents, those most like the texts of ``target`` being likeliest.

    Features are the runs of 1 to ``longest`` (at most 2) words.  Returns one row
    per document: doc_id, n_features, weight (its features' mean gain), score
    (weight plus noise) and rank, from 1 for the highest score drawn and null for
    documents not drawn; with ``texts`` also the text.  Documents of fewer than
    ``least_words`` words are never drawn.

    A null text has no words and weight 0.  Rows that repeat a doc_id are
    documents of their own with equal noise; a row without doc_id takes its noise
    from its text.  Other columns are neither read nor returned.
    """
    if longest not in (1, 2):
        raise ValueError("runs have one or two words")
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    wanted = target.select(F.col("text").cast("binary").alias("text"))
    frequent = _frequent_features(rows.select("text"), longest, FREQUENT_SHARE)
    features = spark.sparkContext.broadcast(FeatureBuckets(frequent, buckets, longest))
    gains = bucket_gains(_bucket_totals(rows.select("text"), features), _bucket_totals(wanted, features))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = words_of(text)
                found = features.value.of(words)
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                tie = crc32(text or b"")
                noise = _noise(seed, f"text {tie}" if doc_id is None else doc_id)
                out.append((len(found), weight, weight + noise, len(words), tie))
            columns = [pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 5
            yield pa.record_batch(
                [batch["doc_id"], *columns, *([batch["text"]] if texts else [])],
                ["doc_id", "n_features", "weight", "score", "n_words", "tie", *(["text"] if texts else [])],
            )

    schema = "doc_id long, n_features long, weight long, score long, n_words long, tie long" + (", text binary" if texts else "")
    scored = Workspace(spark, "importance").keep(rows.mapInArrow(score, schema))
    ranked = _ranked(scored, least_words, percent)
    return ranked.withColumn("text", F.col("text").cast("string")) if texts else ranked


def importance_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
