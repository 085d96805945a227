"""Exact search for token windows that occur more than once in a corpus.

Fingerprinting every window and shuffling all of them would move many times the
corpus.  Instead each window is filed under its *anchor*: the phrase inside it
with the least hash.  Equal windows have equal anchors, so

1. consecutive windows with one anchor form a zone; only (anchor phrase, zone
   text) fingerprints are shuffled, about one per half window length;
2. a zone whose anchor phrase occurs once holds no repeated window, and a zone
   whose whole text recurs holds repeated windows only;
3. only where one anchor phrase has different zone texts are single windows
   compared, and of equal zones just the first one takes part.

No step pairs up occurrences, so a passage found in a third of all documents
costs as much as its occurrences, not their square.  An anchor phrase that many
zones share is dealt over several groups: a zone that is first in its group goes
to the closer look, which finds its copies in the others.

Rows are known by doc_id and a 64-bit hash of the text; rows that agree in both
are interchangeable and get the same answer.  A missing doc_id sorts last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainweave.llm.rolling import SpanHasher, chunks, sliding_min, word_tokens

SIZE_BITS = 10
COVERED, CHECK = 1, 2
LOW = np.uint64((1 << 28) - 1)
# How zones of frequent phrases are dealt over groups; none of this changes a result.
SAMPLE_DOCS, MOST_PHRASES, LEAST_SHARE, GROUPS = 16, 200, 1 / 200, 32
# A task holds some hundred bytes for each byte of the texts it works on at once.
PART_BYTES = 1 << 18
Tokens = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Unit:
    """What a window is made of: its length and its anchor phrase's, in tokens."""

    window: int
    phrase: int
    tokens: Tokens
    #: More columns for single windows, from the texts, where the windows start and their fingerprints.
    extra: Callable[[list[bytes], np.ndarray, np.ndarray], dict[str, np.ndarray]] | None = None
    extra_schema: str = ""

    def __post_init__(self) -> None:
        if not 0 < self.phrase <= self.window or self.window - self.phrase + 1 >= 1 << SIZE_BITS:
            raise ValueError("a phrase must fit in its window, and leave under 1023 places")


def word_unit(window: int) -> Unit:
    return Unit(window, max(1, window * 2 // 5), word_tokens)


def row_key() -> tuple[Column, Column]:
    """What tells rows apart: the doc_id, last if missing, and a hash of the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), F.xxhash64(text)


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id and text with the two parts of a row's key; a null text is empty."""
    doc, tie = row_key()
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), doc.alias("doc"), tie.alias("tie"))


def encoded(frame: pd.DataFrame) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") for t in frame["text"]]


def parts(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """A few consecutive rows at a time, with their texts in UTF-8, so that a task's memory stays small."""
    for frame in frames:
        for a, b in chunks(frame["text"].tolist(), PART_BYTES):
            part = frame.iloc[a:b]
            yield part, encoded(part)


def zones(values: np.ndarray, bounds: np.ndarray, unit: Unit):
    """Runs of windows with one anchor: phrase and zone hashes, first window, count, text."""
    n, k = unit.window, unit.phrase
    hasher = SpanHasher(values)
    phrases = hasher.windows(k)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.arange(max(0, len(values) - n + 1))
    starts = starts[starts + n <= bounds[owner[: len(starts)] + 1]]
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    keys = (phrases & ~LOW) | np.arange(len(phrases), dtype=np.uint64)
    anchor = (sliding_min(keys, n - k + 1)[starts] & LOW).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    count = np.diff(np.concatenate([first, [len(starts)]]))
    begin, anchor = starts[first], anchor[first]
    shape = ((anchor - begin) * 4099 + count).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return phrases[anchor], hasher.spans(begin, begin + count - 1 + n) ^ shape, begin, count, owner[begin]


def frequent_phrases(docs: DataFrame, unit: Unit) -> np.ndarray:
    """Anchor phrases of at least one in 200 zones, from a sample of documents."""

    def phrases(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, texts in parts(frames):
            yield pd.DataFrame({"phrase": zones(*unit.tokens(texts), unit)[0].view(np.int64)})

    part = docs.filter(F.pmod("tie", F.lit(SAMPLE_DOCS)) == 0).select("text").mapInPandas(phrases, "phrase long")
    most = part.rollup("phrase").count().orderBy(F.desc("count"), F.desc_nulls_first("phrase")).limit(MOST_PHRASES + 1).collect()
    least = most[0]["count"] * LEAST_SHARE if most else 0  # the first row counts all zones
    return np.array([r["phrase"] for r in most[1:] if r["count"] >= least], np.int64).view(np.uint64)


def _zone_rows(unit: Unit, frequent: np.ndarray):
    """One row per zone; ``phrase`` is odd where the zones of a phrase are dealt over groups."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, texts in parts(frames):
            doc, tie = part["doc"].to_numpy(), part["tie"].to_numpy()
            values, bounds = unit.tokens(texts)
            phrase, zone, begin, count, owner = zones(values, bounds, unit)
            start = begin - bounds[owner]
            dealt = np.isin(phrase, frequent)
            group = (tie[owner] ^ start * 40503).view(np.uint64) % np.uint64(GROUPS)
            phrase = (phrase + dealt * group * np.uint64(0x9E3779B97F4A7C15)) & ~np.uint64(1) | dealt.astype(np.uint64)
            yield pd.DataFrame(
                {
                    "phrase": phrase.view(np.int64),
                    "zone": zone.view(np.int64),
                    "doc": doc[owner],
                    "tie": tie[owner],
                    "place": start << SIZE_BITS | count,
                }
            )

    return run


def _by_document(rows: DataFrame, items: Column) -> DataFrame:
    return rows.groupBy("doc", "tie").agg(F.collect_list(items).alias("items"))


def _zone_marks(docs: DataFrame, unit: Unit, later_only: bool) -> DataFrame:
    """Per document, its zones that are repeated as a whole or need a closer look."""
    zone_rows = _zone_rows(unit, frequent_phrases(docs, unit))
    rows = docs.mapInPandas(zone_rows, "phrase long, zone long, doc long, tie long, place long")
    by_phrase = Window.partitionBy("phrase")
    by_zone = Window.partitionBy("phrase", "zone")
    dealt = F.col("phrase").bitwiseAND(1) == 1
    rows = (
        rows.repartition("phrase")
        .withColumn("rank", F.rank().over(by_zone.orderBy("doc", "tie", "place")))
        .withColumn("copies", F.count("*").over(by_zone))
        .withColumn("all", F.count("*").over(by_phrase))
        .filter((F.col("all") > 1) | dealt)
    )
    differ = (F.col("copies") < F.col("all")) | dealt
    repeated = F.col("rank") > 1 if later_only else F.col("copies") > 1
    mark = F.when(repeated, COVERED).otherwise(0) + F.when((F.col("rank") == 1) & differ, CHECK).otherwise(0)
    rows = rows.withColumn("mark", mark).filter("mark > 0")
    return _by_document(rows, F.shiftleft("place", 2) + F.col("mark"))


def _unpack(items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first window, windows and mark of all zones, by document and place."""
    owner = np.repeat(np.arange(len(items)), [len(x) for x in items])
    flat = np.concatenate([np.asarray(x, np.int64) for x in items])
    order = np.lexsort((flat, owner))
    owner, flat = owner[order], flat[order]
    return owner, flat >> SIZE_BITS + 2, flat >> 2 & (1 << SIZE_BITS) - 1, flat & 3


def _window_rows(unit: Unit):
    """Single windows to compare, and spans known to repeat (their length is negative)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, texts in parts(frames):
            doc, tie = part["doc"].to_numpy(), part["tie"].to_numpy()
            values, bounds = unit.tokens(texts)
            owner, begin, count, mark = _unpack(part["items"].tolist())
            look = mark & CHECK > 0
            inside = np.arange(count[look].sum()) - np.repeat(np.cumsum(count[look]) - count[look], count[look])
            who = np.repeat(owner[look], count[look])
            at = np.repeat(begin[look], count[look]) + inside
            flat = bounds[who] + at
            prints = SpanHasher(values).spans(flat, flat + unit.window)
            known = mark & COVERED > 0
            o, s, e = owner[known], begin[known], (begin + count - 1 + unit.window)[known]
            new = np.concatenate([[True], (o[1:] != o[:-1]) | (s[1:] > e[:-1])])[: len(o)]
            first = np.flatnonzero(new)
            last = np.concatenate([first[1:], [len(o)]])[: len(first)] - 1
            length = e[last] - s[first]
            salt = (doc[o[first]] * 1000003 + s[first]).astype(np.int64)
            prints = np.concatenate([prints.view(np.int64), salt])
            flat = np.concatenate([flat, bounds[o[first]] + s[first]])
            size = np.concatenate([np.full(len(who), unit.window), -length]).astype(np.int32)
            who, at = np.concatenate([who, o[first]]), np.concatenate([at, s[first]])
            more = unit.extra(texts, flat, prints) if unit.extra else {}
            yield pd.DataFrame({"print": prints, "doc": doc[who], "tie": tie[who], "place": at, "length": size, **more})

    return run


WINDOW_ROW = "print long, doc long, tie long, place long, length int"
Compare = Callable[[DataFrame], DataFrame]


def later_windows(rows: DataFrame) -> DataFrame:
    """Windows that also start earlier, and the known spans."""
    first = Window.partitionBy("print", F.col("length") < 0).orderBy("doc", "tie", "place")
    return rows.withColumn("rank", F.rank().over(first)).filter("rank > 1 or length < 0")


def with_repeats(docs: DataFrame, unit: Unit, later_only: bool, compare: Compare) -> DataFrame:
    """Documents (doc_id, text, doc, tie) with ``items``: spans of repeated windows.

    An item is start * 2**28 + length in tokens; spans may overlap.  With
    ``later_only`` the first occurrence of a window is not among them.
    ``compare`` keeps the repeated ones of the single windows left to compare.
    """
    docs = keyed(docs)
    marks = _zone_marks(docs, unit, later_only)
    rows = docs.join(marks, ["doc", "tie"]).mapInPandas(_window_rows(unit), WINDOW_ROW + unit.extra_schema)
    spans = _by_document(compare(rows), F.shiftleft("place", 28) + F.abs("length").cast("long"))
    return docs.join(spans, ["doc", "tie"], "left")


def covered(items, size: int) -> np.ndarray:
    """Which of ``size`` tokens lie in any of the spans."""
    flat = np.asarray(items, np.int64)
    start, length = flat >> 28, flat & (1 << 28) - 1
    depth = np.bincount(start, minlength=size + 1) - np.bincount(start + length, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0
