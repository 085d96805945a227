"""Detection of passages that repeat the same words over and over.

A run is a stretch of words with a period: words that far apart are identical.
Short periods are found by comparing a text with itself at every lag.  For long
ones the text is hashed in pieces at several scales.  Inside a run, a window's
smallest hash comes back one period later, so equal neighbours among these
minimizers give the places where a run may lie, and few of them are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainweave.llm.rolling import SpanHasher, chunks, mix, sliding_min, word_tokens

LEAST_WORDS, LEAST_PERIODS = 6, 4
SHORT_PERIODS = 8
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _lag_runs(words: np.ndarray, period: int, least: int) -> np.ndarray:
    """Stretches of at least ``least`` words that repeat after ``period`` words, as (start, end, period)."""
    same = np.zeros(max(len(words) - period, 0) + 2, bool)
    same[1:-1] = words[period:] == words[: len(words) - period] if len(words) > period else False
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, end = edges[::2], edges[1::2] + period
    long = end - start >= least
    return np.column_stack([start[long], end[long], np.full(long.sum(), period)])


def _minimizers(keys: np.ndarray, width: int) -> np.ndarray:
    """Places whose key is the least of some ``width`` consecutive ones; equal least keys all count."""
    least = sliding_min(keys, width)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(~sliding_min(~padded, width) == keys)


def _common(hasher: SpanHasher, left: np.ndarray, right: np.ndarray, room: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words are alike from each pair of places on (``ahead``) or before it, at most ``room``."""
    size = np.zeros(len(left), np.int64)
    step = 1 << int(room.max(initial=0)).bit_length()
    while step:
        trial = size + step
        fits = np.flatnonzero(trial <= room)
        a, b, n = left[fits], right[fits], trial[fits]
        spans = ((a, a + n), (b, b + n)) if ahead else ((a - n, a), (b - n, b))
        alike = hasher.spans(*spans[0]) == hasher.spans(*spans[1])
        size[fits[alike]] = n[alike]
        step //= 2
    return size


def _long_runs(words: np.ndarray, piece: int, least_periods: int) -> np.ndarray:
    """Runs whose period is over half a ``piece`` and at most a whole one.

    Such a run repeats a piece after exactly one period and never sooner.  The
    windows are narrow enough for one to lie in the run with its repetition.
    """
    hasher = SpanHasher(words)
    keys = hasher.windows(piece)
    width = (least_periods - 1) * (piece // 2 + 1) - piece + 1
    if len(keys) < width:
        return np.zeros((0, 3), np.int64)
    places = _minimizers(keys, width)
    places = places[np.lexsort((places, keys[places]))]
    left, right = places[:-1], places[1:]
    lag = right - left
    seeds = (keys[left] == keys[right]) & (lag > piece // 2) & (lag <= piece)
    left, right, lag = left[seeds], right[seeds], lag[seeds]
    start = left - _common(hasher, left, right, left, False)
    end = right + _common(hasher, left, right, len(words) - right, True)
    return np.column_stack([start, end, lag])[end - start >= least_periods * lag]


def find_runs(words: np.ndarray, longest: int, least_words: int, least_periods: int) -> np.ndarray:
    """All runs in a sequence of 64-bit words as (start, end, period), by start and period.

    ``longest`` is the greatest length that a run can have.
    """
    found = [
        _lag_runs(words, period, max(least_words, least_periods * period)) for period in range(1, SHORT_PERIODS + 1)
    ]
    piece = 2 * SHORT_PERIODS
    while least_periods * (piece // 2 + 1) <= longest:
        found.append(_long_runs(words, piece, least_periods))
        piece *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= least_words]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a period fill the same stretch; the smallest one is its period.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[bytes], least_words: int, least_periods: int) -> Iterator[np.ndarray]:
    """The runs of each text, its words numbered from 0."""
    for first, last in chunks(texts):
        values, bounds = word_tokens(texts[first:last])
        # A word of its own after each text keeps runs from crossing into the next one.
        ends = bounds[1:] + np.arange(last - first)
        words = np.insert(values, bounds[1:], mix(np.arange(1, last - first + 1, dtype=np.uint64)))
        runs = find_runs(words, int(np.diff(bounds).max(initial=0)), least_words, least_periods)
        starts = bounds[:-1] + np.arange(last - first)
        cuts = np.searchsorted(runs[:, 0], np.append(starts, ends[-1] + 1))
        for start, low, high in zip(starts, cuts, cuts[1:]):
            yield runs[low:high] - np.array([start, start, 0])


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without what any run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    return [w for w, inside in zip(words, np.cumsum(edges).tolist()) if not inside]


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Find every stretch that repeats its first words at least ``least_periods`` times.

    Returns one row per document: doc_id; ``runs``, each with the number of its
    first word (from 0), its length in words and its smallest period, by start and
    period; and ``collapsed``, the text with one period of each run, its words
    joined by one space.  A run has at least ``least_words`` words and is as long as
    it can be.  Words are parted by ASCII white space.

    A null text has no words, no runs and an empty ``collapsed``.  Repeated rows
    are documents of their own.  Other columns are neither read nor returned.
    Words are compared by 64-bit hashes.
    """
    if least_periods < 3:
        raise ValueError("a run needs at least three periods")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"].to_pylist()]
            found, collapsed = [], []
            for text, runs in zip(texts, runs_of_texts(texts, least_words, least_periods)):
                words = text.split()  # bytes split at ASCII white space only
                collapsed.append(b" ".join(collapse(words, runs) if len(runs) else words))
                found.append([{"start": s, "length": e - s, "period": p} for s, e, p in runs.tolist()])
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(found, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    rows = docs.select("doc_id", docs["text"].cast("binary").alias("text"))
    return rows.mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")
