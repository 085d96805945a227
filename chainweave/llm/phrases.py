"""Removal of word passages that already occurred earlier in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from chainweave.llm.repeats import covered, encoded, later_windows, with_repeats, word_unit
from chainweave.llm.tables import read_table

WINDOW_WORDS = 20


def _kept(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for doc_id, text, items in zip(frame["doc_id"], encoded(frame), frame["items"]):
            words = text.split()  # bytes split at ASCII white space only
            removed = 0
            total = len(words)
            if items is not None and len(items):
                gone = covered(items, total)
                removed = int(gone.sum())
                words = list(compress(words, ~gone))
            out.append((None if pd.isna(doc_id) else int(doc_id), total, removed, b" ".join(words)))
        result = pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"])
        result["doc_id"] = result["doc_id"].astype("Int64")
        yield result


def _digested(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in _kept(frames):
        frame["kept_sha256"] = [hashlib.sha256(x).hexdigest() for x in frame.pop("kept")]
        yield frame


def _texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in _kept(frames):
        frame["text"] = [x.decode("utf-8", "surrogatepass") for x in frame.pop("kept")]
        yield frame


def remove_repeated_phrases(docs: DataFrame, window: int = WINDOW_WORDS, digest: bool = False) -> DataFrame:
    """Each document without the words of passages seen earlier.

    A word goes when it lies in a window of ``window`` words whose sequence also
    starts earlier: in a row with a smaller doc_id, or further up in the same
    one.  Returns one row per input row: doc_id, n_words, n_removed and the kept
    words joined by one space as ``text``, or their SHA-256 as ``kept_sha256``
    with ``digest``.  A null text has no words; a null doc_id counts as the
    latest; rows that repeat a doc_id and its text are one occurrence and keep
    the same words.
    """
    found = with_repeats(docs, word_unit(window), True, later_windows)
    if digest:
        return found.mapInPandas(_digested, "doc_id long, n_words long, n_removed long, kept_sha256 string")
    return found.mapInPandas(_texts, "doc_id long, n_words long, n_removed long, text string")


def repeated_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without passages of 20 words seen earlier, as digests."""
    return remove_repeated_phrases(read_table(spark, data_dir, "documents"), digest=True)
