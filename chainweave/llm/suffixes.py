"""Removal of long byte strings that occur more than once in the corpus.

Suffixes that may start a repeated string are sorted as a distributed suffix
array: splitters sampled from the corpus range-partition them by their leading
bytes, each bucket is sorted by key after key (leading bytes, then the
fingerprint of the whole string), and neighbours are compared, also across the
batches of a bucket.  Suffixes with equal leading bytes that fill more than one
bucket are dealt over those buckets by fingerprint, so equal strings always meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave.llm.repeats import Unit, covered, parts, with_repeats
from chainweave.llm.rolling import byte_tokens
from chainweave.llm.tables import read_table

WINDOW_BYTES = 400
SAMPLE_DOCS, SAMPLE_STEP = 16, 997


def leading(texts: list[bytes], starts: np.ndarray) -> np.ndarray:
    """The eight bytes from each start, as a number that sorts like them."""
    joined = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    lead = np.zeros(len(starts), np.uint64)
    for i in range(8):
        lead = lead << np.uint64(8) | joined[starts + i]
    return (lead ^ np.uint64(1 << 63)).view(np.int64)


def _sampled_leads(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, texts in parts(frames):
        yield pd.DataFrame({"lead": leading(texts, np.arange(0, sum(map(len, texts)), SAMPLE_STEP))})


def splitters(docs: DataFrame, buckets: int) -> np.ndarray:
    """Leading bytes that cut the suffixes of the corpus into equal buckets, from a sample of documents."""
    part = docs.select("text").filter((F.xxhash64("doc_id", "text") % SAMPLE_DOCS == 0) & F.col("text").isNotNull())
    cuts = [i / buckets for i in range(1, buckets)]
    if not cuts:
        return np.zeros(0, np.int64)
    row = part.mapInPandas(_sampled_leads, "lead long").agg(F.percentile_approx("lead", cuts, 20 * buckets)).first()
    return np.array(row[0] or [], np.int64)


def _neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of sorted rows, those equal to the row before or after, and the known spans."""
    held, held_repeats = None, False
    for frame in frames:
        if held is not None:
            frame = pd.concat([held, frame], ignore_index=True)
        lead, prints, known = frame["lead"].to_numpy(), frame["print"].to_numpy(), frame["length"].to_numpy() < 0
        same = (lead[1:] == lead[:-1]) & (prints[1:] == prints[:-1]) & ~known[1:] & ~known[:-1]
        keep = known.copy()
        keep[1:] |= same
        keep[:-1] |= same
        keep[0] |= held_repeats
        held, held_repeats = frame.iloc[-1:], bool(keep[-1])
        yield frame[:-1][keep[:-1]]
    if held is not None and held_repeats:
        yield held


def _kept(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    for frame, texts in parts(frames):
        sizes, removed, runs, kept = [], [], [], []
        for text, items in zip(texts, frame["items"]):
            sizes.append(len(text))
            if items is None or not len(items):
                removed.append(0), runs.append(0), kept.append(text)
                continue
            gone = covered(items, len(text))
            removed.append(int(gone.sum()))
            runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        counts = {"n_bytes": sizes, "n_removed": removed, "n_spans": runs}
        yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), **counts}), kept


def _digested(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame, kept in _kept(frames):
        yield frame.assign(kept_sha256=[hashlib.sha256(x).hexdigest() for x in kept])


def _texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame, kept in _kept(frames):
        yield frame.assign(text=[x.decode("utf-8", "ignore") for x in kept])


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, digest: bool = False) -> DataFrame:
    """Each document without the byte strings that occur more than once.

    A byte goes when it lies in a string of ``window`` bytes that also starts
    anywhere else, in the same document or another; matches never cross
    documents.  Returns one row per input row: doc_id, n_bytes, n_removed,
    n_spans (removed runs) and the remaining ``text`` (characters cut in half
    are dropped), or with ``digest`` the SHA-256 of the remaining bytes.  A null
    text is empty; a repeated row repeats all its strings.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = splitters(docs, buckets)

    def suffix(texts: list[bytes], starts: np.ndarray, prints: np.ndarray) -> dict[str, np.ndarray]:
        lead = leading(texts, starts)
        low = np.searchsorted(cuts, lead, "left")
        wide = np.searchsorted(cuts, lead, "right") - low + 1
        bucket = low + (prints.view(np.uint64) % wide.astype(np.uint64)).astype(np.int64)
        return {"lead": lead, "bucket": bucket.astype(np.int32)}

    def compare(rows: DataFrame) -> DataFrame:
        dealt = rows.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("lead", "print").drop("bucket")
        return dealt.mapInPandas(_neighbours, dealt.schema)

    unit = Unit(window, max(1, window * 2 // 5), byte_tokens, suffix, ", lead long, bucket int")
    found = with_repeats(docs, unit, False, compare)
    counts = "doc_id long, n_bytes long, n_removed long, n_spans long"
    return found.mapInPandas(_digested, f"{counts}, kept_sha256 string") if digest else found.mapInPandas(_texts, f"{counts}, text string")


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without repeated strings of 400 bytes, as digests."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents"), digest=True)
