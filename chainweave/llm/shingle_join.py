"""Exact Jaccard self-join of documents on word n-grams, and the groups it forms.

A document is the set of its distinct n-grams.  Each set is ordered rarest
first by corpus-wide counts; two sets that reach the threshold must share one of
their first few n-grams, so only those prefixes are joined.  Pairs then have to
pass bounds on length, on position in the order and on how their remaining
n-grams spread (the suffix), before their texts are compared, once per pair.

Groups of near copies would still give a number of pairs that grows with their
square, while their links only decide who belongs together.  So documents that
share a prefix n-gram are first compared with a few of them, and only documents
that this leaves in different groups are paired.  Nothing is capped: every pair
that could still join two groups is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainweave.llm.components import components
from chainweave.llm.repeats import encoded, keyed, row_key
from chainweave.llm.rolling import SpanHasher, chunks, word_tokens
from chainweave.llm.tables import Workspace, read_table

COUNT_BITS, STRIPS = 23, 256
SPREAD, MOST = 512, 2**15 - 1
PARITY_WORDS = SPREAD // 64
# More leaders and longer leads only save pairs; neither changes a result.
LEADERS, CLOSEST, LEAD = 128, 4, 16


@dataclass(frozen=True)
class Likeness:
    """n-gram length and the least similarity of a link, in hundredths."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """How many of the rarest n-grams two linked sets must have one in common of."""
        return size - (size * self.percent + 99) // 100 + 1

    def needed(self, a: Column, b: Column) -> Column:
        """The least intersection of two linked sets of sizes a and b."""
        return F.ceil((a + b) * self.percent / (100 + self.percent) - 1e-9)

    def most_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """In how many n-grams linked sets of sizes a and b may differ at most; less than 0 if their sizes rule a link out."""
        most = a + b - 2 * -(-(a + b) * self.percent // (100 + self.percent))
        return np.where(np.minimum(a, b) * 100 >= np.maximum(a, b) * self.percent, most, -1)


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct n-grams; a shorter text is one n-gram of its own."""
    for a, b in chunks(texts):
        values, bounds = word_tokens(texts[a:b], lower=True)
        hasher = SpanHasher(values)
        grams = hasher.windows(words)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= words:
                yield np.unique(grams[start : end - words + 1])
            elif end > start:
                yield hasher.spans(np.array([start]), np.array([end]))
            else:
                yield np.zeros(0, np.uint64)


def set_identity(grams: np.ndarray) -> int:
    """One 64-bit number for a set of n-gram hashes."""
    mixed = int(np.bitwise_xor.reduce(grams)) ^ int(np.add.reduce(grams * np.uint64(0x9E3779B97F4A7C15)))
    return mixed - (mixed >> 63 << 64)


def differing(a: Column, b: Column) -> Column:
    """At least so many n-grams are in only one of two sets: cells whose counts differ in parity."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(PARITY_WORDS)), F.lit(0))


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def gram_counts(docs: DataFrame, words: int) -> np.ndarray:
    """In how many documents the n-grams of each of 2**23 hash cells occur.

    The table has the same size for any corpus.  Cells only order the n-grams,
    so n-grams that share one cost time, never a link; a task counts up to 255.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNT_BITS, np.uint8)
        for frame in frames:
            for grams in shingle_sets(encoded(frame), words):
                cells = _cell(grams)
                total[cells] += total[cells] < 255
        strips = total.reshape(STRIPS, -1)
        used = np.flatnonzero(strips.any(axis=1))
        yield pd.DataFrame({"strip": used.astype(np.int32), "counts": [strips[i].tobytes() for i in used]})

    def add(strip: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.uint8).astype(np.int64) for c in strip["counts"])
        return pd.DataFrame({"strip": strip["strip"][:1], "counts": [total.clip(max=2**16 - 1).astype(np.uint16).tobytes()]})

    schema = "strip int, counts binary"
    parts = docs.select("text").mapInPandas(count, schema).groupBy("strip").applyInPandas(add, schema)
    table = np.zeros((STRIPS, (1 << COUNT_BITS) // STRIPS), np.uint16)
    for row in parts.toLocalIterator():
        table[row["strip"]] = np.frombuffer(row["counts"], np.uint16)
    return table.reshape(-1)


def _prefixes(docs: DataFrame, like: Likeness) -> DataFrame:
    """Per document its set's size and identity and, once per task and set, its rarest n-grams and how all spread.

    ``spread`` counts the n-grams in each of 512 hash cells, and ``parity`` has one bit per cell: whether that count is odd.
    """
    counts = docs.sparkSession.sparkContext.broadcast(gram_counts(docs, like.words))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for frame in frames:
            rows = []
            for grams in shingle_sets(encoded(frame), like.words):
                size = len(grams)
                if not size:
                    rows.append((0, None, None, None, None))
                    continue
                node = set_identity(grams)
                if node in seen:
                    rows.append((size, node, None, None, None))
                    continue
                seen.add(node)
                count = int(like.prefix(np.int64(size)))
                often = counts.value[_cell(grams)]
                if count < size:
                    near = np.flatnonzero(often <= np.partition(often, count - 1)[count - 1])
                else:
                    near = np.arange(size)
                near = near[np.lexsort((grams[near], often[near]))][:count]
                spread = np.bincount((grams & np.uint64(SPREAD - 1)).astype(np.int64), minlength=SPREAD)
                parity = np.packbits((spread & 1).astype(np.uint8), bitorder="little").view(np.int64)
                rows.append((size, node, grams[near].view(np.int64), spread.clip(max=MOST).astype(np.int16), parity))
            out = pd.DataFrame(rows, columns=["size", "node", "rare", "spread", "parity"])
            out["node"] = out["node"].astype("Int64")
            yield pd.concat([frame[["doc_id", "doc", "tie"]].astype("Int64").reset_index(drop=True), out], axis=1)

    schema = "doc_id long, doc long, tie long, size long, node long, rare array<long>, spread array<short>, parity array<long>"
    return docs.mapInPandas(run, schema)


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, like: Likeness) -> DataFrame:
    """Of node pairs (a, b) those whose texts reach the threshold."""
    nodes = nodes.drop("parity")
    for name in "ab":
        pairs = pairs.join(nodes.select(*(F.col(c).alias(f"{c}_{name}" if c != "node" else name) for c in nodes.columns)), name)
    common = F.aggregate(F.zip_with("spread_a", "spread_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    unsure = F.array_contains("spread_a", MOST) | F.array_contains("spread_b", MOST)  # counts cut off there
    pairs = pairs.filter((common >= like.needed(F.col("size_a"), F.col("size_b"))) | unsure).select("a", "b", "doc_a", "tie_a", "doc_b", "tie_b")
    texts = docs.select("doc", "tie", "text")
    for name in "ab":
        pairs = pairs.join(texts.toDF(f"doc_{name}", f"tie_{name}", f"text_{name}"), [f"doc_{name}", f"tie_{name}"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingle_sets(encoded(frame[[f"text_{x}"]].set_axis(["text"], axis=1)), like.words) for x in "ab"]
            linked = np.zeros(len(frame), bool)
            for i, (one, two) in enumerate(zip(*sets)):
                shared = len(np.intersect1d(one, two, assume_unique=True))
                linked[i] = 100 * shared >= like.percent * (len(one) + len(two) - shared)
            yield frame.loc[linked, ["a", "b"]]

    return pairs.select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long").distinct()


def closest_in_group(group: np.ndarray, size: np.ndarray, parity: np.ndarray, like: Likeness) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of documents of one group (sorted) that may link, a few per document, and which documents led.

    Leaders are compared with their whole group; the next one is the first document that no leader so far surely links with.
    Every document takes the closest of those it was compared with.
    """
    led, met = np.zeros((2, len(group)), bool)
    rows = np.arange(len(group))
    found = [np.zeros((3, 0), np.int64)]
    for _ in range(LEADERS):
        free = rows[~met[rows]]
        if not len(free):
            break
        groups, first = np.unique(group[free], return_index=True)
        led[free[first]] = met[free[first]] = True
        rows = rows[np.isin(group[rows], groups)]
        leader = free[first][np.searchsorted(groups, group[rows])]
        apart = np.bitwise_count(parity[rows] ^ parity[leader]).sum(axis=1, dtype=np.int64)
        most = like.most_apart(size[rows], size[leader])
        near = (apart <= most) & (rows != leader)
        pairs = np.stack([rows, leader, apart])[:, near]
        # Two differences in one cell hide each other, so sets at the limit show this many; with more, a link is doubtful.
        met[rows[near & (apart <= SPREAD / 2 * (1 - (1 - 2 / SPREAD) ** most))]] = True
        found += [pairs, pairs[[1, 0, 2]]]
    pairs = np.concatenate(found, axis=1)
    pairs = pairs[:, np.lexsort((pairs[2], pairs[0]))]
    place = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
    return *pairs[:2, place < CLOSEST], led


def _likely(shared: DataFrame, like: Likeness) -> DataFrame:
    """Pairs of nodes (a, b) that probably link and tie together most of what belongs together, a few per node."""
    columns = ["gram", "node", "size", *(f"parity_{i}" for i in range(PARITY_WORDS))]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaders = np.zeros((0, len(columns)), np.int64)
        for frame in frames:
            # An n-gram's rows may go on in the next frame, so its leaders do too.
            rows = np.concatenate([leaders, frame.to_numpy(np.int64)])
            if not len(rows):
                continue
            gram, node, size = rows[:, :3].T
            group = np.concatenate([[0], np.cumsum(gram[1:] != gram[:-1])])
            one, two, led = closest_in_group(group, size, rows[:, 3:], like)
            leaders = rows[led & (group == group[-1])]
            one, two = node[one], node[two]
            yield pd.DataFrame({"a": np.minimum(one, two), "b": np.maximum(one, two)}).drop_duplicates()

    flat = shared.select("gram", "node", F.col("size").cast("long"), *(F.col("parity")[i].alias(f"parity_{i}") for i in range(PARITY_WORDS)))
    return flat.repartition("gram").sortWithinPartitions("gram", "node").mapInPandas(run, "a long, b long").distinct()


def _grouped(texts: DataFrame, like: Likeness) -> DataFrame:
    """Per row of ``texts`` its key (doc_id, doc, tie), set size and least linked doc_id."""
    work = Workspace(texts.sparkSession, "shingle_join")
    sets = work.keep(_prefixes(texts, like))
    whole = F.when(F.col("rare").isNotNull(), F.col("size"))
    nodes = sets.filter("node is not null").groupBy("node").agg(
        F.min_by(F.struct("size", "spread", "parity"), whole).alias("s"), F.min(F.struct("doc", "tie")).alias("o")
    )
    nodes = work.keep(nodes.select("node", "s.*", "o.*"))
    in_gram = Window.partitionBy("gram")
    shared = (
        sets.select("node", "size", F.posexplode("rare").alias("at", "gram"))
        .repartition("gram")
        .dropDuplicates(["gram", "node"])
        .withColumn("others", F.count("*").over(in_gram) > 1)
        .filter("others")
        .drop("others")
    )
    shared = work.keep(shared.join(nodes.select("node", "parity"), "node"))

    def alike(size_a: Column, size_b: Column, parity_a: Column, parity_b: Column) -> Column:
        """Whether two sets can be linked by their sizes and how their n-grams spread."""
        small, large = F.least(size_a, size_b), F.greatest(size_a, size_b)
        return (small * 100 >= large * like.percent) & (differing(parity_a, parity_b) <= small + large - 2 * like.needed(small, large))

    groups = components(work.keep(_verified(_likely(shared, like), nodes, texts, like)), work)

    # What is left are n-grams that documents of different groups share.
    grouped = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = F.min("component").over(in_gram) < F.max("component").over(in_gram)
    grouped = work.keep(grouped.withColumn("several", several).filter("several").drop("several"))

    # A pair is made at the first n-gram that both have among their first ones, not at each that they share.
    leads = grouped.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("at", "gram"))).alias("lead"))
    leads = leads.select("node", F.slice("lead.gram", 1, LEAD).alias("lead"))
    grouped = work.keep(grouped.join(leads, "node"))
    columns = "node", "size", "at", "component", "parity", "lead"
    one, two = (grouped.select("gram", *(F.col(c).alias(f"{c}_{x}") for c in columns)) for x in "ab")
    # Both sets order their n-grams alike, so at the first one in common this many can follow.
    most = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    enough = most >= like.needed(F.col("size_a"), F.col("size_b"))
    near = alike(*(F.col(c) for c in ("size_a", "size_b", "parity_a", "parity_b")))
    made_here = F.coalesce(F.get(F.array_intersect("lead_a", "lead_b"), F.lit(0)) == F.col("gram"), F.lit(True))
    rest = (
        one.join(two, "gram")
        .filter((F.col("component_a") < F.col("component_b")) & enough & near & made_here)
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        .distinct()
    )
    more = work.keep(_verified(rest, nodes, texts, like))
    if not more.isEmpty():
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
        groups = components(links, work)

    named = sets.select("doc_id", "doc", "tie", "size", "node").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    least = named.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    return named.join(least, "component", "left").withColumn("least_id", F.coalesce("least_id", "doc_id"))


def near_duplicate_groups(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the least doc_id linked with it.

    Words are split at white space and lower-cased (A-Z).  Texts without words
    are linked with nothing, also not with each other.  Rows that share a doc_id
    are linked only if their texts are; a row without one has a component_id if
    a linked row has a doc_id.
    """
    return _grouped(keyed(docs), like).select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("least_id").alias("component_id")
    )


def one_per_group(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """The documents without near copies: of each group the one with the least doc_id stays.

    Rows that repeat its doc_id and text stay too; exact deduplication removes
    those.  Groups in which no row has a doc_id stay whole.
    """
    groups = _grouped(keyed(docs), like)
    gone = groups.filter(~F.col("doc_id").eqNullSafe(F.col("least_id"))).select(F.col("doc").alias("gone"), F.col("tie").alias("gone_tie")).distinct()
    # The row travels as one column, so none of its names can clash.
    rows = docs.select(F.struct("*").alias("row"), *(c.alias(name) for c, name in zip(row_key(), ("near_doc", "near_tie"))))
    match = (F.col("near_doc") == F.col("gone")) & (F.col("near_tie") == F.col("gone_tie"))
    return rows.join(gone, match, "left_anti").select("row.*")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word n-grams."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), Likeness(4, 85))
