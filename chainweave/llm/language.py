"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts.  A byte costs what the longest known
context says about it; a context that never had that byte charges an escape and
passes on to the next shorter one.  The language that codes a text in the fewest
bits is its language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave.llm.rolling import chunks
from chainweave.llm.tables import Workspace, read_table

ORDER = 3
MOST_LANGUAGES, MOST_STRINGS = 64, 1 << 18
UNKNOWN = "und"
LEARN_BYTES, SCORE_BYTES = 1 << 23, 1 << 18

_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint8)


def byte_strings(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``order`` bytes before it, as one number, and each text's bounds.

    ASCII letters are lower-cased and all other ASCII characters are spaces.
    Every text starts after ``order`` spaces.  The byte itself is lowest in its number.
    """
    gap = b" " * order
    joined = _FOLD[np.frombuffer(gap + gap.join(texts), np.uint8)].astype(np.uint64)
    strings = np.zeros(len(joined) - order, np.uint64)
    for back in range(order + 1):
        strings |= joined[order - back : len(joined) - back] << np.uint64(8 * back)
    sizes = np.array([len(t) for t in texts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.ones(len(strings), bool)
    for k in range(order):
        inside[bounds[1:-1] + order * np.arange(len(texts) - 1) + k] = False
    return strings[inside], bounds


def _summed(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, numbers, len(found))


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in ``sorted_keys``, and whether it is there."""
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return place, sorted_keys[place] == keys


class ContextTrees:
    """The frozen context trees of all languages, ready to code many texts at once.

    Per order, every byte string that some language knows has its full cost in
    bits for each language, escapes included, so most bytes take one look-up.
    """

    def __init__(self, counts: dict[str, dict[int, int]], order: int):
        self.languages, self.order = sorted(counts), order
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        full = [
            (np.fromiter(counts[name].keys(), np.uint64), np.fromiter(counts[name].values(), np.float64))
            for name in self.languages
        ]
        for k in range(order + 1 if counts else 0):
            known = [_summed(keys & self._mask(k), numbers) for keys, numbers in full]
            contexts = [_summed(keys >> np.uint64(8), numbers) for keys, numbers in known]
            strings = np.unique(np.concatenate([keys for keys, _ in known]))
            parents = strings >> np.uint64(8)
            above = np.unique(parents)
            escapes = np.zeros((len(above), len(full)), np.float32)
            costs = self._shorter(strings, k)
            for i, ((keys, numbers), (seen, totals)) in enumerate(zip(known, contexts)):
                kinds = np.bincount(np.searchsorted(seen, keys >> np.uint64(8)), minlength=len(seen))
                escapes[np.searchsorted(above, seen), i] = -np.log2(kinds / (totals + kinds))
                costs[:, i] += escapes[np.searchsorted(above, parents), i]
                at = np.searchsorted(seen, keys >> np.uint64(8))
                costs[np.searchsorted(strings, keys), i] = -np.log2(numbers / (totals + kinds)[at])
            self.levels.append((strings, costs, above, escapes))

    @staticmethod
    def _mask(k: int) -> np.uint64:
        return np.uint64((1 << 8 * (k + 1)) - 1)

    def _shorter(self, strings: np.ndarray, k: int) -> np.ndarray:
        """Costs by the contexts one shorter than ``k``; below the shortest all 256 bytes are alike."""
        return self.bits(strings, k - 1) if k else np.full((len(strings), len(self.languages)), 8, np.float32)

    def bits(self, strings: np.ndarray, k: int) -> np.ndarray:
        """The cost of each string's last byte after the ``k`` bytes before it, per language."""
        known, costs, above, escapes = self.levels[k]
        strings = strings & self._mask(k)
        place, found = _find(known, strings)
        out = costs[place]
        new = np.flatnonzero(~found)
        if len(new):
            rest = self._shorter(strings[new], k)
            parent, met = _find(above, strings[new] >> np.uint64(8))
            out[new] = rest + escapes[parent] * met[:, None]
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each whole text."""
        total = np.zeros((len(texts), len(self.languages)))
        for first, last in chunks(texts):
            strings, bounds = byte_strings(texts[first:last], self.order)
            for start in range(0, len(strings), SCORE_BYTES):
                bits = self.bits(strings[start : start + SCORE_BYTES], self.order)
                edges = np.clip(bounds - start, 0, len(bits))
                inside = np.flatnonzero(edges[1:] > edges[:-1])
                total[first + inside] += np.add.reduceat(bits, edges[inside], axis=0, dtype=np.float64)
        return total


def _string_counts(rows: DataFrame, order: int) -> DataFrame:
    """How often each language has each byte string, over all rows (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = defaultdict(list), defaultdict(int)

        def counted(name: str) -> pa.RecordBatch:
            found, numbers = np.unique(byte_strings(waiting.pop(name), order)[0], return_counts=True)
            size[name] = 0
            return pa.record_batch(
                [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(numbers)],
                ["lang", "string", "n"],
            )

        for batch in batches:
            for name, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                waiting[name].append(text)
                size[name] += len(text)
                if size[name] > LEARN_BYTES:
                    yield counted(name)
        for name in list(waiting):
            yield counted(name)

    return rows.mapInArrow(count, "lang string, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Per language the most frequent strings, at most ``most``, without sorting them.

    Counts are told apart in steps of 9%; the step that would pass the limit and all below stay out.
    """
    step = F.floor(F.log2("n") * 8).alias("step")
    sizes = counts.groupBy("lang", step).count().collect()
    least = {}
    for name in {row["lang"] for row in sizes}:
        room = most
        for row in sorted((r for r in sizes if r["lang"] == name), key=lambda r: -r["step"]):
            room -= row["count"]
            if room < 0:
                break
            least[name] = row["step"]
    enough = [(F.col("lang") == name) & (step >= at) for name, at in least.items()]
    return counts.filter(F.array_contains(F.array(F.lit(False), *enough), True))


def learn_languages(docs: DataFrame, order: int = ORDER, most_strings: int = MOST_STRINGS) -> ContextTrees:
    """Context trees from every text of ``docs`` with a ``lang``.

    All texts are counted.  The trees hold the ``most_strings`` most frequent
    strings of each language, and the 64 languages with the most documents, which
    bounds what each task loads.  Rows without text or lang teach nothing.
    """
    rows = docs.filter("lang IS NOT NULL AND text IS NOT NULL AND text <> ''")
    names = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    chosen = [row["lang"] for row in names.collect()]
    rows = rows.filter(F.col("lang").isin(chosen)).select("lang", F.col("text").cast("binary").alias("text"))
    counts = Workspace(docs.sparkSession, "languages").keep(_string_counts(rows, order))
    trees: dict[str, dict[int, int]] = defaultdict(dict)
    for name, string, n in _most_frequent(counts, most_strings).toPandas().itertuples(index=False):
        trees[name][string % 2**64] = n
    return ContextTrees(trees, order)


def identify(trees: ContextTrees, texts: Iterable[bytes]) -> tuple[list[str], list[float]]:
    """The likeliest language of each text and its probability, all languages being equally common."""
    bits = trees.code_lengths(list(texts))
    best = bits.argmin(axis=1)
    odds = np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
    return [trees.languages[i] for i in best], (1 / odds).tolist()


def predict_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Per document: doc_id, lang_pred and score (0 to 1), from its whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if no language was learned.  Languages that code a text equally well are
    taken in alphabetical order.  Other columns are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(trees.languages))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            readable = [i for i, t in enumerate(texts) if t is not None]
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if readable:
                for i, name, score in zip(readable, *identify(shared.value, [texts[i] for i in readable])):
                    names[i], scores[i] = name, score
            yield pa.record_batch(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select("doc_id", F.when(has_letter, F.col("text").cast("binary")).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out() -> Column:
    """Documents kept for judging predictions, never for learning: a fifth, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    trees = learn_languages(docs.filter(F.col("doc_id").isNotNull() & ~held_out()))
    return predict_languages(docs, trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
