"""Toxicity scores from a weighted lexicon, matched in one pass over folded text."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave.llm.tables import read_table

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs put in their place.
LOOKALIKES = dict(zip("авеорсухіјѕкмтнαβεικνορτυχ", "abeopcyxijskmthabeikvoptux")) | dict(zip("0134578@$", "oieastbas"))
#: Harmless phrases around words that insult elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "pond scum", "sore loser bracket")
SAMPLE_ROWS = 4000
MIN_LETTERS, MAX_LETTERS = 4, 14
THRESHOLD = 0.7


def _folding() -> dict[int, str]:
    """Every character below U+0600 as the plain small letter it looks like, all others there as a space."""
    table = {}
    for code in range(0x600):
        char = chr(code).lower()
        base = unicodedata.normalize("NFKD", LOOKALIKES.get(char, char))[0]
        base = LOOKALIKES.get(base, base)
        table[code] = base if base.isalpha() else " "
    return table


FOLDING = _folding()


def fold(text: str) -> str:
    """Folded text between two spaces; wider forms (full-width letters) fold first."""
    if not text.isascii() and any(c >= " " for c in text):
        text = unicodedata.normalize("NFKC", text)
    return f" {text.translate(FOLDING)} "


@dataclass
class Lexicon:
    """Terms (a leading space is a word start, a trailing one a word end), weights and calibration."""

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    power: float = 0.0
    slope: float = 1.0
    offset: float = -3.0
    _automaton: object = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    @property
    def automaton(self):
        if self._automaton is None:
            import ahocorasick

            found = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                found.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                term = fold(phrase)
                found.add_word(term, (len(term), 0.0))
            found.add_word("\0", (1, 0.0))
            found.make_automaton()
            self._automaton = found
        return self._automaton

    def density(self, text: str) -> float:
        """Weight of all terms outside exception phrases, normalised by length."""
        folded = fold(text)
        hits = [(end - size, end, weight) for end, (size, weight) in self.automaton.iter(folded)]
        if not hits:
            return 0.0
        spared = [(a, b) for a, b, weight in hits if not weight]
        total = sum(w for a, b, w in hits if w and not any(x <= a and b <= y for x, y in spared))
        return math.log1p(total) / (1 + folded.count(" ")) ** self.power

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * density + self.offset, -50, 50)))


def _stems(words: set[str], size: int) -> set[str]:
    """Beginnings of ``size`` letters with their leading space; whole words of that size end with one too."""
    return {f" {w[:size]}" for w in words if len(w) >= size} | {f" {w} " for w in words if len(w) == size}


def _frequent(texts: list[str], least_docs: int) -> Counter:
    """Documents per stem for stems in at least ``least_docs``; longer ones are counted only where shorter ones are frequent."""
    counts: Counter = Counter()
    for size in range(MIN_LETTERS, MAX_LETTERS + 1):
        level: Counter = Counter()
        for text in texts:
            words = {w for w in text.split() if len(w) >= size}
            if size > MIN_LETTERS:
                words = {w for w in words if f" {w[: size - 1]}" in counts}
            level.update(_stems(words, size))
        counts.update({stem: n for stem, n in level.items() if n >= least_docs})
    return counts


def _known_stems(words: set[str], known) -> set[str]:
    found = set()
    for word in words:
        for size in range(MIN_LETTERS, min(len(word), MAX_LETTERS) + 1):
            if (stem := f" {word[:size]}") not in known:
                break
            found.add(stem)
        if (whole := f" {word} ") in known:
            found.add(whole)
    return found


def _terms(toxic: list[str], clean: list[str], least_docs: int, least_weight: float) -> dict[str, float]:
    counts = _frequent(toxic, least_docs)
    harmless = Counter(stem for text in clean for stem in _known_stems(set(text.split()), counts))
    ratio = (len(clean) + 1) / (len(toxic) + 1)
    weights = {s: math.log((n + 0.5) * ratio / (harmless[s] + 0.5)) for s, n in counts.items()}
    weights = {s: w for s, w in weights.items() if w >= least_weight}
    # Copies of one toxic text repeat its harmless words too, but always after the same word.
    after = defaultdict(set)
    for text in toxic:
        words = text.split()
        for before, word in zip(["", *words], words):
            for stem in _known_stems({word}, counts) & weights.keys():
                after[stem].add(before)
    weights = {s: w for s, w in weights.items() if len(after[s]) >= least_docs}
    chosen: dict[str, float] = {}
    for stem in sorted(weights, key=len):
        if any(stem.startswith(c) for c in chosen):
            continue
        while longer := [s for s in weights if s.startswith(stem) and len(s) == len(stem) + 1 and counts[s] >= 0.9 * counts[stem]]:
            stem = max(longer, key=counts.__getitem__)
        chosen[stem] = weights[stem]
    return chosen


def logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Slope, offset and loss of a slightly damped logistic fit."""
    data, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(data @ w, -30, 30)))
        pull = data.T @ (p - y) + np.array([0.05, 0.05]) * w
        w -= np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + 0.05 * np.eye(2), pull)
    p = np.clip(1 / (1 + np.exp(-np.clip(data @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return float(w[0]), float(w[1]), float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())


def fit_lexicon(rows: Sequence[tuple[str, int]], exceptions: Sequence[str] = EXCEPTIONS, least_weight: float = 3.0) -> Lexicon:
    """Learn terms, their weights, the length normalisation and the calibration from (text, label) rows."""
    unique = {fold(text or ""): label for text, label in rows}
    split = {1: [], 0: []}
    for text, label in unique.items():
        split[int(label)].append(text)
    if not split[1]:
        return Lexicon({}, exceptions)
    terms = _terms(split[1], split[0], max(4, len(split[1]) // 100), least_weight)
    lexicon = Lexicon(terms, exceptions)
    labels = np.array([label for _, label in rows], float)
    best = math.inf
    for power in (0.0, 0.1, 0.25, 0.5):
        trial = Lexicon(terms, exceptions, power)
        slope, offset, loss = logistic_fit(np.array([trial.density(t or "") for t, _ in rows]), labels)
        if loss < best - 1e-4:
            best, lexicon = loss, Lexicon(terms, exceptions, power, slope, offset)
    return lexicon


def held_out(doc_id="doc_id"):
    """Rows kept for judging the score, never for learning it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out third, chosen by hash."""
    chosen = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy(F.col("doc_id").alias("labelled"))
        .agg(F.max("toxic").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(sample_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "label")
    return fit_lexicon([tuple(r) for r in rows.toPandas().itertuples(index=False)])


def toxicity_score(lexicon: Lexicon) -> Column:
    """The toxicity of the column ``text``, from 0 to 1 and from the whole text; a null text is empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(lexicon.score(np.array([lexicon.density(t or "") for t in batch])))

    return score(F.coalesce("text", F.lit("")))


def score_documents(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """The input with ``toxicity`` and ``is_toxic``, in place of columns of these names."""
    return docs.withColumn("toxicity", toxicity_score(lexicon)).withColumn("is_toxic", F.col("toxicity") >= threshold)


def without_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns as they are."""
    return docs.filter(toxicity_score(lexicon) < threshold)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(docs, read_table(spark, data_dir, "labels"))
    return score_documents(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), F.col("is_toxic").cast("int").alias("predicted")
    )
