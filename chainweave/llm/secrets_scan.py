"""Secret scan: fixed patterns, and a small character network for what they miss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave.llm.tables import read_table
from chainweave.llm.toxicity import logistic_fit

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]+")
KINDS = ("assign", "access", "hex", "learned")
#: Which of the 128 character numbers belong to a token.
IN_TOKEN = np.array([bool(TOKEN.match(chr(i))) for i in range(128)])

BEFORE, INSIDE, AFTER = 16, 32, 8
LETTERS, WIDTH, FILTERS = 8, 5, 16
#: Where the convolution lies wholly within the text before a candidate, within the candidate and within the text after it.
PARTS = [(0, BEFORE - WIDTH + 1), (BEFORE, BEFORE + INSIDE - WIDTH + 1), (BEFORE + INSIDE, BEFORE + INSIDE + AFTER - WIDTH + 1)]
#: Characters that are scored at once, and that texts are joined to.
PIECE, GROUP = 1 << 13, 1 << 20
SAMPLE = 3000
RECALL = 0.95
#: Invented secrets: how they start, and the characters they are drawn from.
DIGITS, SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
SECRET_KINDS = [
    ("", DIGITS + SMALL + SMALL.upper()),
    ("", DIGITS + SMALL + SMALL.upper() + "+/"),
    ("", DIGITS + SMALL + SMALL.upper() + "-_"),
    ("", DIGITS + SMALL.upper()),
    ("", DIGITS + SMALL),
    ("", DIGITS + "ABCDEF"),
    ("key_", DIGITS + SMALL + SMALL.upper()),
]

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of the fixed patterns, by start and then kind."""
    spans = []
    small = text.lower()
    if any(name in small for name in NAMES):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    for run in LONG.finditer(text):  # holds every match of the other two
        spans += [(run.start() + m.start(), run.start() + m.end(), "access") for m in ACCESS.finditer(run[0])]
        spans += [(run.start() + m.start(), run.start() + m.end(), "hex") for m in HEX.finditer(run[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values: every token, or what the fixed patterns leave of it."""
    edges = np.flatnonzero(np.diff(free.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def view(text: str, start: int, end: int) -> str:
    """The fixed-width view of at most 32 characters: the text before them, themselves and the text after them."""
    end = min(end, start + INSIDE)
    inside = text[start:end]
    return text[max(0, start - BEFORE) : start].rjust(BEFORE) + inside.ljust(INSIDE) + text[end : end + AFTER].ljust(AFTER)


def _codes(views: list[str]) -> np.ndarray:
    """Characters as numbers below 128; all others are 127."""
    codes = np.frombuffer("".join(views).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, 127).astype(np.int64).reshape(len(views), -1)


def _peaks(work: np.ndarray, count: int, longest: int) -> list[np.ndarray]:
    """Largest values by column of the next 1, 2, 4, ... rows, up to ``longest``, of the first ``count`` in ``work[0]``."""
    peaks = [work[0, :count]]
    while 2 ** len(peaks) <= longest:
        last, half = peaks[-1], 2 ** (len(peaks) - 1)
        peaks.append(np.maximum(last[:-half], last[half:], out=work[len(peaks), : len(last) - half]))
    return peaks


def _highest(peaks: list[np.ndarray], start: np.ndarray, length: int) -> np.ndarray:
    """Largest values by column of the ``length`` rows from each ``start`` on."""
    level = length.bit_length() - 1
    found = peaks[level].take(start, axis=0, mode="clip")
    if length > 2**level:
        np.maximum(found, peaks[level].take(start + (length - 2**level), axis=0, mode="clip"), out=found)
    return found


@dataclass
class CharacterNetwork:
    """Character vectors, one convolution, the strongest response of each filter by part of the view, a logistic output."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 0.5

    @classmethod
    def new(cls, seed: int = 7) -> CharacterNetwork:
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 0.5, (128, LETTERS)),
            rng.normal(0, (WIDTH * LETTERS) ** -0.5, (WIDTH * LETTERS, FILTERS)),
            np.zeros(FILTERS),
            np.zeros(len(PARTS) * FILTERS + 1),
        )

    def _forward(self, codes: np.ndarray):
        spots = np.lib.stride_tricks.sliding_window_view(codes, WIDTH, axis=1)
        patches = self.vectors[spots].reshape(*spots.shape[:2], -1)
        response = patches @ self.filters + self.bias
        best = np.concatenate([a + response[:, a:b].argmax(axis=1) for a, b in PARTS], axis=1)
        strongest = np.maximum(np.concatenate([response[:, a:b].max(axis=1) for a, b in PARTS], axis=1), 0)
        return spots, patches, best, strongest, strongest @ self.output[:-1] + self.output[-1]

    def logits(self, views: list[str]) -> np.ndarray:
        parts = [self._forward(_codes(views[i : i + 512]))[-1] for i in range(0, len(views), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def _calibrated(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logits + self.offset, -50, 50)))

    def probability(self, views: list[str]) -> np.ndarray:
        return self._calibrated(self.logits(views))

    def token_probability(self, codes: np.ndarray, free: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The highest probability among the views that start at each place of a candidate.

        Equals ``probability`` of those views, but every place of the text passes
        the convolution once, not once for each view that holds it.
        """
        blank, reach = ord(" "), INSIDE + AFTER
        codes = np.pad(codes, (BEFORE, reach), constant_values=blank)
        free = np.pad(free, (BEFORE, reach))
        weights = self.filters.reshape(WIDTH, LETTERS, FILTERS)
        tables, bias = (self.vectors @ weights).astype(np.float32), self.bias.astype(np.float32)
        empty, output = bias + tables[:, blank].sum(0), self.output.astype(np.float32)
        likely = np.zeros(len(starts))
        work = np.empty((6, min(PIECE, len(codes)) + BEFORE + reach, FILTERS), np.float32)  # allocated once, as its pages cost more than the sums
        for low in range(0, len(codes) - BEFORE - reach, PIECE):
            high = min(low + PIECE, len(codes) - BEFORE - reach)
            own = slice(np.searchsorted(ends, low, "right"), np.searchsorted(starts, high))
            first = np.maximum(starts[own], low)
            count = np.maximum(np.minimum(np.maximum(starts[own], ends[own] - INSIDE), high - 1) - first + 1, 0)
            first, stop, owner = first[count > 0], ends[own][count > 0], np.arange(own.start, own.stop)[count > 0]
            count = count[count > 0]
            if not len(count):
                continue
            begins = np.cumsum(count) - count
            at = np.repeat(first - begins, count) + np.arange(count.sum())
            size = np.minimum(np.repeat(stop, count) - at, INSIDE)
            here, token = codes[low : high + BEFORE + reach], free[low : high + BEFORE + reach]
            n = len(here) - WIDTH + 1
            rows, part = work[0, :n], work[-1, :n]
            rows[:] = bias
            for k in range(WIDTH):
                rows += tables[k].take(here[k : k + n], axis=0, mode="clip", out=part)
            at = at - low + BEFORE
            before, within, after = (b - a for a, b in PARTS)
            peaks = _peaks(work, n, max(before, after))
            logits = np.maximum(_highest(peaks, at - BEFORE, before), 0) @ output[:FILTERS]
            logits += np.maximum(_highest(peaks, at + size, after), 0) @ output[2 * FILTERS : -1] + output[-1]
            rows[:], same = bias, np.ones(n, bool)
            for k in range(WIDTH):
                same &= token[k : k + n]
                rows += tables[k].take(np.where(same, here[k : k + n], blank), axis=0, mode="clip", out=part)
            peaks = _peaks(work, n, within)
            for length in range(1, within + 1):
                chosen = np.flatnonzero(np.minimum(size, within) == length)
                if len(chosen):
                    best = np.maximum(_highest(peaks, at[chosen], length), 0 if length == within else np.maximum(empty, 0))
                    logits[chosen] += best @ output[FILTERS : 2 * FILTERS]
            found = self._calibrated(logits)
            likely[owner] = np.maximum(likely[owner], np.maximum.reduceat(found, begins))
        return likely

    def train(self, views: list[str], labels: np.ndarray, rounds: int = 12, rate: float = 0.01, seed: int = 7) -> None:
        """Adam on the logistic loss, in shuffled batches of 128."""
        rng, codes = np.random.default_rng(seed), _codes(views)
        weights = [self.vectors, self.filters, self.bias, self.output]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(rounds):
            order = rng.permutation(len(codes))
            for at in range(0, len(order), 128):
                batch = order[at : at + 128]
                spots, patches, best, strongest, logit = self._forward(codes[batch])
                error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels[batch]) / len(batch)
                back = error[:, None] * self.output[:-1] * (strongest > 0)
                rows = np.arange(len(batch))[:, None]
                chosen = patches[rows, best]  # batch, filter, patch
                to_patch = back[:, :, None] * np.tile(self.filters, len(PARTS)).T
                to_vectors = np.zeros_like(self.vectors)
                np.add.at(to_vectors, spots[rows, best].reshape(-1), to_patch.reshape(-1, LETTERS))
                slopes = [
                    to_vectors,
                    np.einsum("bf,bfp->pf", back, chosen).reshape(-1, len(PARTS), FILTERS).sum(1),
                    back.sum(0).reshape(len(PARTS), FILTERS).sum(0),
                    np.append(strongest.T @ error, error.sum()),
                ]
                step += 1
                for w, g, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, views: list[str], labels: np.ndarray, recall: float = RECALL) -> None:
        """Turn outputs into probabilities, and find the highest threshold that keeps the recall."""
        self.slope, self.offset, _ = logistic_fit(self.logits(views), labels)
        found = np.sort(self.probability(views)[labels == 1])
        self.threshold = float(found[int((1 - recall) * len(found))]) if len(found) else 1.1


def _examples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Findings of the fixed patterns; the tokens next to them and up to eight more of every document as ordinary ones."""
    for frame in frames:
        rows = []
        for text in frame["text"]:
            spans = base_spans(text)
            digest = hashlib.md5(text[:64].encode("utf-8", "surrogatepass")).digest()
            spots = np.frombuffer(digest + hashlib.md5(digest).digest(), np.uint32) % (len(text) + 1)
            places = [text.rfind(" ", 0, int(at)) + 1 for at in spots]
            for start, end, kind in spans:
                places += [text.rfind(" ", 0, max(start - 1, 0)) + 1, end]
                if kind == "assign":  # the value alone, as other candidates are seen
                    start = ASSIGN.match(text, start).start(1)
                rows.append((1, view(text, start, end)))
            for place in places:
                word = TOKEN.search(text, place)
                if word and not any(s < word.end() and word.start() < e for s, e, _ in spans):
                    rows.append((0, view(text, *word.span())))
        yield pd.DataFrame(rows, columns=["label", "view"])


def _invented_secret(rng: np.random.Generator) -> str:
    """A random token of a kind that no fixed pattern names; it holds letters and digits."""
    start, letters = SECRET_KINDS[rng.integers(len(SECRET_KINDS))]
    while True:
        token = "".join(rng.choice(list(letters), rng.integers(16, 44)))
        if re.search("[0-9]", token) and re.search("[A-Za-z]", token):
            return start + token


def _harmless_token(words: list[str], rng: np.random.Generator) -> str:
    """A token that only looks like a secret: joined words, a number, a date, a version or a file name."""
    some = [str(w) for w in rng.choice(words, rng.integers(2, 6))]
    number = "".join(rng.choice(list("0123456789"), rng.integers(3, 20)))
    return [
        str(rng.choice(list("-_/."))).join(some),
        "".join(w.capitalize() for w in some),
        str(rng.choice(["_", "-", ""])).join(some[: rng.integers(1, len(some) + 1)]).upper(),
        f"//www.{'-'.join(some)}.com/{some[0]}/{number[:4]}",
        f"{some[0]}{number[:3]}.{some[1][:4]}",
        f"{number[:4]}-{number[1:3]}-{number[-2:]}",
        ".".join(number[:6]),
        number,
    ][rng.integers(8)]


def invented_examples(ordinary: list[str], count: int, seed: int = 5) -> tuple[list[str], np.ndarray]:
    """``count`` views each of invented secrets and of harmless tokens, in the places of ordinary words."""
    rng = np.random.default_rng(seed)
    words = [w for v in ordinary if (w := v[BEFORE : BEFORE + INSIDE].strip()).isalpha()] or ["word", "text", "example"]
    ordinary = ordinary or [" " * (BEFORE + INSIDE + AFTER)]
    views, labels = [], np.arange(2 * count) % 2.0
    for label in labels:
        around = ordinary[rng.integers(len(ordinary))]
        token = _invented_secret(rng) if label else _harmless_token(words, rng)
        # A long token is seen from each of its places; none of them may make a harmless one a secret.
        skipped = 0 if label else int(rng.integers(max(len(token) - INSIDE, 0) + 1))
        text = around[:BEFORE] + token + " " + around[BEFORE + INSIDE :]
        views.append(view(text, BEFORE + skipped, BEFORE + len(token)))
    return views, labels


def learn_network(docs: DataFrame, sample: int = SAMPLE, recall: float = RECALL) -> CharacterNetwork:
    """Train on findings, ordinary words, invented secrets and harmless tokens that resemble them.

    There are at most ``sample`` of each and twice as many ordinary words, which
    are chosen by hash, like the findings.  Half of all views lose their context,
    so that the network also knows a secret without a telling name before it.  A
    fifth is held out to calibrate.  Documents without findings leave the invented
    ones.
    """
    examples = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(_examples, "label int, view string")
    examples = examples.distinct()
    parts = [examples.filter(F.col("label") == x).orderBy(F.xxhash64("view"), "view").limit(n) for x, n in ((0, 2 * sample), (1, sample))]
    rows = parts[0].unionByName(parts[1]).toPandas()
    more, more_labels = invented_examples(list(rows.loc[rows["label"] == 0, "view"]), sample)
    labels = np.concatenate([rows["label"].to_numpy(float), more_labels])
    views = [" " * BEFORE + v[BEFORE:] if i // 2 % 2 else v for i, v in enumerate([*rows["view"], *more])]
    order = np.random.default_rng(3).permutation(len(views))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    network = CharacterNetwork.new()
    network.train([views[i] for i in used], labels[used])
    network.calibrate([views[i] for i in held], labels[held], recall)
    return network


def learned_spans(texts: list[str], base: list[list[Span]], network: CharacterNetwork) -> list[list[Span]]:
    """Per text the candidates that the network takes for secrets."""
    found: list[list[Span]] = [[] for _ in texts]
    first = 0
    while first < len(texts):
        last, places, size = first, [], 0
        while last < len(texts) and size < GROUP:
            places.append(size)
            size += len(texts[last]) + BEFORE
            last += 1
        codes = _codes([(" " * BEFORE).join(texts[first:last])])[0] if size > BEFORE * (last - first) else np.zeros(0, np.int64)
        free = IN_TOKEN[codes]
        for place, spans in zip(places, base[first:last]):
            for start, end, _ in spans:
                free[place + start : place + end] = False
        starts, ends = candidates(free)
        for i in np.flatnonzero(network.token_probability(codes, free, starts, ends) >= network.threshold):
            text = int(np.searchsorted(places, starts[i], "right")) - 1
            found[first + text].append((int(starts[i]) - places[text], int(ends[i]) - places[text], "learned"))
        first = last
    return found


def _join(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_documents(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """Secrets of each whole text, as code-point spans.

    Returns one row per input row: doc_id, the number of findings per fixed
    pattern (n_assign, n_access, n_hex), base_sha256 of those spans, and all
    spans with the learned ones as kind:start:end.  The network may only add
    spans.  A null text is empty.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = list(frame["text"])
            base = [base_spans(t) for t in texts]
            spans = [s + more for s, more in zip(base, learned_spans(texts, base, network))] if network else base
            out = pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64")})
            for kind in KINDS[:3]:
                out[f"n_{kind}"] = [sum(k == kind for _, _, k in s) for s in base]
            out["base_sha256"] = [hashlib.sha256(_join(s).encode()).hexdigest() for s in base]
            out["spans"] = [_join(sorted(s, key=lambda x: (x[0], KINDS.index(x[2])))) for s in spans]
            yield out

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, schema)


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a network trained on this table's own findings."""
    docs = read_table(spark, data_dir, "documents")
    return scan_documents(docs, learn_network(docs))
