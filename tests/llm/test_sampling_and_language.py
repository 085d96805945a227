"""Importance resampling, language identification and periodic runs against plain Python on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest

from chainweave.llm import importance, periodic
from chainweave.llm.importance import resample
from chainweave.llm.language import ContextTrees, byte_strings, learn_languages, predict_languages
from chainweave.llm.periodic import periodic_runs

SCHEMA = "doc_id long, text string, lang string, score string, runs int"


# --- importance resampling -------------------------------------------------------


def _expected_draw(rows, target, buckets, longest, least_words, percent, seed):
    """The definition, document by document; ranks only where no two scores and ids tie."""

    def features(text):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        found = [*words, *(f"{a} {b}" for a, b in pairwise(words))] if longest == 2 else words
        return len(words), [crc32(f.encode()) % buckets for f in found]

    docs = [(r[0], *features(r[1])) for r in rows]
    corpus = Counter(b for _, _, bs in docs for b in bs)
    wanted = Counter(b for t in target for b in features(t)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = {
        b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
        for b in range(buckets)
    }
    out = []
    for doc_id, size, bs in docs:
        weight = sum(gain[b] for b in bs) // len(bs) if bs else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), size))
    order = sorted((o for o in out if o[4] >= least_words), key=lambda o: (-o[3], o[0]))
    rank = {o[0]: i + 1 for i, o in enumerate(order[: percent * len(order) // 100])}
    return sorted((*o[:4], rank.get(o[0])) for o in out)


@pytest.mark.parametrize("longest, share", [(1, 1 / 50_000), (2, 1 / 50), (2, 2.0)])
def test_draw_matches_its_definition(spark, monkeypatch, longest, share):
    monkeypatch.setattr(importance, "FREQUENT_SHARE", share)
    rng = random.Random(3)
    words = ["The", "the", "naïve", "x86", "a-b", "ÉTÉ", "été", "z" * 80, *(f"w{i}" for i in range(40))]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(120)] + [None, "", "!?", texts_line := "same " * 30, texts_line]
    rows = [(i * 7, t, None, "clash", 1) for i, t in enumerate(texts)]
    target = ["the naïve w1 w2", None, "w3 " * 9]
    found = resample(
        spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
        buckets=97, longest=longest, least_words=8, percent=25, seed=5,
    )
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == _expected_draw(rows, target, 97, longest, 8, 25, 5)


def test_draw_from_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resample(empty, empty).count() == 0
    same = [(1, "one two " * 20, None, None, None)] * 5 + [(None, "no id " * 20, None, None, None)] * 5
    found = resample(spark.createDataFrame(same, SCHEMA), empty, percent=60, texts=True).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5, 6], "repeated rows take ranks of their own"
    assert {r["text"] for r in found} == {same[0][1], same[-1][1]}


# --- language identification -----------------------------------------------------


def _code_length(train, text, order):
    """Bits of ``text`` after ``train``, byte by byte from plain counts."""

    def fold(s):
        return bytes(b if b > 127 or chr(b).isalpha() else 32 for b in s.encode().lower())

    followers = {}
    for t in train:
        padded = b" " * order + fold(t)
        for i in range(order, len(padded)):
            for k in range(order + 1):
                followers.setdefault(padded[i - k : i], Counter())[padded[i]] += 1
    bits, padded = 0.0, b" " * order + fold(text)
    for i in range(order, len(padded)):
        for k in range(order, -1, -1):
            seen = followers.get(padded[i - k : i])
            if seen is None:
                continue
            total = sum(seen.values()) + len(seen)
            if padded[i] in seen:
                bits -= math.log2(seen[padded[i]] / total)
                break
            bits -= math.log2(len(seen) / total)
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("order", [1, 3, 4])
def test_code_lengths_are_exact(order):
    train = {"a": ["The cat sat.", "a cat; a hat", "Öl"], "b": ["das Öl ist da", "zzzz"]}
    counts = {
        name: {int(k): int(n) for k, n in zip(*np.unique(byte_strings([t.encode() for t in texts], order)[0], return_counts=True))}
        for name, texts in train.items()
    }
    texts = ["the hat", "", "Öl, das Öl!", "qqq 日本", "z" * 50]
    found = ContextTrees(counts, order).code_lengths([t.encode() for t in texts])
    expected = [[_code_length(train[name], t, order) for name in ("a", "b")] for t in texts]
    assert np.allclose(found, expected, rtol=1e-5, atol=1e-4)


def test_languages_of_held_out_texts(spark):
    """Invented languages: random words over two overlapping alphabets."""
    rng = random.Random(8)
    letters = {"aa": "abcdeéf ", "bb": "cdefghé "}
    rows = [
        (i, "".join(rng.choices(letters[name], k=rng.randint(30, 300))), name, None, None)
        for i, name in enumerate(["aa", "bb"] * 100)
    ]
    odd = [(900, None, "aa", None, None), (901, " 12 !", "bb", None, None), (None, "abba", None, None, None), (902, "", "aa", None, None)]
    trees = learn_languages(spark.createDataFrame(rows[:100] + odd, SCHEMA))
    found = predict_languages(spark.createDataFrame(rows[100:] + odd, SCHEMA), trees).collect()
    names = {r[0]: r[2] for r in rows}
    assert all(r["lang_pred"] == names[r["doc_id"]] for r in found if r["doc_id"] in names)
    assert {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found if (r["doc_id"] or 0) >= 900} == dict.fromkeys((900, 901, 902), ("und", 0.0))
    assert all(0 <= r["score"] <= 1 for r in found)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None)], SCHEMA)
    trees = learn_languages(docs)
    assert [tuple(r) for r in predict_languages(docs, trees).collect()] == [(1, "und", 0.0)]
    assert predict_languages(docs.filter("false"), trees).count() == 0


# --- periodic runs ---------------------------------------------------------------


def _runs_by_definition(words, least_words, least_periods):
    found = {}
    for q in range(1, len(words) // least_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least_words, least_periods * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _repetitive_texts():
    rng = random.Random(6)
    yield from (None, "", "  \t ", "one", "a a a a a a", "a a a a a", "ab " * 500)
    for _ in range(150):
        words = []
        while len(words) < rng.choice([10, 60, 400]):
            piece = rng.choices("abcdé" if rng.random() < 0.5 else [f"w{i}" for i in range(300)], k=rng.randint(1, rng.choice([3, 12, 70])))
            words += piece * rng.choice([1, 1, 2, 4, 6])
            words += piece[: rng.randint(0, len(piece))]
        yield " ".join(words)
    # Runs within the period of a longer run.
    inner = [*"ab" * 6, *(f"x{i}" for i in range(90))]
    yield "\n".join([*"zy", *inner * 5, *inner[:40], *"yz"])


@pytest.mark.parametrize("least_periods", [3, 4, 5])
def test_runs_match_all_lags(spark, least_periods):
    texts = list(_repetitive_texts())
    rows = [(i, t, None, "clash", 0) for i, t in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3), 6, least_periods).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row["doc_id"]] or "").split()
        runs = _runs_by_definition(words, 6, least_periods)
        assert [tuple(r) for r in row["runs"]] == runs
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_an_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame([], SCHEMA), least_periods=2)
    assert periodic.find_runs(np.zeros(0, np.uint64), 0, 6, 4).shape == (0, 3)
