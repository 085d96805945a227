"""Deduplication operators against brute-force versions on small made-up rows."""

import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from chainweave.llm import repeats
from chainweave.llm.digests import DigestIndex, distinct_documents
from chainweave.llm.phrases import remove_repeated_phrases
from chainweave.llm.rolling import byte_tokens
from chainweave.llm.shingle_join import Likeness, near_duplicate_groups, one_per_group
from chainweave.llm.tables import Workspace
from chainweave.llm.suffixes import remove_repeated_strings

SCHEMA = "doc_id long, text string, source string, doc string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, edited copies, a shared passage, one repeated line, odd and repeated rows."""
    rng = random.Random(4)
    words = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    shared = " ".join(rng.choices(words, k=30))
    texts += [f"{a} {shared}\t{b}" for a, b in zip(texts[:12], texts[12:24])]
    for text in texts[:10]:
        edited = text.split(" ")
        edited[len(edited) // 2] = "edited"
        texts += [text, " ".join(edited)]
    texts += ["again and again " * 40, "", "  \n ", None, None, "one", "one"]
    rows = [(i * 3 % 101, t, "s", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, texts[3], None, None), (None, "no id here", None, None)]


def _last(doc_id):
    return (doc_id is None, doc_id or 0)


def test_phrases_seen_earlier_go(spark, rows):
    window, first = 5, {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            key, place = tuple(words[i : i + window]), (_last(doc_id), i)
            first[key] = min(first.get(key, place), place)
    expected = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] != (_last(doc_id), i):
                gone.update(range(i, i + window))
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = remove_repeated_phrases(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_repeated_strings_go(spark, rows):
    window, count = 24, {}
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    for _, text in data:
        for i in range(len(text) - window + 1):
            count[text[i : i + window]] = count.get(text[i : i + window], 0) + 1
    expected = []
    for doc_id, text in data:
        gone = set()
        for i in range(len(text) - window + 1):
            if count[text[i : i + window]] > 1:
                gone.update(range(i, i + window))
        expected.append((doc_id, len(text), len(gone), sum(i - 1 not in gone for i in gone)))
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), window).drop("text").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_repeated_strings_run_one_python_step_per_task(spark, rows, capsys):
    """Each Python step of a task is a process of its own, with its own copy of the data at hand."""
    remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), 24).explain()
    steps = re.findall(r"MapInPandas|Exchange|Scan", capsys.readouterr().out)
    assert steps.count("MapInPandas") >= 4
    assert ("MapInPandas", "MapInPandas") not in zip(steps, steps[1:])


def test_memory_for_windows_does_not_grow_with_the_batch():
    """Invented texts of 4 MB in one batch."""
    rng = random.Random(3)
    texts = [rng.randbytes(1000).hex() for _ in range(2000)]
    batch = pd.DataFrame({"text": texts, "doc": np.arange(2000), "tie": np.arange(2000)})
    work = repeats._zone_rows(repeats.Unit(400, 160, byte_tokens), np.zeros(0, np.uint64))
    tracemalloc.start()
    try:
        found = sum(len(x) for x in work(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 2000
    assert peak < 50e6


def _groups_by_all_pairs(rows, words, percent):
    """Per row: doc_id, number of n-grams and the least doc_id reached by links."""
    sets = []
    for _, text, *_ in rows:
        found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    expected = []
    for i, (doc_id, *_) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        expected.append((doc_id, len(sets[i]), min(ids, default=None)))
    return expected


def test_near_duplicate_groups_match_all_pairs(spark, rows):
    like = Likeness(3, 80)
    expected = _groups_by_all_pairs(rows, 3, 80)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicate_groups(docs, like).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    kept = one_per_group(docs, like)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, _, least in expected if k == least}


def test_edited_copies_around_one_passage(spark):
    """Invented families: copies edited so much that only some pairs link, and short texts around a passage they share."""
    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=25)
    texts = [" ".join([*rng.choices(words, k=rng.randint(0, 8)), *passage, *rng.choices(words, k=rng.randint(0, 4))]) for _ in range(120)]
    for size in (60, 200):
        base = rng.choices(words, k=size)
        for _ in range(60):
            edited = list(base)
            for i in rng.sample(range(size), size // 25 + rng.randint(0, size // 40)):
                edited[i] = rng.choice(words)
            texts.append(" ".join(edited))
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    expected = _groups_by_all_pairs(rows, 3, 80)
    assert 20 < len({least for *_, least in expected}) < len(rows) - 40
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), Likeness(3, 80)).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_edited_copies_are_grouped_in_few_steps(spark, monkeypatch):
    """Each written table costs several shuffles, whatever its size.  The texts are invented: copies with one to six edits each."""
    rng = random.Random(5)
    texts = []
    for size in (90, 150, 210):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        for _ in range(60):
            edited = list(base)
            for i in rng.sample(range(size), rng.randint(size // 50, size // 35)):
                edited[i] = f"w{rng.randrange(3000)}"
            texts.append(" ".join(edited))
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    written = []
    keep = Workspace.keep
    monkeypatch.setattr(Workspace, "keep", lambda self, table: written.append(table) or keep(self, table))
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), Likeness(4, 85)).collect()
    assert sorted(map(tuple, got)) == sorted(_groups_by_all_pairs(rows, 4, 85))
    assert len(written) <= 16


def test_digest_index_keeps_the_first_of_equal_texts(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    index = DigestIndex(spark, "seen_texts_test", 4)
    got = index.add(docs).collect()
    plain = [(r[0], re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")) for r in rows]
    assert len(got) == len(rows)
    assert sum(r["kept"] for r in got) == len({t for _, t in plain})
    for row in got:
        texts = {t for k, t in plain if k == row["doc_id"]}
        equal = [[k for k, t in plain if t == text] for text in texts]
        assert (row["keep_id"], row["group_size"]) in [(min((k for k in ks if k is not None), default=None), len(ks)) for ks in equal]
    assert not any(r["kept"] for r in index.add(docs).collect()), "a second run brings nothing new"
    assert distinct_documents(docs).count() == len({t for _, t in plain})


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_phrases(docs).count() == 0
    assert remove_repeated_strings(docs).count() == 0
    assert near_duplicate_groups(docs).count() == 0
    assert distinct_documents(docs).count() == 0


def test_rows_without_ids_and_with_frequent_phrases(spark):
    """Thousands of invented texts that lack a doc_id or share one, many around one passage."""
    rng = random.Random(21)
    passage = " ".join(f"p{i}" for i in range(9))
    texts = [f"{i} {i + 1} {i + 2} {passage if i % 3 == 0 else i} {rng.random()} {i}" for i in range(4000)]
    rows = [(None if i % 2 else 7, text, None, None) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    words = remove_repeated_phrases(docs, 6).collect()
    assert sorted(r["n_words"] for r in words) == sorted(len(t.split()) for t in texts)
    assert sorted(r["n_removed"] for r in words)[-1334:] == [0] + [9] * 1333, "the first document keeps the passage"
    strings = remove_repeated_strings(docs, 20).collect()
    assert sum(r["n_removed"] > 0 for r in strings) == 1334
    assert one_per_group(docs).count() == len(rows)


def test_extra_columns_may_have_any_name(spark):
    names = "kept_id kept_sha256 row_sha256 row gone gone_tie near_doc near_tie doc tie".split()
    rows = [(i, f"text number {i // 2} of a few", *names) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    for result in (distinct_documents(docs), one_per_group(docs)):
        assert result.columns == docs.columns
        assert sorted(map(tuple, result.collect())) == rows[::2]
