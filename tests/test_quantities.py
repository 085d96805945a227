"""Quantity decoding against Python integers: exact for every 256-bit value,
NULL (with a reason) for malformed text, and the narrow types NULL on overflow."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainweave.functions import quantities as q
from chainweave.operators import reports as R

MAX256 = 2**256 - 1

values = st.one_of(
    st.integers(min_value=0, max_value=2**64),
    st.integers(min_value=0, max_value=MAX256),
    st.sampled_from([0, 1, 2**63 - 1, 2**63, 10**20 - 1, 10**20, 10**38 - 1, 10**38, 2**128, MAX256]),
)


def _spellings(v: int) -> list[str]:
    return [hex(v), hex(v).upper().replace("0X", "0x"), "0x" + format(v, "064x"), str(v)]


def _expected(text: str | None):
    if text is None:
        return None
    if text.startswith("0x") and len(text) > 2 and all(c in "0123456789abcdefABCDEF" for c in text[2:]):
        return int(text[2:], 16)
    if text and text.isascii() and text.isdigit():
        return int(text)
    return None


def _decode(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw STRING")
    return df.select(
        "raw",
        q.quantity_decimal_text("raw").alias("text"),
        q.quantity_bigint("raw").alias("big"),
        q.quantity_decimal20("raw").alias("d20"),
        q.quantity_decimal38("raw").alias("d38"),
        q.quantity_wei_hex("raw").alias("hex"),
        q.quantity_reason("raw").alias("reason"),
    ).collect()


def _check(rows):
    for r in rows:
        v = _expected(r["raw"])
        if v is not None and v > MAX256:
            assert r["text"] is None and r["reason"] == "overflow", r
            continue
        if v is None:
            assert r["text"] is None and r["big"] is None and r["hex"] is None, r
            assert r["reason"] == ("malformed" if r["raw"] is not None else None), r
            continue
        assert r["text"] == str(v), r
        assert r["hex"] == "0x" + format(v, "064x"), r
        assert r["big"] == (v if v < 2**63 else None), r
        assert (None if r["d20"] is None else int(r["d20"])) == (v if v < 10**20 else None), r
        assert (None if r["d38"] is None else int(r["d38"])) == (v if v < 10**38 else None), r
        assert r["reason"] is None, r


@settings(max_examples=25, deadline=None)
@given(st.lists(values, min_size=1, max_size=20))
def test_decoding_matches_python_integers(spark, vs):
    _check(_decode(spark, [s for v in vs for s in _spellings(v)]))


def test_malformed_and_edge_spellings(spark):
    # Made up for the test: spellings a node or a re-fetch could land.
    odd = ["", "0x", "0x1zz", " 0x10", "0x10 ", "0X10", "-5", "+5", "12\n", "0xg0", None, "0" * 90 + "7",
           "1" + "0" * 78, "0x1" + "0" * 64, "0x" + "0" * 70 + "ff"]
    _check(_decode(spark, odd))


@pytest.mark.parametrize("data", ["0x", "0x" + "00" * 32, "0x" + "ff" * 32, "0x" + "ab" * 40, "0x1234", "0x" + "0" * 63 + "1" + "ee" * 8])
def test_log_amount_words(spark, data):
    logs = spark.createDataFrame([("0xb", 0, data)], "block_hash STRING, log_index BIGINT, data STRING")
    row = R.log_amounts(logs).collect()[0]
    digits = data[2:].lower()
    if data == "0x":
        word = "0" * 64
    elif len(digits) >= 64:
        word = digits[:64]
    else:
        word = None
    assert row["word_hex"] == word
    if word is None:
        assert row["amount"] is None and row["amount_dec"] is None
    else:
        v = int(word, 16)
        assert row["amount"] == str(v)
        assert (None if row["amount_dec"] is None else int(row["amount_dec"])) == (v if v < 10**38 else None)
