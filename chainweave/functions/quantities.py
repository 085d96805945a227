"""Column expressions that type node quantities exactly.

Execution-layer nodes spell quantities as ``0x`` hex; beacon nodes and some
re-fetches spell them as decimal text.  Values reach 2**256 - 1, which no Spark
numeric type holds, so every quantity is first brought to one canonical form,
64 lower-case hex digits, and the narrow types are derived from that form:

* ``BIGINT``: NULL above 2**63 - 1,
* ``DECIMAL(20,0)``: NULL above 10**20 - 1 (prices, fees, difficulty),
* ``DECIMAL(38,0)``: NULL at 10**38 or more (wei amounts),
* exact decimal text of any 256-bit value.

Everything stays a built-in expression, so decoding runs inside whole-stage
codegen next to the scan.  The rare wide conversions (decimal text of more
than 18 digits, hex words above 2**128) use higher-order functions over
64-bit limbs; Spark only evaluates them on the rows that need them because
they sit behind ``CASE WHEN`` guards.

Text is valid when it is ``0x`` followed by one or more hex digits of any case,
or one or more decimal digits, and nothing else: no sign, no blanks, no
trailing newline (``\\A``/``\\z`` anchors, since ``$`` accepts a final newline).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_QUANTITY = r"\A0x[0-9a-fA-F]+\z"
DECIMAL_QUANTITY = r"\A[0-9]+\z"

DEC38 = "decimal(38,0)"
DEC20 = "decimal(20,0)"

TWO_64 = 18446744073709551616
TEN_18 = 10**18
TEN_20 = 10**20
ZEROS_64 = "0" * 64

MALFORMED = "malformed"
OVERFLOW = "overflow"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dec(value: int, type_name: str = DEC38) -> Column:
    return F.lit(str(value)).cast(type_name)


def is_hex_quantity(c) -> Column:
    return _col(c).rlike(HEX_QUANTITY)


def is_decimal_quantity(c) -> Column:
    return _col(c).rlike(DECIMAL_QUANTITY)


def is_valid_quantity(c) -> Column:
    return is_hex_quantity(c) | is_decimal_quantity(c)


def _significant_hex(c) -> Column:
    """Hex digits after ``0x`` without leading zeros, lower-cased ('' for zero)."""
    return F.lower(F.regexp_replace(F.substring(_col(c), 3, 1 << 30), r"^0+", ""))


def _significant_decimal(c) -> Column:
    return F.regexp_replace(_col(c), r"^0+", "")


def _limb_hex(limb: Column) -> Column:
    """A value below 2**64 (decimal column) as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.conv(limb.cast("string"), 10, 16)), 16, "0")


def _let(value: Column, body) -> Column:
    """Bind ``value`` once and use it several times inside ``body``.

    Referencing a large expression twice copies it into the plan twice; going
    through a one-element array and a lambda keeps a single copy.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _mul_add_limbs(limbs: Column, factor: int, base: int, addend: Column) -> Column:
    """``limbs * factor + addend`` for little-endian limbs in ``base``.

    Limbs, factor, base and addend are DECIMAL(38,0) values small enough that
    ``limb * factor + carry`` stays below 10**38.  Callers size the limb array
    so that the carry out of the top limb is always zero.
    """
    f = _dec(factor)
    b = _dec(base)
    start = F.struct(
        F.array().cast(f"array<{DEC38}>").alias("out"),
        addend.cast(DEC38).alias("carry"),
    )

    def step(acc, limb):
        return _let(
            (limb * f + acc["carry"]).cast(DEC38),
            lambda t: _let(
                F.pmod(t, b).cast(DEC38),
                lambda low: F.struct(
                    F.concat(acc["out"], F.array(low)).alias("out"),
                    ((t - low) / b).cast(DEC38).alias("carry"),
                ),
            ),
        )

    return F.aggregate(limbs, start, step, lambda acc: acc["out"])


MAX_UINT256_TEXT = str(2**256 - 1)


def _hex64_from_hex(raw: Column) -> Column:
    h = _significant_hex(raw)
    return F.when(F.length(h) <= 64, F.lpad(h, 64, "0"))


def _decimal_fits_256(d: Column) -> Column:
    """Decimal digits without leading zeros that are at most 2**256 - 1."""
    n = len(MAX_UINT256_TEXT)
    return (F.length(d) < n) | ((F.length(d) == n) & (d <= F.lit(MAX_UINT256_TEXT)))


def _hex64_from_decimal(raw: Column) -> Column:
    d = _significant_decimal(raw)
    wide = F.array(*[_dec(0) for _ in range(5)])
    padded = F.lpad(d, 90, "0")
    for i in range(5):
        wide = _mul_add_limbs(wide, TEN_18, TWO_64, F.substring(padded, 1 + 18 * i, 18).cast(DEC38))
    wide_text = _let(
        wide, lambda limbs: F.concat(*[_limb_hex(F.element_at(limbs, i)) for i in (4, 3, 2, 1)])
    )
    return (
        F.when(d == "", F.lit(ZEROS_64))
        .when(F.length(d) <= 18, F.lpad(F.lower(F.conv(d, 10, 16)), 64, "0"))
        .when(_decimal_fits_256(d), wide_text)
    )


def quantity_hex64(c) -> Column:
    """Any valid quantity as exactly 64 lower-case hex digits (no prefix).

    NULL when the text is invalid or the value needs more than 256 bits.
    """
    raw = _col(c)
    return F.when(is_hex_quantity(raw), _hex64_from_hex(raw)).when(
        is_decimal_quantity(raw), _hex64_from_decimal(raw)
    )


def quantity_reason(c) -> Column:
    """'malformed' for invalid non-NULL text, 'overflow' above 2**256 - 1, else NULL."""
    raw = _col(c)
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(~is_valid_quantity(raw), F.lit(MALFORMED))
        .when(is_hex_quantity(raw) & (F.length(_significant_hex(raw)) > 64), F.lit(OVERFLOW))
        .when(is_decimal_quantity(raw) & ~_decimal_fits_256(_significant_decimal(raw)), F.lit(OVERFLOW))
    )


def narrow_reason(raw, decoded) -> Column:
    """Reason a non-NULL quantity decoded to NULL for a narrow target type."""
    r, v = _col(raw), _col(decoded)
    return (
        F.when(r.isNull() | v.isNotNull(), F.lit(None).cast("string"))
        .when(~is_valid_quantity(r), F.lit(MALFORMED))
        .otherwise(F.lit(OVERFLOW))
    )


def hex64_to_decimal38(h64) -> Column:
    """64 hex digits to DECIMAL(38,0); NULL at 10**38 or more."""
    h = _col(h64)
    hi = F.conv(F.substring(h, 33, 16), 16, 10).cast(DEC20)
    lo = F.conv(F.substring(h, 49, 16), 16, 10).cast(DEC20)
    value = F.try_add(F.try_multiply(hi, _dec(TWO_64, DEC20)), lo).cast(DEC38)
    return F.when(F.substring(h, 1, 32) == "0" * 32, value)


def hex64_to_decimal_text(h64) -> Column:
    """64 hex digits to the exact decimal text of the value (any 256-bit value)."""
    h = _col(h64)
    narrow = hex64_to_decimal38(h).cast("string")
    limbs = F.array(*[_dec(0) for _ in range(5)])
    for i in range(4):
        chunk = F.conv(F.substring(h, 1 + 16 * i, 16), 16, 10).cast(DEC38)
        limbs = _mul_add_limbs(limbs, TWO_64, TEN_18, chunk)
    text = _let(
        limbs,
        lambda ls: F.concat(
            F.element_at(ls, 5).cast("string"),
            *[F.lpad(F.element_at(ls, i).cast("string"), 18, "0") for i in (4, 3, 2, 1)],
        ),
    )
    wide = F.regexp_replace(text, r"^0+(?=[0-9])", "")
    # The cheap DECIMAL(38,0) path covers values below 10**38; the limb path the rest.
    return F.when(h.isNull(), F.lit(None).cast("string")).when(
        (F.substring(h, 1, 32) == "0" * 32) & narrow.isNotNull(), narrow
    ).otherwise(wide)


def quantity_bigint(c) -> Column:
    """Valid quantity to BIGINT; NULL when invalid or above 2**63 - 1."""
    raw = _col(c)
    h = _significant_hex(raw)
    from_hex = (
        F.when(h == "", F.lit(0).cast("bigint"))
        .when(
            (F.length(h) < 16) | ((F.length(h) == 16) & (F.substring(h, 1, 1) <= "7")),
            F.conv(h, 16, 10).cast("bigint"),
        )
    )
    return (
        F.when(is_hex_quantity(raw), from_hex)
        .when(is_decimal_quantity(raw), raw.try_cast("bigint"))
    )


def quantity_decimal38(c) -> Column:
    """Valid quantity to DECIMAL(38,0); NULL when invalid or 10**38 or more."""
    raw = _col(c)
    return (
        F.when(is_hex_quantity(raw), hex64_to_decimal38(_hex64_from_hex(raw)))
        .when(is_decimal_quantity(raw), raw.try_cast(DEC38))
    )


def quantity_decimal20(c) -> Column:
    """Valid quantity to DECIMAL(20,0); NULL when invalid or above 10**20 - 1."""
    raw = _col(c)
    wide = hex64_to_decimal38(_hex64_from_hex(raw))
    return (
        F.when(is_hex_quantity(raw), F.when(wide < _dec(TEN_20), wide.cast(DEC20)))
        .when(is_decimal_quantity(raw), raw.try_cast(DEC20))
    )


def quantity_wei_hex(c) -> Column:
    """Lossless wei: ``0x`` plus 64 lower-case hex digits; NULL when malformed."""
    return _let(quantity_hex64(c), lambda h: F.when(h.isNotNull(), F.concat(F.lit("0x"), h)))


def quantity_decimal_text(c) -> Column:
    """Exact decimal text of any valid quantity up to 2**256 - 1."""
    raw = _col(c)
    d = _significant_decimal(raw)
    from_decimal = F.when(d == "", F.lit("0")).when(_decimal_fits_256(d), d)
    return F.when(is_hex_quantity(raw), hex64_to_decimal_text(_hex64_from_hex(raw))).when(
        is_decimal_quantity(raw), from_decimal
    )


# --- exact sums of wei ---------------------------------------------------------
#
# A DECIMAL(38,0) sum throws on overflow in ANSI mode, and a wei total can pass
# 10**38 when many large values meet.  Sums are therefore kept in two parts,
# value = high * 10**18 + low, each summed separately; both part sums stay far
# below 10**38 for any realistic row count.


def wei_high(value) -> Column:
    """The part of a DECIMAL(38,0) above 10**18 (value div 10**18, value >= 0)."""
    v = _col(value)
    low = F.pmod(v, _dec(TEN_18)).cast(DEC38)
    return ((v - low) / _dec(TEN_18)).cast(DEC38)


def wei_low(value) -> Column:
    return F.pmod(_col(value), _dec(TEN_18)).cast(DEC38)


def wei_parts_text(high, low, fraction: bool = False) -> Column:
    """Exact text of ``high * 10**18 + low``.

    With ``fraction`` the text is the value divided by 10**18 with 18 fraction
    digits (wei to ether).  Parts may have any sign; the result carries one.
    """
    hi, lo = _col(high).cast(DEC38), _col(low).cast(DEC38)
    base = _dec(TEN_18)
    lo_norm = F.pmod(lo, base).cast(DEC38)
    hi_norm = (hi + ((lo - lo_norm) / base).cast(DEC38)).cast(DEC38)
    negative = hi_norm < 0
    # For a negative total, -(value) = (-hi - 1) * 10**18 + (10**18 - lo) when lo > 0.
    mag_hi = (
        F.when(~negative, hi_norm)
        .when(lo_norm == 0, -hi_norm)
        .otherwise(-hi_norm - 1)
    ).cast(DEC38)
    mag_lo = F.when(~negative | (lo_norm == 0), lo_norm).otherwise(base - lo_norm).cast(DEC38)
    lo_text = F.lpad(mag_lo.cast("string"), 18, "0")
    if fraction:
        body = F.concat(mag_hi.cast("string"), F.lit("."), lo_text)
    else:
        body = F.when(mag_hi == 0, mag_lo.cast("string")).otherwise(
            F.concat(mag_hi.cast("string"), lo_text)
        )
    return F.when(
        hi.isNotNull() & lo.isNotNull(),
        F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body),
    )
