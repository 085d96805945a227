"""Column expressions that make addresses and hashes joinable.

Nodes and users spell identifiers with mixed-case digits (checksummed
addresses), upper-case prefixes and stray padding.  Joins and lookups compare
the canonical spelling: lower case, ``0x`` prefix, full width (40 hex digits
for an address, 64 for a hash).  The zero address keeps its full width.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_DIGITS = 40
HASH_DIGITS = 64
ZERO_ADDRESS = "0x" + "0" * ADDRESS_DIGITS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_id(c) -> Column:
    """Lower-cased identifier, not trimmed (the stored spelling)."""
    return F.lower(_col(c))


def strict_identifier(c, digits: int) -> Column:
    """Lower-cased text when it is exactly ``0x`` plus ``digits`` hex digits, else NULL."""
    raw = _col(c)
    return F.when(raw.rlike(rf"\A0x[0-9a-fA-F]{{{digits}}}\z"), F.lower(raw))


def strict_address(c) -> Column:
    return strict_identifier(c, ADDRESS_DIGITS)


def strict_hash(c) -> Column:
    return strict_identifier(c, HASH_DIGITS)


def lenient_identifier(c, digits: int) -> Column:
    """Hex digits after an optional ``0x``/``0X``, padded on the left or cut to the
    rightmost ``digits``, lower-cased and prefixed; NULL for non-hex text."""
    raw = _col(c)
    body = F.regexp_replace(raw, r"\A0[xX]", "")
    fitted = F.when(F.length(body) >= digits, F.substring(body, -digits, digits)).otherwise(
        F.lpad(body, digits, "0")
    )
    return F.when(body.rlike(r"\A[0-9a-fA-F]*\z"), F.concat(F.lit("0x"), F.lower(fitted)))


def lenient_address(c) -> Column:
    return lenient_identifier(c, ADDRESS_DIGITS)


def lenient_hash(c) -> Column:
    return lenient_identifier(c, HASH_DIGITS)


def is_valid_address(c) -> Column:
    return _col(c).rlike(r"\A0x[0-9a-fA-F]{40}\z")


def probe_key(c) -> Column:
    """A user's lookup key: lower-cased, not trimmed, so junk never matches."""
    return F.lower(_col(c))


def pad32_address(address) -> Column:
    """An address as a 32-byte topic word: ``0x``, 24 zeros, the 40 digits."""
    return F.concat(F.lit("0x" + "0" * 24), F.substring(_col(address), 3, ADDRESS_DIGITS))
