"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_row(df: DataFrame, *aggs):
    """Evaluate global aggregates (a handful of numbers) and return the one row."""
    return df.agg(*aggs).collect()[0]


def midpoint_timestamp(df: DataFrame, column: str):
    """Midpoint of the earliest and latest value of a timestamp column, as a literal."""
    row = scalar_row(df, F.min(F.unix_micros(column)).alias("lo"), F.max(F.unix_micros(column)).alias("hi"))
    if row["lo"] is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(row["lo"] + (row["hi"] - row["lo"]) // 2))


def dealt_out(rows: DataFrame, key: str, hex_columns: list[str]) -> DataFrame:
    """``rows`` repartitioned by ``key``; the text of ``hex_columns`` travels as bytes, in half the room.

    The rows come out as they went in: text that its bytes wouldn't give back
    exactly (capitals, an odd number of digits, no hex at all) travels as text.
    """
    as_bytes, as_text = F.lit(b"\x00"), F.lit(b"\x01")

    def spelled(body: Column) -> Column:
        return F.concat(F.lit("0x"), F.lower(F.hex(body)))

    def packed(text: Column) -> Column:
        body = F.unhex(F.substr(text, F.lit(3)))
        return F.when(spelled(body) == text, F.concat(as_bytes, body)).otherwise(F.concat(as_text, text.cast("binary")))

    def unpacked(sent: Column) -> Column:
        body = F.substr(sent, F.lit(2))
        return F.when(F.substr(sent, F.lit(1), F.lit(1)) == as_bytes, spelled(body)).otherwise(body.cast("string"))

    sent = rows.withColumns({c: packed(F.col(c)) for c in hex_columns}).repartition(key)
    return sent.withColumns({c: unpacked(F.col(c)) for c in hex_columns})
