"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage code generation
and work with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed exactly as decimals with six places, never as doubles, so totals do
# not depend on row order.
EXACT_AMOUNT_TYPE = "decimal(28,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts: str | Column) -> Column:
    """Integer yyyyMMdd of a timestamp; null stays null."""
    t = col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def hour_of(ts: str | Column) -> Column:
    return F.hour(col(ts)).cast("int")


def minute_of(ts: str | Column) -> Column:
    return F.minute(col(ts)).cast("int")


def second_of(ts: str | Column) -> Column:
    """Whole second; the fraction is cut off, never rounded."""
    return F.second(col(ts)).cast("int")


def is_true(c: str | Column) -> Column:
    """True only where the value is true: false and null are both false."""
    return F.coalesce(col(c).cast("boolean"), F.lit(False))


def flag_to_int(c: str | Column, null_as_zero: bool = False) -> Column:
    """1 for true, 0 for false; null stays null unless ``null_as_zero``."""
    if null_as_zero:
        return F.when(is_true(c), F.lit(1)).otherwise(F.lit(0))
    return col(c).cast("boolean").cast("int")


def exact_amount(c: str | Column = "amount") -> Column:
    return col(c).cast(EXACT_AMOUNT_TYPE)


def money_text(total: str | Column) -> Column:
    """Round half away from zero to cents, then write with comma thousands separators."""
    return F.format_number(F.round(col(total), 2), 2)


def joined_key(*parts: str | Column, sep: str = "-") -> Column:
    """Join key parts with ``sep``; any null part makes the whole key null.

    ``concat`` is used on purpose: ``concat_ws`` would silently skip null parts and merge
    unrelated groups.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(col(p).cast("string"))
    return F.concat(*pieces)


def split_bucket(id_col: str | Column, seed: int = 42) -> Column:
    """Stable bucket 0-99 of an id: the first 8 hex digits of md5('<seed>:<id>') modulo 100.

    It depends only on the id, never on partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(id_col).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, with 0/0 (or any zero denominator) counted as 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _wall_clock_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970 to a wall-clock timestamp, as its digits say, in any session zone."""
    t = col(ts)
    seconds = F.unix_date(t.cast("date")).cast("bigint") * 86400 + F.hour(t).cast("bigint") * 3600 + F.minute(t).cast("bigint") * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def wall_clock_instant(ts: str | Column) -> Column:
    """A wall-clock timestamp (no zone) as the instant with the same UTC reading.

    Exact to the microsecond and independent of the session time zone; streaming
    watermarks and windows need an instant.
    """
    return F.timestamp_micros(wall_clock_micros(ts))


def instant_wall_clock(ts: str | Column) -> Column:
    """The inverse of ``wall_clock_instant``: an instant back to its UTC wall-clock reading."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(ts)), _wall_clock_epoch())
