"""Preparation: raw transactions to the 23-column prepared table.

Preparation keeps every row (no deduplication or imputation) and is a single projection,
so Catalyst fuses it into the scan's whole-stage code and prunes unused raw columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope import schema as S
from fraudscope.functions import columns as C


def split_timestamp(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add the integer date key yyyyMMdd and whole hour, minute and second of ``ts``.

    Timestamps without zone are cut as they are; a null timestamp gives four nulls.
    """
    return df.withColumns(
        {
            "date": C.date_key(ts),
            "time_hour": C.hour_of(ts),
            "time_minute": C.minute_of(ts),
            "time_second": C.second_of(ts),
        }
    )


def flags_to_int(
    df: DataFrame, flags: Iterable[str] = S.FLAG_COLUMNS, null_as_zero: bool = False
) -> DataFrame:
    """Turn boolean flags into 1/0 integers; null stays null unless ``null_as_zero``."""
    return df.withColumns({f: C.flag_to_int(f, null_as_zero) for f in flags})


def select_prepared(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Keep the raw columns the prepared table carries, in its order; ``keep`` goes in front."""
    S.require_columns(df, S.CARRIED_COLUMNS, "raw transactions")
    return df.select(*keep, *S.CARRIED_COLUMNS)


def prepare(raw: DataFrame, null_as_zero: bool = False, keep: Iterable[str] = ()) -> DataFrame:
    """The prepared table: date and time parts, flags as integers, 23 columns in fixed order.

    ``null_as_zero`` counts a null flag as 0 (the keyed-report variant). ``keep`` carries
    extra raw columns, such as the transaction id, in front of the 23 columns.
    """
    S.require_columns(raw, S.REQUIRED_RAW_COLUMNS, "raw transactions")
    exprs = {
        "date": C.date_key("timestamp"),
        "time_hour": C.hour_of("timestamp"),
        "time_minute": C.minute_of("timestamp"),
        "time_second": C.second_of("timestamp"),
    }
    for f in S.FLAG_COLUMNS:
        exprs[f] = C.flag_to_int(f, null_as_zero)
    out = []
    for name in S.PREPARED_COLUMNS:
        out.append(exprs[name].alias(name) if name in exprs else F.col(name))
    return raw.select(*[F.col(k) for k in keep], *out)


def fraud_only(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows labelled as fraud; false and null labels are dropped. Works on raw or prepared."""
    return df.where(F.col(label).cast("boolean"))


def date_parts(prep: DataFrame) -> DataFrame:
    """Chart input: the date key cut into zero-padded year, month and day text."""
    d = F.col("date").cast("string")
    return prep.select(
        "date",
        "time_hour",
        "merchant_type",
        "country",
        "channel",
        "is_fraud",
        F.substring(d, 1, 4).alias("year"),
        F.substring(d, 5, 2).alias("month"),
        F.substring(d, 7, 2).alias("day"),
    )


def numeric_columns(df: DataFrame) -> DataFrame:
    """Keep the columns of any numeric type (integers, floats, decimals) in table order."""
    keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.select(*keep)
