"""Column lists and schemas shared by every job.

Raw transactions carry the columns below, possibly with extra ones; the prepared table is a
fixed 23-column layout that every report, chart and model reads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The four boolean flags that preparation turns into 1/0 integers.
FLAG_COLUMNS = ["card_present", "high_risk_merchant", "weekend_transaction", "is_fraud"]

# The ten text columns that the models encode as frequency-ranked indices.
CATEGORICAL_COLUMNS = [
    "merchant_category",
    "merchant_type",
    "merchant",
    "currency",
    "country",
    "city",
    "city_size",
    "card_type",
    "device",
    "channel",
]

# Raw transaction columns as the reports read them, in table order.
RAW_FIELDS = [
    ("txn_id", T.LongType()),
    ("customer_id", T.StringType()),
    ("card_number", T.LongType()),
    ("timestamp", T.TimestampNTZType()),
    ("merchant_category", T.StringType()),
    ("merchant_type", T.StringType()),
    ("merchant", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("city_size", T.StringType()),
    ("card_type", T.StringType()),
    ("card_present", T.BooleanType()),
    ("device", T.StringType()),
    ("channel", T.StringType()),
    ("distance_from_home", T.IntegerType()),
    ("high_risk_merchant", T.BooleanType()),
    ("transaction_hour", T.IntegerType()),
    ("weekend_transaction", T.BooleanType()),
    ("is_fraud", T.BooleanType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]

# Columns of the delivered feed beyond the core raw columns.
FEED_EXTRA_FIELDS = [
    ("device_fingerprint", T.StringType()),
    ("ip_address", T.StringType()),
]
VELOCITY_TYPE = T.StructType(
    [
        T.StructField("txn_count", T.IntegerType()),
        T.StructField("amount_sum", T.DoubleType()),
        T.StructField("merchant_count", T.IntegerType()),
        T.StructField("country_count", T.IntegerType()),
    ]
)
INGESTED_FIELD = ("ingested_at", T.TimestampNTZType())

# Every column of the labelled feed, in the order the version queries return them.
FULL_RAW_COLUMNS = RAW_COLUMNS + ["device_fingerprint", "ip_address", "velocity_1h", "ingested_at"]

# The 20 raw columns the reporting jobs require (the id and feed extras are optional).
REQUIRED_RAW_COLUMNS = [c for c in RAW_COLUMNS if c != "txn_id"]

# Raw columns the prepared table carries over unchanged, in prepared order.
CARRIED_COLUMNS = [c for c in RAW_COLUMNS if c not in ("txn_id", "timestamp")]

# The prepared table: 23 columns in this order.
PREPARED_FIELDS = [
    ("customer_id", T.StringType()),
    ("card_number", T.LongType()),
    ("date", T.IntegerType()),
    ("time_hour", T.IntegerType()),
    ("time_minute", T.IntegerType()),
    ("time_second", T.IntegerType()),
    ("merchant_category", T.StringType()),
    ("merchant_type", T.StringType()),
    ("merchant", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("city_size", T.StringType()),
    ("card_type", T.StringType()),
    ("card_present", T.IntegerType()),
    ("device", T.StringType()),
    ("channel", T.StringType()),
    ("distance_from_home", T.IntegerType()),
    ("high_risk_merchant", T.IntegerType()),
    ("transaction_hour", T.IntegerType()),
    ("weekend_transaction", T.IntegerType()),
    ("is_fraud", T.IntegerType()),
]
PREPARED_COLUMNS = [name for name, _ in PREPARED_FIELDS]
PREPARED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in PREPARED_FIELDS])

# The 20-slot feature vector of the classifiers, in slot order.
FEATURE_COLUMNS = [
    "date",
    "time_hour",
    "time_minute",
    "time_second",
    "merchant_category_index",
    "merchant_type_index",
    "merchant_index",
    "amount",
    "currency_index",
    "country_index",
    "city_index",
    "city_size_index",
    "card_type_index",
    "card_present",
    "device_index",
    "channel_index",
    "distance_from_home",
    "high_risk_merchant",
    "transaction_hour",
    "weekend_transaction",
]

# The alternative six-feature vector.
SIX_FEATURE_COLUMNS = [
    "time_hour",
    "amount",
    "card_present",
    "distance_from_home",
    "high_risk_merchant",
    "transaction_hour",
]

# Typed columns of a delivered CSV feed: the id under its feed name plus the 20 raw columns.
FEED_FIELDS = [("transaction_id", T.LongType())] + [
    (n, t) for n, t in RAW_FIELDS if n != "txn_id"
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]


def struct_of(fields: Iterable[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def raw_csv_schema() -> T.StructType:
    """Declared types of a raw transaction CSV file (every column but the nested velocity)."""
    return struct_of(RAW_FIELDS + FEED_EXTRA_FIELDS + [INGESTED_FIELD])


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail fast, naming every missing column, before any Spark job runs."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
