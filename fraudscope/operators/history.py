"""What happened before a transaction: on its card within the hour, and to its customer ever.

A customer or card may hold a large share of all rows, so no step sorts all of its
transactions in one task. Rows are grouped by customer (or card) and clock hour, and what
earlier hours add comes from totals with one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fraudscope.functions import columns as C
from fraudscope.operators.velocity import HOUR_MICROS
from fraudscope.operators.versions import latest_versions
from fraudscope.session import run_folder


def card_country_jumps(raw: DataFrame) -> DataFrame:
    """Card-present transactions in another country than the card's previous one, at most an hour later.

    Current versions with a card, time and country count; ties in time go by ``txn_id``. Each
    transaction is copied into its own clock hour and the next, so that a window per card and
    hour sees every predecessor that is near enough.
    """
    cols = ["txn_id", "ingested_at", "card_number", "timestamp", "country", "card_present"]
    uses = (
        latest_versions(raw.select(*cols))
        .where(C.is_true("card_present"))
        .dropna(subset=["card_number", "timestamp", "country"])
        .withColumn("pos", C.wall_clock_micros("timestamp"))
    )
    own_hour = F.floor(F.col("pos") / HOUR_MICROS)
    in_order = Window.partitionBy("card_number", "hour").orderBy("pos", "txn_id")
    use = F.struct("txn_id", "timestamp", "country", "pos")
    pairs = uses.withColumn("hour", F.explode(F.array(own_hour, own_hour + 1))).withColumn("previous", F.lag(use).over(in_order))
    near = (F.col("pos") - F.col("previous.pos") <= HOUR_MICROS) & (F.col("country") != F.col("previous.country"))
    return pairs.where((F.col("hour") == own_hour) & near).select(
        "card_number",
        "txn_id",
        "timestamp",
        "country",
        F.col("previous.txn_id").alias("previous_txn_id"),
        F.col("previous.timestamp").alias("previous_timestamp"),
        F.col("previous.country").alias("previous_country"),
    )


def _with_totals_before(rows: DataFrame, keys: list[str], totals: dict[str, tuple]) -> DataFrame:
    """Add to ``rows`` aggregates over the rows of the same ``keys`` with a smaller ``pos``.

    ``totals`` maps a new column to (aggregate, input column, how to join two results). Hours
    are totalled first; a window over one row per hour carries them on.
    """
    per_hour = rows.groupBy(*keys, "hour").agg(*[agg(c).alias(name) for name, (agg, c, _) in totals.items()])
    hours_before = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_hour.select(*keys, "hour", *[_total(agg, name).over(hours_before).alias(f"{name}_carried") for name, (agg, _, _) in totals.items()])
    in_hour = Window.partitionBy(*keys, "hour").orderBy("pos").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.select("*", *[agg(c).over(in_hour).alias(f"{name}_within") for name, (agg, c, _) in totals.items()])
    joined = within.join(carried, [*keys, "hour"], "left")
    return joined.select(*rows.columns, *[merge(F.col(f"{name}_carried"), F.col(f"{name}_within")).alias(name) for name, (_, _, merge) in totals.items()])


def _total(agg, name: str) -> Column:
    """Hourly results combined: counts are added up, other aggregates are applied again."""
    return F.sum(name) if agg is F.count else agg(name)


def _added(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def customer_history_features(raw: DataFrame) -> DataFrame:
    """Per current transaction, what its customer did strictly before it.

    ``prior_count`` earlier transactions, ``seconds_since_previous``, ``prior_mean_amount`` in
    the transaction's own currency, and whether its merchant, device or country is new to the
    customer. Without a customer or time all are null; a null merchant, device, country or
    currency makes its own feature null.

    The current versions are stored once in the shared folder. What a customer's earlier hours add
    comes as further rows into the group of each hour, so that the transactions are shuffled once.
    """
    things = ["merchant", "device", "country"]
    cols = ["txn_id", "ingested_at", "customer_id", "timestamp", "currency", "amount", *things]
    current = latest_versions(raw.select(*cols)).withColumn("pos", C.wall_clock_micros("timestamp"))
    current = current.select("txn_id", "customer_id", "pos", "currency", C.exact_amount("amount").alias("exact"), *things)
    folder = run_folder(raw.sparkSession, "customer-history")
    current.write.parquet(folder)
    current = raw.sparkSession.read.schema(current.schema).parquet(folder).withColumn("hour", F.floor(F.col("pos") / HOUR_MICROS))

    dated = current.dropna(subset=["customer_id", "pos"])
    per_hour = dated.groupBy("customer_id", "hour", "currency").agg(
        F.count("*").alias("n"), F.max("pos").alias("latest"), F.sum("exact").alias("sum"), F.count("exact").alias("amounts")
    )
    hours_before = Window.partitionBy("customer_id").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    in_currency = Window.partitionBy("customer_id", "currency").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    rows = current.unionByName(
        per_hour.select(
            "customer_id", "hour", "currency",
            F.sum("n").over(hours_before).alias("n_carried"), F.max("latest").over(hours_before).alias("latest_carried"),
            F.sum("sum").over(in_currency).alias("sum_carried"), F.sum("amounts").over(in_currency).alias("amounts_carried"),
        ),
        allowMissingColumns=True,
    )
    for c in things:
        first = dated.dropna(subset=[c]).groupBy("customer_id", c).agg(F.min("pos").alias(f"first_{c}"))
        rows = rows.unionByName(first.withColumn("hour", F.floor(F.col(f"first_{c}") / HOUR_MICROS)), allowMissingColumns=True)

    # Rows without a position, which carry the earlier hours, come first in their group.
    def earlier(*keys: str) -> WindowSpec:
        return Window.partitionBy("customer_id", "hour", *keys).orderBy("pos").rangeBetween(Window.unboundedPreceding, -1)

    found = rows.repartition("customer_id", "hour").select(
        "*",
        _added(F.max("n_carried").over(earlier()), F.count("pos").over(earlier())).alias("count"),
        F.greatest(F.max("latest_carried").over(earlier()), F.max("pos").over(earlier())).alias("last"),
        _added(F.max("sum_carried").over(earlier("currency")), F.sum("exact").over(earlier("currency"))).alias("spent"),
        _added(F.max("amounts_carried").over(earlier("currency")), F.count("exact").over(earlier("currency"))).alias("amounts"),
        *[F.max(f"first_{c}").over(Window.partitionBy("customer_id", "hour", c)).alias(f"{c}_from") for c in things],
    )
    known = F.col("customer_id").isNotNull() & F.col("pos").isNotNull()
    return found.where("txn_id IS NOT NULL").select(
        "txn_id",
        F.when(known, F.col("count")).alias("prior_count"),
        F.when(known, (F.col("pos") - F.col("last")) / 1_000_000).alias("seconds_since_previous"),
        F.when(known & F.col("currency").isNotNull(), F.try_divide(F.col("spent").cast("double"), F.col("amounts"))).alias("prior_mean_amount"),
        *[F.when(known & F.col(c).isNotNull(), F.coalesce(F.col(f"{c}_from") == F.col("pos"), F.lit(False))).alias(f"new_{c}") for c in things],
    )


def previous_transactions(raw: DataFrame, pending: DataFrame) -> DataFrame:
    """``(txn_id, previous_txn_id, seconds_since, distance_change, same_device)`` per row of ``pending``.

    The previous transaction is the customer's last one with an earlier time, among the current versions of
    ``raw`` and all of ``pending``. Ties go to the greater ``txn_id``, then to ``pending``. Without one,
    without a customer or without a time, all other columns are null.
    """
    cols = ["customer_id", "timestamp", "txn_id", "distance_from_home", "device_fingerprint"]
    history = latest_versions(raw.select("ingested_at", *cols)).select(*cols, F.lit(False).alias("pending"))
    asked = pending.select(*cols, F.lit(True).alias("pending"))
    rows = history.unionByName(asked).dropna(subset=["customer_id", "timestamp"]).withColumn("pos", C.wall_clock_micros("timestamp"))
    rows = rows.withColumns({
        "hour": F.floor(F.col("pos") / HOUR_MICROS),
        "own": F.struct("pos", "txn_id", "pending", "distance_from_home", "device_fingerprint"),
    })
    found = _with_totals_before(rows, ["customer_id"], {"previous": (F.max, "own", F.greatest)}).where("pending")
    result = {
        "previous_txn_id": F.col("previous.txn_id"),
        "seconds_since": (F.col("pos") - F.col("previous.pos")) / 1_000_000,
        "distance_change": F.col("distance_from_home") - F.col("previous.distance_from_home"),
        "same_device": F.col("device_fingerprint") == F.col("previous.device_fingerprint"),
    }
    unknown = asked.where("customer_id IS NULL OR timestamp IS NULL").select("txn_id")
    return found.select("txn_id", *[c.alias(n) for n, c in result.items()]).unionByName(unknown, allowMissingColumns=True)
