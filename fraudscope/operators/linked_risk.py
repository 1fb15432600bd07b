"""Fraud risk passed on between customers who share cards or devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.operators.versions import latest_transaction_versions
from fraudscope.session import checkpoint_root


def _passed_on(uses: DataFrame, values: DataFrame) -> DataFrame:
    """``(customer_id, near)``: the mean of ``values.v`` over those who share a customer's identifiers."""
    mean = F.sum(F.col("uses") * F.col("v")) / F.sum("uses")
    of_identifiers = uses.join(values, "customer_id").groupBy("kind", "identifier").agg(mean.alias("v"))
    return uses.join(of_identifiers, ["kind", "identifier"]).groupBy("customer_id").agg(mean.alias("near"))


def linked_fraud_risk(raw: DataFrame, error: float = 1e-7) -> DataFrame:
    """``(customer_id, own_risk, risk)`` for every customer of the current transactions.

    ``own_risk`` is the share of fraud among a customer's labelled transactions, 0 without any. A card's
    or device's risk is the mean risk of its transactions' customers. A customer's ``risk`` is half
    ``own_risk`` and half the mean risk of the cards and devices of their transactions, or
    ``own_risk`` without any. ``risk`` is exact to ``error``.

    The equations are solved by Chebyshev iteration: their matrix has eigenvalues between 1/2 and 1,
    so each round makes the error about six times smaller. A round joins the distinct
    uses of identifiers, never pairs of customers, and is checkpointed.
    """
    checkpoint_root(raw.sparkSession)
    current = latest_transaction_versions(raw).where("customer_id IS NOT NULL")
    current = current.select("customer_id", "is_fraud", "card_number", "device_fingerprint")
    own = F.coalesce(F.avg(F.col("is_fraud").cast("int")), F.lit(0.0))
    customers = current.groupBy("customer_id").agg(own.alias("own_risk")).checkpoint()
    identifiers = F.array(*[
        F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("identifier")) for c in ("card_number", "device_fingerprint")
    ])
    uses = current.select("customer_id", F.inline(identifiers)).where("identifier IS NOT NULL")
    uses = uses.groupBy("customer_id", "kind", "identifier").agg(F.count("*").alias("uses"))
    shared = uses.groupBy("kind", "identifier").agg(F.count("*").alias("n")).where("n > 1")
    # Customers who share nothing keep their own risk and take no part.
    linked = uses.join(shared, ["kind", "identifier"]).select("customer_id").distinct()
    uses = uses.join(linked, "customer_id", "left_semi").checkpoint()
    state = customers.join(linked, "customer_id", "left_semi").selectExpr("customer_id", "own_risk", "own_risk AS v", "0D AS step")

    centre, radius = 0.75, 0.25  # of the interval that holds the eigenvalues
    rho = radius / centre
    first = True
    while True:
        near = _passed_on(uses, state.select("customer_id", "v"))
        state = state.join(near, "customer_id").withColumn("rest", (F.col("own_risk") + F.col("near")) / 2 - F.col("v")).drop("near").checkpoint()
        # No value is further from the solution than twice the largest rest.
        worst = state.agg(F.max(F.abs("rest"))).first()[0]
        if worst is None or 2 * worst <= error / 2:
            break
        if first:
            step, first = F.col("rest") / centre, False
        else:
            following = 1 / (2 * centre / radius - rho)
            step = following * rho * F.col("step") + 2 * following / radius * F.col("rest")
            rho = following
        state = state.withColumn("step", step).withColumn("v", F.col("v") + F.col("step")).drop("rest")
    risk = F.least(F.greatest(F.coalesce("v", "own_risk"), F.lit(0.0)), F.lit(1.0))
    return customers.join(state.select("customer_id", "v"), "customer_id", "left").select("customer_id", "own_risk", risk.alias("risk"))
