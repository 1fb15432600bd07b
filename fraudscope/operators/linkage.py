"""Customer ids that belong together because they share cards or devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.session import checkpoint_root


def _star_links(raw: DataFrame, shared: str) -> DataFrame:
    """Link each customer of a card (or device) to its smallest one: no pairs within a group."""
    uses = raw.select("customer_id", shared).dropna().distinct()
    smallest = uses.groupBy(shared).agg(F.min("customer_id").alias("b"))
    return uses.join(smallest, shared).where("customer_id > b").select(F.col("customer_id").alias("a"), "b")


def smallest_members(links: DataFrame) -> DataFrame:
    """``(a, b)``: each linked node and the smallest node it can reach, for links with a > b.

    Each round hangs a node's larger neighbours on its smallest neighbour, then its smaller ones
    too, until nothing changes; the number of rounds grows with the logarithm of the longest
    chain. Links are checkpointed in each round, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = lowest.select("a", F.col("low").alias("b")).unionByName(smaller).distinct().checkpoint()


def linked_customer_groups(raw: DataFrame) -> DataFrame:
    """``(customer_id, group_id, group_size)`` for every customer id.

    Ids that share a card number or device fingerprint are linked, directly or through others;
    ``group_id`` is the group's smallest id. An id without links is a group of its own.
    """
    links = _star_links(raw, "card_number").unionByName(_star_links(raw, "device_fingerprint"))
    found = smallest_members(links).select(F.col("a").alias("customer_id"), F.col("b").alias("group_id"))
    customers = raw.select("customer_id").dropna().distinct()
    groups = customers.join(found, "customer_id", "left").withColumn("group_id", F.coalesce("group_id", "customer_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
