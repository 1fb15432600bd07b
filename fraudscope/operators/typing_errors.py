"""Merchants whose names differ by one typing error.

No two names are compared. Names of which one is the other with a character left out, or with two
neighbours swapped, meet in a join of such variants with the names themselves. Names that differ in one
character share what is left when that place is blanked out; each is linked to the smallest of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.operators.linkage import smallest_members
from fraudscope.operators.profile import merchant_spelling_map

MIN_CHARS = 8


def _variants(names: DataFrame, places: int, variant: Column) -> DataFrame:
    """A hash of ``variant`` for each place of each name (``at``, from 1), but for the last ``places``."""
    at = F.explode(F.sequence(F.lit(1), F.length("name") - places)).alias("at")
    return names.select("name", at).select(F.col("name").alias("a"), "at", F.md5(variant).alias("variant"))


def typing_error_links(names: DataFrame) -> DataFrame:
    """``(a, b)`` with a > b: links that join all of ``names`` (name) which are one typing error apart."""
    name, at = F.col("name"), F.col("at")
    before, after = F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name))
    swapped = F.concat(before, F.substring(name, at + 1, F.lit(1)), F.substring(name, at, F.lit(1)), F.substring(name, at + 2, F.length(name)))
    blanked = _variants(names, 0, F.concat(before, after))
    smallest = blanked.groupBy("at", "variant").agg(F.min("a").alias("b"), F.count("*").alias("names")).where("names > 1")
    replaced = blanked.join(smallest, ["at", "variant"]).select("a", "b")
    whole = names.select(F.col("name").alias("b"), F.md5("name").alias("variant"))
    others = blanked.unionByName(_variants(names, 1, swapped)).join(whole, "variant").select("a", "b")
    links = replaced.unionByName(others).where("a <> b")
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def merchant_typing_errors(raw: DataFrame) -> DataFrame:
    """``(common_merchant, likely_merchant, group_size, row_count)`` for every merchant of the spelling map.

    Names of at least eight characters are linked if one typing error turns one into the other: a character
    inserted, left out or replaced, or two neighbours swapped. Upper case and outer spaces make no
    difference. Linked merchants, also through others, form a group; its most frequent member is the likely
    one, ties going to the smallest text.
    """
    merchants = merchant_spelling_map(raw).groupBy("common_merchant").agg(F.sum("row_count").alias("row_count"))
    merchants = merchants.withColumn("name", F.lower(F.trim("common_merchant")))
    links = typing_error_links(merchants.where(F.length("name") >= MIN_CHARS).select("name"))
    groups = smallest_members(links).select(F.col("a").alias("name"), F.col("b").alias("first"))
    grouped = merchants.join(groups, "name", "left").withColumn("first", F.coalesce("first", "name"))
    likely = F.min_by("common_merchant", F.struct(-F.col("row_count"), "common_merchant"))
    sizes = grouped.groupBy("first").agg(likely.alias("likely_merchant"), F.count("*").alias("group_size"))
    return grouped.join(sizes, "first").select("common_merchant", "likely_merchant", "group_size", "row_count")
