"""Repair of rare spellings that are one typing error away from a common one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repair_spellings(df: DataFrame, name: str, factor: int = 20) -> DataFrame:
    """One row per distinct non-null ``name``: its ``records`` and the spelling it was meant to be, ``repaired``.

    That is the most frequent name (of equals, the first in code point order) that differs by one character added, left
    out or replaced and has at least ``factor`` times the records; without one, the name itself.  Two names one character
    apart always share a text: one of them, or both with one character left out.  So they meet in a join on these texts,
    and only those that meet are compared.
    """
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(F.count(F.lit(1)).alias("records"))
    place = F.sequence(F.lit(1), F.length("name"))
    shorter = F.transform(place, lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    texts = F.when(F.length("name") > 0, F.array_distinct(F.concat(F.array("name"), shorter))).otherwise(F.array("name"))
    rare = counts.select("name", "records", F.explode(texts).alias("text"))
    common = rare.select(F.col("name").alias("other"), F.col("records").alias("others"), "text")
    met = rare.join(common, "text").where((F.col("others") >= F.col("records") * factor) & (F.levenshtein("name", "other", 1) == 1))
    best = met.groupBy("name").agg(F.min(F.struct(-F.col("others"), "other")).alias("best"))
    repaired = F.coalesce("best.other", "name").alias("repaired")
    return counts.join(best, "name", "left").select(F.col("name").alias(name), "records", repaired)
