"""Document fingerprints: bottom-k sketches of word shingles, built from DataFrame functions only.

A sketch is the ``k`` smallest hashes of a text's distinct shingles, ascending.
Sketches of parts merge into that of the whole, and two sketches estimate how
alike two texts are, how much of one lies in the other, and how many distinct
shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
SLICES = 256
_BLANKS = " \t\n\x0b\f\r"
_HASHES = float(1 << 32)


def sketch(text: Column, k: int = SKETCH_SIZE, size: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text as an array of 32-bit hashes.

    A text with fewer than ``size`` words is one shingle; a null or blank text has an empty sketch.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_BLANKS))
    words = F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - size)
        return F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(w, i + j) for j in range(size)]), 32))

    # A one-element transform names the hashed words, so that they are computed once.
    found = F.get(
        F.transform(
            F.array(words),
            lambda w: F.when(F.size(w) >= size, shingles(w)).otherwise(F.array(F.shiftrightunsigned(F.xxhash64(F.lit(0), w), 32))),
        ),
        F.lit(0),
    )
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(_least(F.array_distinct(found), k))


def _least(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return _least(F.array_union(a, b), k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 if both have none."""
    both = merge(a, b, k)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact for sketches that are not full."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * _HASHES / (F.element_at(a, -1) + 1))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def fingerprint(a: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def next_ids(ids: DataFrame, slices: int = SLICES) -> DataFrame:
    """``ids`` (distinct, column ``doc_id``) with ``next_id``: the next larger one, and the smallest after the largest.

    The ids are cut at approximate quantiles, so that no task orders all of them; only the cuts and
    the smallest id of each slice reach the driver.
    """
    shares = F.array(*[F.lit(i / slices) for i in range(1, slices)])
    cuts = sorted({*(ids.agg(F.percentile_approx("doc_id", shares, 10 * slices)).first()[0] or [])})
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts]).cast("array<bigint>")
    sliced = ids.withColumn("slice", F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))))
    firsts = [r["first"] for r in sliced.groupBy("slice").agg(F.min("doc_id").alias("first")).orderBy("slice").collect()]
    following = F.array(*[F.lit(f).cast("long") for f in firsts]).cast("array<bigint>")
    after = F.get(F.filter(following, lambda f: f > F.col("doc_id")), F.lit(0))
    lead = F.lead("doc_id").over(Window.partitionBy("slice").orderBy("doc_id"))
    return sliced.withColumn("next_id", F.coalesce(lead, after, F.get(following, F.lit(0)))).drop("slice")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose second half is the beginning of the next document.

    Shows how likeness falls with an edit and between unrelated neighbours.
    For a repeated id, one of its rows stands for the next document.  A row
    without an id has no next document and counts as followed by an empty one.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    known = docs.where("doc_id is not null")
    needs = known.groupBy("doc_id").agg(F.max(half).alias("need"))
    asked = next_ids(needs.select("doc_id")).join(needs, "doc_id").withColumnRenamed("doc_id", "asker")
    heads = (
        known.join(asked, F.col("doc_id") == F.col("next_id"))
        .select(F.col("asker").alias("doc_id"), F.substring("text", F.lit(1), F.col("need")).alias("head"), sketch(F.col("text")).alias("next_sketch"))
        .dropDuplicates(["doc_id"])
    )
    # Every id has a next one, so both joins are inner ones over the same rows and share one shuffle of the texts.
    alone = docs.where("doc_id is null").select("*", F.lit("").alias("head"), F.array().cast("array<bigint>").alias("next_sketch"))
    n = F.char_length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("head", F.lit(1), half))
    texts = known.join(heads, "doc_id").union(alone).select(
        "doc_id", n.cast("long").alias("n_chars"), sketch(F.col("text")).alias("own"), edited.alias("edited"), "next_sketch"
    )
    drawn = texts.withColumn("edited_own", sketch(F.col("edited")))
    return drawn.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited_own")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("edited_own")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next_sketch")).alias("near_next"),
    )
