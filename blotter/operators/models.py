"""Learned and forecast outputs: an arrest-probability model and daily count forecasts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codes import flag, trimmed, zero_pad
from blotter.functions.datetimes import try_parse_12h
from blotter.session import shared_root

# Categorical record attributes the arrest model learns from.
ARREST_CATEGORIES = ["Primary_Type", "_iucr", "Description", "Location_Description", "_district", "_domestic"]


def arrest_features(df: DataFrame) -> DataFrame:
    """Model inputs of each record: label, categorical codes and time-of-incident numbers.

    The label is the Arrest flag ('true'/'false' after trimming, any case);
    rows with any other value get a null label.  Arrest and Updated_On are
    never used as inputs.
    """
    ts = try_parse_12h("Date")
    dom = flag("Domestic")
    def level(c: F.Column) -> F.Column:
        # Category levels need a non-empty name; missing or blank values share one.
        return F.when(c.isNull() | (c == ""), F.lit("(none)")).otherwise(c)

    return df.select(
        "ID",
        "Year",
        flag("Arrest").cast("double").alias("label"),
        level(F.col("Primary_Type")).alias("Primary_Type"),
        level(zero_pad("IUCR", 4)).alias("_iucr"),
        level(F.col("Description")).alias("Description"),
        level(trimmed("Location_Description")).alias("Location_Description"),
        level(zero_pad("District", 3)).alias("_district"),
        level(dom.cast("string")).alias("_domestic"),
        F.coalesce(F.hour(ts), F.lit(-1)).cast("double").alias("_hour"),
    )


# Prior weight, in records, pulling a category's arrest rate towards the overall rate.
SMOOTHING = 20.0

ARREST_INPUTS = ARREST_CATEGORIES + ["_hour_s"]


def _logit(p: F.Column) -> F.Column:
    eps = F.lit(1e-4)
    q = F.least(F.greatest(p, eps), F.lit(1.0) - eps)
    return F.log(q / (F.lit(1.0) - q))


def category_rates(train: DataFrame, col: str, prior: float) -> DataFrame:
    """Smoothed training arrest rate per value of ``col`` (one row per distinct value)."""
    g = train.groupBy(col).agg(F.sum("label").alias("_a"), F.count(F.lit(1)).alias("_n"))
    rate = (F.col("_a") + F.lit(SMOOTHING * prior)) / (F.col("_n") + F.lit(SMOOTHING))
    return g.select(col, _logit(rate).alias(f"{col}_rate"))


def encode(rows: DataFrame, rates: dict[str, DataFrame], prior: float) -> DataFrame:
    """Replace each category by the logit of its smoothed training rate (unseen values get the prior)."""
    out = rows
    p = min(max(prior, 1e-4), 1 - 1e-4)
    default = F.lit(math.log(p / (1 - p)))
    for col, table in rates.items():
        out = out.join(table, col, "left").withColumn(f"{col}_rate", F.coalesce(F.col(f"{col}_rate"), default))
    return out


def train_arrest_model(train: DataFrame, max_iter: int = 100, reg: float = 0.0):
    """Fit a logistic regression on smoothed per-category arrest rates (target encoding).

    Each category column becomes one number: the logit of its training
    arrest rate, pulled towards the overall rate for rare values.  The
    encodings are group-by aggregates over the training rows, so they scale
    with the data; the regression then has only a handful of inputs and is
    fitted with Spark ML's distributed optimiser.  Returns (rates, prior, model).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    train = train.withColumn("_hour_s", F.col("_hour").cast("string"))
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    rates = {c: category_rates(train, c, prior) for c in ARREST_INPUTS}
    enc = encode(train, rates, prior)
    feats = VectorAssembler(inputCols=[f"{c}_rate" for c in ARREST_INPUTS], outputCol="features").transform(enc)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    return rates, prior, lr.fit(feats)


def score_arrests(fitted, rows: DataFrame) -> DataFrame:
    """ID, Year and the modelled arrest probability of each row."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rates, prior, model = fitted
    enc = encode(rows.withColumn("_hour_s", F.col("_hour").cast("string")), rates, prior)
    feats = VectorAssembler(inputCols=[f"{c}_rate" for c in ARREST_INPUTS], outputCol="features").transform(enc)
    scored = model.transform(feats)
    return scored.select("ID", "Year", vector_to_array("probability")[1].alias("arrest_prob"))


def arrest_probabilities(current: DataFrame, train_years=(2001, 2019), score_years=(2020, 2022)) -> DataFrame:
    """Train on records of ``train_years`` and score those of ``score_years`` (labelled rows only)."""
    # Stored once: every category's rates, the fit and the scoring read it.
    shared_root(current.sparkSession)
    feats = arrest_features(current).where(F.col("label").isNotNull()).checkpoint()
    train = feats.where(F.col("Year").between(*train_years))
    score = feats.where(F.col("Year").between(*score_years))
    return score_arrests(train_arrest_model(train), score)


def weekday_profile_forecast(dated: DataFrame, group, horizon_days: int = 28, half_life_days: int = 56) -> DataFrame:
    """Daily count forecast per group for the ``horizon_days`` after the table's last recorded day.

    A future day gets the weighted mean of its weekday over the group's whole
    history, days without records included; a day's weight halves with every
    ``half_life_days`` of age.  The records are aggregated once, and the rest
    works on calendar days.
    """
    per = (
        dated.where(F.col("New_Date").isNotNull())
        .groupBy(group.alias("district"), F.col("New_Date").alias("day"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    last = per.select(F.max("day")).scalar()
    weight = F.pow(F.lit(0.5), F.date_diff("_last", "day") / half_life_days)
    weekday = F.dayofweek("day").alias("weekday")
    sums = per.withColumn("_last", last).groupBy("district", weekday).agg(F.sum(F.col("count") * weight).alias("total"))
    history = per.groupBy("district").agg(F.min("day").alias("first")).withColumn("_last", last)
    days = history.select("district", "_last", F.explode(F.sequence("first", "_last")).alias("day"))
    weights = days.groupBy("district", weekday).agg(F.sum(weight).alias("weight"))
    horizon = F.posexplode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias("_at", "day")
    future = history.select("district", horizon).withColumn("weekday", F.dayofweek("day"))

    def same(a: str, b: str) -> F.Column:
        return F.col(f"{a}.district").eqNullSafe(F.col(f"{b}.district")) & (F.col(f"{a}.weekday") == F.col(f"{b}.weekday"))

    joined = future.alias("f").join(sums.alias("s"), same("f", "s"), "left").join(weights.alias("w"), same("f", "w"), "left")
    return joined.select(
        "f.district",
        "f.day",
        (F.col("_at") + 1).alias("horizon"),
        F.coalesce(F.col("total") / F.col("weight"), F.lit(0.0)).alias("forecast"),
    )
