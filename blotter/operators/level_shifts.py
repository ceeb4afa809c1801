"""Days on which a daily count moves to a lasting new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def divide(counts: np.ndarray, least: int) -> list[int]:
    """First days of all stretches but the first, in the cheapest division into stretches of at least ``least`` days.

    A division costs the squared distance of each count from its stretch's mean, plus 3 v ln(n) for each cut, v being half
    the mean squared difference between neighbours.  Of equally cheap divisions the one with fewer cuts holds, then the
    one with the earlier first differing cut.
    """
    n = len(counts)
    if n < 2 * least:
        return []
    # Whole numbers near zero keep the sums exact; the shift doesn't change any cost.
    x = counts - np.round(counts.mean())
    sums = np.concatenate([[0.0], np.cumsum(x)])
    price = 1.5 * np.mean(np.diff(x) ** 2) * np.log(n)
    equal = 1e-12 * (1 + x @ x)
    # For the days from i on: cost (less the constant sum of squares), number of cuts and the first cut.
    cost, cuts, first = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in [*range(n - least, least - 1, -1), 0]:
        cost[i] = -((sums[n] - sums[i]) ** 2) / (n - i)
        j = np.arange(i + least, n - least + 1)
        if not len(j):
            continue
        divided = cost[j] + price - (sums[j] - sums[i]) ** 2 / (j - i)
        lowest = divided.min()
        if lowest < cost[i] - equal:
            near = j[divided <= lowest + equal]
            cut = near[np.argmin(cuts[near])]
            cost[i], cuts[i], first[i] = divided[cut - j[0]], cuts[cut] + 1, cut
    found, i = [], first[0]
    while i < n:
        found.append(int(i))
        i = first[i]
    return found


def level_shifts(df: DataFrame, kind: str, day: str, first: dt.date, last: dt.date, least: int = 28) -> DataFrame:
    """One row per lasting change in the daily number of rows of each ``kind``: ``shift_day``, ``mean_before``, ``mean_after``.

    Days from ``first`` to ``last`` without rows count 0; rows without kind or day are left out.  Rows are counted before a
    kind's series goes to one task, so that its size is that of the calendar.
    """
    days = (last - first).days + 1

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days)
        counts[series["offset"]] = series["n"]
        starts = [0, *divide(counts, least), days]
        means = [counts[a:b].mean() for a, b in zip(starts, starts[1:])]
        rows = [(series["kind"].iloc[0], first + dt.timedelta(days=s), *m) for s, m in zip(starts[1:], zip(means, means[1:]))]
        return pd.DataFrame(rows, columns=["kind", "shift_day", "mean_before", "mean_after"])

    used = df.where(F.col(kind).isNotNull() & F.col(day).between(F.lit(first), F.lit(last)))
    counts = used.groupBy(F.col(kind).alias("kind"), F.date_diff(day, F.lit(first)).alias("offset")).agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("kind").applyInPandas(shifts, "kind string, shift_day date, mean_before double, mean_after double")
    return found.withColumnRenamed("kind", kind)
