"""Incidents that soon follow another one at the same place: the one before, and ordered patterns of offense types."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.datetimes import clock_seconds
from blotter.session import shared_root

PATTERN_SECONDS = 30 * 24 * 3600


def with_previous_of_a_day(df: DataFrame, group: str, time: str, key: str) -> DataFrame:
    """``df`` with ``prev_time`` and ``prev_key`` of the row before in the group, by ``time`` then ``key``.

    Only rows of the same and of the previous calendar day are looked at, which finds every predecessor that is at most
    24 hours older.  So a busy group is spread over its days: a day's last row is handed on to the next day.
    """
    names = {group: "g", time: "t", key: "k"}
    rows = df.select(*[F.col(c).alias(n) for c, n in names.items()], F.col(time).cast("date").alias("day"), F.lit(False).alias("handed_on"))
    last = rows.groupBy("g", "day").agg(F.max(F.struct("t", "k")).alias("last"))
    handed_on = last.select("g", "last.t", "last.k", F.date_add("day", 1).alias("day"), F.lit(True).alias("handed_on"))
    order = Window.partitionBy("g", "day").orderBy("t", "k")
    lagged = rows.unionByName(handed_on).select("*", F.lag("t").over(order).alias("prev_time"), F.lag("k").over(order).alias("prev_key"))
    return lagged.where("not handed_on").select(*[F.col(n).alias(c) for c, n in names.items()], "prev_time", "prev_key")


def _patterns_of(times: np.ndarray, kinds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which ordered pairs [second, first] and triples [third, second, first] of kinds 0 to ``size`` - 1 occur; ``times`` ascend."""
    pairs, triples = np.zeros((size, size), bool), np.zeros((size, size, size), bool)
    # Latest start of each single kind and of each pair met so far.
    single, pair = np.full(size, -np.inf), np.full((size, size), -np.inf)
    starts = np.flatnonzero(np.r_[True, times[1:] != times[:-1]])
    for low, high in zip(starts, np.r_[starts[1:], len(times)]):
        at, together = times[low], kinds[low] if high == low + 1 else np.unique(kinds[low:high])
        triples[together] |= pair >= at - PATTERN_SECONDS
        pairs[together] |= single >= at - PATTERN_SECONDS
        pair[together] = single
        single[together] = at
    return pairs, triples


def _patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ordered patterns of (block, slice) groups, whose rows arrive together and in order of time.

    Patterns of whole blocks are counted here and come without a block; those of cut blocks come for each slice.
    """
    ids, names = {}, []
    whole, waiting = (np.empty(0, np.int64), np.empty(0, np.int64)), []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        codes = np.concatenate([whole[0], *waiting])
        weights = np.concatenate([whole[1], np.ones(len(codes) - len(whole[0]), np.int64)])
        distinct, at = np.unique(codes, return_inverse=True)
        sums = np.zeros(len(distinct), np.int64)
        np.add.at(sums, at, weights)
        return distinct, sums

    def listed(codes: np.ndarray, blocks: np.ndarray | int, block: str | None) -> pd.DataFrame:
        parts = [(codes >> shift) & 0xFFFFF for shift in (40, 20, 0)]
        patterns = [[names[i - 1] for i in p if i] for p in zip(*(x.tolist() for x in parts))]
        return pd.DataFrame({"block": block, "pattern": patterns, "blocks": blocks}).astype({"block": object})

    rows = chain.from_iterable(zip(b["block"], b["slice"], b["slices"], b["at"], b["kind"]) for b in batches)
    for (block, _, slices), events in groupby(rows, key=itemgetter(0, 1, 2)):
        times, kinds = zip(*((e[3], e[4]) for e in events))
        here = {kind: i for i, kind in enumerate(dict.fromkeys(kinds))}
        for kind in here:
            if kind not in ids:
                names.append(kind)
                ids[kind] = len(names)
        pairs, triples = _patterns_of(np.array(times), np.array([here[k] for k in kinds]), len(here))
        code = np.array([ids[kind] for kind in here], np.int64)
        (second, first), (c, b, a) = np.nonzero(pairs), np.nonzero(triples)
        found = np.concatenate([(code[first] << 20) | code[second], (code[a] << 40) | (code[b] << 20) | code[c]])
        if slices > 1:
            yield listed(found, 1, block)
            continue
        waiting.append(found)
        if sum(map(len, waiting)) > 4_000_000:
            whole, waiting = merged(), []
    codes, counts = merged()
    for i in range(0, len(codes), 10_000):
        yield listed(codes[i : i + 10_000], counts[i : i + 10_000], None)


def frequent_patterns(events: DataFrame, least_blocks: int = 2, one_in: int = 1000, slice_events: int = 50_000) -> DataFrame:
    """Lists of two or three types that follow one another within 30 days on many blocks: ``pattern`` and ``blocks``.

    ``events`` has ``block``, ``at`` (zoneless time) and ``kind``; rows with a null are left out.  Times within a pattern
    strictly increase, and a block counts once for each pattern.  Patterns are kept from ``least_blocks`` blocks and from
    one in ``one_in`` of all blocks.  A block with more than ``slice_events`` events is cut into slices of whole parts of
    30 days; each slice is searched together with the part after it, so no pattern is cut apart.
    """
    shared_root(events.sparkSession)
    part = F.floor(F.col("at") / PATTERN_SECONDS)
    timed = events.select("block", clock_seconds(F.col("at")).alias("at"), "kind").checkpoint()
    timed = timed.where("block is not null and at is not null and kind is not null")
    wanted = F.ceil(F.count(F.lit(1)) / slice_events)
    blocks = timed.groupBy("block").agg(F.min(part).alias("first"), F.ceil((F.max(part) - F.min(part) + 1) / wanted).alias("parts"), wanted.alias("slices"))
    within = F.floor((part - F.col("first")) / F.col("parts")), F.floor(F.greatest(part - F.col("first") - 1, F.lit(0)) / F.col("parts"))
    cut = timed.join(blocks, "block").select("block", "at", "kind", "slices", F.explode(F.array_distinct(F.array(*within))).alias("slice"))
    in_order = cut.repartition("block", "slice").sortWithinPartitions("block", "slice", "at")
    found = in_order.mapInPandas(_patterns, "block string, pattern array<string>, blocks bigint")
    once = found.groupBy("block", "pattern").agg(F.sum("blocks").alias("n"))
    counts = once.groupBy("pattern").agg(F.sum(F.when(F.col("block").isNull(), F.col("n")).otherwise(1)).alias("blocks"))
    every = blocks.select(F.count(F.lit(1))).scalar()
    return counts.where((F.col("blocks") >= least_blocks) & (F.col("blocks") * one_in >= every))
