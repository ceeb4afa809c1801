"""Alerts raised over several deliveries, against one pass over all events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from blotter.streaming.alerts import EVENT_SCHEMA, raise_alerts


def test_third_incident_within_a_week_raises_one_alert(spark, scratch):
    rng, start = random.Random(11), dt.datetime(2020, 3, 1)
    events = [(rng.choice("aaabbcd"), i, start + dt.timedelta(hours=12 * rng.randrange(160))) for i in range(90)]
    # Exactly 168 hours, and one second more.
    events += [("edge", 100 + i, start + dt.timedelta(hours=84 * i)) for i in range(3)]
    events += [("late", 200 + i, start + dt.timedelta(hours=84 * i, seconds=i // 2)) for i in range(3)]
    events.sort(key=lambda e: (e[2], e[1]))
    due, since = set(), defaultdict(list)
    for block, event, at in events:
        since[block].append((event, at))
        if len(since[block]) >= 3 and at - since[block][-3][1] <= dt.timedelta(hours=168):
            due.add((block, event, at, since[block][-3][0]))
            since[block] = []
    for i in range(3):
        # Every call starts a new stream from the saved progress.
        spark.createDataFrame(events[32 * i : 32 * (i + 1)], EVENT_SCHEMA).repartition(2).write.parquet(f"{scratch}/events/{i}")
        found = raise_alerts(spark, f"{scratch}/events", f"{scratch}/state")
    assert sorted(map(tuple, found.collect())) == sorted(due)
    assert ("edge", 102, start + dt.timedelta(hours=168), 100) in due and not any(b == "late" for b, *_ in due)
    assert raise_alerts(spark, f"{scratch}/events", f"{scratch}/state").count() == len(due)
