"""Alerts for places where incidents pile up, raised while the incidents stream in."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from blotter.functions.datetimes import clock_seconds

EVENT_SCHEMA = "block string, id long, at timestamp_ntz"
_SPAN = 7 * 24 * 3600
_ALERT = "block string, alert_id long, alert_seconds long, first_id long"
# An event as late as this still counts; state is kept that much longer.
_DELAY = "1 day"


class _ThirdWithinAWeek(StatefulProcessor):
    """Keeps the last two events of a block since its last alert, until they are too old to matter."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last_two", "first_at long, first_id long, last_at long, last_id long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        known = self.last.exists()
        stored = self.last.get() if known else (None,) * 4
        # Events of one batch come in any order.
        events = pd.concat(rows).sort_values(["seconds", "id"])
        two = [(at, event) for at, event in (stored[:2], stored[2:]) if at is not None]
        alerts = []
        for at, event in zip(events["seconds"].tolist(), events["id"].tolist()):
            if len(two) == 2 and at - two[0][0] <= _SPAN:
                alerts.append((key[0], event, at, two[0][1]))
                two = []
            else:
                two = [*two[-1:], (at, event)]
        # Only a block with stored events has a timer.
        for timer in list(self.handle.listTimers()) if known else ():
            self.handle.deleteTimer(timer)
        if two:
            self.last.update((*((None, None) if len(two) == 1 else two[0]), *two[-1]))
            self.handle.registerTimer((two[-1][0] + _SPAN + 1) * 1000)
        elif known:
            self.last.clear()
        yield pd.DataFrame(alerts, columns=["block", "alert_id", "alert_seconds", "first_id"])

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.last.clear()
        return iter(())

    def close(self) -> None:
        pass


def raise_alerts(spark: SparkSession, events: str, folder: str) -> DataFrame:
    """Work off the Parquet files that are new in ``events`` and return all alerts raised so far.

    Events have ``block``, ``id`` and ``at``, none of them null.  A block's third event within 168 hours raises an alert,
    and its count starts anew.  Call this for every delivery: progress, state and alerts are kept in ``folder``, so a
    run that broke off is simply repeated and no alert is lost or raised twice.  A delivery may hold its events in any
    order, but none that is older than those of the deliveries before.  One task takes all events that a delivery has of
    a block, since each alert depends on the one before; the size of the deliveries bounds it.
    """
    # Timers need this state store; other streams of the session keep their own setting.
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # The first call fixes the number of parts of the state: one for each core, as each part costs a start on every call.
    own.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    # What is too old is forgotten with the next delivery, which spares each call a second round over the state.
    own.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    seconds = clock_seconds(F.col("at"))
    timed = own.readStream.schema(EVENT_SCHEMA).parquet(f"{events}/*").select(
        "block", "id", seconds.alias("seconds"), F.timestamp_seconds(seconds).alias("instant")
    )
    alerts = timed.withWatermark("instant", _DELAY).groupBy("block").transformWithStateInPandas(
        statefulProcessor=_ThirdWithinAWeek(), outputStructType=_ALERT, outputMode="Append", timeMode="EventTime"
    )
    query = alerts.writeStream.option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start(f"{folder}/alerts")
    query.awaitTermination()
    raised = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("alert_seconds"))
    return spark.read.schema(_ALERT).parquet(f"{folder}/alerts").select("block", "alert_id", raised.alias("alert_at"), "first_id")
