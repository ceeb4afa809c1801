"""Jobs that apply the change feed to stored tables: merge, history, incremental month refresh."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import versions as V
from blotter.operators.dating import with_dates
from blotter.plans.refresh import SummaryOutputs, summary_job
from blotter.schema import DATED_COLUMNS, DATED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from blotter.sinks.writers import overwrite, publish_staged, write_month_partitioned
from blotter.sources.tables import read_dated


def merge_feed_into_table(spark: SparkSession, name: str, feed: DataFrame, root: str) -> DataFrame:
    """Merge ``feed`` into the current table published as ``name`` and publish the result in its place.

    The published table is read, merged, and the new version is written to a
    fresh location before the name is switched, so a failed merge leaves the
    previous table readable.  Since the merge keeps the maximum per ID,
    running it again with the same feed publishes the same rows.  Returns
    the published table.
    """
    merged = V.apply_revisions(spark.table(name).select(*RAW_COLUMNS), feed)
    publish_staged(spark, merged, root, name)
    return spark.table(name)


def build_history(spark: SparkSession, base: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """Store the version history of ``base``, then append the feed's versions to it.

    The first write holds the stored rows' versions; the second closes the
    versions that feed rows follow and appends the new ones, re-sequencing
    only the IDs the feed touches.  Returns the stored history.
    """
    empty_feed = spark.createDataFrame([], feed.schema)
    first = f"{root}/history_v1"
    overwrite(V.history(base, empty_feed), first)
    empty_base = spark.createDataFrame([], RAW_SCHEMA)
    extended = V.extend_history(spark.read.parquet(first), empty_base, feed)
    second = f"{root}/history_v2"
    overwrite(extended, second)
    return spark.read.parquet(second)


def _months(df: DataFrame) -> DataFrame:
    return df.select("Month").distinct()


def incremental_month_refresh(
    spark: SparkSession, current: DataFrame, feed: DataFrame, root: str
) -> DataFrame:
    """Apply the feed to a month-partitioned dated table, rewriting only the months that change.

    1. The dated current table is stored month-partitioned (the starting point).
    2. The feed is merged; the IDs whose winning row comes from the feed are the changed IDs.
    3. The touched months are those holding an old or a new version of a changed ID.
    4. The new contents of the touched months are written to a staging folder,
       then copied over the table with dynamic partition overwrite, which
       replaces exactly those month directories.  A touched month left with
       no rows is overwritten empty through a static partition overwrite.
    5. Both dashboard summaries are recomputed from the refreshed table.

    Returns the refreshed table read back: New_Date, Month, ID, Updated_On,
    Primary_Type, Arrest.
    """
    table = f"{root}/table"
    write_month_partitioned(with_dates(current), table)
    stored = read_dated(spark, table)

    # Stored, as the changed IDs and their new rows are needed several times.
    V.merge_winners(stored.select(*RAW_COLUMNS), feed).where("_key._src = 0").write.parquet(f"{root}/applied")
    applied = spark.read.parquet(f"{root}/applied")
    changed = applied.select("ID")
    upserts = applied.where(~V.is_deleted()).select(*V.row_columns("_key.row"))
    new_rows = with_dates(upserts)
    old_rows = stored.join(changed, "ID", "left_semi")
    touched = _months(old_rows).unionByName(_months(new_rows)).distinct()

    kept = stored.join(changed, "ID", "left_anti").join(touched, stored["Month"].eqNullSafe(touched["Month"]), "left_semi")
    staged = f"{root}/staged_{uuid.uuid4().hex[:12]}"
    write_month_partitioned(kept.unionByName(new_rows.select(*DATED_COLUMNS)), staged)
    # The touched months are read before the table changes; the list is bounded by the calendar.
    touched_months = [r["Month"] for r in touched.collect()]
    rewritten = {r["Month"] for r in _months(read_dated(spark, staged)).collect()}

    (
        read_dated(spark, staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Month")
        .parquet(table)
    )
    _clear_months(spark, table, [m for m in touched_months if m not in rewritten])

    refreshed = read_dated(spark, table)
    summary_job(spark, refreshed, SummaryOutputs(f"{root}/type_counts", f"{root}/daily_counts"))
    return refreshed.select("New_Date", "Month", "ID", "Updated_On", "Primary_Type", "Arrest")


def _clear_months(spark: SparkSession, table: str, months: list) -> None:
    """Overwrite the given month partitions of ``table`` with no rows.

    A static-partition ``INSERT OVERWRITE`` through a temporary external
    table over the same location replaces each month's directory by nothing.
    The list holds touched months only, so it is bounded by the calendar.
    """
    if not months:
        return
    name = f"refresh_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in DATED_SCHEMA.fields if f.name != "Month"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    select = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_cols)
    location = table.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({ddl}, `Month` date) USING parquet PARTITIONED BY (Month) LOCATION '{location}'")
    try:
        for m in months:
            value = "NULL" if m is None else f"DATE'{m.isoformat()}'"
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (Month = {value}) SELECT {select} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
