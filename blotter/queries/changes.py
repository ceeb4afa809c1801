"""Queries over the change feed: merging it, auditing it and keeping version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.datetimes import hours_between, rank_time_12h
from blotter.functions.unicode import with_canonical_type
from blotter.operators import versions as V
from blotter.plans import changes as plans
from blotter.queries import duck
from blotter.queries.sources import current, incidents, revisions
from blotter.schema import RAW_COLUMNS
from blotter.session import run_folder
from blotter.sinks.writers import publish_staged

_RAW = ", ".join(RAW_COLUMNS)


def apply_revisions_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current table after merging the feed, stored in place of the previous version."""
    folder = run_folder(spark, "merge")
    name = "current_incidents_" + folder.rsplit("-", 1)[-1]
    publish_staged(spark, current(spark, root), folder, name)
    return plans.merge_feed_into_table(spark, name, revisions(spark, root), folder)


# Candidates per ID (stored current row and feed rows) ranked by the merge order.
MERGE_RANKED_CTE = f"""
cur AS ({duck.CURRENT_RECORDS}),
cand AS (
  SELECT 1 AS src, CAST(NULL AS TIMESTAMP) AS received_at, 'upsert' AS change_kind, {_RAW} FROM cur
  UNION ALL
  SELECT 0, received_at, change_kind, {_RAW} FROM incident_revisions
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY {duck.parsed('Updated_On')} DESC NULLS LAST, src DESC,
    received_at DESC NULLS LAST, CASE WHEN change_kind = 'delete' THEN 1 ELSE 0 END DESC,
    {', '.join(f'CAST({c} AS VARCHAR) DESC NULLS LAST' for c in RAW_COLUMNS)}) AS rn
  FROM cand
)
"""

# Winner per ID among the stored row and the feed, then drop applied deletes.
APPLY_REVISIONS_SQL = f"""
WITH {MERGE_RANKED_CTE}
SELECT {_RAW} FROM ranked WHERE rn = 1 AND NOT (src = 0 AND change_kind = 'delete')
"""


def deleted_record_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records the feed removes: what they were and the delete that removed them."""
    return V.deleted_by_feed(current(spark, root), revisions(spark, root))


DELETED_RECORD_AUDIT_SQL = f"""
WITH {MERGE_RANKED_CTE}
SELECT r.ID, c.Case_Number, c.Primary_Type, r.Updated_On AS deleted_update, r.received_at
FROM ranked r JOIN cur c USING (ID) WHERE r.rn = 1 AND r.src = 0 AND r.change_kind = 'delete'
"""


def stale_revision_report(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows not newer than the stored version, which the merge ignores."""
    return V.stale_revisions(current(spark, root), revisions(spark, root))


STALE_REVISION_REPORT_SQL = f"""
WITH cur AS ({duck.CURRENT_RECORDS})
SELECT f.ID, f.change_kind, f.Updated_On AS revision_updated, c.Updated_On AS current_updated, f.received_at
FROM incident_revisions f JOIN cur c USING (ID)
WHERE NOT coalesce({duck.parsed('f.Updated_On')} > {duck.parsed('c.Updated_On')},
                   {duck.parsed('f.Updated_On')} IS NOT NULL AND {duck.parsed('c.Updated_On')} IS NULL)
"""


def dedupe_redelivered_revisions(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct revision with its first arrival and number of deliveries."""
    feed = revisions(spark, root)
    g = feed.groupBy("change_kind", *RAW_COLUMNS).agg(
        F.min("received_at").alias("first_received"), F.count(F.lit(1)).alias("deliveries")
    )
    return g.select("ID", "Updated_On", "change_kind", "first_received", "deliveries")


DEDUPE_REDELIVERED_REVISIONS_SQL = f"""
SELECT ID, Updated_On, change_kind, min(received_at) AS first_received, count(*) AS deliveries
FROM incident_revisions GROUP BY change_kind, {_RAW}
"""


def late_revision_report(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that arrived more than a day after their update time, with the delay in hours."""
    feed = revisions(spark, root)
    delay = hours_between(F.col("received_at"), rank_time_12h("Updated_On"))
    return feed.select("ID", "change_kind", "Updated_On", "received_at", delay.alias("delay_hours")).where(
        F.col("delay_hours") > 24
    )


LATE_REVISION_REPORT_SQL = f"""
SELECT * FROM (
  SELECT ID, change_kind, Updated_On, received_at,
    epoch_us(received_at - {duck.parsed('Updated_On')}) / 3600000000.0 AS delay_hours
  FROM incident_revisions) WHERE delay_hours > 24
"""


def incident_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every record with its validity interval, stored as a history table."""
    folder = run_folder(spark, "history")
    return plans.build_history(spark, incidents(spark, root), revisions(spark, root), folder)


# Versions per ID and parsed update time: stored rows first, then later arrival, delete, greater text.
VERSIONS_CTE = f"""
cand AS (
  SELECT 1 AS src, CAST(NULL AS TIMESTAMP) AS received_at, 'upsert' AS change_kind, {_RAW} FROM incident_records
  UNION ALL
  SELECT 0, received_at, change_kind, {_RAW} FROM incident_revisions
),
p AS (SELECT *, {duck.parsed('Updated_On')} AS valid_from FROM cand),
v AS (
  SELECT *, row_number() OVER (PARTITION BY ID, valid_from ORDER BY src DESC, received_at DESC NULLS LAST,
    CASE WHEN change_kind = 'delete' THEN 1 ELSE 0 END DESC,
    {', '.join(f'CAST({c} AS VARCHAR) DESC NULLS LAST' for c in RAW_COLUMNS)}) AS rn
  FROM p WHERE valid_from IS NOT NULL
),
versions AS (SELECT *, (src = 0 AND change_kind = 'delete') AS is_deleted FROM v WHERE rn = 1)
"""

INCIDENT_HISTORY_VERSIONS_SQL = f"""
WITH {VERSIONS_CTE}
SELECT ID, valid_from, lead(valid_from) OVER (PARTITION BY ID ORDER BY valid_from) AS valid_to,
  lead(valid_from) OVER (PARTITION BY ID ORDER BY valid_from) IS NULL AS is_current,
  is_deleted, Primary_Type, Arrest, IUCR
FROM versions
"""


RECLASSIFIED_RECORDS_SQL = f"""
WITH {VERSIONS_CTE},
c AS (SELECT ID, valid_from, {duck.canonical_label('Primary_Type')} AS cat FROM versions WHERE NOT is_deleted)
SELECT ID, arg_min(cat, valid_from) FILTER (WHERE cat IS NOT NULL) AS first_type,
  arg_max(cat, valid_from) FILTER (WHERE cat IS NOT NULL) AS last_type,
  count(DISTINCT cat) AS categories, count(*) AS versions
FROM c GROUP BY ID HAVING count(DISTINCT cat) >= 2
"""


def reclassified_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose canonical offense category changed between versions."""
    hist = V.versions_of(incidents(spark, root), revisions(spark, root)).where(~F.col("is_deleted"))
    hist = with_canonical_type(hist).withColumnRenamed("canonical_type", "_cat")
    cat = F.col("_cat")
    g = hist.groupBy("ID").agg(
        F.min_by(cat, F.when(cat.isNotNull(), F.col("valid_from"))).alias("first_type"),
        F.max_by(cat, F.when(cat.isNotNull(), F.col("valid_from"))).alias("last_type"),
        F.countDistinct(cat).alias("categories"),
        F.count(F.lit(1)).alias("versions"),
    )
    return g.where(F.col("categories") >= 2)


INCREMENTAL_MONTH_REFRESH_SQL = f"""
SELECT {duck.day()} AS New_Date, {duck.month()} AS Month, ID, Updated_On, Primary_Type, Arrest
FROM ({APPLY_REVISIONS_SQL})
"""


def incremental_month_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The month-partitioned table after merging the feed, rewriting only the months that changed."""
    folder = run_folder(spark, "incremental")
    return plans.incremental_month_refresh(spark, current(spark, root), revisions(spark, root), folder)


def refresh_change_report(spark: SparkSession, root: str) -> DataFrame:
    """What the feed's merge changes in the current table, column by column."""
    path = f"{run_folder(spark, 'before')}/current"
    current(spark, root).write.parquet(path)
    before = spark.read.parquet(path)
    return V.change_report(before, V.apply_revisions(before, revisions(spark, root)))


REFRESH_CHANGE_REPORT_SQL = f"""
WITH old AS ({duck.CURRENT_RECORDS}), new AS ({APPLY_REVISIONS_SQL})
SELECT 'ID' AS column_name, count(*) FILTER (WHERE o.ID = n.ID) AS same, 0 AS changed,
  count(*) FILTER (WHERE o.ID IS NULL) AS filled, count(*) FILTER (WHERE n.ID IS NULL) AS cleared
FROM old o FULL JOIN new n ON o.ID = n.ID
""" + "".join(
    f"""UNION ALL SELECT '{c}', count(*) FILTER (WHERE o.{c} IS NOT DISTINCT FROM n.{c}), count(*) FILTER (WHERE o.{c} <> n.{c}),
  count(*) FILTER (WHERE o.{c} IS NULL AND n.{c} IS NOT NULL), count(*) FILTER (WHERE o.{c} IS NOT NULL AND n.{c} IS NULL)
FROM old o JOIN new n ON o.ID = n.ID
"""
    for c in RAW_COLUMNS[1:]
)


def monthly_counts_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Records and arrests per incident month as the table stood at each later month end."""
    versions = V.versions_of(incidents(spark, root), revisions(spark, root), ("Date", "Arrest"))
    return V.counts_as_known(versions)


MONTHLY_COUNTS_AS_KNOWN_SQL = f"""
WITH {VERSIONS_CTE},
spans AS (SELECT *, lead(valid_from) OVER (PARTITION BY ID ORDER BY valid_from) AS valid_to FROM versions),
ends AS (SELECT DISTINCT date_trunc('month', valid_from) + INTERVAL 1 MONTH AS following FROM versions)
SELECT CAST(following - INTERVAL 1 DAY AS DATE) AS as_of, {duck.month()} AS Month, count(*) AS records,
  count(*) FILTER (WHERE {duck.flag('Arrest')}) AS arrests
FROM ends JOIN spans ON valid_from < following AND (valid_to IS NULL OR valid_to >= following)
WHERE NOT is_deleted AND {duck.parsed('Date')} IS NOT NULL GROUP BY 1, 2
"""
