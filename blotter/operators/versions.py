"""Record versions: exact repeats, current versions, change-feed merges and version history.

Picking "the best row per ID" is written as the maximum of one struct: the
ordering fields first, then the 22 columns as text.  The struct is both the
sort key and the row, so each row travels through the shuffle once, and the
maximum has a map-side partial step, so an ID with very many rows is reduced
in every task before it.  Structs compare field by field with null lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.codes import flag
from blotter.functions.datetimes import day_of, month_of, rank_time_12h, try_parse_12h
from blotter.schema import RAW_COLUMNS, RAW_FIELDS
from blotter.session import shared_root


# IDs that may be sent to every task.
SENT_IDS = 4_000_000


def _texts() -> F.Column:
    """The row as a struct of its texts."""
    return F.struct(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def row_columns(texts: str) -> list[F.Column]:
    """The 22 columns with their own types, from the struct of texts named ``texts``."""
    return [F.col(f"{texts}.{c}").cast(t).alias(c) for c, t in RAW_FIELDS]


def dedupe_exact(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct full row (nulls equal, text exact) with the number of identical copies."""
    return df.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias(name))


def latest_per_id(df: DataFrame, versions: str | None = "versions") -> DataFrame:
    """The current version of each record: greatest parsed ``Updated_On``, then greatest row as text.

    A null or unparseable ``Updated_On`` ranks below every parsed one; exact
    repeats tie and collapse to one row.  ``versions`` counts the input rows
    of the ID (left out when ``versions`` is None).
    """
    best = F.max(F.struct(rank_time_12h("Updated_On").alias("_t"), _texts().alias("row"))).alias("_best")
    counted = [F.count(F.lit(1)).alias(versions)] if versions else []
    return df.groupBy("ID").agg(best, *counted).select(*row_columns("_best.row"), *([versions] if versions else []))


def current_records(df: DataFrame) -> DataFrame:
    """The rows of :func:`latest_per_id` without a count, shuffling only IDs and the rows of repeated ones.

    A record that comes once is its own current version and stays where it is read.  If more than ``SENT_IDS`` IDs are
    repeated, they aren't sent to every task, and all rows are shuffled.
    """
    shared_root(df.sparkSession)
    repeated = df.groupBy("ID").count().where("count > 1").select(F.col("ID").alias("_repeated")).checkpoint()
    if repeated.count() > SENT_IDS:
        return latest_per_id(df, versions=None)
    among = F.col("ID").eqNullSafe(F.col("_repeated"))
    once, several = (df.join(F.broadcast(repeated), among, how) for how in ("left_anti", "left_semi"))
    return once.select(*[F.col(c).cast(t).alias(c) for c, t in RAW_FIELDS]).unionByName(latest_per_id(several, versions=None))


def _merge_key(src_rank: int) -> F.Column:
    """Ordering of a merge candidate, with its row as the last field.

    Parsed ``Updated_On`` first; on equal times the stored row (``src_rank``
    1) beats any revision (0), so a revision applies only when strictly newer.
    Among revisions: later ``received_at``, then a delete before an upsert,
    then the greater row as text.
    """
    return F.struct(
        rank_time_12h("Updated_On").alias("_t"),
        F.lit(src_rank).alias("_src"),
        F.col("received_at").alias("_rcv"),
        F.when(F.col("change_kind") == "delete", 1).otherwise(0).alias("_del"),
        _texts().alias("row"),
    )


def stored_candidates(current: DataFrame) -> DataFrame:
    """Stored rows as (ID, merge key)."""
    arrived = current.withColumns({"received_at": F.lit(None).cast("timestamp_ntz"), "change_kind": F.lit("upsert")})
    return arrived.select("ID", _merge_key(1).alias("_key"))


def feed_candidates(feed: DataFrame) -> DataFrame:
    """Feed rows as (ID, merge key)."""
    return feed.select("ID", _merge_key(0).alias("_key"))


def greatest_per_id(candidates: DataFrame) -> DataFrame:
    """The winning candidate of every ID."""
    return candidates.groupBy("ID").agg(F.max("_key").alias("_key"))


def is_deleted(key: str = "_key") -> F.Column:
    """Whether the candidate is a delete of the feed."""
    return F.col(f"{key}._del") == 1


def merge_winners(current: DataFrame, feed: DataFrame) -> DataFrame:
    """The winning candidate of every ID that the feed names; other stored rows aren't touched."""
    stored = current.join(feed.select("ID").distinct(), "ID", "left_semi")
    return greatest_per_id(stored_candidates(stored).unionByName(feed_candidates(feed)))


def apply_revisions(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the change feed into the current table (one row per ID).

    A newer revision replaces its record, a newer delete removes it, a
    revision of an unknown ID is inserted, and revisions that are not newer
    than the stored row are ignored.  The result is the same for any order
    or repetition of the feed rows, since the winner is a maximum.  Records
    that the feed does not name pass through as they are.
    """
    others = current.join(feed.select("ID").distinct(), "ID", "left_anti").select(*RAW_COLUMNS)
    return others.unionByName(merge_winners(current, feed).where(~is_deleted()).select(*row_columns("_key.row")))


def deleted_by_feed(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Records present before the merge and removed by it, with the delete that removed them."""
    gone = merge_winners(current, feed).where(is_deleted())
    return current.select("ID", "Case_Number", "Primary_Type").join(gone, "ID").select(
        "ID",
        "Case_Number",
        "Primary_Type",
        F.col("_key.row.Updated_On").alias("deleted_update"),
        F.col("_key._rcv").alias("received_at"),
    )


def stale_revisions(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows whose ID is stored and whose update time is not newer than the stored one."""
    cur = current.select("ID", F.col("Updated_On").alias("current_updated"))
    joined = feed.join(cur, "ID")
    t_new = rank_time_12h("Updated_On")
    t_cur = rank_time_12h("current_updated")
    newer = t_new.isNotNull() & (t_cur.isNull() | (t_new > t_cur))
    return joined.where(~newer).select(
        "ID",
        "change_kind",
        F.col("Updated_On").alias("revision_updated"),
        "current_updated",
        "received_at",
    )


def versions_of(base: DataFrame, feed: DataFrame, columns: tuple[str, ...] = ("Primary_Type", "Arrest", "IUCR")) -> DataFrame:
    """One version per ID and parsed ``Updated_On`` from stored rows and feed rows.

    Rows whose ``Updated_On`` does not parse are left out.  When several rows
    share an ID and time, a stored row beats a revision, then the later
    arrival, then a delete, then the greater row as text.  Columns: ID,
    valid_from, is_deleted and the text ``columns`` of the chosen row.
    """
    candidates = stored_candidates(base).unionByName(feed_candidates(feed)).where("_key._t is not null")
    best = candidates.groupBy("ID", F.col("_key._t").alias("valid_from")).agg(F.max("_key").alias("_key"))
    return best.select("ID", "valid_from", is_deleted().alias("is_deleted"), *[F.col(f"_key.row.{c}") for c in columns])


def standing_at_month_ends(versions: DataFrame) -> DataFrame:
    """The versions that stood at the end of some month, with the months they stood in.

    ``first_month`` is the month a version began in, ``next_month`` that in
    which the ID's next version replaced it (null for the last).  Only the
    last version an ID got in a month can stand at its end; the others go
    first, which leaves an ID at most one row a month for the window.
    """
    month = F.trunc(F.col("valid_from").cast("date"), "month")
    rest = F.struct("valid_from", *[c for c in versions.columns if c not in ("ID", "valid_from")])
    last = versions.groupBy("ID", month.alias("first_month")).agg(F.max(rest).alias("_last"))
    following = F.lead("first_month").over(Window.partitionBy("ID").orderBy("first_month"))
    return last.select("ID", "first_month", following.alias("next_month"), "_last.*")


def with_validity(versions: DataFrame) -> DataFrame:
    """Close each version at the start of the ID's next one; the last version is current."""
    following = F.lead("valid_from").over(Window.partitionBy("ID").orderBy("valid_from"))
    closed = versions.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull())
    return closed.select("ID", "valid_from", "valid_to", "is_current", "is_deleted", "Primary_Type", "Arrest", "IUCR")


def history(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of every record with its validity interval."""
    return with_validity(versions_of(base, feed))


def extend_history(stored: DataFrame, base_new: DataFrame, feed: DataFrame) -> DataFrame:
    """Append the versions of newly arrived rows to a stored history and close the versions they follow.

    Only IDs that received new rows are re-sequenced; every other ID's
    versions are passed through unchanged.  New versions never displace a
    stored version of the same time (the stored one came first).
    """
    fresh = versions_of(base_new, feed)
    touched = fresh.select("ID").distinct()
    old_touched = stored.join(touched, "ID", "left_semi").drop("valid_to", "is_current")
    new_only = fresh.join(old_touched.select("ID", "valid_from"), ["ID", "valid_from"], "left_anti")
    resequenced = with_validity(old_touched.unionByName(new_only))
    untouched = stored.join(touched, "ID", "left_anti")
    return untouched.unionByName(resequenced)


def counts_as_known(versions: DataFrame) -> DataFrame:
    """Records and arrests per incident month as they stood at the end of each month that brought versions.

    ``versions`` has ``Date``, ``Arrest`` and ``is_deleted``.  Versions are
    counted per month of the incident and months they stood in; what follows
    works on that table, whose size the calendar bounds.
    """
    standing = standing_at_month_ends(versions)
    month = F.when(~F.col("is_deleted"), month_of(day_of(try_parse_12h("Date"))))
    shared_root(versions.sparkSession)
    spans = standing.groupBy(month.alias("Month"), "first_month", "next_month").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.coalesce(flag("Arrest"), F.lit(False))).alias("arrests")
    ).checkpoint()
    dated = spans.where("Month is not null")
    begun = dated.select("Month", F.col("first_month").alias("since"), "records", "arrests")
    ended = dated.where("next_month is not null").select("Month", "next_month", -F.col("records"), -F.col("arrests"))
    changes = begun.union(ended).groupBy("Month", "since").agg(F.sum("records").alias("records"), F.sum("arrests").alias("arrests"))
    order = Window.partitionBy("Month").orderBy("since")
    known = changes.select(
        "Month",
        "since",
        F.add_months(F.lead("since").over(order), -1).alias("until"),
        F.sum("records").over(order).alias("records"),
        F.sum("arrests").over(order).alias("arrests"),
    )
    ends = spans.select(F.col("first_month").alias("known")).distinct()
    last = F.coalesce("until", spans.select(F.max("first_month")).scalar())
    every = known.where("records > 0").withColumn("known", F.explode(F.sequence("since", last, F.expr("interval 1 month"))))
    return every.join(ends, "known").select(F.last_day("known").alias("as_of"), "Month", "records", "arrests")


def change_report(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per column: values of records in both tables that are the same, changed, filled or cleared.

    Both tables have one row per ID.  The row of ``ID`` counts the records
    themselves: in both tables, only in the new one, only in the old one.
    """
    before, after = (t.select(F.struct(*RAW_COLUMNS).alias(n)) for t, n in ((old, "old"), (new, "new")))
    both = before.join(after, F.col("old.ID") == F.col("new.ID"), "full_outer")
    matched = F.col("old.ID").isNotNull() & F.col("new.ID").isNotNull()

    def counts(c: str) -> F.Column:
        was, now = F.col(f"old.{c}"), F.col(f"new.{c}")
        among = F.lit(True) if c == "ID" else matched
        return F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(matched & was.eqNullSafe(now)).alias("same"),
            F.count_if(matched & (was != now)).alias("changed"),
            F.count_if(among & was.isNull() & now.isNotNull()).alias("filled"),
            F.count_if(among & was.isNotNull() & now.isNull()).alias("cleared"),
        )

    return both.agg(F.array(*[counts(c) for c in RAW_COLUMNS]).alias("r")).select(F.inline("r"))
