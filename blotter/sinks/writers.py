"""Writing tables: plain replacement, month-partitioned layout, staged publication, CSV export."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import RAW_COLUMNS
from blotter.session import shared_root
from blotter.streaming.files import exists, move_contents, remove_own

# Formats that keep a table as plain files under its folder.
FILE_FORMATS = ("parquet", "csv", "json", "orc", "text")

# Writer settings for extract-style CSV: doubled quotes inside quoted fields,
# white space kept as is, null written as an empty field.
EXTRACT_WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def overwrite(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Replace whatever is stored at ``path`` with ``df`` (created if absent).

    Partitioned outputs use static overwrite, so partitions that the new rows
    no longer have are removed rather than kept from the earlier contents.

    A table of files is written once, into a new folder beside ``path``, and
    moved into place when it is whole.  For other formats all rows are worked
    out into the session's checkpoint folder first.  Either way a record that
    fails the job leaves the old contents as they were.
    """
    spark = df.sparkSession
    if fmt == "parquet":
        options = {"compression": "zstd", **(options or {})}

    def save(rows: DataFrame, target: str) -> None:
        writer = rows.write.format(fmt).options(**(options or {})).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
        writer.save(target)

    if fmt not in FILE_FORMATS:
        shared_root(spark)
        save(df.checkpoint(), path)
        return
    # Readers of the parent folder pass over names that begin with an underscore.
    aside = f"{path.rstrip('/').rpartition('/')[0]}/_new-{uuid.uuid4().hex}"
    try:
        save(df, aside)
        if exists(spark, path):
            save(spark.createDataFrame([], df.schema), path)
        move_contents(spark, aside, path)
    finally:
        remove_own(spark, aside)


def clustered_by_month(df: DataFrame, month: str = "Month", cluster: str = "Primary_Type") -> DataFrame:
    """Order rows for a month-partitioned write whose files are sorted by ``cluster``.

    The ``rebalance`` hint shuffles by month but lets adaptive execution split
    a large month over several tasks and merge small ones, so no single task
    has to hold a whole month.  Sorting on (month, cluster) inside each task
    gives files sorted by the cluster column; leading with the month keeps the
    sort the writer needs for its partition directories.
    """
    return df.hint("rebalance", month).sortWithinPartitions(month, cluster)


def write_month_partitioned(
    df: DataFrame, path: str, month: str = "Month", cluster: str = "Primary_Type"
) -> None:
    """Replace ``path`` with ``df`` stored as one directory per month, files sorted by ``cluster``.

    Rows whose month is null go to the default (null) partition directory.
    """
    overwrite(clustered_by_month(df, month, cluster), path, partition_by=[month])


def fresh_location(root: str, name: str) -> str:
    """A new, never-used folder for one version of table ``name``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{name}/v_{stamp}_{uuid.uuid4().hex[:12]}"


def publish_staged(spark: SparkSession, df: DataFrame, root: str, name: str) -> str:
    """Publish ``df`` under catalog name ``name`` so readers never see a partial or empty table.

    The rows are written completely to a fresh location first; only then is
    the name switched to it with ``CREATE OR REPLACE VIEW``.  If the write
    fails, the name still resolves to the previous version.  Returns the
    location of the new version.
    """
    location = fresh_location(root, name)
    df.write.mode("errorifexists").parquet(location)
    quoted = location.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{quoted}`")
    return location


def export_yearly_csv(df: DataFrame, out_dir: str, year: str = "Year") -> None:
    """Write the raw table as CSV extracts with a header line, one folder per year.

    Each ``file_year=<year>`` folder holds that year's rows (rows with a null
    year go to the null partition folder).  A large year is written by several
    tasks, each producing a part file that starts with the header line, so no
    task has to hold a whole year.  The output folder is replaced.
    """
    out = df.select(F.col(year).alias("file_year"), *RAW_COLUMNS)
    writer = out.hint("rebalance", "file_year").write.mode("overwrite").options(**EXTRACT_WRITE_OPTIONS)
    writer.option("header", "true").partitionBy("file_year").csv(out_dir)
