"""Queries of the load-and-publish pipeline: dated and partitioned tables, summaries, scans, typing.

Each query takes a session and the folder holding the input tables and
returns a lazy DataFrame.  Queries that store tables write them under a new
folder of the cluster's shared checkpoint location and return the stored
result read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.counts import count_by, preview
from blotter.operators.dating import incident_times, typed, with_dates, with_session_timestamp
from blotter.operators.extract_lines import bad_lines, classify_lines, extract_health, good_records
from blotter.operators.quality import quarantine_reasons
from blotter.plans import refresh
from blotter.queries import duck
from blotter.queries.sources import incidents, lookup
from blotter.schema import RAW_COLUMNS, RAW_SCHEMA
from blotter.session import run_folder
from blotter.sinks.writers import export_yearly_csv as write_yearly_csv
from blotter.sinks.writers import overwrite, publish_staged
from blotter.sources.extracts import EXTRACT_READ_OPTIONS
from blotter.sources.tables import read_dated, read_table, scan_table_by_parts

_RAW = ", ".join(RAW_COLUMNS)


def build_dated_table(spark: SparkSession, root: str) -> DataFrame:
    """Dated table of the raw incidents: New_Date and Month ahead of the 22 raw columns."""
    incidents(spark, root).createOrReplaceTempView("incident_records")
    return refresh.build_dated_table(spark, "incident_records", f"{run_folder(spark, 'dated')}/dated")


DATED_TABLE_SQL = f"SELECT {duck.day()} AS New_Date, {duck.month()} AS Month, {_RAW} FROM incident_records"


def build_partitioned_table(spark: SparkSession, root: str) -> DataFrame:
    """The dated incidents stored one directory per month, files sorted by offense type, read back."""
    return refresh.build_partitioned_table(with_dates(incidents(spark, root)), f"{run_folder(spark, 'partitioned')}/t")


def count_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Records per offense type exactly as stored."""
    return count_by(incidents(spark, root), "Primary_Type")


COUNT_BY_TYPE_SQL = 'SELECT Primary_Type, count(*) AS "count" FROM incident_records GROUP BY Primary_Type'


def count_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Records per calendar day of the incident (null day one group)."""
    return count_by(with_dates(incidents(spark, root)).select("New_Date"), "New_Date")


COUNT_BY_DAY_SQL = f'SELECT {duck.day()} AS New_Date, count(*) AS "count" FROM incident_records GROUP BY 1'


def rows_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Records per month partition (null month one group)."""
    return count_by(with_dates(incidents(spark, root)).select("Month"), "Month")


ROWS_PER_MONTH_SQL = f'SELECT {duck.month()} AS Month, count(*) AS "count" FROM incident_records GROUP BY 1'


def monthly_counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Records per month and offense type, the main dashboard trend table."""
    return count_by(with_dates(incidents(spark, root)).select("Month", "Primary_Type"), "Month", "Primary_Type")


MONTHLY_COUNTS_BY_TYPE_SQL = (
    f'SELECT {duck.month()} AS Month, Primary_Type, count(*) AS "count" FROM incident_records GROUP BY 1, 2'
)


def summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Both dashboard summaries computed from the month-partitioned table, stored and stacked."""
    folder = run_folder(spark, "summary")
    table = refresh.build_partitioned_table(with_dates(incidents(spark, root)), f"{folder}/partitioned")
    outputs = refresh.SummaryOutputs(f"{folder}/type_counts", f"{folder}/daily_counts")
    return refresh.summary_job(spark, table, outputs)


SUMMARIES_SQL = f"""
SELECT 'type' AS summary, Primary_Type AS key, count(*) AS "count" FROM incident_records GROUP BY Primary_Type
UNION ALL
SELECT 'day', strftime({duck.day()}, '%Y-%m-%d'), count(*) FROM incident_records GROUP BY 2
"""


# CSV with ';' and a header line; quoted fields keep line breaks and spaces, and \N marks a null.
CSV_STORE_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def publish_summaries_to_store(
    spark: SparkSession, root: str, fmt: str = "csv", options: dict[str, str] = CSV_STORE_OPTIONS
) -> DataFrame:
    """Both summaries of the partitioned table, named by catalog, schema and table, written to two named CSV tables."""
    folder = run_folder(spark, "store")
    run = folder.rsplit("-", 1)[-1]
    publish_staged(spark, with_dates(incidents(spark, root)), folder, f"incidents_{run}")
    source = scan_table_by_parts(spark, "spark_catalog", spark.catalog.currentDatabase(), f"incidents_{run}")
    outputs = refresh.SummaryOutputs(f"type_counts_{run}", f"daily_counts_{run}", fmt, as_tables=True, options=options)
    return refresh.summary_job(spark, source, outputs)


def standalone_type_count(spark: SparkSession, root: str) -> DataFrame:
    """Per-type counts of a raw table named at run time, published through a staging location."""
    incidents(spark, root).createOrReplaceTempView("incident_records")
    return refresh.standalone_type_count(spark, "incident_records", run_folder(spark, "standalone"), "records_per_type")


def month_range_scan(spark: SparkSession, root: str, first: str = "2012-03-01", last: str = "2012-05-01") -> DataFrame:
    """Dated records of a closed range of months, read from the partitioned table by pruning."""
    path = f"{run_folder(spark, 'month_scan')}/t"
    refresh.build_partitioned_table(with_dates(incidents(spark, root)), path)
    lo, hi = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last)
    return (
        read_dated(spark, path)
        .where(F.col("Month").between(F.lit(lo), F.lit(hi)))
        .select("New_Date", "Month", "ID", "Primary_Type", "Date")
    )


MONTH_RANGE_SCAN_SQL = f"""
SELECT * FROM (SELECT {duck.day()} AS New_Date, {duck.month()} AS Month, ID, Primary_Type, Date FROM incident_records)
WHERE Month BETWEEN DATE '2012-03-01' AND DATE '2012-05-01'
"""


def type_filter_scan(spark: SparkSession, root: str, types: tuple[str, ...] = ("HOMICIDE", "ARSON")) -> DataFrame:
    """Records of the chosen offense types (exact match), read from the table whose files are sorted by type."""
    path = f"{run_folder(spark, 'type_scan')}/t"
    stored = refresh.build_partitioned_table(with_dates(incidents(spark, root)), path)
    return stored.where(F.col("Primary_Type").isin(*types)).select("ID", "Case_Number", "Date", "Primary_Type", "Block")


TYPE_FILTER_SCAN_SQL = (
    "SELECT ID, Case_Number, Date, Primary_Type, Block FROM incident_records WHERE Primary_Type IN ('HOMICIDE', 'ARSON')"
)


def parse_incident_datetime(spark: SparkSession, root: str) -> DataFrame:
    """ID with the zoneless incident time, its day and its month."""
    return incident_times(incidents(spark, root))


PARSE_INCIDENT_DATETIME_SQL = (
    f"SELECT ID, {duck.parsed('Date')} AS ts, {duck.day()} AS day, {duck.month()} AS month FROM incident_records"
)


def typed_projection(spark: SparkSession, root: str) -> DataFrame:
    """All 22 columns with flags, times, areas and coordinates given proper types."""
    return typed(incidents(spark, root))


def _duck_double(col: str) -> str:
    t = duck.trimmed(col)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END)"


TYPED_PROJECTION_SQL = f"""
SELECT ID, Case_Number, {duck.parsed('Date')} AS Date, Block, IUCR, Primary_Type, Description, Location_Description,
  {duck.flag('Arrest')} AS Arrest, {duck.flag('Domestic')} AS Domestic, Beat, District,
  CAST({duck.strict_int('Ward')} AS INTEGER) AS Ward, CAST({duck.strict_int('Community_Area')} AS INTEGER) AS Community_Area,
  FBI_Code, {_duck_double('X_Coordinate')} AS X_Coordinate, {_duck_double('Y_Coordinate')} AS Y_Coordinate, Year,
  {duck.parsed('Updated_On')} AS Updated_On, Latitude, Longitude, Location
FROM incident_records
"""


def add_timestamp_column(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows with a ``timestamp`` column: the padded text time read in the session time zone."""
    return with_session_timestamp(incidents(spark, root))


# The padded text time as a clock in the session time zone shows it, here UTC; anything else is null.
ADD_TIMESTAMP_COLUMN_SQL = f"""
SELECT {_RAW},
  CASE WHEN regexp_full_match(Date, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} [AaPp][Mm]')
       THEN try_strptime(upper(Date), '%m/%d/%Y %I:%M:%S %p') END AS timestamp
FROM incident_records
"""


def preview_limit(spark: SparkSession, root: str) -> DataFrame:
    """Any 100 raw rows, for a quick look at the table."""
    return preview(incidents(spark, root), 100)


def export_yearly_csv(spark: SparkSession, root: str) -> DataFrame:
    """The raw table written as CSV extracts per year with a header, read back with the file year."""
    out = f"{run_folder(spark, 'export')}/csv"
    write_yearly_csv(incidents(spark, root), out)
    back = (
        spark.read.schema(T.StructType(RAW_SCHEMA.fields + [T.StructField("file_year", T.LongType())]))
        .options(**EXTRACT_READ_OPTIONS)
        .option("header", "true")
        .csv(out)
    )
    return back.select(F.col("file_year").cast("bigint").alias("file_year"), *RAW_COLUMNS)


EXPORT_YEARLY_CSV_SQL = f"SELECT Year AS file_year, {_RAW} FROM incident_records"


def validate_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Status of every non-header extract line; good records and bad lines are stored apart."""
    folder = run_folder(spark, "validate")
    # Lines are classified once and stored; the raw table, the quarantine and
    # the returned statuses are all read from that stored result.
    overwrite(classify_lines(read_table(spark, root, "report_lines")), f"{folder}/classified")
    classified = spark.read.parquet(f"{folder}/classified")
    overwrite(good_records(classified), f"{folder}/raw")
    overwrite(bad_lines(classified), f"{folder}/quarantine")
    return classified.where(F.col("status") != "header").select(
        "file_name", "line_number", "status", "ID", "Date", "Primary_Type", "Year", "Latitude"
    )


def extract_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per extract file and status: lines and the first line number."""
    return extract_health(classify_lines(read_table(spark, root, "report_lines")))


def record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every record with the first quality rule it breaks; passing rows go on to the dated table."""
    folder = run_folder(spark, "quarantine")
    judged = quarantine_reasons(incidents(spark, root), lookup(spark, root, "iucr_codes"))
    stored = f"{folder}/judged"
    overwrite(judged, stored)
    judged = spark.read.parquet(stored)
    overwrite(with_dates(judged.where(F.col("reason").isNull()).select(*RAW_COLUMNS)), f"{folder}/dated")
    overwrite(judged.where(F.col("reason").isNotNull()), f"{folder}/held_back")
    return judged.select("ID", "Case_Number", "reason")


RECORD_QUARANTINE_SQL = f"""
SELECT ID, Case_Number,
  CASE WHEN Date IS NULL THEN 'null_date'
       WHEN {duck.parsed('Date')} IS NULL THEN 'bad_date'
       WHEN Primary_Type IS NULL OR {duck.trimmed('Primary_Type')} = '' THEN 'null_type'
       WHEN IUCR IS NULL OR {duck.padded('IUCR', 4)} NOT IN (SELECT iucr FROM iucr_codes) THEN 'unknown_iucr'
       WHEN Community_Area IS NOT NULL AND coalesce({duck.strict_int('Community_Area')} NOT BETWEEN 1 AND 77, TRUE) THEN 'bad_area'
  END AS reason
FROM incident_records
"""
