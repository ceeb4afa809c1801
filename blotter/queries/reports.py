"""Dashboard and analysis reports over incident records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import block_key, zero_pad
from blotter.functions.datetimes import hours_between, parse_12h, try_parse_12h
from blotter.functions.unicode import fold_text, folded
from blotter.operators import lookups, rankings, series
from blotter.operators.counts import count_by
from blotter.operators.dating import with_dates
from blotter.operators.percentiles import distribution
from blotter.operators.repeats import with_previous_of_a_day
from blotter.queries import duck
from blotter.queries.sources import current, incidents, lookup


def top_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The 25 blocks with the most records."""
    return rankings.top_blocks(incidents(spark, root), block_key("Block", collapse=True), 25)


TOP_BLOCKS_SQL = f"""
SELECT block, records, CAST(row_number() OVER (ORDER BY records DESC, block) AS INTEGER) AS position FROM (
  SELECT regexp_replace(upper({duck.trimmed('Block')}), '\\s+', ' ', 'g') AS block, count(*) AS records
  FROM incident_records WHERE Block IS NOT NULL GROUP BY 1) ORDER BY records DESC, block LIMIT 25
"""


def top_types_per_district(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent offense types in each police district."""
    df = incidents(spark, root).where(F.col("District").isNotNull() & F.col("Primary_Type").isNotNull())
    counts = count_by(df.select(zero_pad("District", 3).alias("district"), "Primary_Type"), "district", "Primary_Type")
    return rankings.top_per_group(counts, "district", "Primary_Type", 3).withColumn(
        "position", F.col("position").cast("int")
    )


TOP_TYPES_PER_DISTRICT_SQL = f"""
SELECT * FROM (
  SELECT district, Primary_Type, "count",
    CAST(row_number() OVER (PARTITION BY district ORDER BY "count" DESC, Primary_Type) AS INTEGER) AS position
  FROM (SELECT {duck.padded('District', 3)} AS district, Primary_Type, count(*) AS "count" FROM incident_records
        WHERE District IS NOT NULL AND Primary_Type IS NOT NULL GROUP BY 1, 2))
WHERE position <= 3
"""


def district_beat_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Record counts at beat, district and city level in one table."""
    return rankings.district_beat_rollup(incidents(spark, root), zero_pad("District", 3), zero_pad("Beat", 4))


DISTRICT_BEAT_ROLLUP_SQL = f"""
SELECT CASE grouping(district, beat) WHEN 0 THEN 'beat' WHEN 1 THEN 'district' ELSE 'all' END AS level,
  district, beat, count(*) AS "count"
FROM (SELECT {duck.padded('District', 3)} AS district, {duck.padded('Beat', 4)} AS beat FROM incident_records)
GROUP BY ROLLUP (district, beat)
"""


def arrest_domestic_cube(spark: SparkSession, root: str) -> DataFrame:
    """Counts over every grouping of arrest flag, domestic flag and year."""
    return rankings.arrest_domestic_cube(incidents(spark, root))


ARREST_DOMESTIC_CUBE_SQL = f"""
SELECT arrest, domestic, Year, CAST(grouping(arrest, domestic, Year) AS INTEGER) AS grouping_mask, count(*) AS "count"
FROM (SELECT {duck.flag('Arrest')} AS arrest, {duck.flag('Domestic')} AS domestic, Year FROM incident_records)
GROUP BY CUBE (arrest, domestic, Year)
"""


def type_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Records per offense type with one column per year 2001-2022 and a total."""
    return rankings.type_year_pivot(incidents(spark, root))


TYPE_YEAR_PIVOT_SQL = (
    "SELECT Primary_Type, "
    + ", ".join(f"count(*) FILTER (WHERE Year = {y}) AS y{y}" for y in range(2001, 2023))
    + ", count(*) FILTER (WHERE Year BETWEEN 2001 AND 2022) AS total FROM incident_records GROUP BY Primary_Type"
)


def distinct_cases_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Records, distinct IDs and distinct case numbers per offense type."""
    return incidents(spark, root).groupBy("Primary_Type").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("ID").alias("distinct_ids"),
        F.countDistinct("Case_Number").alias("distinct_cases"),
    )


DISTINCT_CASES_BY_TYPE_SQL = """
SELECT Primary_Type, count(*) AS records, count(DISTINCT ID) AS distinct_ids, count(DISTINCT Case_Number) AS distinct_cases
FROM incident_records GROUP BY Primary_Type
"""


def index_offense_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts of index, non-index and unknown offense codes."""
    return lookups.index_offense_monthly(with_dates(incidents(spark, root)), lookup(spark, root, "iucr_codes"))


INDEX_OFFENSE_MONTHLY_SQL = f"""
SELECT {duck.month()} AS Month, coalesce(c.index_code, 'unknown') AS index_class, count(*) AS "count"
FROM incident_records r LEFT JOIN iucr_codes c ON {duck.padded('r.IUCR', 4)} = c.iucr
WHERE {duck.month()} IS NOT NULL GROUP BY 1, 2
"""


def side_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per side of the city and offense type, with the number of areas contributing."""
    return lookups.side_type_counts(incidents(spark, root), lookup(spark, root, "community_areas"))


SIDE_TYPE_COUNTS_SQL = f"""
SELECT coalesce(a.side, 'UNKNOWN') AS side, r.Primary_Type, count(*) AS "count", count(DISTINCT a.area_number) AS areas
FROM incident_records r LEFT JOIN community_areas a ON {duck.strict_int('r.Community_Area')} = a.area_number
GROUP BY 1, 2
"""


def community_area_rates(spark: SparkSession, root: str) -> DataFrame:
    """Records per community area and year as rates per 100,000 residents."""
    return lookups.community_area_rates(incidents(spark, root), lookup(spark, root, "community_areas"))


COMMUNITY_AREA_RATES_SQL = f"""
SELECT a.area_number, a.area_name, r.Year, count(*) AS records, count(*) * 100000.0 / a.population AS rate_per_100k
FROM incident_records r JOIN community_areas a ON {duck.strict_int('r.Community_Area')} = a.area_number
WHERE r.Year IS NOT NULL GROUP BY a.area_number, a.area_name, r.Year, a.population
"""


def district_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per normalised district and offense type, with the district name."""
    return lookups.district_type_counts(incidents(spark, root), lookup(spark, root, "police_beats"))


DISTRICT_TYPE_COUNTS_SQL = f"""
SELECT d.district, n.district_name, d.Primary_Type, d."count" FROM (
  SELECT {duck.padded('District', 3)} AS district, Primary_Type, count(*) AS "count" FROM incident_records GROUP BY 1, 2) d
LEFT JOIN (SELECT district, min(district_name) AS district_name FROM police_beats GROUP BY district) n
  ON d.district = n.district
"""


def arrest_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Share of records ending in an arrest per offense type and year."""
    return rankings.flag_rates(incidents(spark, root), "Arrest", ["Primary_Type", "Year"], "arrests", "arrest_rate")


ARREST_RATE_BY_TYPE_SQL = f"""
SELECT Primary_Type, Year, count(*) AS records, count(*) FILTER (WHERE {duck.flag('Arrest')}) AS arrests,
  count(*) FILTER (WHERE {duck.flag('Arrest')}) / nullif(count({duck.flag('Arrest')}), 0) AS arrest_rate
FROM incident_records GROUP BY Primary_Type, Year
"""


def domestic_share_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Share of records flagged domestic per offense type, ranked among all types."""
    return rankings.domestic_share_by_type(incidents(spark, root))


DOMESTIC_SHARE_BY_TYPE_SQL = f"""
SELECT *, CASE WHEN domestic_share IS NOT NULL THEN
  CAST(rank() OVER (PARTITION BY domestic_share IS NULL ORDER BY domestic_share DESC) AS INTEGER) END AS share_rank
FROM (SELECT Primary_Type, count(*) AS records, count(*) FILTER (WHERE {duck.flag('Domestic')}) AS domestic,
  count(*) FILTER (WHERE {duck.flag('Domestic')}) / nullif(count({duck.flag('Domestic')}), 0) AS domestic_share
  FROM incident_records GROUP BY Primary_Type)
"""


def type_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each offense type's share of the records of each year."""
    return rankings.share_of_year(incidents(spark, root))


TYPE_SHARE_OF_TOTAL_SQL = """
SELECT Year, Primary_Type, "count", sum("count") OVER (PARTITION BY Year) AS year_total,
  "count" / sum("count") OVER (PARTITION BY Year) AS share
FROM (SELECT Year, Primary_Type, count(*) AS "count" FROM incident_records GROUP BY 1, 2)
"""


def type_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Offense types ranked by records within each year, top ten with ties."""
    return rankings.type_rank_by_year(incidents(spark, root), 10).withColumn("rank", F.col("rank").cast("int"))


TYPE_RANK_BY_YEAR_SQL = """
SELECT * FROM (
  SELECT Year, Primary_Type, "count", CAST(rank() OVER (PARTITION BY Year ORDER BY "count" DESC) AS INTEGER) AS rank
  FROM (SELECT Year, Primary_Type, count(*) AS "count" FROM incident_records
        WHERE Year IS NOT NULL AND Primary_Type IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def description_keyword_search(spark: SparkSession, root: str, keyword: str = "vehicle") -> DataFrame:
    """Records whose offense or place description mentions the keyword, ignoring case and accents."""
    kw = fold_text(keyword)
    df = incidents(spark, root)
    in_desc = folded(F.coalesce(F.col("Description"), F.lit(""))).contains(kw)
    in_loc = folded(F.coalesce(F.col("Location_Description"), F.lit(""))).contains(kw)
    field = F.when(in_desc & in_loc, "both").when(in_desc, "description").when(in_loc, "location")
    return df.select("ID", "Description", "Location_Description", field.alias("field")).where(F.col("field").isNotNull())


DESCRIPTION_KEYWORD_SEARCH_SQL = """
SELECT * FROM (
  SELECT ID, Description, Location_Description,
    CASE WHEN d AND l THEN 'both' WHEN d THEN 'description' WHEN l THEN 'location' END AS field
  FROM (SELECT *, contains(lower(strip_accents(coalesce(Description, ''))), 'vehicle') AS d,
                  contains(lower(strip_accents(coalesce(Location_Description, ''))), 'vehicle') AS l
        FROM incident_records))
WHERE field IS NOT NULL
"""


# ``hundred``XX, direction, street words, suffix (last word).
BLOCK_ADDRESS = r"^(\d+)XX ([NSEW]) (.+) (\S+)$"


def block_address_parse(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised blocks split into hundred, direction, street and suffix, with record counts."""
    b = F.upper(F.regexp_replace(F.btrim(F.col("Block"), F.lit(" \t\r\n")), r"\s+", " "))
    per = incidents(spark, root).where(F.col("Block").isNotNull()).groupBy(b.alias("block")).agg(
        F.count(F.lit(1)).alias("records")
    )
    ok = F.col("block").rlike(BLOCK_ADDRESS)

    def part(i: int) -> F.Column:
        return F.when(ok, F.regexp_extract("block", BLOCK_ADDRESS, i))

    hundred = (part(1).try_cast("bigint") * 100).try_cast("int")
    return per.select(
        "block",
        hundred.alias("hundred"),
        part(2).alias("direction"),
        part(3).alias("street"),
        part(4).alias("suffix"),
        "records",
    )


BLOCK_ADDRESS_PARSE_SQL = f"""
SELECT block,
  CASE WHEN ok THEN CAST(CAST(regexp_extract(block, '{BLOCK_ADDRESS}', 1) AS BIGINT) * 100 AS INTEGER) END AS hundred,
  CASE WHEN ok THEN regexp_extract(block, '{BLOCK_ADDRESS}', 2) END AS direction,
  CASE WHEN ok THEN regexp_extract(block, '{BLOCK_ADDRESS}', 3) END AS street,
  CASE WHEN ok THEN regexp_extract(block, '{BLOCK_ADDRESS}', 4) END AS suffix,
  records
FROM (SELECT block, regexp_matches(block, '{BLOCK_ADDRESS}') AS ok, records FROM (
  SELECT upper(regexp_replace({duck.trimmed('Block')}, '\\s+', ' ', 'g')) AS block, count(*) AS records
  FROM incident_records WHERE Block IS NOT NULL GROUP BY 1))
"""


def yearly_trend_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Records per type and incident year 2001-2022 with year-over-year change."""
    return series.yearly_trend(with_dates(incidents(spark, root)).select("New_Date", "Primary_Type"))


YEARLY_TREND_BY_TYPE_SQL = f"""
WITH c AS (SELECT Primary_Type, CAST(year({duck.parsed('Date')}) AS INTEGER) AS year, count(*) AS n
           FROM incident_records WHERE Date IS NOT NULL AND year({duck.parsed('Date')}) BETWEEN 2001 AND 2022 GROUP BY 1, 2),
g AS (SELECT t.Primary_Type, CAST(y.year AS INTEGER) AS year FROM (SELECT DISTINCT Primary_Type FROM c) t,
      (SELECT unnest(range(2001, 2023)) AS year) y),
s AS (SELECT g.Primary_Type, g.year, coalesce(c.n, 0) AS "count" FROM g LEFT JOIN c
      ON g.Primary_Type IS NOT DISTINCT FROM c.Primary_Type AND g.year = c.year)
SELECT Primary_Type, year, "count", lag("count") OVER w AS prev_count, "count" - lag("count") OVER w AS change,
  CASE WHEN lag("count") OVER w <> 0 THEN ("count" - lag("count") OVER w) / lag("count") OVER w END AS pct_change
FROM s WINDOW w AS (PARTITION BY Primary_Type ORDER BY year)
"""


def hour_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Records by weekday and hour of the incident per offense type, with the share of the type."""
    df = incidents(spark, root).select("Primary_Type", parse_12h("Date").alias("_ts"))
    return series.hour_weekday_profile(df)


HOUR_WEEKDAY_PROFILE_SQL = f"""
SELECT Primary_Type, weekday, hour, "count", "count" / sum("count") OVER (PARTITION BY Primary_Type) AS share_of_type
FROM (SELECT Primary_Type, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS "count"
      FROM (SELECT Primary_Type, {duck.parsed('Date')} AS ts FROM incident_records) WHERE ts IS NOT NULL GROUP BY 1, 2, 3)
"""


def daily_counts_gap_filled(spark: SparkSession, root: str) -> DataFrame:
    """A complete daily series of record counts, zero on days without records."""
    return series.daily_counts_gap_filled(with_dates(incidents(spark, root)).select("New_Date"))


DAILY_COUNTS_GAP_FILLED_SQL = f"""
WITH c AS (SELECT {duck.day()} AS day, count(*) AS n FROM incident_records WHERE Date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT cal.day, coalesce(c.n, 0) AS "count" FROM cal LEFT JOIN c USING (day)
"""


def rolling_7day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling totals and averages of daily records per district."""
    df = with_dates(incidents(spark, root)).select("New_Date", "District")
    return series.rolling_7day(df, zero_pad("District", 3))


def _series_sql(key: str, period: str, step: str, where: str) -> str:
    """Per-key series from first to last period with zeros filled (DuckDB)."""
    return f"""
c AS (SELECT {key} AS k, {period} AS p, count(*) AS n FROM incident_records WHERE {where} GROUP BY 1, 2),
b AS (SELECT k, min(p) AS lo, max(p) AS hi FROM c GROUP BY k),
cal AS (SELECT k, CAST(unnest(generate_series(lo, hi, INTERVAL {step})) AS DATE) AS p FROM b),
s AS (SELECT cal.k, cal.p, coalesce(c.n, 0) AS n FROM cal LEFT JOIN c ON cal.k IS NOT DISTINCT FROM c.k AND cal.p = c.p)
"""


ROLLING_7DAY_COUNTS_SQL = f"""
WITH {_series_sql(duck.padded('District', 3), duck.day(), '1 DAY', 'Date IS NOT NULL')}
SELECT k AS district, p AS day, n AS "count",
  sum(n) OVER (PARTITION BY k ORDER BY p RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS total_7d,
  sum(n) OVER (PARTITION BY k ORDER BY p RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM s
"""


def month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-month change in records per community area."""
    df = with_dates(incidents(spark, root)).select("Month", "Community_Area")
    return series.month_over_month(df, F.btrim(F.col("Community_Area"), F.lit(" \t\r\n")))


MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH {_series_sql(duck.trimmed('Community_Area'), duck.month(), '1 MONTH', 'Date IS NOT NULL')}
SELECT k AS Community_Area, p AS Month, n AS "count", lag(n) OVER w AS prev_count, n - lag(n) OVER w AS change
FROM s WINDOW w AS (PARTITION BY k ORDER BY p)
"""


def daily_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days whose count stands far above the trailing four weeks, per offense type."""
    return series.daily_anomalies(with_dates(incidents(spark, root)).select("New_Date", "Primary_Type"))


DAILY_COUNT_ANOMALIES_SQL = f"""
WITH {_series_sql('Primary_Type', duck.day(), '1 DAY', 'Date IS NOT NULL AND Primary_Type IS NOT NULL')},
z AS (SELECT k, p, n, count(*) OVER w AS m, avg(n) OVER w AS mean_28d, stddev_samp(n) OVER w AS sd_28d
      FROM s WINDOW w AS (PARTITION BY k ORDER BY p ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT k AS Primary_Type, p AS day, n AS "count", mean_28d, sd_28d, (n - mean_28d) / sd_28d AS z
FROM z WHERE m = 28 AND sd_28d > 0 AND (n - mean_28d) / sd_28d >= 3
"""


def repeat_block_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Records that follow an earlier record on the same block within 24 hours."""
    df = current(spark, root).select("ID", block_key("Block").alias("block"), parse_12h("Date").alias("ts"))
    prev = with_previous_of_a_day(df.where("ts is not null and block is not null"), "block", "ts", "ID")
    gap = F.timestamp_diff("MINUTE", F.col("prev_time"), F.col("ts"))
    return prev.where(hours_between(F.col("ts"), F.col("prev_time")) <= 24).select(
        "ID", "block", "ts", F.col("prev_key").alias("prev_id"), gap.cast("bigint").alias("gap_minutes")
    )


REPEAT_BLOCK_INCIDENTS_SQL = f"""
WITH cur AS ({duck.CURRENT_RECORDS}),
b AS (SELECT ID, upper({duck.trimmed('Block')}) AS block, {duck.parsed('Date')} AS ts FROM cur),
o AS (SELECT ID, block, ts, lag(ID) OVER w AS prev_id, lag(ts) OVER w AS prev_ts
      FROM b WHERE ts IS NOT NULL AND block IS NOT NULL WINDOW w AS (PARTITION BY block ORDER BY ts, ID))
SELECT ID, block, ts, prev_id, CAST(floor(epoch(ts - prev_ts) / 60) AS BIGINT) AS gap_minutes
FROM o WHERE prev_id IS NOT NULL AND ts - prev_ts <= INTERVAL 24 HOUR
"""


def block_first_last(spark: SparkSession, root: str) -> DataFrame:
    """For every block: records, first and last incident time and active days."""
    ts = parse_12h("Date")
    df = incidents(spark, root).where(F.col("Block").isNotNull()).select(block_key("Block").alias("block"), ts.alias("ts"))
    return df.groupBy("block").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.countDistinct(F.col("ts").cast("date")).alias("active_days"),
    )


BLOCK_FIRST_LAST_SQL = f"""
SELECT upper({duck.trimmed('Block')}) AS block, count(*) AS records, min({duck.parsed('Date')}) AS first_ts,
  max({duck.parsed('Date')}) AS last_ts, count(DISTINCT CAST({duck.parsed('Date')} AS DATE)) AS active_days
FROM incident_records WHERE Block IS NOT NULL GROUP BY 1
"""


def _every_lag(spark: SparkSession, root: str) -> DataFrame:
    """Each current record's type and lag, null where a time is missing."""
    t0, t1 = try_parse_12h("Date"), try_parse_12h("Updated_On")
    return current(spark, root).select("Primary_Type", hours_between(t1, t0).alias("lag_hours"))


def _lags(spark: SparkSession, root: str) -> DataFrame:
    return _every_lag(spark, root).where(F.col("lag_hours").isNotNull())


def report_lag_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Exact distribution of the delay between incident time and last update, per offense type."""
    found = distribution(_every_lag(spark, root), "Primary_Type", "lag_hours", {"median_lag": 50, "p90_lag": 90}, width=24)
    names = {"n": "records", "low": "min_lag", "high": "max_lag", "mean": "mean_lag"}
    return found.withColumnsRenamed(names).select(
        "Primary_Type", "records", "min_lag", "median_lag", "p90_lag", "max_lag", "mean_lag"
    )


REPORT_LAG_BY_TYPE_SQL = f"""
WITH cur AS ({duck.CURRENT_RECORDS}),
l AS (SELECT Primary_Type, epoch_us({duck.parsed('Updated_On')} - {duck.parsed('Date')}) / 3600000000.0 AS lag
      FROM cur WHERE {duck.parsed('Updated_On')} IS NOT NULL AND {duck.parsed('Date')} IS NOT NULL)
SELECT Primary_Type, count(*) AS records, min(lag) AS min_lag,
  quantile_disc(lag, 0.5) AS median_lag, quantile_disc(lag, 0.9) AS p90_lag, max(lag) AS max_lag, avg(lag) AS mean_lag
FROM l GROUP BY Primary_Type
"""
