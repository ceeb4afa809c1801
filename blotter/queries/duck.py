"""DuckDB SQL fragments for the reference statements that test the Spark queries.

The statements run in DuckDB over the same Parquet tables, registered as
views under their table names.  These helpers spell the shared cleaning
rules once, so each statement reads like the rule it checks.
"""

from __future__ import annotations

from blotter.schema import RAW_COLUMNS

# Characters trimmed by the cleaning rules: space, tab, carriage return, line feed.
SPACE = "chr(32)||chr(9)||chr(13)||chr(10)"

# month/day/4-digit year hour:minute:second AM|PM, one- or two-digit fields.
LENIENT_12H = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]"


def trimmed(col: str) -> str:
    return f"trim({col}, {SPACE})"


def parsed(col: str) -> str:
    """Zoneless time of a 12-hour text, null when it does not parse."""
    t = trimmed(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{LENIENT_12H}') "
        f"THEN try_strptime(upper({t}), '%m/%d/%Y %I:%M:%S %p') END)"
    )


def day(col: str = "Date") -> str:
    return f"CAST({parsed(col)} AS DATE)"


def month(col: str = "Date") -> str:
    return f"CAST(date_trunc('month', {parsed(col)}) AS DATE)"


def padded(col: str, width: int) -> str:
    t = trimmed(col)
    return f"(CASE WHEN length({t}) < {width} THEN lpad({t}, {width}, '0') ELSE {t} END)"


def flag(col: str) -> str:
    t = f"lower({trimmed(col)})"
    return f"(CASE WHEN {t} = 'true' THEN TRUE WHEN {t} = 'false' THEN FALSE END)"


def strict_int(col: str) -> str:
    t = trimmed(col)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


# Current version per ID: greatest parsed update time, then greatest row as text.
CURRENT_RECORDS = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ID
    ORDER BY {parsed('Updated_On')} DESC NULLS LAST,
    {', '.join(f'CAST({c} AS VARCHAR) DESC NULLS LAST' for c in RAW_COLUMNS)}
  ) AS _rn
  FROM incident_records
) WHERE _rn = 1
"""


def canonical_label(col: str) -> str:
    """Canonical offense label for ASCII labels: upper case, single spaces, tight hyphens, no trailing remark."""
    spaced = f"trim(regexp_replace(upper({col}), '\\s+', ' ', 'g'))"
    hyphens = f"regexp_replace({spaced}, ' ?- ?', '-', 'g')"
    return f"regexp_replace({hyphens}, ' ?\\([^()]*\\)$', '')"
