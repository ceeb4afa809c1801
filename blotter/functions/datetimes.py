"""Parsing of the extracts' 12-hour, month-first text timestamps.

Extract files print times as ``MM/dd/yyyy hh:mm:ss AM`` with no zone.  The
parser here is written with built-in expressions only (a regular-expression
check, a split and ``try_make_timestamp_ntz``) so that it stays inside
whole-stage code generation and gives the same answer whatever the session's
ANSI mode or time zone.  Wall-clock times are kept as written, so a time that
falls in a daylight-saving gap is not shifted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around a timestamp before parsing.
SURROUNDING_SPACE = " \t\r\n"

# month/day/4-digit year hour:minute:second AM|PM; one- or two-digit fields.
# The end is \z, since $ also matches before a trailing line break.
LENIENT_12H = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]\z"

# The same layout with every field zero-padded, as printed by the extracts.
PADDED_12H = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _make(text: Column, layout: str, zone=None, ntz: bool = True) -> Column:
    """Time of ``text`` if it has ``layout`` and names a real wall-clock time, else null.

    The text is split on '/', ' ' and ':'; the fields go straight into
    ``try_make_timestamp_ntz`` (null for impossible dates and minutes), and a
    single condition checks the layout, the 12-hour clock and seconds below
    60.  Keeping each piece referenced once keeps the generated code small.
    """
    # Separators become spaces so the split is on one plain character, which
    # needs no regular expression per row.
    parts = F.split(F.translate(text, "/:", "  "), " ")

    def part(i: int) -> Column:
        # try_ forms keep a malformed text from raising under ANSI mode.
        return F.try_element_at(parts, F.lit(i + 1)).try_cast("int")

    month, day, year, hour12, minute, second = (part(i) for i in range(6))
    pm = F.upper(F.try_element_at(parts, F.lit(7))) == F.lit("PM")
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    if ntz:
        ts = F.try_make_timestamp_ntz(year, month, day, hour24, minute, second)
    elif zone is None:
        ts = F.try_make_timestamp(year, month, day, hour24, minute, second)
    else:
        ts = F.try_make_timestamp(year, month, day, hour24, minute, second, F.lit(zone))
    ok = text.rlike(layout) & hour12.between(1, 12) & (second < 60)
    return F.when(ok, ts)


def try_parse_12h(c) -> Column:
    """Zoneless time of a 12-hour month-first text, or null when it does not parse.

    Surrounding spaces and tabs are removed; month, day and hour may have one
    or two digits; AM/PM may be in any case; 12 AM is midnight.
    """
    return _make(F.btrim(_col(c), F.lit(SURROUNDING_SPACE)), LENIENT_12H)


def parse_12h(c, what: str = "Date") -> Column:
    """Like :func:`try_parse_12h`, but a non-null text that does not parse fails the job."""
    src = _col(c)
    fail = F.raise_error(F.concat(F.lit(f"unparseable {what}: "), src)).cast("timestamp_ntz")
    return F.coalesce(try_parse_12h(src), F.when(src.isNotNull(), fail))


def rank_time_12h(c) -> Column:
    """Time used to order record versions: the parsed text, null when it does not parse.

    Nulls sort below every parsed time, which is how versions with a missing
    or broken update time are ranked.
    """
    return try_parse_12h(c)


def day_of(ts: Column) -> Column:
    """Calendar date of a zoneless time."""
    return ts.cast("date")


def month_of(day: Column) -> Column:
    """First day of the month of a date, as a date (``trunc`` keeps the date type)."""
    return F.trunc(day, "month")


def hour_of(ts: Column) -> Column:
    """Start of the hour of a zoneless time (``date_trunc`` would go through the session time zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))


def second_of(ts: Column) -> Column:
    """Start of the second of a zoneless time."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.minute(ts), F.second(ts))


def clock_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00 to a zoneless time on the same clock, whatever the session time zone."""
    day = F.unix_date(ts.cast("date")).cast("bigint")
    return day * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def zoneless(value: datetime | None) -> Column:
    """A zoneless time as a literal; one made from the time itself would depend on two time zones."""
    return F.lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def padded_12h_instant(c, zone: str | None = None) -> Column:
    """Instant of a text that is exactly in the padded extract layout, read in ``zone``.

    No trimming is done.  Text that is null, not in the padded layout, or names
    an impossible time gives null.  ``zone`` defaults to the session time zone;
    in a zone with daylight saving, a wall-clock time inside the spring-forward
    gap moves forward by the gap.
    """
    return _make(_col(c), PADDED_12H, zone=zone, ntz=False)


def hours_between(later: Column, earlier: Column) -> Column:
    """Difference of two zoneless times in hours, as a double (microsecond exact)."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3_600_000_000.0)
