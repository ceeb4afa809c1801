"""Cleaning of the code, flag and label columns of incident records.

All helpers return built-in column expressions, so they run in generated code.
The one exception is Unicode normalisation, which Spark SQL has no function
for; :mod:`blotter.functions.unicode` handles it on the distinct values only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by "trimmed" in the cleaning rules.
SPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with surrounding spaces, tabs and line breaks removed; null stays null."""
    return F.btrim(_col(c), F.lit(SPACE))


def zero_pad(c, width: int) -> Column:
    """Trim, then left-pad with zeros to ``width``; longer codes are kept whole."""
    t = trimmed(c)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def flag(c) -> Column:
    """'true' / 'false' in any case after trimming as a boolean; anything else null."""
    t = F.lower(trimmed(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def strict_int(c) -> Column:
    """Trimmed optional-sign decimal integer text as an int, else null."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def strict_double(c) -> Column:
    """Trimmed decimal number text (optional sign, fraction, exponent) as a double, else null."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))


def block_key(c, collapse: bool = False) -> Column:
    """Hundred-block address trimmed and upper-cased; optionally inner space runs collapsed."""
    t = F.upper(trimmed(c))
    if collapse:
        t = F.regexp_replace(t, r"\s+", " ")
    return t
