"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release-year groups: a 19xx group anywhere in the title wins over a 20xx group,
# even an earlier one; anything else (ranges, 18xx, words) is not a year.
YEAR_19_PATTERN = r"\((19[0-9]{2})\)"
YEAR_20_PATTERN = r"\((20[0-9]{2})\)"

# From the last open parenthesis to the very end of the string (\z, not $,
# so a trailing line break cannot end the match early).
LAST_PAREN_PATTERN = r"\([^(]*\z"

# Console lines: optional sign and ASCII digits, with surrounding space, tab, CR or LF
# and nothing else (\z, not $, which also matches before other line separators).
CONSOLE_ID_PATTERN = r"^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*\z"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title: str | Column) -> Column:
    """Year of the first ``(19dd)`` group, else of the first ``(20dd)`` group, else null."""
    t = col_of(title)
    y19 = F.nullif(F.regexp_extract(t, YEAR_19_PATTERN, 1), F.lit(""))
    y20 = F.nullif(F.regexp_extract(t, YEAR_20_PATTERN, 1), F.lit(""))
    return F.coalesce(y19, y20).cast("int")


def clean_title(title: str | Column) -> Column:
    """Title without its last parenthesised tail; empty or null titles give null."""
    t = F.nullif(col_of(title), F.lit(""))
    return F.regexp_replace(t, LAST_PAREN_PATTERN, "")


def epoch_seconds_to_ntz(seconds: str | Column) -> Column:
    """Zone-free date-time of epoch seconds (UTC wall clock), whatever the session zone."""
    return F.timestamp_add("SECOND", col_of(seconds), _epoch_ntz())


def ntz_to_epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds (rounded down) of a zone-free date-time, as INT."""
    micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), col_of(ts))
    return F.floor(micros / F.lit(1_000_000)).cast("int")


def parsed_user_id(line: str | Column) -> Column:
    """BIGINT user id of a console line, or null when the line is not a valid id."""
    digits = F.regexp_extract(col_of(line), CONSOLE_ID_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def normalised_action(action: str | Column) -> Column:
    """Change-feed action trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(col_of(action), r"^\s+|\s+$", ""))

