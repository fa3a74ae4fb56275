"""Column expressions for codes, dates and numbers delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aggregate codes in the pollutant feed: the region (0) and its eight departments.
ROLLUP_CODES = ["0", "75", "77", "78", "91", "92", "93", "94", "95"]

# Departments of the region, used as default code prefixes.
REGION_DEPARTMENTS = ["75", "77", "78", "91", "92", "93", "94", "95"]

# Text tokens the indicator exports use for a missing value (besides empty text).
NULL_TOKENS = ["N/A - résultat non disponible", "N/A - division par 0", "s", "nd"]

_DMY = r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z"
_DECIMAL = r"\A[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, spaces)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL, so null tests and aggregates treat both alike."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def parse_dmy_date(c: str | Column) -> Column:
    """Parse ``d/m/yyyy`` with one- or two-digit day and month; anything else is null.

    Impossible days such as ``31/02/2017`` become null because the rebuilt ISO
    text fails a ``try_cast``.
    """
    c = col_of(c)
    day = F.regexp_extract(c, _DMY, 1)
    month = F.regexp_extract(c, _DMY, 2)
    year = F.regexp_extract(c, _DMY, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(_DMY), iso.try_cast("date"))


def parse_decimal_comma(c: str | Column) -> Column:
    """Read ``12,50`` (or ``12.50``) as a double; an exponent may follow. Other text is null."""
    text = strip_ws(c)
    return F.when(text.rlike(_DECIMAL), F.translate(text, ",", ".").try_cast("double"))


def null_if_token(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """Empty text and the listed tokens become null; other text passes through."""
    c = col_of(c)
    trimmed = strip_ws(c)
    return F.when((trimmed != "") & ~trimmed.isin(list(tokens)), c)


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar day of an epoch-seconds instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))
