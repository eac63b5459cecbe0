"""Column expressions that turn raw station text into typed readings.

Every function here returns a ``Column`` built from Spark's own SQL
functions, so cleaning stays inside whole-stage code generation and never
leaves the JVM.  Nothing here triggers a job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the station archive uses; each is a parameter default below.
MISSING_SENTINEL = -9999        # marks a missing measure in station files
TENTHS_DIVISOR = 10             # measures arrive in tenths of a unit
STATION_EXTENSION = ".txt"      # removed from a file name to give the station id

_WHITESPACE = " \t\n\r\f\u000b"  # the characters trimmed from both ends of a value
# A plain decimal number; group 1 is its whole part (sign and digits).
_DECIMAL_NUMBER = r"^([+-]?[0-9]+)(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line ends)."""
    return F.btrim(_col(c), F.lit(_WHITESPACE))


def compact_date(c: Column | str) -> Column:
    """Read ``yyyyMMdd`` text as a date.

    The trimmed text must be exactly eight digits forming a real calendar
    date; anything else (ISO text, ``19850230``, junk, NULL) gives NULL and
    never raises.
    """
    # text of eight characters is no date if any of them is white space, so only other text needs trimming
    t = F.when(F.length(_col(c)) == 8, _col(c)).otherwise(strip_whitespace(c))
    iso = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    # the cast accepts nothing but digits, except after a day of one digit
    return F.when((F.length(t) == 8) & F.substring(t, 8, 1).between("0", "9"), iso.try_cast("date"))


def whole_tenths(c: Column | str, sentinel: int = MISSING_SENTINEL) -> Column:
    """Read measure text as a whole number of tenths.

    The trimmed text must be a plain decimal number (optional sign, digits,
    optional fraction); the fraction is cut toward zero.  Unreadable text
    and any spelling of the sentinel (``-9999``, ``  -9999``, ``-9999.0``)
    give NULL.
    """
    plain = _col(c).try_cast("int")
    # regexp_extract gives "" when the text is not a number, and "" casts to NULL;
    # most texts are plain whole numbers and need neither this nor trimming
    other = F.regexp_extract(strip_whitespace(c), _DECIMAL_NUMBER, 1).try_cast("int")
    return F.nullif(F.when(plain.cast("string") == _col(c), plain).otherwise(other), F.lit(sentinel))


def scaled(tenths: Column | str, divisor: int = TENTHS_DIVISOR) -> Column:
    """Divide a whole number of tenths by ``divisor`` into ``decimal(18,2)``."""
    if divisor in (10, 100):  # exact, and cheaper than a division
        return (_col(tenths).cast("decimal(16,0)") * F.lit(1 / Decimal(divisor))).cast("decimal(18,2)")
    return (_col(tenths).cast("decimal(18,2)") / F.lit(divisor)).cast("decimal(18,2)")


def station_id(filename: Column | str, extension: str = STATION_EXTENSION) -> Column:
    """The station id: the file name with every ``extension`` removed (case-sensitive)."""
    return F.replace(_col(filename), F.lit(extension), F.lit(""))


def daily_key(day: Column | str, region: Column | str) -> Column:
    """``yyyy-MM-dd-<station>``; the bare station when the date is NULL."""
    return F.concat_ws("-", _col(day).cast("string"), _col(region))


def year_text(year: Column | str) -> Column:
    """A year as at least four digits."""
    return F.lpad(_col(year).cast("string"), 4, "0")


def yearly_key(region: Column | str, year: Column | str) -> Column:
    """``<station>-<yyyy>``; the bare station when the year is NULL."""
    return F.concat_ws("-", _col(region), year_text(year))


def hundredths(c: Column | str) -> Column:
    """A ``decimal(18,2)`` value as an exact whole number of hundredths."""
    return (_col(c) * 100).cast("long")


def half_away_quotient(total: Column, n: Column) -> Column:
    """``total / n`` rounded half away from zero to a whole number, exactly.

    Both inputs are longs; the result is computed in integer arithmetic so
    that large groups never suffer the double-rounding of decimal division.
    NULL when ``n`` is zero or NULL.
    """
    # floor((2|t| + n) / 2n) is |t| / n rounded half up; a - a mod b is an
    # exact multiple of b, so the decimal division below has no remainder.
    a = F.abs(total) * 2 + n
    b = n * 2
    exact = ((a - F.pmod(a, b)).cast("decimal(20,0)") / b.cast("decimal(20,0)")).cast("long")
    return F.when(n > 0, F.when(total < 0, -exact).otherwise(exact))


def hundredths_to_decimal(c: Column) -> Column:
    """A whole number of hundredths as ``decimal(18,2)``."""
    return (c.cast("decimal(38,0)") / F.lit(100)).cast("decimal(18,2)")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
