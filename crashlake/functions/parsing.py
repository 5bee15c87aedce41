"""Column expressions that parse and clean raw export text.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never leave the JVM. They are safe under
ANSI mode: malformed input gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric text: optional spaces, optional sign, digits with an optional point and
# fraction (or a point and digits), an optional exponent, optional spaces.
NUMERIC_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"

# ISO local date-time: a date, then optionally 'T' or one space, hh:mm, and
# optionally :ss with a fraction.
ISO_LOCAL_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?\z"
)

# Strict US 12-hour form M/D/YYYY h:mm:ss AM|PM, with one or two digits for
# month, day, hour, minute and second and an upper-case meridiem.
US_TIMESTAMP_PATTERN = (
    r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2}) (AM|PM)\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(c: Column) -> Column:
    return c.try_cast("int")


# Characters that Java's \s matches, trimmed around numeric text.
_SPACES = " \t\n\u000b\f\r"


def numeric_or_null(c: Column | str) -> Column:
    """Parse numeric text as a double; anything else (NaN, 'n/a', '1d') is NULL.

    One regular expression gates the form; the cast then reads the trimmed text.
    """
    c = _col(c)
    return F.when(c.rlike(NUMERIC_PATTERN), F.trim(c, F.lit(_SPACES)).try_cast("double"))


def numeric_or_sentinel(c: Column | str, sentinel: float = -1.0) -> Column:
    """Parse numeric text as a double, falling back to ``sentinel``."""
    return F.coalesce(numeric_or_null(c), F.lit(float(sentinel)))


def truncated_int_or_sentinel(c: Column | str, sentinel: int = -1) -> Column:
    """Parse numeric text, truncate toward zero to an int; invalid or out of range gives ``sentinel``."""
    return F.coalesce(numeric_or_null(c).try_cast("int"), F.lit(int(sentinel)))


def blank_to_null(c: Column | str) -> Column:
    """Turn exactly the empty string into NULL; no trimming."""
    c = _col(c)
    return F.nullif(c, F.lit(""))


def label_or_sentinel(c: Column | str, sentinel: str) -> Column:
    """NULL or exactly '' becomes ``sentinel``; other text is kept as it is."""
    return F.coalesce(blank_to_null(c), F.lit(sentinel))


def iso_local_timestamp(c: Column | str) -> Column:
    """Parse an ISO local date-time as TIMESTAMP_NTZ; a date alone is midnight.

    Impossible days and out-of-range times give NULL. Fractions beyond
    microseconds are truncated. One regular expression checks the form;
    the fields are then read at their fixed positions.
    """
    c = _col(c)
    year, month, day = _int(F.substring(c, 1, 4)), _int(F.substring(c, 6, 2)), _int(F.substring(c, 9, 2))
    n = F.length(c)
    hour = F.when(n >= 16, _int(F.substring(c, 12, 2))).otherwise(F.lit(0))
    minute = F.when(n >= 16, _int(F.substring(c, 15, 2))).otherwise(F.lit(0))
    second = F.when(n >= 19, _int(F.substring(c, 18, 2))).otherwise(F.lit(0))
    fraction = F.when(n >= 21, _int(F.rpad(F.substring(c, 21, 6), 6, "0"))).otherwise(F.lit(0))
    micros = (second.cast("bigint") * F.lit(1000000) + fraction.cast("bigint")).cast("decimal(10,0)")
    seconds = (micros / F.lit(1000000).cast("decimal(7,0)")).try_cast("decimal(8,6)")
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        c.rlike(ISO_LOCAL_PATTERN) & in_range,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds),
    )


def strict_us_timestamp(c: Column | str) -> Column:
    """Parse the strict form M/D/YYYY h:mm:ss AM|PM as TIMESTAMP_NTZ, else NULL.

    Hour must be 1 to 12 (12 AM is midnight), minute and second 0 to 59, and
    the date a real calendar date. One regular expression checks the form;
    the fields are then cut out at their separators.
    """
    c = _col(c)
    date_part = F.substring_index(c, " ", 1)
    time_part = F.substring_index(F.substring_index(c, " ", 2), " ", -1)
    month = _int(F.substring_index(date_part, "/", 1))
    day = _int(F.substring_index(F.substring_index(date_part, "/", 2), "/", -1))
    year = _int(F.substring_index(date_part, "/", -1))
    hour12 = _int(F.substring_index(time_part, ":", 1))
    minute = _int(F.substring_index(F.substring_index(time_part, ":", 2), ":", -1))
    second = _int(F.substring_index(time_part, ":", -1))
    meridiem = F.substring_index(c, " ", -1)
    hour = F.pmod(hour12, F.lit(12)) + F.when(meridiem == "PM", F.lit(12)).otherwise(F.lit(0))
    valid = c.rlike(US_TIMESTAMP_PATTERN) & hour12.between(1, 12) & (minute <= 59) & (second <= 59)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def is_strict_us_timestamp(c: Column | str) -> Column:
    """True when the text parses under :func:`strict_us_timestamp`; NULL text is false."""
    return strict_us_timestamp(c).isNotNull()


def number_label(c: Column | str) -> Column:
    """A number rendered as a category label, such as 30.0 for an age of thirty."""
    return _col(c).cast("double").cast("string")
