"""Column expressions that read raw log lines the way the yearly report does.

Every function here maps a Column to a Column and stays inside Spark's
built-in expressions, so the work runs in the JVM under whole-stage codegen
and never passes rows through Python.

A raw line looks like ``time|organization|person|last`` where ``last`` is
the direction (``-1`` entry, ``1`` exit) in the attendance log and the
publication id in the publication log.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed run of ASCII digits and nothing else ("+007", "-1", "0").
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"

# The only accepted time shape: "yyyy-MM-dd HH:mm:ss" in ASCII digits.
# "\z" (not "$") so that a trailing carriage return does not pass.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def normalize_line(line: Column) -> Column:
    """Clean one raw line as the report reads it.

    Newlines at the end go, every remaining newline becomes ", ", and the
    text is cut before the first square bracket.  Carriage returns, spaces
    and case are kept.  The result holds no newline and no bracket, so the
    function is idempotent.
    """
    # Most lines hold neither a newline nor a bracket; skip the string
    # rewriting for them.
    joined = F.when(
        line.contains("\n"), F.replace(F.rtrim(line, F.lit("\n")), F.lit("\n"), F.lit(", "))
    ).otherwise(line)
    return F.when(
        joined.contains("[") | joined.contains("]"), F.regexp_extract(joined, r"^[^\[\]]*", 0)
    ).otherwise(joined)


def split_fields(normalized: Column) -> Column:
    """Split a normalised line at ``|``, dropping empty fields at the end only.

    A text without any pipe is a one-element array, even when empty; a text
    of pipes only is an empty array.
    """
    without_trailing = F.when(
        normalized.endswith("|"), F.rtrim(normalized, F.lit("|"))
    ).otherwise(normalized)
    return (
        F.when(~normalized.contains("|"), F.array(normalized))
        .when(without_trailing == "", F.array().cast("array<string>"))
        .otherwise(F.split(without_trailing, r"\|", -1))
    )


def field(fields: Column, position: int) -> Column:
    """Field at a zero-based position, or null when the array is shorter."""
    return F.get(fields, position)


def parse_local_time(text: Column) -> Column:
    """Read a zone-less ``yyyy-MM-dd HH:mm:ss`` time with lenient calendar rules.

    Null unless the shape is exact, the year is 0001-9999, the month 01-12,
    the day 01-31, and the time 00:00:00-23:59:59 or exactly 24:00:00.  A day
    past the month's end is lowered to the month's last day, and 24:00:00 is
    midnight of the following day.  The result is a TIMESTAMP_NTZ, so the
    session time zone and daylight saving never shift it.
    """
    shaped = text.rlike(LOCAL_TIME_PATTERN)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    year, month, day = part(1, 4), part(6, 2), part(9, 2)
    hour, minute, second = part(12, 2), part(15, 2), part(18, 2)
    in_range = (
        (year >= 1)
        & month.between(1, 12)
        & day.between(1, 31)
        & (
            ((hour <= 23) & (minute <= 59) & (second <= 59))
            | ((hour == 24) & (minute == 0) & (second == 0))
        )
    )
    # Common case: a real calendar day before 24:00, which Spark's own
    # string-to-timestamp cast reads exactly.  Only a day past the month's
    # end or 24:00:00 takes the lenient arithmetic below.
    exact = F.when(hour <= 23, text.try_cast("timestamp_ntz"))
    month_start = F.try_make_timestamp_ntz(
        year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    last_day = F.dayofmonth(F.last_day(month_start))
    offset = F.make_dt_interval(F.least(day, last_day) - 1, hour, minute, second)
    return F.when(shaped & in_range, F.coalesce(exact, month_start + offset))


def strict_int(text: Column) -> Column:
    """Read a field as a 32-bit integer only if it is an optional sign and ASCII digits.

    Leading zeros are allowed (``+007`` is 7).  Spaces, other digit scripts,
    decimal points, words and values outside the 32-bit range give null.
    """
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("int"))
