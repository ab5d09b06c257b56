"""Column expressions used by the jobs.

All are built from Spark's built-in functions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points paid for finishing positions 1 to 10 under the current rules.
MODERN_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)

_CLOCK_TIME = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
_LAP_TIME = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """``forename || ' ' || surname``, each part exactly as given; NULL if either part is NULL."""
    return F.concat(_c(forename), F.lit(" "), _c(surname))


def utc_start_timestamp(date: Column | str, clock_time: Column | str) -> Column:
    """Race date plus a local ``HH:mm:ss`` start time as a timestamp read in UTC.

    The time must be exactly two-digit hours 00-23, minutes and seconds 00-59;
    anything else ('TBC', '', '1400', '25:00:00', '14:60:00', NULL) gives NULL
    without failing the job.
    """
    t = _c(clock_time)
    d = _c(date)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _CLOCK_TIME, i).try_cast("int")

    return F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), part(1), part(2), part(3).cast("decimal(8,6)"), F.lit("UTC")
    )


def decimal_or_null(text: Column | str, to_type: str = "float") -> Column:
    """Text with surrounding spaces removed, read as a plain decimal number, else NULL."""
    t = F.trim(_c(text))
    return F.when(t.rlike(_DECIMAL), t.try_cast(to_type))


def is_decimal_text(text: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number, NULL when the text is NULL."""
    return F.trim(_c(text)).rlike(_DECIMAL)


def lap_time_ms(text: Column | str) -> Column:
    """A ``M:SS.mmm`` time (spaces around it allowed) as milliseconds; anything else is NULL."""
    t = F.trim(_c(text))

    def part(i: int) -> Column:
        return F.regexp_extract(t, _LAP_TIME, i).try_cast("int")

    return (part(1) * 60000 + part(2) * 1000 + part(3)).cast("int")


def only_digits(text: Column | str) -> Column:
    """True when the text is made only of the digits 0-9 (and is not empty)."""
    return _c(text).rlike(r"^[0-9]+$")


def modern_points(position: Column | str) -> Column:
    """Points for a finishing position under the current table; 0 outside the top ten or NULL."""
    pos = _c(position)
    expr = F.lit(0)
    for place in range(len(MODERN_POINTS), 0, -1):
        expr = F.when(pos == place, F.lit(MODERN_POINTS[place - 1])).otherwise(expr)
    return F.coalesce(expr, F.lit(0))


def is_win(position: Column | str) -> Column:
    """Position 1; NULL position is not a win."""
    return F.coalesce(_c(position) == 1, F.lit(False))


def is_podium(position: Column | str) -> Column:
    """Position 1 to 3; NULL position is not a podium."""
    return F.coalesce(_c(position).between(1, 3), F.lit(False))
