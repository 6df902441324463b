"""Timestamp parsing and calendar parts, all as built-in Spark expressions.

Parsing never goes through the session time zone: text is rewritten to one
canonical layout and cast to ``timestamp_ntz``, so a wall-clock time inside a
daylight-saving gap is kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, ' ' or 'T', H:mm[:ss[.fraction]] with 1-9 fraction digits (only the
# first six are kept), then an optional 'Z' or +hh:mm / -hh:mm offset that is ignored.
ISO_LAYOUT = r"^(\d{4}-\d{2}-\d{2})[ T](\d{1,2}:\d{2})(?:(:\d{2})(?:(\.\d{1,6})\d{0,3})?)?(?:Z|[+-]\d{2}:\d{2})?$"
# The part of it that Spark casts as it stands: no offset, no digits past the sixth.
PLAIN_LAYOUT = r"^\d{4}-\d{2}-\d{2}[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?$"
# M/d/yyyy H:mm[:ss], month first.
US_LAYOUT = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{2}(?::\d{2})?)$"


def parse_wall_clock(text: Column, day_first: bool = False) -> Column:
    """Parse trip time text into ``timestamp_ntz``; null when it fits no accepted layout.

    Invalid calendar dates, hours past 23, two-digit years and free text give null.
    """
    iso = F.regexp_replace(text, ISO_LAYOUT, "$1 $2$3$4")
    slash = F.regexp_replace(text, US_LAYOUT, "$3-$2-$1 $4" if day_first else "$3-$1-$2 $4")
    # the layouts of most trips come first, as each test and rewriting is paid per line
    canonical = F.when(text.rlike(PLAIN_LAYOUT), text).when(text.rlike(US_LAYOUT), slash).when(text.rlike(ISO_LAYOUT), iso)
    return canonical.try_cast("timestamp_ntz")


def slash_date(text: Column, day_first: bool) -> Column:
    """The date of ``M/d/yyyy H:mm[:ss]`` or ``d/M/yyyy H:mm[:ss]`` text; null if it is none."""
    parts = "$3-$2-$1" if day_first else "$3-$1-$2"
    return F.when(text.rlike(US_LAYOUT), F.regexp_replace(text, US_LAYOUT, parts)).try_cast("date")


def date_prefix(column: str) -> str:
    """Output prefix of a timestamp column: its name with every 'date' removed."""
    return column.replace("date", "")


def iso_weekday(ts: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7, independent of locale and time zone."""
    return F.weekday(ts) + 1


def time_ratio(ts: Column) -> Column:
    """Fraction of the day elapsed, from whole seconds: (h + m/60 + s/3600) / 24."""
    return (F.hour(ts) + F.minute(ts) / 60.0 + F.second(ts) / 3600.0) / 24.0


def date_part_columns(ts: Column, prefix: str) -> dict[str, Column]:
    """The nine derived columns of one timestamp, keyed by output name, in output order."""
    return {
        f"{prefix}dt": F.to_date(ts),
        f"{prefix}year": F.year(ts),
        f"{prefix}month": F.month(ts),
        f"{prefix}day": F.dayofmonth(ts),
        f"{prefix}hour": F.hour(ts),
        f"{prefix}minute": F.minute(ts),
        f"{prefix}second": F.second(ts),
        f"{prefix}time_ratio": time_ratio(ts),
        f"{prefix}day_of_week": iso_weekday(ts),
    }


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, the fraction truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def wall_clock_hour(ts: Column) -> Column:
    """The start of a wall-clock timestamp's hour, without passing through the session's time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))
