"""Holidays: rule expansion, merged names, and the as-of calendar of holiday distances.

The calendar is built from the holidays alone: each holiday is spread over the
365 days before and after it, and the nearest one per (region, date) wins. Its
size depends on the holiday table only (about 730 rows per holiday), never on
the trips, so trips need a single equi-join against a small dimension instead
of a per-trip search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REACH_DAYS = 365


def merged_holidays(holiday_dates: DataFrame) -> DataFrame:
    """One row per region and date; names trimmed, deduplicated, code-point sorted, joined by ', '."""
    return holiday_dates.groupBy("region", "holiday_date").agg(
        F.array_join(F.array_sort(F.collect_set(F.trim("holiday_name"))), ", ").alias("holiday_name")
    )


def _spread(holidays: DataFrame, direction: int, reach: int) -> DataFrame:
    offsets = holidays.select(
        "region", "holiday_date", "holiday_name", F.explode(F.sequence(F.lit(0), F.lit(reach))).alias("d")
    )
    dt = F.date_sub("holiday_date", F.col("d")) if direction > 0 else F.date_add("holiday_date", F.col("d"))
    return offsets.select("region", dt.alias("dt"), "d", "holiday_name")


def holiday_reach(holiday_dates: DataFrame, reach: int = REACH_DAYS) -> DataFrame:
    """Every (region, dt) within ``reach`` days of a holiday, with the nearest one each way.

    Columns: region, dt, next_delay, next_holiday, prev_delay, prev_holiday; a
    direction with no holiday in reach is null here and filled by
    :func:`attach_holidays`.
    """
    merged = merged_holidays(holiday_dates)
    ahead = _spread(merged, 1, reach).groupBy("region", "dt").agg(
        F.min("d").cast("int").alias("next_delay"), F.min_by("holiday_name", "d").alias("next_holiday")
    )
    behind = _spread(merged, -1, reach).groupBy("region", "dt").agg(
        F.min("d").cast("int").alias("prev_delay"), F.min_by("holiday_name", "d").alias("prev_holiday")
    )
    return ahead.join(behind, ["region", "dt"], "full")


def fill_unreached(df: DataFrame, date_col: str, reach: int = REACH_DAYS) -> DataFrame:
    """With no holiday in reach a delay is ``reach`` and the name null; a null date keeps nulls."""
    known = F.col(date_col).isNotNull()
    return df.withColumn("next_delay", F.when(known, F.coalesce("next_delay", F.lit(reach))).cast("int")).withColumn(
        "prev_delay", F.when(known, F.coalesce("prev_delay", F.lit(reach))).cast("int")
    )


def attach_holidays(df: DataFrame, reach_table: DataFrame, region_col: str = "region", date_col: str = "start_dt") -> DataFrame:
    """Left join the four holiday columns by region and date; ``reach_table`` should be broadcast."""
    cal = reach_table.select(
        F.col("region").alias("_h_region"),
        F.col("dt").alias("_h_dt"),
        "next_delay",
        "next_holiday",
        "prev_delay",
        "prev_holiday",
    )
    cond = (F.col(region_col) == F.col("_h_region")) & (F.col(date_col) == F.col("_h_dt"))
    joined = df.join(cal, cond, "left").drop("_h_region", "_h_dt")
    return fill_unreached(joined, date_col)


def holiday_calendar(dates: DataFrame, holiday_dates: DataFrame, reach: int = REACH_DAYS) -> DataFrame:
    """For each (region, dt), the nearest holiday ahead and behind within ``reach`` days, ordered."""
    reach_table = holiday_reach(holiday_dates, reach)
    out = attach_holidays(dates.select("region", "dt").distinct(), reach_table, "region", "dt")
    return out.select("region", "dt", "next_delay", "next_holiday", "prev_delay", "prev_holiday").orderBy("region", "dt")


def _easter_sunday(year):
    """Western (Gregorian) Easter Sunday of a year column (anonymous Gregorian algorithm)."""
    a = year % 19
    b = F.floor(year / 100)
    c = year % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = ((h + l_ - 7 * m + 114) % 31) + 1
    return F.make_date(year, month.cast("int"), day.cast("int"))


def _iso_dow(d):
    return F.weekday(d) + 1


def expand_holiday_rules(rules: DataFrame, first_year: int = 2018, last_year: int = 2025) -> DataFrame:
    """Named holiday dates per region from statutory rules, for the given inclusive years.

    Rule kinds: fixed (month/day), nth_weekday, last_weekday, weekday_before (the
    last given weekday strictly before month/day) and easter_offset. A rule with
    ``shift_weekend`` falling on Saturday or Sunday adds '<name> (observed)' on
    the following Monday.
    """
    years = rules.select(
        "*",
        F.explode(
            F.sequence(
                F.greatest(F.col("first_year"), F.lit(first_year)), F.least(F.col("last_year"), F.lit(last_year))
            )
        ).alias("year"),
    ).where(F.col("year").between(F.greatest("first_year", F.lit(first_year)), F.least("last_year", F.lit(last_year))))
    first_of_month = F.make_date("year", "month", F.lit(1))
    anchor = F.make_date("year", "month", F.coalesce("day", F.lit(1)))
    wd = F.col("weekday")
    nth = F.date_add(first_of_month, ((wd - _iso_dow(first_of_month) + 7) % 7 + (F.col("nth") - 1) * 7).cast("int"))
    month_end = F.last_day(first_of_month)
    last = F.date_sub(month_end, ((_iso_dow(month_end) - wd + 7) % 7).cast("int"))
    day_before = F.date_sub(anchor, F.lit(1))
    before = F.date_sub(day_before, ((_iso_dow(day_before) - wd + 7) % 7).cast("int"))
    easter = F.date_add(_easter_sunday(F.col("year")), F.coalesce("offset_days", F.lit(0)).cast("int"))
    date = (
        F.when(F.col("kind") == "fixed", anchor)
        .when(F.col("kind") == "nth_weekday", nth)
        .when(F.col("kind") == "last_weekday", last)
        .when(F.col("kind") == "weekday_before", before)
        .when(F.col("kind") == "easter_offset", easter)
    )
    dated = years.select("region", "holiday_name", "shift_weekend", date.alias("holiday_date")).where(
        F.col("holiday_date").isNotNull()
    )
    dow = _iso_dow(F.col("holiday_date"))
    observed = dated.where(F.col("shift_weekend") & (dow >= 6)).select(
        "region",
        F.date_add("holiday_date", (8 - dow).cast("int")).alias("holiday_date"),
        F.concat(F.col("holiday_name"), F.lit(" (observed)")).alias("holiday_name"),
    )
    return dated.select("region", "holiday_date", "holiday_name").unionByName(observed).distinct()
