"""The table that demand studies start from: every station in every hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.datetimes import iso_weekday, wall_clock_hour
from spokewise.operators.holidays import attach_holidays, holiday_reach
from spokewise.operators.sizing import sized_broadcast

DAY, WEEK, MONTH = 24, 168, 672  # hours


def hourly_demand_panel(trips: DataFrame, regions: DataFrame, holidays: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Departures per station and hour from ``first`` to ``last``, hours without any included.

    A station is a start code with at least one trip in the period. The departures one
    day and one week before, and the mean of the four weeks before, are null where they
    would reach back before the period; the distances to the nearest holidays are null
    for a system without region. Trips are counted per hour before the hours in between
    are filled in, so a station's series is as long as the period, however busy it is.
    """
    starts = trips.where(F.col("start_station_code").isNotNull() & F.to_date("start_date").between(F.lit(first), F.lit(last)))
    counts = starts.groupBy("system", F.col("start_station_code").alias("code"), wall_clock_hour(F.col("start_date")).alias("hour_start")).agg(F.count(F.lit(1)).alias("departures"))
    begin, end = (F.lit(str(d)).cast("timestamp_ntz") for d in (first, last + dt.timedelta(days=1)))
    hours = F.sequence(begin, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    every = counts.select("system", "code").distinct().select("system", "code", F.explode(hours).alias("hour_start"))
    full = every.join(counts, ["system", "code", "hour_start"], "left").fillna(0, ["departures"])
    series = Window.partitionBy("system", "code").orderBy("hour_start")
    full = full.select(
        "*",
        F.lag("departures", DAY).over(series).alias("day_before"),
        F.lag("departures", WEEK).over(series).alias("week_before"),
        F.when(F.row_number().over(series) > MONTH, F.avg("departures").over(series.rowsBetween(-MONTH, -1))).alias("mean_4_weeks"),
        F.to_date("hour_start").alias("dt"),
    )
    days = trips.select("system").distinct().join(regions, "system", "left").select("system", "region", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("dt"))
    near = attach_holidays(days, sized_broadcast(holiday_reach(holidays)), "region", "dt").select("system", "dt", *(F.when(F.col("region").isNotNull(), F.col(c)).alias(c) for c in ("next_delay", "prev_delay")))
    return full.join(sized_broadcast(near), ["system", "dt"], "left").select(
        "system", "code", "hour_start", "departures", "day_before", "week_before", "mean_4_weeks",
        iso_weekday(F.col("dt")).alias("day_of_week"), "next_delay", "prev_delay",
    )
