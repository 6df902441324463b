"""How many bikes are out, or short at a station, at the worst moment of each day.

Both questions need a running count in order of time, which one task alone could not
keep up for a busy system. Events of one moment are first added up where they are
read. The running count is then taken in short spans of time, each with its sum and its
lowest and highest point, and these are combined along the day and from day to day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _midnight(date: Column) -> Column:
    return date.cast("timestamp_ntz")


def _extremes(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the lowest and highest running sum of ``change`` by ``moment``, with the first moment of the highest.

    Moments are distinct within ``keys``, which hold one day. Hours are summed up
    apart, then one after the other.
    """
    hours = Window.partitionBy(*keys, "hour")
    so_far = F.sum("change").over(hours.orderBy("moment"))
    points = events.withColumn("hour", F.hour("moment")).withColumn("sum", so_far)
    spans = points.groupBy(*keys, "hour").agg(
        F.sum("change").alias("total"), F.min("sum").alias("low"), F.max("sum").alias("high"),
        F.min_by("moment", F.struct(-F.col("sum"), "moment")).alias("at"),
    )
    before = F.sum("total").over(Window.partitionBy(*keys).orderBy("hour")) - F.col("total")
    days = spans.select(*keys, (before + F.col("low")).alias("low"), (before + F.col("high")).alias("high"), "at")
    return days.groupBy(*keys).agg(F.min("low").alias("low"), F.max("high").alias("high"), F.min_by("at", F.struct(-F.col("high"), "at")).alias("high_at"))


def peak_bikes_in_use(clean: DataFrame) -> DataFrame:
    """The most trips under way at once per system and day, and the first moment of it.

    A trip is under way from its start up to, but not including, its end. Days that a
    trip only passes through count too, and bikes still out at midnight are carried over.
    """
    both = F.array(F.struct(F.col("start_date").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("end_date").alias("moment"), F.lit(-1).alias("change")))
    events = clean.where(F.col("end_date") > F.col("start_date")).select("system", F.explode(both).alias("e")).select("system", "e.*")
    events = events.groupBy("system", "moment").agg(F.sum("change").alias("change")).withColumn("dt", F.to_date("moment"))
    in_order = Window.partitionBy("system").orderBy("dt")  # one row per day
    days = events.groupBy("system", "dt").agg(F.sum("change").alias("change"))
    days = days.select("system", "dt", "change", F.sum("change").over(in_order).alias("out"), F.lead("dt").over(in_order).alias("next"))
    until = F.when(F.col("out") > 0, F.date_sub("next", 1)).otherwise(F.col("dt"))
    days = days.select("system", "change", "out", F.posexplode(F.sequence("dt", until)).alias("later", "dt"))
    carried = F.when(F.col("later") == 0, F.col("out") - F.col("change")).otherwise(F.col("out"))
    mornings = days.select("system", _midnight(F.col("dt")).alias("moment"), carried.alias("change"), "dt")
    moments = events.unionByName(mornings).groupBy("system", "dt", "moment").agg(F.sum("change").alias("change"))
    return _extremes(moments, ["system", "dt"]).where("high > 0").select("system", "dt", F.col("high").alias("peak"), F.col("high_at").alias("peak_at"))


def station_stock_need(clean: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at midnight to get through the day.

    The balance of arrivals and departures begins at 0 every midnight; what it falls
    below 0 at its lowest is needed in bikes, what it rises above 0 in docks.
    """
    both = F.array(
        F.struct(F.col("start_station_code").alias("code"), F.col("start_date").alias("moment"), F.lit(-1).alias("change")),
        F.struct(F.col("end_station_code").alias("code"), F.col("end_date").alias("moment"), F.lit(1).alias("change")),
    )
    events = clean.select("system", F.explode(both).alias("e")).select("system", "e.*").where("code is not null")
    events = events.groupBy("system", "code", "moment").agg(F.sum("change").alias("change")).withColumn("dt", F.to_date("moment"))
    days = _extremes(events, ["system", "code", "dt"])
    return days.select("system", "code", "dt", F.greatest(-F.col("low"), F.lit(0)).cast("bigint").alias("bikes_needed"), F.greatest("high", F.lit(0)).cast("bigint").alias("docks_needed"))
