"""Trip analytics over clean trips: demand profiles, station flows, routes and durations.

All of these are hash aggregations with map-side combining, so a hot station
(one code carrying a large share of trips) is reduced per task before any
shuffle. Exact percentiles use Spark's nearest-rank ``percentile_disc``, whose
value counts combine per task, never collecting a group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.datetimes import iso_weekday, month_start


def nearest_rank(col: str, fraction: float) -> Column:
    """Exact nearest-rank percentile: the smallest value whose share of values at or
    below it reaches ``fraction``. Value counts combine per task before the shuffle,
    so a group's memory is bounded by its distinct values, not its rows."""
    return F.expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY {col})")


def station_daily_activity(clean: DataFrame, within: tuple[str, ...] = ("system",)) -> DataFrame:
    """Departures, arrivals and net flow per station and day (null codes left out).

    Each trip is read once and yields a departure and an arrival event. ``within``
    names the columns that tell stations of one code apart.
    """
    events = clean.select(
        *within,
        F.explode(
            F.array(
                F.struct(F.col("start_station_code").alias("code"), F.to_date("start_date").alias("dt"),
                         F.lit(1).alias("d"), F.lit(0).alias("a")),
                F.struct(F.col("end_station_code").alias("code"), F.to_date("end_date").alias("dt"),
                         F.lit(0).alias("d"), F.lit(1).alias("a")),
            )
        ).alias("e"),
    ).select(*within, "e.*").where(F.col("code").isNotNull())
    out = events.groupBy(*within, "code", "dt").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )
    return out.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def station_activity_span(daily: DataFrame) -> DataFrame:
    return daily.groupBy("system", "code").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("departures").cast("bigint").alias("total_departures"),
        F.sum("arrivals").cast("bigint").alias("total_arrivals"),
    )


def station_rolling_week(daily: DataFrame) -> DataFrame:
    """Departures of each station over the seven days ending on each day with departures."""
    days = F.unix_date("dt")
    w = Window.partitionBy("system", "code").orderBy(days).rangeBetween(-6, 0)
    dep = daily.where(F.col("departures") > 0)
    return dep.select(
        "system",
        "code",
        "dt",
        F.sum("departures").over(w).cast("bigint").alias("departures_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days_7d"),
    )


def od_matrix_monthly(clean: DataFrame) -> DataFrame:
    both = clean.where(F.col("start_station_code").isNotNull() & F.col("end_station_code").isNotNull())
    return both.groupBy("system", month_start(F.col("start_date")).alias("month"), "start_station_code", "end_station_code").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("duration_sec").alias("mean_duration_sec")
    )


def hourly_weekday_profile(clean: DataFrame) -> DataFrame:
    """Mean trips per ISO weekday and start hour, over the days of that weekday with trips."""
    t = clean.select("system", F.to_date("start_date").alias("dt"), F.hour("start_date").alias("hour"))
    t = t.withColumn("day_of_week", iso_weekday(F.col("dt")))
    counts = t.groupBy("system", "day_of_week", "hour").agg(F.count(F.lit(1)).alias("n_trips"))
    days = t.select("system", "dt", "day_of_week").distinct().groupBy("system", "day_of_week").agg(F.count(F.lit(1)).alias("n_days"))
    out = counts.join(days, ["system", "day_of_week"])
    return out.select(
        "system", F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "n_trips", "n_days",
        (F.col("n_trips") / F.col("n_days")).alias("avg_trips"),
    )


def duration_stats_monthly(clean: DataFrame) -> DataFrame:
    """Exact duration statistics per system and month, nearest-rank p50 and p90."""
    t = clean.select("system", month_start(F.col("start_date")).alias("month"), "duration_sec")
    out = t.groupBy("system", "month").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.min("duration_sec").alias("min_sec"),
        F.max("duration_sec").alias("max_sec"),
        F.avg("duration_sec").alias("mean_sec"),
        nearest_rank("duration_sec", 0.5).alias("p50_sec"),
        nearest_rank("duration_sec", 0.9).alias("p90_sec"),
    )
    return out.select(
        "system", "month", "n_trips", "min_sec", "max_sec", "mean_sec",
        F.col("p50_sec").cast("bigint"), F.col("p90_sec").cast("bigint"),
    )


def approx_duration_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 per system and month with a mergeable quantile sketch."""
    t = clean.select("system", month_start(F.col("start_date")).alias("month"), "duration_sec")
    q = F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy)
    out = t.groupBy("system", "month").agg(F.count(F.lit(1)).alias("n_trips"), q.alias("q"))
    return out.select(
        "system", "month", "n_trips",
        F.col("q")[0].cast("bigint").alias("q50_sec"),
        F.col("q")[1].cast("bigint").alias("q90_sec"),
        F.col("q")[2].cast("bigint").alias("q99_sec"),
    )


def approx_distinct_stations_daily(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct start stations per system and day with an HLL sketch (exact when small)."""
    t = clean.where(F.col("start_station_code").isNotNull()).select(
        "system", F.to_date("start_date").alias("dt"), "start_station_code"
    )
    out = t.groupBy("system", "dt").agg(F.hll_sketch_agg("start_station_code", lg_k).alias("sk"))
    return out.select("system", "dt", F.hll_sketch_estimate("sk").cast("bigint").alias("approx_stations"))


def route_counts(clean: DataFrame) -> DataFrame:
    both = clean.where(F.col("start_station_code").isNotNull() & F.col("end_station_code").isNotNull())
    return both.groupBy("system", "start_station_code", "end_station_code").agg(F.count(F.lit(1)).alias("n"))


def heavy_hitter_routes(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Directed routes carrying at least ``share`` of their system's trips, with trip counts.

    Routes are counted with a combining hash aggregation (bounded by station
    pairs per system), then compared with the system total, which is a second,
    tiny aggregation of the same counts.
    """
    routes = route_counts(clean)
    totals = routes.groupBy("system").agg(F.sum("n").alias("total"))
    out = routes.join(F.broadcast(totals), "system").where(F.col("n") >= F.lit(share) * F.col("total"))
    return out.select("system", "start_station_code", "end_station_code", F.col("n").cast("bigint").alias("est_trips"))


def top_start_stations_monthly(clean: DataFrame, k: int = 10) -> DataFrame:
    t = clean.where(F.col("start_station_code").isNotNull())
    counts = t.groupBy("system", month_start(F.col("start_date")).alias("month"), F.col("start_station_code").alias("code")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    w = Window.partitionBy("system", "month").orderBy(F.desc("departures"), F.asc("code"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("system", "month", F.col("rank").cast("int"), "code", "departures")


def top_routes_yearly(clean: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` directed routes per system and year (round trips excluded), with median duration."""
    t = clean.where(
        F.col("start_station_code").isNotNull() & F.col("end_station_code").isNotNull()
        & (F.col("start_station_code") != F.col("end_station_code"))
    ).select("system", F.year("start_date").alias("year"), "start_station_code", "end_station_code", "duration_sec")
    keys = ["system", "year", "start_station_code", "end_station_code"]
    counts = t.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_trips"))
    w = Window.partitionBy("system", "year").orderBy(F.desc("n_trips"), "start_station_code", "end_station_code")
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top_b = F.broadcast(top)
    med = t.join(top_b.select(*keys), keys, "left_semi").groupBy(*keys).agg(
        nearest_rank("duration_sec", 0.5).alias("median_duration_sec")
    )
    out = top.join(med, keys)
    return out.select(
        "system", F.col("year").cast("int"), F.col("rank").cast("int"), "start_station_code", "end_station_code",
        "n_trips", F.col("median_duration_sec").cast("bigint"),
    )


def round_trip_and_midnight_share(clean: DataFrame) -> DataFrame:
    rnd = (F.col("start_station_code") == F.col("end_station_code"))
    night = F.to_date("end_date") > F.to_date("start_date")
    out = clean.groupBy("system", F.year("start_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(F.when(rnd, 1).otherwise(0)).cast("bigint").alias("n_round"),
        F.sum(F.when(night, 1).otherwise(0)).cast("bigint").alias("n_overnight"),
    )
    return out.withColumn("share_round", F.col("n_round") / F.col("n_trips")).withColumn(
        "share_overnight", F.col("n_overnight") / F.col("n_trips")
    )


def daily_system_totals(clean: DataFrame, holiday_dates: DataFrame, regions: DataFrame) -> DataFrame:
    """Per system and day: trips, distinct start stations, ridden hours and a holiday flag."""
    t = clean.select("system", F.to_date("start_date").alias("dt"), "start_station_code", "duration_sec")
    out = t.groupBy("system", "dt").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_distinct("start_station_code").alias("n_stations"),
        F.sum(F.col("duration_sec") / 3600.0).alias("hours"),
    )
    hol = holiday_dates.select("region", F.col("holiday_date").alias("dt")).distinct().withColumn("is_holiday", F.lit(True))
    flagged = out.join(regions, "system", "left").join(F.broadcast(hol), ["region", "dt"], "left")
    return flagged.select(
        "system", "dt", "n_trips", "n_stations", "hours", F.coalesce("is_holiday", F.lit(False)).alias("is_holiday")
    )


def holiday_effect_ratio(daily: DataFrame) -> DataFrame:
    """Mean daily trips on holidays over mean trips on ordinary weekdays, per system and year."""
    d = daily.withColumn("year", F.year("dt").cast("int")).withColumn("wd", iso_weekday(F.col("dt")))
    out = d.groupBy("system", "year").agg(
        F.sum(F.when(F.col("is_holiday"), 1).otherwise(0)).cast("bigint").alias("n_holidays"),
        F.avg(F.when(F.col("is_holiday"), F.col("n_trips"))).alias("holiday_mean"),
        F.avg(F.when(~F.col("is_holiday") & (F.col("wd") <= 5), F.col("n_trips"))).alias("weekday_mean"),
    )
    return out.where(F.col("holiday_mean").isNotNull() & F.col("weekday_mean").isNotNull()).withColumn(
        "ratio", F.col("holiday_mean") / F.col("weekday_mean")
    )


def holiday_proximity_profile(clean_with_holidays: DataFrame, cap: int = 8) -> DataFrame:
    """Trips by days to the nearest holiday (capped at ``cap``), with trips per distinct day."""
    d = F.least(F.col("next_delay"), F.col("prev_delay"), F.lit(cap))
    t = clean_with_holidays.select("system", d.cast("int").alias("days_to_holiday"), "start_dt")
    out = t.groupBy("system", "days_to_holiday").agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_distinct("start_dt").alias("n_days")
    )
    return out.withColumn("avg_trips_per_day", F.col("n_trips") / F.col("n_days"))


def rider_class(fields: dict[str, Column]) -> Column:
    """'member', 'casual' or null from whichever rider column a file has."""
    members = ["Annual Member", "Member", "Subscriber", "member"]
    casuals = ["Casual Member", "Casual", "Customer", "casual"]
    cls = F.lit(None).cast("string")
    checks = []
    if "is_member" in fields:
        v = F.trim(fields["is_member"])
        checks.append(F.when(v == "1", "member").when(v == "0", "casual"))
    for name in ("user_type", "member_type", "usertype", "member_casual"):
        if name in fields:
            v = F.trim(fields[name])
            checks.append(F.when(v.isin(*members), "member").when(v.isin(*casuals), "casual"))
    return F.coalesce(*checks, cls) if checks else cls


def member_share(clean: DataFrame) -> DataFrame:
    """Member and casual trip counts and the member share per system and year."""
    cols = {c: F.col(c) for c in ("is_member", "user_type", "member_type", "usertype", "member_casual") if c in clean.columns}
    t = clean.select("system", F.year("start_date").cast("int").alias("year"), rider_class(cols).alias("cls"))
    out = t.groupBy("system", "year").agg(
        F.sum(F.when(F.col("cls") == "member", 1).otherwise(0)).cast("bigint").alias("n_member"),
        F.sum(F.when(F.col("cls") == "casual", 1).otherwise(0)).cast("bigint").alias("n_casual"),
        F.sum(F.when(F.col("cls").isNull(), 1).otherwise(0)).cast("bigint").alias("n_unknown"),
    )
    known = F.col("n_member") + F.col("n_casual")
    return out.withColumn("member_share", F.when(known > 0, F.col("n_member") / known))


def station_hourly_balance(clean: DataFrame) -> DataFrame:
    """Typical hourly gain or loss of bikes per station and ISO weekday, for rebalancing.

    Each trip is a departure at its start hour and an arrival at its end hour.
    Per (system, code, day_of_week, hour): departures, arrivals, net_flow =
    arrivals - departures, and avg_net_flow = net_flow over the number of days
    of that weekday on which the system had trips (days without events count 0).
    """
    events = clean.select(
        "system",
        F.explode(
            F.array(
                F.struct(F.col("start_station_code").alias("code"), F.col("start_date").alias("ts"),
                         F.lit(1).alias("d"), F.lit(0).alias("a")),
                F.struct(F.col("end_station_code").alias("code"), F.col("end_date").alias("ts"),
                         F.lit(0).alias("d"), F.lit(1).alias("a")),
            )
        ).alias("e"),
    ).select("system", "e.*").where(F.col("code").isNotNull())
    counts = events.groupBy(
        "system", "code", iso_weekday(F.col("ts")).alias("day_of_week"), F.hour("ts").alias("hour")
    ).agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
    days = (
        clean.select("system", F.to_date("start_date").alias("dt"))
        .distinct()
        .groupBy("system", iso_weekday(F.col("dt")).alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("n_days"))
    )
    out = counts.join(F.broadcast(days), ["system", "day_of_week"], "left")
    net = F.col("arrivals") - F.col("departures")
    return out.select(
        "system", "code", F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "departures", "arrivals",
        net.alias("net_flow"), (net / F.coalesce(F.col("n_days"), F.lit(1))).alias("avg_net_flow"),
    )
