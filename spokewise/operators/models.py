"""Learned and statistical models over trips, trained and scored with Spark MLlib.

* ``demand_forecast``: daily departures per station from calendar, weekday and
  holiday-distance features, trained on each system's earlier days and scored
  on its last days.
* ``rider_class_model``: member versus casual from trip time, duration,
  stations and holiday distance; logistic regression with a held-out split.
* ``station_clusters``: k-means over station location and hourly usage shape.
* ``duration_anomalies``: trips far above their route's typical duration for
  the time of day, by a robust (median / MAD) score.

Features are built with DataFrame expressions; MLlib fits on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.datetimes import iso_weekday
from spokewise.operators.sizing import materialize, sized_broadcast

HELD_OUT_FRACTION = 0.2


def _split_flag(key_cols: list[str], fraction: float = HELD_OUT_FRACTION) -> F.Column:
    """Deterministic held-out flag from a hash of the row key."""
    return (F.abs(F.xxhash64(*key_cols)) % 1000) < int(fraction * 1000)


def station_days(daily: DataFrame) -> DataFrame:
    """Departures on every day from a station's first active day to its last, days without any included."""
    keys = ["system", "code", "dt"]
    span = daily.groupBy("system", "code").agg(F.sequence(F.min("dt"), F.max("dt")).alias("days"))
    days = span.select("system", "code", F.explode("days").alias("dt"))
    return days.join(daily.select(*keys, "departures"), keys, "left").na.fill(0, ["departures"])


def demand_forecast(daily: DataFrame, holidays_by_date: DataFrame, holdout_days: int = 60) -> DataFrame:
    """Forecast departures per (system, code, dt).

    ``daily`` has (system, code, dt, departures) with the days without departures
    (see ``station_days``); ``holidays_by_date`` has
    (system, dt, next_delay, prev_delay). A station's mean departures over the
    training days is a feature, so unseen stations fall back to the system mean.
    Returns system, code, dt, departures, predicted, split ('train'/'test').
    """
    dep = daily.select("system", "code", "dt", "departures")
    last = dep.groupBy("system").agg(F.max("dt").alias("last_dt"))
    d = dep.join(F.broadcast(last), "system").withColumn(
        "split", F.when(F.col("dt") > F.date_sub("last_dt", holdout_days), "test").otherwise("train")
    )
    train = d.where(F.col("split") == "train")
    station_mean = train.groupBy("system", "code").agg(F.avg("departures").alias("station_mean"))
    system_mean = train.groupBy("system").agg(F.avg("departures").alias("system_mean"))
    feats = (
        d.join(station_mean, ["system", "code"], "left")
        .join(F.broadcast(system_mean), "system", "left")
        .join(holidays_by_date, ["system", "dt"], "left")
        .select(
            "*",
            iso_weekday(F.col("dt")).cast("double").alias("weekday"),
            F.month("dt").cast("double").alias("month"),
            F.coalesce(F.col("station_mean"), F.col("system_mean"), F.lit(1.0)).alias("level"),
            F.least(F.coalesce("next_delay", F.lit(365)), F.lit(30)).cast("double").alias("to_next"),
            F.least(F.coalesce("prev_delay", F.lit(365)), F.lit(30)).cast("double").alias("from_prev"),
        )
    )
    sys_idx = StringIndexer(inputCol="system", outputCol="system_ix", handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["weekday", "month", "level", "to_next", "from_prev", "system_ix"], outputCol="features"
    )
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=7)
    # The booster reads its input once per round: cut the lineage first.
    data = materialize(feats.withColumn("label", F.col("departures").cast("double")))
    model = Pipeline(stages=[sys_idx, assembler, gbt]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "system", "code", "dt", "departures",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted"), "split",
    )


def _station_lean(rows: DataFrame, code: str, weight: float = 20.0) -> DataFrame:
    """Adds ``<code>_lean``: how far a station's riders lean towards members, from labelled training rows.

    A row's own label is left out of its station's share, and stations with few rows
    are drawn towards the share of their system.
    """
    known = F.when(~F.col("held_out"), F.col("label"))
    system = rows.groupBy("system").agg(F.avg(known).alias("usual"))
    keys = ["system", code]
    station = sized_broadcast(rows.where(F.col(code).isNotNull()).groupBy(*keys).agg(F.sum(known).alias("s"), F.count(known).alias("k")))
    joined = rows.join(station, keys, "left").join(F.broadcast(system), "system")
    s, k = (F.coalesce(c, F.lit(0)) - F.when(known.isNotNull() & F.col(code).isNotNull(), own).otherwise(0) for c, own in (("s", known), ("k", F.lit(1))))
    usual = F.coalesce("usual", F.lit(0.5))
    return joined.withColumn(f"{code}_lean", (s + weight * usual) / (k + weight) - usual).drop("s", "k", "usual")


def rider_features(trips: DataFrame) -> DataFrame:
    """Model features of trips: hour by kind of day, log duration, round trip, holiday distance."""
    weekend = F.when(iso_weekday(F.col("start_date")) >= 6, 24).otherwise(0)
    return trips.select(
        "*",
        (F.hour("start_date") + weekend).cast("double").alias("hour_ix"),
        F.log1p(F.greatest(F.col("duration_sec"), F.lit(0))).alias("log_duration"),
        F.when(F.col("start_station_code") == F.col("end_station_code"), 1.0).otherwise(0.0).alias("round_trip"),
        F.least(F.coalesce("next_delay", F.lit(365)), F.coalesce("prev_delay", F.lit(365)), F.lit(30)).cast("double").alias("holiday_days"),
    )


def rider_class_model(trips: DataFrame, key: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Fit member-vs-casual logistic regression on 80% of labelled trips; score all others.

    ``trips`` has clean-trip columns, holiday delays and ``cls``: 'member', 'casual' or
    anything else where it is not known. Returns system, ``key``, label, prediction and
    p_member of the held-out 20% and of the trips without a known class (label null).
    """
    label = F.when(F.col("cls") == "member", 1.0).when(F.col("cls") == "casual", 0.0)
    data = rider_features(trips.withColumn("label", label))
    data = data.withColumn("held_out", _split_flag(list(key)) | F.col("label").isNull())
    columns = ["hour_ix", "log_duration", "round_trip", "holiday_days"]
    stations = ["start_station_code", "end_station_code"]
    data = materialize(data.select("system", *key, *stations, "label", "held_out", *columns))
    for code in stations:
        data = _station_lean(data, code)
    leans = [f"{code}_lean" for code in stations]
    data = materialize(data.select("system", *key, "label", "held_out", *columns, *leans))
    stages = [
        StringIndexer(inputCol="system", outputCol="system_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["system_ix", "hour_ix"], outputCols=["system_oh", "hour_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=["system_oh", "hour_oh", *columns[1:], *leans], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select("system", *key, "label", "prediction", vector_to_array("probability")[1].alias("p_member"))


def station_profiles(clean: DataFrame, coords: DataFrame) -> DataFrame:
    """Per station: mean location and the share of its departures in each of 24 start hours.

    ``coords`` has (system, code, lat, lon) per observed use; means are taken here.
    """
    t = clean.where(F.col("start_station_code").isNotNull()).select(
        "system", F.col("start_station_code").alias("code"), F.hour("start_date").alias("h")
    )
    counts = t.groupBy("system", "code").pivot("h", list(range(24))).count().na.fill(0)
    hours = [str(h) for h in range(24)]
    total = sum(F.col(h) for h in hours)
    shares = counts.select("system", "code", total.alias("n"), *[(F.col(h) / total).alias(f"h{h}") for h in hours])
    loc = coords.groupBy("system", "code").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    return shares.join(loc, ["system", "code"])


def station_clusters(profiles: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """K-means per system over standardized location and hourly shape; one row per station.

    A station without coordinates counts as standing at its system's mean location, so
    systems that publish none are clustered by usage alone. Its ``lat`` and ``lon`` stay null.
    """
    hours = [f"h{h}" for h in range(24)]
    assembler = VectorAssembler(inputCols=["at_lat", "at_lon", *hours], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    out = None
    # K-means passes over its input many times; the profiles are one row per station.
    means = profiles.groupBy("system").agg(F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"))
    placed = {f"at_{c}": F.coalesce(c, f"mean_{c}", F.lit(0.0)) for c in ("lat", "lon")}
    profiles = materialize(profiles.join(F.broadcast(means), "system").withColumns(placed))
    systems = [r["system"] for r in profiles.select("system").distinct().collect()]
    for system in sorted(systems):
        part = profiles.where(F.col("system") == system)
        n = part.count()
        if n == 0:
            continue
        km = KMeans(featuresCol="features", predictionCol="cluster", k=max(1, min(k, n)), seed=seed)
        model = Pipeline(stages=[assembler, scaler, km]).fit(part)
        res = model.transform(part)
        peak = F.array_position(F.array(*[F.col(h) for h in hours]), F.array_max(F.array(*[F.col(h) for h in hours]))) - 1
        res = res.select("system", "code", F.col("cluster").cast("int"), "lat", "lon", "n", peak.cast("int").alias("peak_hour"))
        out = res if out is None else out.unionByName(res)
    if out is None:
        return profiles.sparkSession.createDataFrame(
            [], "system string, code string, cluster int, lat double, lon double, n bigint, peak_hour int"
        )
    return out


MAD_SCALE = 1.4826


def _medians(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The lower median of ``value`` per ``keys``, and the number ``n`` of values, from counted values (``times``)."""
    each = counts.groupBy(*keys, value).agg(F.sum("times").alias("times"))
    group = Window.partitionBy(*keys)
    below = F.sum("times").over(group.orderBy(value)).alias("below")
    return each.select(*keys, value, below, F.sum("times").over(group).alias("n")).where("2 * below >= n").groupBy(*keys).agg(F.min(value).alias("med"), F.first("n").alias("n"))


def duration_anomalies(clean: DataFrame, threshold: float = 5.0, min_trips: int = 5) -> DataFrame:
    """Trips whose duration is far above the typical one for their route and time of day.

    Reference groups are (system, start, end, 6-hour block); groups with fewer
    than ``min_trips`` trips use (system, block). The score is
    (duration - median) / (1.4826 * MAD). Trips are first reduced to how often each
    duration occurs, so a hot route is one row per second of duration, and all medians
    come from that table. Trips longer than a day are always flagged. Returns the
    flagged trips.
    """
    t = clean.where(F.col("duration_sec") >= 0).withColumn("block", (F.hour("start_date") / 6).cast("int"))
    route = ["system", "start_station_code", "end_station_code", "block"]
    wide = ["system", "block"]
    counts = materialize(t.groupBy(*route, "duration_sec").agg(F.count(F.lit(1)).alias("times")))

    def stats(keys: list[str]) -> DataFrame:
        med = sized_broadcast(_medians(counts, keys, "duration_sec"))
        away = counts.join(med, [counts[c].eqNullSafe(med[c]) for c in keys]).select(
            *[counts[c] for c in keys], F.abs(F.col("duration_sec") - F.col("med")).alias("away"), "times"
        )
        mad = _medians(away, keys, "away").drop("n").withColumnRenamed("med", "mad")
        return sized_broadcast(med.join(mad, [med[c].eqNullSafe(mad[c]) for c in keys]).select(*[med[c] for c in keys], "med", "n", "mad"))

    r = stats(route).withColumnRenamed("med", "r_med").withColumnRenamed("mad", "r_mad").withColumnRenamed("n", "r_n")
    w = stats(wide).withColumnRenamed("med", "w_med").withColumnRenamed("mad", "w_mad").withColumnRenamed("n", "w_n")
    j = t.join(r, [t[c].eqNullSafe(r[c]) for c in route], "left").select(t["*"], "r_med", "r_mad", "r_n")
    j = j.join(w, wide, "left")
    use_route = F.col("r_n") >= min_trips
    med = F.when(use_route, F.col("r_med")).otherwise(F.col("w_med"))
    mad = F.when(use_route, F.col("r_mad")).otherwise(F.col("w_mad"))
    score = (F.col("duration_sec") - med) / (F.greatest(mad, F.lit(1)) * MAD_SCALE)
    scored = j.select(
        "system", "path", "line_no", "start_station_code", "end_station_code", "start_date", "duration_sec",
        med.cast("bigint").alias("typical_sec"), score.alias("score"),
        F.when(use_route, "route").otherwise("system_block").alias("reference"),
    )
    flagged = scored.where((F.col("score") > threshold) | (F.col("duration_sec") > 86400))
    return flagged.withColumn("reason", F.when(F.col("duration_sec") > 86400, "over_a_day").otherwise("unusual_for_route"))
