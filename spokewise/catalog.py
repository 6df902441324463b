"""Named jobs: each takes (spark, data_dir) and returns a DataFrame over that folder's tables.

``data_dir`` holds the landed tables as Parquet (``file_lines``, ``landed_files``,
``system_profiles``, ``holiday_dates``, ...). Each job builds a lazy plan from
the library operators; nothing is collected except small plan inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.datetimes import parse_wall_clock, whole_seconds_between
from spokewise.operators import demand as DM
from spokewise.operators import graph as G
from spokewise.operators import holidays as H
from spokewise.operators import ledger as LG
from spokewise.operators import metrics as M
from spokewise.operators import models as ML
from spokewise.operators import movement as MV
from spokewise.operators import occupancy as OC
from spokewise.operators import quality as Q
from spokewise.operators import stations as S
from spokewise.operators.conform import TripBase, read_trips_long
from spokewise.operators.sizing import broadcast_if, materialize, sized_broadcast
from spokewise.plans import enrich as E
from spokewise.plans import ingest as I
from spokewise.plans import unified as U
from spokewise.sources import discovery as D
from spokewise.sources import landing as L
from spokewise.sources import writer as W
from spokewise.sources.versions import VersionedTable
from spokewise.session import work_folder
from spokewise.tables import Landing


def _base(spark: SparkSession, data_dir: str) -> TripBase:
    return TripBase(Landing(spark, data_dir))


# ---------------------------------------------------------------- landing and headers


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with its system, archive and member path."""
    return L.list_files(Landing(spark, data_dir).landed_files)


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each landed file for its system: trip file, station file or none."""
    t = Landing(spark, data_dir)
    return L.classify_files(t.landed_files, t.profiles)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and normalized header names per file and position."""
    cols = L.header_columns(_base(spark, data_dir).headers)
    return cols.select("path", "position", "raw", "normalized")


def apply_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized header names mapped to canonical names, and whether the file has start and end times."""
    cols = L.header_columns(_base(spark, data_dir).headers)
    return cols.select("path", "position", "normalized", "conformed", "has_required")


def header_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trip-file headers per system, to watch schema drift across archives."""
    heads = _base(spark, data_dir).headers.where(F.col("role") == "trips")
    return heads.groupBy("system", "header").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("archive_id").alias("first_archive"),
        F.max("archive_id").alias("last_archive"),
        F.bool_and("has_required").alias("has_required"),
    )


def rejected_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip files lacking a start or end time column, which leave their archive out of the trip table."""
    return _base(spark, data_dir).rejected


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw field values of every trip record, bound to the header name at each position."""
    return read_trips_long(_base(spark, data_dir))


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields of every station record, quoted line breaks included."""
    return S.read_stations(_base(spark, data_dir))


# ---------------------------------------------------------------- conformed trips and stations


def conform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trip table: one row per data line, canonical columns, parsed times, cleaned codes."""
    return _base(spark, data_dir).conformed()


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw start or end time text with its parsed wall-clock value."""
    base = _base(spark, data_dir)
    both = base.headers.where((F.col("role") == "trips") & F.col("has_required"))
    lines = L.data_lines(base.lines, both)
    raw = lines.select(
        F.explode(
            F.array(
                F.get(F.col("fields"), F.array_position("names", F.lit("start_date")).cast("int") - 1),
                F.get(F.col("fields"), F.array_position("names", F.lit("end_date")).cast("int") - 1),
            )
        ).alias("raw")
    ).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", parse_wall_clock(F.col("raw")).alias("parsed"))


def union_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All station records of each archive, unioned by column name and typed."""
    return S.union_stations(_base(spark, data_dir))


def dedupe_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows kept once per archive, with how many copies each stood for."""
    return S.dedupe_stations(S.union_stations(_base(spark, data_dir)).drop("path", "first_line"))


def conform_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension: one row per distinct station row per archive."""
    return S.conform_stations(_base(spark, data_dir))


def join_stations_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with start-station attributes (null-safe code match within the archive)."""
    base = _base(spark, data_dir)
    st = sized_broadcast(S.conform_stations(base))
    out = S.join_start_station(base.conformed(), st)
    return out.select("path", "line_no", "start_station_code", "name", "latitude", "longitude")


def join_stations_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with start and end-station attributes; several matches multiply the trip."""
    base = _base(spark, data_dir)
    st = sized_broadcast(S.conform_stations(base))
    out = S.join_end_station(S.join_start_station(base.conformed(), st), st)
    return out.select("path", "line_no", "start_station_code", "end_station_code", "name", "name_end", "latitude_end", "longitude_end")


# ---------------------------------------------------------------- date parts and holidays


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and time parts of each trip's start and end."""
    out = E.date_parts_only(_base(spark, data_dir).conformed())
    return out.select(
        "path", "line_no",
        *[f"{p}_{k}" for p in ("start", "end") for k in ("dt", "year", "month", "day", "hour", "minute", "second")],
    )


def time_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction of the day elapsed at each trip's start and end."""
    return E.date_parts_only(_base(spark, data_dir).conformed()).select("path", "line_no", "start_time_ratio", "end_time_ratio")


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO weekday of each trip's start and end."""
    return E.date_parts_only(_base(spark, data_dir).conformed()).select("path", "line_no", "start_day_of_week", "end_day_of_week")


def _start_dates(base: TripBase) -> DataFrame:
    return (
        base.conformed()
        .where(F.col("start_date").isNotNull())
        .groupBy("system", F.to_date("start_date").alias("dt"))
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def distinct_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trip start dates per system with their trip counts."""
    return _start_dates(_base(spark, data_dir))


def _region_dates(base: TripBase) -> DataFrame:
    return _start_dates(base).join(base.regions(), "system").select("region", "dt").distinct()


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest holiday ahead and behind (within 365 days) for each region and trip start date."""
    base = _base(spark, data_dir)
    return H.holiday_calendar(_region_dates(base), base.landing.holiday_dates)


def next_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward holiday lookup for each region and trip start date."""
    return holiday_calendar(spark, data_dir).select("region", "dt", "next_delay", "next_holiday")


def previous_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward holiday lookup for each region and trip start date."""
    return holiday_calendar(spark, data_dir).select("region", "dt", "prev_delay", "prev_holiday")


def add_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four holiday columns attached to each trip by its start date and region."""
    base = _base(spark, data_dir)
    reach = sized_broadcast(H.holiday_reach(base.landing.holiday_dates))
    trips = base.conformed().join(base.regions(), "system", "left").withColumn("start_dt", F.to_date("start_date"))
    out = H.attach_holidays(trips, reach, "region", "start_dt")
    return out.select("path", "line_no", *E.HOLIDAY_COLUMNS)


def expand_holiday_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named holiday dates per region for 2018-2025 generated from statutory rules."""
    return H.expand_holiday_rules(Landing(spark, data_dir).holiday_rules, 2018, 2025)


# ---------------------------------------------------------------- enrichment


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis-ready trip table: every trip column, stations, date parts and holiday distances."""
    return E.enrich_base(_base(spark, data_dir))


def drop_spent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched schema, showing that raw timestamps and join keys are gone."""
    return E.spent_columns_report(enrich_trips(spark, data_dir))


# ---------------------------------------------------------------- data quality


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records, written to their own table and read back from it."""
    table = work_folder(spark, "quarantine")
    I.write_quarantine(_base(spark, data_dir), table)
    return spark.read.parquet(table).select("path", "line_no", "reason", "text")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable trips: parsed, time-ordered, repeated lines counted once, with whole-second durations."""
    return _base(spark, data_dir).clean()


def duplicate_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated trip records within a file and the same trip published in two files."""
    return Q.duplicate_trip_lines(_base(spark, data_dir).records())


def late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip file, trips starting before the period its name covers."""
    return Q.late_trips(_base(spark, data_dir).clean())


def null_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system and column, how many fields are missing and by which token."""
    base = _base(spark, data_dir)
    trip_files = base.headers.where(F.col("role") == "trips").join(base.rejected.select("path"), "path", "left_anti")
    small = base.header_plan[1]
    cols = L.header_columns(trip_files).select("path", "position", "conformed")
    long = read_trips_long(base).join(broadcast_if(cols, small), ["path", "position"])
    long = long.withColumn("system", L.list_files_system(F.col("path")))
    return Q.null_token_profile(long.withColumn("column", F.col("conformed")))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names grouped when they differ only in case, spacing or Unicode form."""
    base = _base(spark, data_dir)
    trips = base.conformed()
    names = (
        trips.select("system", F.col("start_station_code").alias("code"), "name")
        .unionByName(trips.select("system", F.col("end_station_code").alias("code"), F.col("end_name").alias("name")))
        .unionByName(S.conform_stations(base).select("system", "code", "name"))
    )
    return Q.station_name_variants(names)


def station_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes with several distinct rows in an archive, and the trips they touch."""
    base = _base(spark, data_dir)
    return S.station_code_conflicts(S.conform_stations(base), base.conformed())


def unmatched_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip station codes with no station row in their archive."""
    base = _base(spark, data_dir)
    return S.unmatched_station_codes(base.conformed(), S.conform_stations(base))


def unified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed trip table for all systems and years, with trips published in several files counted once."""
    return U.unified_trips(_base(spark, data_dir))


# ---------------------------------------------------------------- trip analytics


def station_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    return M.station_daily_activity(_base(spark, data_dir).clean())


def station_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last active day of each station and its active-day count."""
    return M.station_activity_span(station_daily_activity(spark, data_dir))


def station_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures of each station over the seven days ending on each active day."""
    return M.station_rolling_week(station_daily_activity(spark, data_dir))


def station_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical hourly net gain or loss of bikes per station and weekday, for rebalancing crews."""
    return M.station_hourly_balance(_base(spark, data_dir).clean())


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most bikes under way at the same time per system and day, to size the fleet."""
    return OC.peak_bikes_in_use(_base(spark, data_dir).clean())


def station_stock_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and free docks each station needs at midnight to get through the day without a truck."""
    return OC.station_stock_need(_base(spark, data_dir).clean())


def hourly_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures of every station in every hour of 2023 and 2024, with calendar and recent-demand columns."""
    t = Landing(spark, data_dir)
    return DM.hourly_demand_panel(t.table("stored_trips"), t.profiles.select("system", "region"), t.holiday_dates, dt.date(2023, 1, 1), dt.date(2024, 12, 31))


def od_matrix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination trip counts and mean duration per system and month."""
    return M.od_matrix_monthly(_base(spark, data_dir).clean())


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trips per start hour and ISO weekday, the weekly demand shape."""
    return M.hourly_weekday_profile(_base(spark, data_dir).clean())


def duration_stats_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duration statistics per system and month, with nearest-rank percentiles."""
    return M.duration_stats_monthly(_base(spark, data_dir).clean())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based duration percentiles per system and month."""
    return M.approx_duration_quantiles(_base(spark, data_dir).clean())


def approx_distinct_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct start stations per system and day."""
    return M.approx_distinct_stations_daily(_base(spark, data_dir).clean())


def heavy_hitter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying at least one percent of their system's trips."""
    return M.heavy_hitter_routes(_base(spark, data_dir).clean())


def top_start_stations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest start stations per system and month."""
    return M.top_start_stations_monthly(_base(spark, data_dir).clean())


def top_routes_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most used routes per system and year, with median duration."""
    return M.top_routes_yearly(_base(spark, data_dir).clean())


def round_trip_and_midnight_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of round trips and of trips crossing midnight per system and year."""
    return M.round_trip_and_midnight_share(_base(spark, data_dir).clean())


def daily_system_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, active stations and ridden hours per system and day, with a holiday flag."""
    base = _base(spark, data_dir)
    return M.daily_system_totals(base.clean(), base.landing.holiday_dates, base.regions())


def holiday_effect_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily trips on holidays relative to ordinary weekdays, per system and year."""
    return M.holiday_effect_ratio(daily_system_totals(spark, data_dir))


def holiday_proximity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by days to the nearest holiday, with trips per day."""
    base = _base(spark, data_dir)
    reach = sized_broadcast(H.holiday_reach(base.landing.holiday_dates))
    trips = base.clean().join(base.regions(), "system", "left").withColumn("start_dt", F.to_date("start_date"))
    return M.holiday_proximity_profile(H.attach_holidays(trips, reach, "region", "start_dt"))


def member_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member versus casual trip counts and the member share per system and year."""
    base = _base(spark, data_dir)
    riders = [c for c in ("is_member", "user_type", "member_type", "usertype", "member_casual") if c in base.extra_columns]
    return M.member_share(base.clean(riders))


# ---------------------------------------------------------------- discovery and the ledger

THIS_YEAR = 2024


def _described(t: Landing) -> DataFrame:
    return D.describe_sources(D.discovered_urls(t.index_pages, t.profiles))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source links of anchors carrying each system's class on fetched index pages."""
    t = Landing(spark, data_dir)
    return D.extract_links(t.index_pages, t.profiles)


def extract_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source URLs from the keys of fetched bucket listings."""
    t = Landing(spark, data_dir)
    return D.extract_listing_keys(t.index_pages, t.profiles)


def describe_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """File name, archive id, extension and support of each discovered source."""
    return _described(Landing(spark, data_dir))


def filter_by_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovered sources mentioning any selected year (selection '2020, 2022-')."""
    years = D.years_of("2020, 2022-", THIS_YEAR)
    return D.filter_by_years(_described(Landing(spark, data_dir)), years).select("system", "url")


def new_sources_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supported sources not yet finished in the ledger, one per archive."""
    t = Landing(spark, data_dir)
    return D.new_sources_only(_described(t), t.ledger)


def plan_new_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The work list of an ingest run, with whether each archive has landed."""
    t = Landing(spark, data_dir)
    years = D.years_of("-", THIS_YEAR)
    return D.plan_new_sources(_described(t), t.ledger, years, L.list_files(t.landed_files))


def current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest ledger entry per archive."""
    return LG.current_ledger(Landing(spark, data_dir).ledger)


def stale_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger entries without landed files, repeated entries, and unrecorded landed archives."""
    t = Landing(spark, data_dir)
    landed = D.landed_archives(L.list_files(t.landed_files))
    return LG.stale_ledger_entries(t.ledger, landed, _described(t))


# ---------------------------------------------------------------- graphs and movement


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of stations in each system's trip flow graph."""
    return G.pagerank(*G.trip_graph(_base(spark, data_dir).clean()))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of each system's trip graph."""
    return G.connected_components(*G.trip_graph(_base(spark, data_dir).clean()))


def bike_repositioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes moved between trips: the next start differs from the previous end."""
    base = _base(spark, data_dir)
    bikes = [c for c in MV.BIKE_COLUMNS if c in base.extra_columns]
    return MV.bike_repositioning(base.clean(bikes))


def trip_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance and mean speed of trips with known coordinates."""
    base = _base(spark, data_dir)
    coords = [c for c in ("start_lat", "start_lng", "end_lat", "end_lng") if c in base.extra_columns]
    return MV.trip_distance_speed(base.clean(coords), S.conform_stations(base))


def station_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions built by merging archives into a stored table in two steps: older half, then newer half."""
    rows = MV.archive_station_rows(S.conform_stations(_base(spark, data_dir)))
    rows = materialize(rows)
    archives = rows.select("archive_id").distinct()
    cut = archives.orderBy("archive_id").offset(archives.count() // 2).first()
    table = VersionedTable.at(spark, work_folder(spark, "station-history"), keys=("bucket",))
    if cut is None:
        return MV.merge_station_history(None, rows).select(*MV.HISTORY_COLUMNS)
    MV.merge_station_history_table(table, rows.where(F.col("archive_id") < F.lit(cut.archive_id)))
    return MV.merge_station_history_table(table, rows.where(F.col("archive_id") >= F.lit(cut.archive_id)))


# ---------------------------------------------------------------- writing and incremental ingest


def _write_and_read_back(spark: SparkSession, data_dir: str, max_rows: int | None = None):
    enriched = E.enrich_base(_base(spark, data_dir))
    out = work_folder(spark, "trips-csv")
    W.write_trips(enriched, out, "csv", max_rows_per_file=max_rows)
    return out, W.output_schema(enriched)


def write_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips written as partitioned CSV and read back."""
    out, schema = _write_and_read_back(spark, data_dir)
    back = W.read_trips_output(spark, out, schema, "csv")
    return back.select("system", "archive_id", "path", "line_no", "name", "name_end", "start_dt", "start_time_ratio", "next_holiday")


def write_trips_capped(spark: SparkSession, data_dir: str, chunk_size: int = 400_000) -> DataFrame:
    """Data rows per written CSV file when files are capped at chunk_size rows."""
    out, schema = _write_and_read_back(spark, data_dir, chunk_size)
    return W.rows_per_file(spark, out, schema, "csv").select("system", "archive_id", "file_rows")


def output_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the enriched output per system and archive."""
    return W.output_summary(E.enrich_base(_base(spark, data_dir), with_extras=False))


def ingest_new_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental ingest run: archives written, with their row and column counts."""
    run = I.IngestRun(output=work_folder(spark, "ingest-output"), ledger=work_folder(spark, "ingest-ledger"))
    written, _report = I.ingest_new_archives(Landing(spark, data_dir), run, "-", THIS_YEAR)
    return written


def ingest_given_urls(spark: SparkSession, data_dir: str, system: str = "birch") -> DataFrame:
    """An ingest of one system's linked sources, with aliases for headers that the standard map does not know."""
    landing = Landing(spark, data_dir)
    urls = D.extract_links(landing.index_pages, landing.profiles).where(F.col("system") == system)
    run = I.IngestRun(
        output=work_folder(spark, "given-output"), ledger=work_folder(spark, "given-ledger"),
        systems=[system], aliases={"start_date": ("start_time",), "end_date": ("end_time",)},
    )
    written, _report = I.ingest_new_archives(landing, run, urls=urls)
    rows = I.read_output(spark, run)
    started = rows.groupBy("system", "archive_id").agg(F.count("start_dt" if "start_dt" in rows.columns else F.lit(None)).alias("n_started"))
    return written.drop("n_columns").join(started, ["system", "archive_id"], "left").fillna(0, ["n_started"])


# ---------------------------------------------------------------- models


def _holidays_by_system_date(base: TripBase, dates: DataFrame) -> DataFrame:
    """(system, dt) with next and previous holiday delays, for the given distinct dates."""
    reach = sized_broadcast(H.holiday_reach(base.landing.holiday_dates))
    keyed = dates.select("system", "dt").distinct().join(base.regions(), "system", "left")
    return H.attach_holidays(keyed, reach, "region", "dt").select("system", "dt", "next_delay", "prev_delay")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures per station with a forecast learned on earlier days."""
    base = _base(spark, data_dir)
    daily = materialize(ML.station_days(M.station_daily_activity(base.clean())))
    return ML.demand_forecast(daily, _holidays_by_system_date(base, daily))


def rider_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out member-versus-casual predictions from a model trained on labeled trips."""
    base = _base(spark, data_dir)
    riders = [c for c in ("is_member", "user_type", "member_type", "usertype", "member_casual") if c in base.extra_columns]
    clean = base.clean(riders)
    labeled = clean.withColumn("cls", M.rider_class({c: F.col(c) for c in riders})).withColumn("dt", F.to_date("start_date"))
    hol = _holidays_by_system_date(base, labeled)
    return ML.rider_class_model(labeled.where("cls is not null").join(hol, ["system", "dt"], "left"))


def missing_rider_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member or casual for the stored trips that do not say, learned from those that do; a held-out fifth shows how well."""
    base = _base(spark, data_dir)
    trips = base.landing.table("stored_trips").withColumn("dt", F.to_date("start_date"))
    trips = trips.withColumn("duration_sec", whole_seconds_between(F.col("start_date"), F.col("end_date"))).withColumnRenamed("rider_class", "cls")
    return ML.rider_class_model(trips.join(_holidays_by_system_date(base, trips), ["system", "dt"], "left"), key=("trip_id",))


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations clustered by location and hourly departure shape."""
    base = _base(spark, data_dir)
    own = [c for c in ("start_lat", "start_lng") if c in base.extra_columns]
    clean = materialize(base.clean(own).select("system", "start_station_code", "start_date", *own))
    coords = S.conform_stations(base).select(
        "system", "code", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    if len(own) == 2:
        coords = coords.unionByName(
            clean.select(
                "system", F.col("start_station_code").alias("code"),
                F.col("start_lat").try_cast("double").alias("lat"), F.col("start_lng").try_cast("double").alias("lon"),
            )
        )
    coords = coords.where(F.col("code").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    profiles = ML.station_profiles(clean, coords.unionByName(
        clean.select("system", F.col("start_station_code").alias("code"), F.lit(None).cast("double").alias("lat"),
                     F.lit(None).cast("double").alias("lon")).where(F.col("code").isNotNull()).distinct()
    ))
    return ML.station_clusters(profiles)


def duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose duration is far above the typical one for their route and time of day."""
    return ML.duration_anomalies(_base(spark, data_dir).clean())
