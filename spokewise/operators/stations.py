"""Station dimension: reading, union by name, whole-row dedupe and the two trip joins.

Stations are scoped to their archive: a trip joins only station rows of the
same system and archive, so a station that moved between years cannot multiply
trips of another year. Two null codes count as equal, as the published files
have a station row with an empty code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import text as T
from spokewise.operators.conform import TripBase, named, text_field
from spokewise.sources import landing as L

STATION_COLUMNS = ["system", "archive_id", "code", "name", "latitude", "longitude"]


def station_records(base: TripBase) -> DataFrame:
    """Records of every station file (quoted line breaks joined), bound to their header."""
    return L.station_records(base.landing.file_lines, base.headers.where(F.col("role") == "stations"))


def read_stations(base: TripBase) -> DataFrame:
    """Raw station fields by role: code (or pk), name, latitude, longitude, as unquoted text."""
    return station_records(base).select(
        "path",
        "first_line",
        named("code").alias("code_raw"),
        named("name").alias("name_raw"),
        named("latitude").alias("lat_raw"),
        named("longitude").alias("lon_raw"),
    )


def union_stations(base: TripBase) -> DataFrame:
    """All station records of each archive, typed, bound by conformed column name."""
    return station_records(base).select(
        "system",
        "archive_id",
        "path",
        "first_line",
        T.clean_code(text_field("code")).alias("code"),
        text_field("name").alias("name"),
        T.as_double(text_field("latitude")).alias("latitude"),
        T.as_double(text_field("longitude")).alias("longitude"),
    )


def dedupe_stations(stations: DataFrame) -> DataFrame:
    """Rows equal in every station column within an archive kept once, with their copy count."""
    return stations.groupBy(*STATION_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def conform_stations(base: TripBase) -> DataFrame:
    """The station dimension: one row per distinct station row per archive."""
    return dedupe_stations(union_stations(base)).select(*STATION_COLUMNS)


def _keyed(stations: DataFrame, suffix: str) -> DataFrame:
    return stations.select(
        F.col("system").alias(f"_st_system{suffix}"),
        F.col("archive_id").alias(f"_st_archive{suffix}"),
        F.col("code").alias(f"_st_code{suffix}"),
        F.col("name").alias(f"_st_name{suffix}"),
        F.col("latitude").alias(f"_st_lat{suffix}"),
        F.col("longitude").alias(f"_st_lon{suffix}"),
    )


def join_start_station(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join on system, archive and start code (null-safe).

    ``name`` becomes the trip's own name when present, else the station's;
    ``latitude`` and ``longitude`` are the station's. ``stations`` should be a
    size-checked broadcast.
    """
    st = _keyed(stations, "")
    cond = (
        (F.col("system") == F.col("_st_system"))
        & (F.col("archive_id") == F.col("_st_archive"))
        & F.col("start_station_code").eqNullSafe(F.col("_st_code"))
    )
    joined = trips.join(st, cond, "left")
    cols = [c for c in trips.columns if c != "name"]
    name_pos = trips.columns.index("name") if "name" in trips.columns else len(cols)
    out = [F.col(c) for c in cols]
    out.insert(name_pos, F.coalesce(F.col("name"), F.col("_st_name")).alias("name"))
    return joined.select(*out, F.col("_st_lat").alias("latitude"), F.col("_st_lon").alias("longitude"))


def join_end_station(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Second left join, on the end code, adding name_end, latitude_end, longitude_end."""
    st = _keyed(stations, "_e")
    cond = (
        (F.col("system") == F.col("_st_system_e"))
        & (F.col("archive_id") == F.col("_st_archive_e"))
        & F.col("end_station_code").eqNullSafe(F.col("_st_code_e"))
    )
    return trips.join(st, cond, "left").select(
        *[F.col(c) for c in trips.columns],
        F.col("_st_name_e").alias("name_end"),
        F.col("_st_lat_e").alias("latitude_end"),
        F.col("_st_lon_e").alias("longitude_end"),
    )


def station_code_conflicts(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Codes with two or more distinct rows in an archive, and how many trips they touch.

    ``trips_affected`` counts trips of the archive whose start or end code equals
    the code (null equal to null), each trip once.
    """
    conflicts = stations.groupBy("system", "archive_id", "code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("name")).alias("names"),
    ).where(F.col("n_rows") >= 2)
    uses = (
        trips.select("system", "archive_id", "path", "line_no", F.explode(F.array_distinct(F.array("start_station_code", "end_station_code"))).alias("code"))
        .groupBy("system", "archive_id", "code")
        .agg(F.count(F.lit(1)).alias("trips_affected"))
    )
    keys = ["system", "archive_id"]
    cond = [conflicts[k] == uses[k] for k in keys] + [conflicts["code"].eqNullSafe(uses["code"])]
    return conflicts.join(uses, cond, "left").select(
        conflicts["system"],
        conflicts["archive_id"],
        conflicts["code"],
        "n_rows",
        "names",
        F.coalesce(uses["trips_affected"], F.lit(0)).cast("bigint").alias("trips_affected"),
    )


def unmatched_station_codes(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trip codes with no station row in their archive, for systems that publish stations."""
    published = stations.select("system").distinct()
    uses = trips.join(F.broadcast(published), "system", "left_semi").select(
        "system",
        "archive_id",
        F.explode(
            F.array(
                F.struct(F.col("start_station_code").alias("code"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                F.struct(F.col("end_station_code").alias("code"), F.lit(0).alias("s"), F.lit(1).alias("e")),
            )
        ).alias("u"),
    ).select("system", "archive_id", "u.*").where(F.col("code").isNotNull())
    counts = uses.groupBy("system", "archive_id", "code").agg(
        F.sum("s").cast("bigint").alias("n_start"), F.sum("e").cast("bigint").alias("n_end")
    )
    known = stations.where(F.col("code").isNotNull()).select("system", "archive_id", "code").distinct()
    return counts.join(known, ["system", "archive_id", "code"], "left_anti")
