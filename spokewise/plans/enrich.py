"""The enrichment chain: conformed trips -> stations -> date parts -> holiday distances.

One lazy plan. Both dimensions (stations, holiday calendar) are materialized
and broadcast behind a row-count check, so the trips themselves are never
shuffled by the enrichment: it is a single scan-and-map stage over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.datetimes import date_part_columns
from spokewise.operators import holidays as H
from spokewise.operators import stations as S
from spokewise.operators.conform import CANONICAL_TRIP_NAMES, TripBase
from spokewise.operators.sizing import sized_broadcast

HOLIDAY_COLUMNS = ["next_delay", "next_holiday", "prev_delay", "prev_holiday"]
STATION_OUTPUT = ["latitude", "longitude", "name_end", "latitude_end", "longitude_end"]
SPENT_COLUMNS = ("start_date", "end_date", "code", "code_end", "dt")


def split_datetime(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each timestamp column by its nine parts, prefixed by its name without 'date'."""
    derived = {}
    for c in columns:
        derived.update(date_part_columns(F.col(c), c.replace("date", "")))
    return df.select(*[F.col(c) for c in df.columns if c not in columns], *[v.alias(k) for k, v in derived.items()])


def date_parts_only(trips: DataFrame) -> DataFrame:
    """Date and time parts of start and end (fraction of a second dropped)."""
    return split_datetime(trips.select("path", "line_no", "start_date", "end_date"), ["start_date", "end_date"])


def enrich(
    trips: DataFrame,
    stations: DataFrame,
    holiday_dates: DataFrame,
    regions: DataFrame,
    extras: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """The analysis-ready trip table.

    ``trips`` are conformed trips (with any ``extras`` columns), ``stations`` the
    conformed station dimension, ``regions`` system -> region. Output columns:
    lineage, codes, names, the other trip columns, start- and end-station
    attributes, 9 start and 9 end date parts, and 4 holiday columns; the raw
    timestamps and join keys are not output.
    """
    st = sized_broadcast(stations.select(*S.STATION_COLUMNS))
    reach = sized_broadcast(H.holiday_reach(holiday_dates))
    joined = S.join_end_station(S.join_start_station(trips, st), st)
    with_region = joined.join(regions.select(F.col("system").alias("_r_system"), F.col("region").alias("_region")),
                              F.col("system") == F.col("_r_system"), "left").drop("_r_system")
    parts = split_datetime(with_region, ["start_date", "end_date"])
    dated = H.attach_holidays(parts, reach, "_region", "start_dt")
    lead = ["system", "archive_id", "path", "line_no", "start_station_code", "end_station_code", "name", "end_name"]
    extra_out = [c for c in extras if c not in lead and c not in STATION_OUTPUT]
    part_names = list(date_part_columns(F.col("start_date"), "start_")) + list(date_part_columns(F.col("end_date"), "end_"))
    return dated.select(*lead, *extra_out, *STATION_OUTPUT, *part_names, *HOLIDAY_COLUMNS)


def enrich_base(base: TripBase, with_extras: bool = True, types: dict[str, str] | None = None) -> DataFrame:
    """Enrich every accepted trip of a landing store (all trip columns kept when ``with_extras``).

    Passed-through trip columns are text; ``types`` maps column names to Spark
    types to cast them to (values that do not convert become null).
    """
    extras = [c for c in base.extra_columns if c not in CANONICAL_TRIP_NAMES] if with_extras else []
    trips = base.conformed(extras)
    for name, type_name in (types or {}).items():
        if name in extras:
            trips = trips.withColumn(name, F.col(name).try_cast(type_name))
    return enrich(
        trips,
        S.conform_stations(base),
        base.landing.holiday_dates,
        base.regions(),
        extras,
    )


def spent_columns_report(enriched: DataFrame) -> DataFrame:
    """The enriched schema as (pos, column_name); spent columns must be absent."""
    spark = enriched.sparkSession
    rows = [(i, c) for i, c in enumerate(enriched.columns)]
    return spark.createDataFrame(rows, "pos int, column_name string")
