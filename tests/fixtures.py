"""Small invented landing stores built in memory for end-to-end checks."""

from __future__ import annotations

import datetime as dt

from spokewise.tables import Landing

PROFILES = [
    ("alder", "XA-NO", "anchor_class", "https://alder.example/open", "doc-link", None, "od_", "stations", None),
]
PROFILE_SCHEMA = (
    "system string, region string, discovery string, index_url string, anchor_class string, key_prefix string, "
    "trip_name_contains string, station_name_contains string, skip_path_contains string"
)


def files_to_landing(spark, files: dict[str, str], holidays: list[tuple[str, dt.date, str]]) -> Landing:
    """A landing store whose files have the given texts (one line per row)."""
    lines, landed = [], []
    for i, (path, text) in enumerate(files.items()):
        for n, line in enumerate(text.split("\n")):
            lines.append((path, n, line))
        landed.append((path, dt.datetime(2025, 1, 1, 0, 0, i), len(text.encode()) + 1))
    return (
        Landing(spark, "")
        .with_table("file_lines", spark.createDataFrame(lines, "path string, line_no bigint, text string"))
        .with_table("landed_files", spark.createDataFrame(landed, "path string, modification_time timestamp_ntz, length bigint"))
        .with_table("system_profiles", spark.createDataFrame(PROFILES, PROFILE_SCHEMA))
        .with_table("holiday_dates", spark.createDataFrame(holidays, "region string, holiday_date date, holiday_name string"))
        .with_table("holiday_rules", spark.createDataFrame([], "rule_id bigint"))
    )


# Made-up station and trip files for the test.
STATIONS_A = "code,name,latitude,longitude\n1,Alpha,45.5,-73.5\n2,Beta,45.6,-73.6"
STATIONS_B = "code,name,latitude,longitude\n2,Beta,45.6,-73.6\n3,Gamma,45.7,-73.7"
TRIPS = (
    "start_date,start_station_code,end_date,end_station_code,duration_sec\n"
    "2021-07-01 06:00:00,1,2021-07-01 06:45:00,2,2700\n"
    "2021-07-04 23:59:30,2,2021-07-05 00:10:30,99,660\n"
    "2021-12-31 12:00:00,99,2021-12-31 18:00:00,3,21600"
)
HOLIDAYS = [
    ("XA-NO", dt.date(2021, 7, 1), "JUL"),
    ("XA-NO", dt.date(2021, 9, 6), "SEP"),
    ("XA-NO", dt.date(2021, 12, 25), "DEC"),
    ("XA-NO", dt.date(2022, 1, 1), "JAN"),
]


def enrich_case(spark, extra_station: str | None = None) -> Landing:
    files = {
        "/landing/alder/a1/2021/Stations_a.csv": STATIONS_A + ("\n" + extra_station if extra_station else ""),
        "/landing/alder/a1/2021/Stations_b.csv": STATIONS_B,
        "/landing/alder/a1/2021/OD_2021.csv": TRIPS,
        "/landing/alder/a1/readme.txt": "Made-up archive for a test.",
    }
    return files_to_landing(spark, files, HOLIDAYS)
