"""The landing folder: listing files, giving them roles, reading headers and lines.

Landed paths look like ``<root>/<system>/<archive_id>/<member path>``. The text
of every landed member is available one physical line per row (``file_lines``:
path, line_no, text), so CSV files of any header dialect are read here without
binding columns by position across files: each file's own header (line 0) is
turned into a list of conformed names, and every data line is bound to those
names through its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise.functions import text as T

DEFAULT_ROOT = "/landing"


def _path_parts(path: Column, root: str) -> tuple[Column, Column, Column]:
    pattern = "^" + root.rstrip("/") + "/([^/]+)/([^/]+)/(.*)$"
    return (
        F.regexp_extract(path, pattern, 1),
        F.regexp_extract(path, pattern, 2),
        F.regexp_extract(path, pattern, 3),
    )


def path_parts(path: Column, root: str = DEFAULT_ROOT) -> tuple[Column, Column]:
    """System and archive folder names of a landed path."""
    system, archive, _ = _path_parts(path, root)
    return system, archive


def list_files(landed_files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every landed file with its system, archive and member path (hidden members included)."""
    system, archive, member = _path_parts(F.col("path"), root)
    return landed_files.select(
        "path",
        system.alias("system"),
        archive.alias("archive_id"),
        member.alias("member"),
        "length",
        F.col("modification_time").cast("timestamp_ntz").alias("modification_time"),
    )


def classify_files(landed_files: DataFrame, profiles: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Role of each landed file for its system: 'trips', 'stations' or null.

    Only ``.csv`` members outside ``__MACOSX/`` have a role. A base name holding the
    profile's station marker is a station file (stations win a tie); with a trip
    marker set, only names holding it are trip files; otherwise every CSV is.
    """
    files = list_files(landed_files, root)
    rules = F.broadcast(profiles.select("system", "trip_name_contains", "station_name_contains"))
    base = F.lower(F.substring_index(F.col("path"), "/", -1))
    candidate = F.col("path").endswith(".csv") & ~F.col("path").contains("__MACOSX/")
    is_station = F.col("station_name_contains").isNotNull() & base.contains(F.lower(F.col("station_name_contains")))
    trip_marker = F.col("trip_name_contains")
    is_trip = trip_marker.isNull() | base.contains(F.lower(trip_marker))
    role = (
        F.when(~candidate, F.lit(None))
        .when(is_station, F.lit("stations"))
        .when(is_trip, F.lit("trips"))
    )
    return files.join(rules, "system", "left").select("path", "system", "archive_id", role.cast("string").alias("role"))


def file_headers(file_lines: DataFrame, roles: DataFrame, aliases: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One row per trip or station file with its header, parsed.

    Columns: path, system, archive_id, role, header (BOM removed), raw (header
    names, unquoted), normalized, names (conformed), has_required. This is the
    per-file read plan: a data line's fields are bound by these names. ``aliases``
    (canonical name to further header names) adds to the standard map and wins over it.
    """
    heads = file_lines.where(F.col("line_no") == 0).select("path", T.strip_bom(F.col("text")).alias("header"))
    files = roles.where(F.col("role").isNotNull())
    raw = T.split_csv(F.col("header"))
    normalized = F.transform(F.col("raw"), T.normalize_name)
    names = F.transform(F.col("normalized"), lambda c: T.conform_name(c, aliases))
    has_both = F.array_contains(F.col("names"), "start_date") & F.array_contains(F.col("names"), "end_date")
    return (
        files.join(heads, "path", "left")
        .withColumn("raw", F.when(F.col("header").isNotNull(), raw))
        .withColumn("normalized", normalized)
        .withColumn("names", names)
        .withColumn("has_required", (F.col("role") == "stations") | F.coalesce(has_both, F.lit(False)))
    )


def header_columns(headers: DataFrame) -> DataFrame:
    """One row per file and header position: path, role, position, raw, normalized, conformed."""
    return headers.select(
        "path",
        "system",
        "archive_id",
        "role",
        "has_required",
        F.posexplode(F.arrays_zip(F.col("raw").alias("raw"), F.col("normalized").alias("normalized"), F.col("names").alias("conformed"))),
    ).select(
        "path",
        "system",
        "archive_id",
        "role",
        "has_required",
        F.col("pos").cast("int").alias("position"),
        F.col("col.raw").alias("raw"),
        F.col("col.normalized").alias("normalized"),
        F.col("col.conformed").alias("conformed"),
    )


def rejected_files(headers: DataFrame) -> DataFrame:
    """Trip files whose conformed header lacks a required column, with the missing names."""
    missing = F.filter(
        F.array(*[F.lit(c) for c in T.REQUIRED_TRIP_COLUMNS]),
        lambda c: ~F.coalesce(F.array_contains(F.col("names"), c), F.lit(False)),
    )
    return (
        headers.where(F.col("role") == "trips")
        .withColumn("missing", missing)
        .where(F.size("missing") > 0)
        .select("system", "archive_id", "path", "missing")
    )


def data_lines(file_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines (line_no > 0) of the given files, split into fields and tagged with their header.

    ``headers`` is a small per-file table and is joined by path; callers pass it
    through :func:`spokewise.operators.sizing.sized_broadcast`.
    """
    return (
        file_lines.where(F.col("line_no") > 0)
        .join(headers, "path")
        .withColumn("fields", T.split_csv(F.col("text")))
    )


def station_records(file_lines: DataFrame, station_headers: DataFrame) -> DataFrame:
    """Station file records, where a quoted field may span lines.

    A record starts on a line where the quotes seen so far in the file are
    balanced; following lines join it with '\\n' until the quotes balance again.
    Station files are dimension-sized, so the per-file window stays small.
    Columns: path, first_line, text, plus the header columns.
    """
    lines = file_lines.where(F.col("line_no") > 0).join(station_headers.select("path"), "path", "left_semi")
    per_file = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    odd = (F.length("text") - F.length(F.replace(F.col("text"), F.lit('"'), F.lit("")))) % 2
    opened = lines.withColumn("odd", odd).withColumn("before", F.sum("odd").over(per_file) - F.col("odd"))
    starts = opened.withColumn(
        "first_line", F.max(F.when(F.col("before") % 2 == 0, F.col("line_no"))).over(per_file)
    )
    records = starts.groupBy("path", "first_line").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda s: s["text"]), "\n"
        ).alias("text")
    )
    return records.join(station_headers, "path").withColumn("fields", T.split_csv(F.col("text")))


def list_files_system(path: Column, root: str = DEFAULT_ROOT) -> Column:
    """The system folder of a landed path."""
    return _path_parts(path, root)[0]


# Reference SQL (DuckDB dialect) over the landed tables registered as views under
# their own names; tests compare the jobs above with these.

LIST_FILES_SQL = r"""
SELECT path,
       regexp_extract(path, '^/landing/([^/]+)/([^/]+)/(.*)$', 1) AS system,
       regexp_extract(path, '^/landing/([^/]+)/([^/]+)/(.*)$', 2) AS archive_id,
       regexp_extract(path, '^/landing/([^/]+)/([^/]+)/(.*)$', 3) AS member,
       length,
       modification_time
FROM landed_files
"""

CLASSIFY_FILES_SQL = r"""
WITH f AS (
  SELECT path,
         regexp_extract(path, '^/landing/([^/]+)/([^/]+)/', 1) AS system,
         regexp_extract(path, '^/landing/([^/]+)/([^/]+)/', 2) AS archive_id,
         lower(regexp_extract(path, '[^/]*$')) AS base
  FROM landed_files
)
SELECT f.path, f.system, f.archive_id,
       CASE
         WHEN contains(f.path, '__MACOSX/') OR NOT suffix(f.path, '.csv') THEN NULL
         WHEN p.station_name_contains IS NOT NULL AND contains(f.base, lower(p.station_name_contains)) THEN 'stations'
         WHEN p.trip_name_contains IS NULL OR contains(f.base, lower(p.trip_name_contains)) THEN 'trips'
       END AS role
FROM f LEFT JOIN system_profiles p ON p.system = f.system
"""

# One row per file and header position, with raw, normalized and conformed names.
HEADER_COLUMNS_SQL = r"""
WITH roles AS (""" + CLASSIFY_FILES_SQL + r"""),
heads AS (
  SELECT r.path, r.system, r.archive_id, r.role, regexp_replace(l.text, '^' || chr(65279), '') AS header
  FROM roles r JOIN file_lines l ON l.path = r.path AND l.line_no = 0
  WHERE r.role IS NOT NULL
),
raw AS (
  SELECT path, system, archive_id, role, header,
         list_transform(
           regexp_extract_all(header, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS names
  FROM heads
),
cols AS (
  SELECT path, system, archive_id, role, header,
         unnest(names) AS raw, unnest(generate_series(0, len(names) - 1)) AS position
  FROM raw
),
named AS (
  SELECT *, translate(lower(raw), ' -.', '___') AS normalized FROM cols
),
conformed AS (
  SELECT *, CASE normalized
      WHEN 'started_at' THEN 'start_date' WHEN 'trip_start_time' THEN 'start_date' WHEN 'starttime' THEN 'start_date'
      WHEN 'ended_at' THEN 'end_date' WHEN 'trip_stop_time' THEN 'end_date' WHEN 'stoptime' THEN 'end_date'
      WHEN 'start_station_id' THEN 'start_station_code' WHEN 'start_station_number' THEN 'start_station_code'
      WHEN 'from_station_id' THEN 'start_station_code' WHEN 'emplacement_pk_start' THEN 'start_station_code'
      WHEN 'end_station_id' THEN 'end_station_code' WHEN 'end_station_number' THEN 'end_station_code'
      WHEN 'to_station_id' THEN 'end_station_code' WHEN 'emplacement_pk_end' THEN 'end_station_code'
      WHEN 'start_station_name' THEN 'name' WHEN 'start_station' THEN 'name' WHEN 'from_station_name' THEN 'name'
      WHEN 'end_station_name' THEN 'end_name' WHEN 'end_station' THEN 'end_name' WHEN 'to_station_name' THEN 'end_name'
      WHEN 'pk' THEN 'code'
      ELSE normalized END AS conformed
  FROM named
)
SELECT c.*,
       c.role = 'stations' OR (bool_or(c.conformed = 'start_date') OVER w AND bool_or(c.conformed = 'end_date') OVER w) AS has_required
FROM conformed c
WINDOW w AS (PARTITION BY c.path)
"""

NORMALIZE_COLUMNS_SQL = "SELECT path, CAST(position AS INTEGER) AS position, raw, normalized FROM (" + HEADER_COLUMNS_SQL + ")"

APPLY_ALIASES_SQL = (
    "SELECT path, CAST(position AS INTEGER) AS position, normalized, conformed, has_required FROM ("
    + HEADER_COLUMNS_SQL + ")"
)

HEADER_DIALECTS_SQL = r"""
WITH files AS (
  SELECT DISTINCT path, system, archive_id, header, has_required FROM (""" + HEADER_COLUMNS_SQL + r""") WHERE role = 'trips'
)
SELECT system, header, count(*) AS n_files, min(archive_id) AS first_archive, max(archive_id) AS last_archive,
       bool_and(has_required) AS has_required
FROM files GROUP BY system, header
"""

REJECTED_ARCHIVES_SQL = r"""
WITH files AS (
  SELECT path, system, archive_id,
         bool_or(conformed = 'start_date') AS has_start, bool_or(conformed = 'end_date') AS has_end
  FROM (""" + HEADER_COLUMNS_SQL + r""") WHERE role = 'trips' GROUP BY path, system, archive_id
)
SELECT system, archive_id, path,
       list_filter(['start_date', 'end_date'], lambda x: (x = 'start_date' AND NOT has_start) OR (x = 'end_date' AND NOT has_end)) AS missing
FROM files WHERE NOT (has_start AND has_end)
"""
