"""Access to the landed input tables by name."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession


# Column layout of the landing store's tables. Declaring it skips a schema
# inference job per read and fails fast when a table drifts.
SCHEMAS: dict[str, str] = {
    "file_lines": "path string, line_no bigint, text string",
    "landed_files": "path string, modification_time timestamp_ntz, length bigint",
    "index_pages": "page_url string, system string, fetched_at timestamp_ntz, body string",
    "source_ledger": "system string, archive_id string, n_rows bigint, n_columns int, done_at timestamp_ntz",
    "system_profiles": (
        "system string, region string, discovery string, index_url string, anchor_class string, "
        "key_prefix string, trip_name_contains string, station_name_contains string, skip_path_contains string"
    ),
    "holiday_rules": (
        "rule_id bigint, region string, holiday_name string, kind string, month int, day int, weekday int, "
        "nth int, offset_days int, first_year int, last_year int, shift_weekend boolean"
    ),
    "holiday_dates": "region string, holiday_date date, holiday_name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the landing store, e.g. ``file_lines``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """The tables an ingest run reads, loaded lazily from one folder.

    ``overrides`` replaces named tables with given DataFrames, e.g. the lines of
    a republished archive.
    """

    spark: SparkSession
    data_dir: str
    overrides: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.data_dir, name)

    def with_table(self, name: str, df: DataFrame) -> "Landing":
        return replace(self, overrides={**self.overrides, name: df})

    @property
    def file_lines(self) -> DataFrame:
        return self.table("file_lines")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def profiles(self) -> DataFrame:
        return self.table("system_profiles")

    @property
    def index_pages(self) -> DataFrame:
        return self.table("index_pages")

    @property
    def ledger(self) -> DataFrame:
        return self.table("source_ledger")

    @property
    def holiday_dates(self) -> DataFrame:
        return self.table("holiday_dates")

    @property
    def holiday_rules(self) -> DataFrame:
        return self.table("holiday_rules")
