import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokewise.functions import text as T
from spokewise.functions.datetimes import iso_weekday, parse_wall_clock, time_ratio


def one_col(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_split_csv_quotes_and_empty_fields(spark):
    lines = ['a,"b,""c""",,d', "x,", "plain,line", '"multi\nline",2', ""]
    got = one_col(spark, lines, T.split_csv)
    assert got == [["a", 'b,"c"', "", "d"], ["x", ""], ["plain", "line"], ["multi\nline", "2"], [""]]


def test_split_csv_long_quoted_field(spark):
    long = 'a, ""b"" ' * 20_000
    assert one_col(spark, [f'1,"{long}",2', '"a""b"c,"open'], T.split_csv) == [["1", long.replace('""', '"'), "2"], ['a"b', '"open']]


def test_null_tokens_exact(spark):
    got = one_col(spark, ["", "NULL", "NA", "N/A", " NA", "na", "x"], T.null_token)
    assert got == [None, None, None, None, " NA", "na", "x"]


def test_clean_code_drops_zero_fraction_only(spark):
    got = one_col(spark, ["7015.0", "7015", "5329.10", "3252.01", "6184.000", "W1.0"], T.clean_code)
    assert got == ["7015", "7015", "5329.10", "3252.01", "6184", "W1.0"]


def test_normalize_and_alias(spark):
    raw = ["Start station number", "Start-Station.Name", "Trip  Duration", "pk", "started_at", "Other"]
    norm = one_col(spark, raw, T.normalize_name)
    assert norm == ["start_station_number", "start_station_name", "trip__duration", "pk", "started_at", "other"]
    conf = one_col(spark, norm, T.conform_name)
    assert conf == ["start_station_code", "name", "trip__duration", "code", "start_date", "other"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2021-07-01 06:00", dt.datetime(2021, 7, 1, 6, 0)),
        ("2021-07-01 06:00:07.9010", dt.datetime(2021, 7, 1, 6, 0, 7, 901000)),
        ("2021-07-01T06:00:07-04:00", dt.datetime(2021, 7, 1, 6, 0, 7)),
        ("2021-07-01T06:00:07Z", dt.datetime(2021, 7, 1, 6, 0, 7)),
        ("2021-07-01T6:00:07.5", dt.datetime(2021, 7, 1, 6, 0, 7, 500000)),
        ("2021-07-01 06:00:07.123456789", dt.datetime(2021, 7, 1, 6, 0, 7, 123456)),
        ("1/2/2021 0:03", dt.datetime(2021, 1, 2, 0, 3)),
        ("3/14/2021 2:30", dt.datetime(2021, 3, 14, 2, 30)),
        ("12/31/2021 23:59:59", dt.datetime(2021, 12, 31, 23, 59, 59)),
        ("13/01/2021 0:03", None),
        ("1/2/21 0:03", None),
        ("junk", None),
        ("2021-02-30 00:00:00", None),
        ("2021-07-01", None),
        ("", None),
    ],
)
def test_parse_wall_clock(spark, text, expected):
    assert one_col(spark, [text], parse_wall_clock) == [expected]


def test_parse_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        got = one_col(spark, ["3/14/2021 2:30", "2021-03-14 02:30:00"], parse_wall_clock)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2021, 3, 14, 2, 30)] * 2


@settings(max_examples=25, deadline=None)
@given(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31)))
def test_weekday_and_ratio_properties(spark, when):
    df = spark.createDataFrame([(when,)], "t timestamp_ntz")
    wd, ratio = df.select(iso_weekday(F.col("t")), time_ratio(F.col("t"))).first()
    assert wd == when.isoweekday()
    assert 0.0 <= ratio < 1.0
    assert ratio == pytest.approx((when.hour + when.minute / 60 + when.second / 3600) / 24)
