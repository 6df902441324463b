import datetime as dt

from pyspark.sql import functions as F

import brute
from spokewise import catalog
from spokewise.operators import holidays as H


def test_reach_edges(spark):
    hol = spark.createDataFrame([("R", dt.date(2021, 7, 1), "JUL")], "region string, holiday_date date, holiday_name string")
    dates = spark.createDataFrame(
        [("R", dt.date(2020, 6, 30)), ("R", dt.date(2020, 7, 1)), ("R", dt.date(2022, 7, 1)), ("R", dt.date(2022, 7, 2)),
         ("R", dt.date(2021, 7, 1))],
        "region string, dt date",
    )
    got = {r["dt"]: tuple(r)[2:] for r in H.holiday_calendar(dates, hol).collect()}
    assert got[dt.date(2020, 6, 30)] == (365, None, 365, None)
    assert got[dt.date(2020, 7, 1)] == (365, "JUL", 365, None)
    assert got[dt.date(2022, 7, 1)] == (365, None, 365, "JUL")
    assert got[dt.date(2022, 7, 2)] == (365, None, 365, None)
    assert got[dt.date(2021, 7, 1)] == (0, "JUL", 0, "JUL")


def test_names_merged_trimmed_sorted(spark):
    hol = spark.createDataFrame(
        [("R", dt.date(2021, 1, 1), "b Day "), ("R", dt.date(2021, 1, 1), "A Day"), ("R", dt.date(2021, 1, 1), "b Day")],
        "region string, holiday_date date, holiday_name string",
    )
    row = H.merged_holidays(hol).first()
    assert row["holiday_name"] == "A Day, b Day"


def test_calendar_matches_brute_force(spark, small):
    names = brute.holiday_names(small)
    rows = catalog.holiday_calendar(spark, small).collect()
    assert rows
    keys = [(r["region"], r["dt"]) for r in rows]
    assert keys == sorted(keys)
    for r in rows:
        assert tuple(r)[2:] == brute.nearest(r["region"], r["dt"], names), r


def test_expand_rules_known_dates(spark, small):
    out = catalog.expand_holiday_rules(spark, small)
    got = {(r[0], r[1], r[2]) for r in out.collect()}
    # Western Easter Sunday 2024 is March 31, so Easter Monday is April 1.
    assert ("XA-NO", dt.date(2024, 4, 1), "Easter Monday") in got
    # New Year 2022 fell on a Saturday: observed on Monday January 3.
    assert ("XA-NO", dt.date(2022, 1, 3), "New Year Day (observed)") in got
    assert all(2018 <= d.year <= 2025 for _, d, name in got if not name.endswith("(observed)"))
    years = {d.year for _, d, _ in got}
    assert min(years) == 2018 and max(years) <= 2026
    assert out.count() == out.distinct().count()
