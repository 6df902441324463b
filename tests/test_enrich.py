import datetime as dt

import pytest

from fixtures import enrich_case
from spokewise.operators.conform import TripBase
from spokewise.plans.enrich import SPENT_COLUMNS, enrich_base


def by_line(df):
    return {r["line_no"]: r.asDict() for r in df.collect()}


def test_enrich_end_to_end(spark):
    out = enrich_base(TripBase(enrich_case(spark)))
    assert not set(SPENT_COLUMNS) & set(out.columns)
    rows = by_line(out)
    assert sorted(rows) == [1, 2, 3]
    one, two, three = rows[1], rows[2], rows[3]
    assert (one["name"], one["name_end"]) == ("Alpha", "Beta")
    assert (two["name"], two["name_end"]) == ("Beta", None)
    assert (three["name"], three["name_end"]) == (None, "Gamma")
    assert (one["start_dt"], two["end_dt"]) == (dt.date(2021, 7, 1), dt.date(2021, 7, 5))
    assert [r["start_day_of_week"] for r in (one, two, three)] == [4, 7, 5]
    assert [r["end_day_of_week"] for r in (one, two, three)] == [4, 1, 5]
    assert one["start_time_ratio"] == 0.25 and one["end_time_ratio"] == 0.28125
    assert two["start_time_ratio"] == pytest.approx(0.9996527777777778)
    assert two["end_time_ratio"] == pytest.approx(0.007291666666666666)
    assert (three["start_time_ratio"], three["end_time_ratio"]) == (0.5, 0.75)
    hol = [(r["next_delay"], r["next_holiday"], r["prev_delay"], r["prev_holiday"]) for r in (one, two, three)]
    assert hol == [(0, "JUL", 0, "JUL"), (64, "SEP", 3, "JUL"), (1, "JAN", 6, "DEC")]
    assert one["duration_sec"] == "2700"
    assert (one["latitude"], one["longitude_end"]) == (45.5, -73.6)


def test_moved_station_multiplies_trips(spark):
    out = enrich_base(TripBase(enrich_case(spark, "2,Beta moved,45.9,-73.9")))
    assert out.count() == 5


def test_enrich_plan_has_no_trip_shuffle(spark):
    out = enrich_base(TripBase(enrich_case(spark)))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
