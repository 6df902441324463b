"""The hourly demand panel against plain counting."""

import datetime as dt
import random
from collections import Counter

from spokewise.operators.demand import hourly_demand_panel


def test_panel_of_made_up_trips(spark):
    rng, first, last = random.Random(4), dt.date(2023, 1, 1), dt.date(2023, 2, 3)
    begin, hour = dt.datetime(2023, 1, 1), dt.timedelta(hours=1)
    rows = [(rng.choice("ab"), begin + dt.timedelta(minutes=rng.randrange(-3000, 52_000)), rng.choice(["1", "01", None])) for _ in range(3000)]
    trips = spark.createDataFrame(rows, "system string, start_date timestamp_ntz, start_station_code string")
    regions = spark.createDataFrame([("a", "X")], "system string, region string")
    holidays = spark.createDataFrame([("X", dt.date(2023, 1, 20), "made up")], "region string, holiday_date date, holiday_name string")
    got = {(r.system, r.code, r.hour_start): r for r in hourly_demand_panel(trips, regions, holidays, first, last).collect()}
    n = Counter((s, c, t.replace(minute=0)) for s, t, c in rows if c and first <= t.date() <= last)
    hours = [begin + i * hour for i in range(34 * 24)]
    assert set(got) == {(s, c, h) for s in "ab" for c in ("1", "01") for h in hours}
    for (s, c, h), r in got.items():
        i = hours.index(h)
        counts = [n[s, c, x] for x in hours[max(0, i - 672) : i]]
        assert r.departures == n[s, c, h] and r.day_of_week == h.isoweekday()
        assert (r.day_before, r.week_before) == tuple(n[s, c, h - k * hour] if i >= k else None for k in (24, 168))
        assert r.mean_4_weeks is None if i < 672 else abs(r.mean_4_weeks - sum(counts) / 672) < 1e-12
        away = (dt.date(2023, 1, 20) - h.date()).days
        assert (r.next_delay, r.prev_delay) == ((away if away >= 0 else 365, -away if away <= 0 else 365) if s == "a" else (None, None))
