"""Peaks of bikes in use and the stock stations need, against a plain event-by-event count."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from spokewise import catalog
from spokewise.operators import occupancy as OC

SCHEMA = "system string, start_date timestamp_ntz, end_date timestamp_ntz, start_station_code string, end_station_code string"
DAY = dt.timedelta(days=1)


def midnight(d):
    return dt.datetime.combine(d, dt.time())


def plain_peaks(trips):
    found = {}
    for system in {t[0] for t in trips}:
        own = [(s, e) for x, s, e, *_ in trips if x == system and e > s]
        day, last = min((s.date() for s, _ in own), default=None), max((e.date() for _, e in own), default=None)
        while day is not None and day <= last:
            moments = {midnight(day)} | {m for s, e in own for m in (s, e) if m.date() == day}
            level = {m: sum(s <= m < e for s, e in own) for m in moments}
            peak = max(level.values())
            if peak:
                found[system, day] = peak, min(m for m in moments if level[m] == peak)
            day += DAY
    return found


def plain_needs(trips):
    events = defaultdict(lambda: defaultdict(int))
    for system, start, end, a, b in trips:
        for code, moment, change in ((a, start, -1), (b, end, 1)):
            if code is not None:
                events[system, code, moment.date()][moment] += change
    found = {}
    for key, moments in events.items():
        level, levels = 0, [0]
        for m in sorted(moments):
            level += moments[m]
            levels.append(level)
        found[key] = -min(levels), max(levels)
    return found


@pytest.fixture(scope="module")
def made_up():
    """Invented trips: ties, trips of no length, over midnight, over several days, and one ending at midnight."""
    rng, base = random.Random(2), dt.datetime(2021, 3, 1, 21)
    rows = [("a", base + dt.timedelta(minutes=rng.randrange(0, 9000, 15), microseconds=rng.choice([0, 0, 5])), rng.choice([0, 15, 45, 300, 3000])) for _ in range(250)]
    trips = [(s, t, t + dt.timedelta(minutes=m), rng.choice(["1", "2", "02", None]), rng.choice(["1", "2", None])) for s, t, m in rows]
    trips += [("b", dt.datetime(2021, 1, 1, 10), dt.datetime(2021, 1, 5), "9", "9"), ("b", dt.datetime(2021, 2, 1), dt.datetime(2021, 2, 1), "9", "8"), ("c", base, base, None, None)]
    return trips


def test_made_up_trips(spark, made_up):
    clean = spark.createDataFrame(made_up, SCHEMA)
    assert {(r.system, r.dt): (r.peak, r.peak_at) for r in OC.peak_bikes_in_use(clean).collect()} == plain_peaks(made_up)
    assert {(r.system, r.code, r.dt): (r.bikes_needed, r.docks_needed) for r in OC.station_stock_need(clean).collect()} == plain_needs(made_up)
    assert OC.peak_bikes_in_use(clean.limit(0)).count() == OC.station_stock_need(clean.limit(0)).count() == 0


def test_landed_trips(spark, small):
    rows = [tuple(r) for r in catalog.clean_trips(spark, small).select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()]
    assert {(r.system, r.code, r.dt): (r.bikes_needed, r.docks_needed) for r in catalog.station_stock_need(spark, small).collect()} == plain_needs(rows)
    days = {(r.system, r.dt): (r.peak, r.peak_at) for r in catalog.peak_bikes_in_use(spark, small).collect()}
    cedar = [r for r in rows if r[0] == "cedar"]
    assert {k: v for k, v in days.items() if k[0] == "cedar"} == plain_peaks(cedar)
