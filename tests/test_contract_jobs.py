"""More jobs checked against plain-Python computations over the same small tables."""

import collections
import math
import datetime as dt
import os

import pandas as pd
import pytest

import brute
from spokewise import catalog


@pytest.fixture(scope="module")
def clean_rows(small):
    return brute.clean(small)


@pytest.fixture(scope="module")
def conformed_rows(small):
    return brute.conform(small)


def rows_of(df, key):
    return {key(r): r.asDict() for r in df.collect()}


def test_distinct_start_dates(spark, small, conformed_rows):
    want = collections.Counter((r[0], r[4].date()) for r in conformed_rows if r[4] is not None)
    got = {(r[0], r[1]): r[2] for r in catalog.distinct_start_dates(spark, small).collect()}
    assert got == dict(want)


def test_late_trips(spark, small, clean_rows):
    import re

    def period(path):
        base = path.rsplit("/", 1)[-1]
        m = re.match(r"^(\d{4})(\d{2})", base)
        if m and 1 <= int(m.group(2)) <= 12:
            return dt.date(int(m.group(1)), int(m.group(2)), 1)
        m = re.match(r"^Q([1-4]) (\d{4})", base)
        if m:
            return dt.date(int(m.group(2)), (int(m.group(1)) - 1) * 3 + 1, 1)
        m = re.match(r"^(?:OD_)?(\d{4})(?:\.|$|[^0-9])", base)
        if m:
            return dt.date(int(m.group(1)), 1, 1)
        return None

    per = collections.defaultdict(list)
    for r in clean_rows:
        per[r[2]].append(r[4].date())
    want = {}
    for path, days in per.items():
        start = period(path)
        if start is None:
            continue
        late = [d for d in days if d < start]
        if late:
            want[path] = (len(late), len(days), max((start - d).days for d in late))
    got = {r[0]: tuple(r)[1:] for r in catalog.late_trips(spark, small).collect()}
    assert got == want and got


def test_duplicate_trip_lines(spark, small, conformed_rows):
    same = collections.defaultdict(list)
    for r in conformed_rows:
        same[(r[0], r[2], r[10])].append(r[3])
    want = {("same_line", p, min(v)): (s, len(v)) for (s, p, _), v in same.items() if len(v) >= 2}
    cross = collections.defaultdict(dict)
    for r in conformed_rows:
        if r[4] is not None and r[5] is not None:
            k = (r[0], r[4], r[5], r[6], r[7])
            cross[k][r[2]] = min(cross[k].get(r[2], r[3]), r[3])
    for k, paths in cross.items():
        if len(paths) >= 2:
            p = min(paths)
            want[("cross_file", p, paths[p])] = (k[0], len(paths))
    got = {(r["kind"], r["first_path"], r["first_line"]): (r["system"], r["n"]) for r in catalog.duplicate_trip_lines(spark, small).collect()}
    assert got == want


def test_hourly_weekday_profile(spark, small, clean_rows):
    counts = collections.Counter((r[0], r[4].isoweekday(), r[4].hour) for r in clean_rows)
    days = collections.defaultdict(set)
    for r in clean_rows:
        days[(r[0], r[4].isoweekday())].add(r[4].date())
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in catalog.hourly_weekday_profile(spark, small).collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        nd = len(days[k[:2]])
        assert got[k][:2] == (n, nd) and got[k][2] == pytest.approx(n / nd)


def holiday_set(small):
    h = pd.read_parquet(os.path.join(small, "holiday_dates.parquet"))
    return {(r, pd.Timestamp(d).date()) for r, d in zip(h.region, h.holiday_date)}


def regions(small):
    p = pd.read_parquet(os.path.join(small, "system_profiles.parquet"))
    return dict(zip(p.system, p.region))


def test_daily_totals_and_holiday_effect(spark, small, clean_rows):
    hol, reg = holiday_set(small), regions(small)
    day = collections.defaultdict(lambda: [0, set(), 0.0])
    for r in clean_rows:
        d = day[(r[0], r[4].date())]
        d[0] += 1
        if r[6] is not None:
            d[1].add(r[6])
        d[2] += r[10] / 3600
    got = {(r[0], r[1]): r for r in catalog.daily_system_totals(spark, small).collect()}
    assert set(got) == set(day)
    for k, (n, st, hours) in day.items():
        g = got[k]
        assert (g["n_trips"], g["n_stations"], g["is_holiday"]) == (n, len(st), (reg[k[0]], k[1]) in hol)
        assert g["hours"] == pytest.approx(hours)
    eff = collections.defaultdict(lambda: ([], []))
    for (s, d), (n, _, _) in day.items():
        if (reg[s], d) in hol:
            eff[(s, d.year)][0].append(n)
        elif d.isoweekday() <= 5:
            eff[(s, d.year)][1].append(n)
    want = {k: (len(h), sum(h) / len(h), sum(w) / len(w)) for k, (h, w) in eff.items() if h and w}
    got = {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in catalog.holiday_effect_ratio(spark, small).collect()}
    assert set(got) == set(want)
    for k, (nh, hm, wm) in want.items():
        assert got[k][0] == nh and got[k][1] == pytest.approx(hm) and got[k][2] == pytest.approx(wm)
        assert got[k][3] == pytest.approx(hm / wm)


def test_round_trip_and_midnight(spark, small, clean_rows):
    per = collections.defaultdict(lambda: [0, 0, 0])
    for r in clean_rows:
        p = per[(r[0], r[4].year)]
        p[0] += 1
        p[1] += int(r[6] is not None and r[6] == r[7])
        p[2] += int(r[5].date() > r[4].date())
    got = {(r[0], r[1]): tuple(r)[2:5] for r in catalog.round_trip_and_midnight_share(spark, small).collect()}
    assert got == {k: tuple(v) for k, v in per.items()}


def test_od_matrix_and_top_stations(spark, small, clean_rows):
    od = collections.defaultdict(list)
    for r in clean_rows:
        if r[6] is not None and r[7] is not None:
            od[(r[0], r[4].date().replace(day=1), r[6], r[7])].append(r[10])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in catalog.od_matrix_monthly(spark, small).collect()}
    assert set(got) == set(od)
    for k, v in od.items():
        assert got[k][0] == len(v) and got[k][1] == pytest.approx(sum(v) / len(v))
    dep = collections.Counter((r[0], r[4].date().replace(day=1), r[6]) for r in clean_rows if r[6] is not None)
    per = collections.defaultdict(list)
    for (s, m, c), n in dep.items():
        per[(s, m)].append((-n, c))
    want = {}
    for (s, m), items in per.items():
        for rank, (neg, c) in enumerate(sorted(items)[:10], start=1):
            want[(s, m, rank)] = (c, -neg)
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in catalog.top_start_stations_monthly(spark, small).collect()}
    assert got == want


# Western (Gregorian) Easter Sundays, 2018 to 2025.
EASTER = {2018: dt.date(2018, 4, 1), 2019: dt.date(2019, 4, 21), 2020: dt.date(2020, 4, 12), 2021: dt.date(2021, 4, 4),
          2022: dt.date(2022, 4, 17), 2023: dt.date(2023, 4, 9), 2024: dt.date(2024, 3, 31), 2025: dt.date(2025, 4, 20)}


def test_expand_holiday_rules(spark, small):
    import pyarrow.parquet as pq
    from types import SimpleNamespace

    rules = [SimpleNamespace(**d) for d in pq.read_table(os.path.join(small, "holiday_rules.parquet")).to_pylist()]
    want = set()
    for r in rules:
        for y in range(max(r.first_year, 2018), min(r.last_year, 2025) + 1):
            if r.kind == "fixed":
                d = dt.date(y, r.month, r.day)
            elif r.kind == "nth_weekday":
                d = dt.date(y, r.month, 1)
                while d.isoweekday() != r.weekday:
                    d += dt.timedelta(days=1)
                d += dt.timedelta(days=7 * (r.nth - 1))
            elif r.kind == "last_weekday":
                d = (dt.date(y + (r.month == 12), r.month % 12 + 1, 1)) - dt.timedelta(days=1)
                while d.isoweekday() != r.weekday:
                    d -= dt.timedelta(days=1)
            elif r.kind == "weekday_before":
                d = dt.date(y, r.month, r.day) - dt.timedelta(days=1)
                while d.isoweekday() != r.weekday:
                    d -= dt.timedelta(days=1)
            else:
                d = EASTER[y] + dt.timedelta(days=int(r.offset_days))
            want.add((r.region, d, r.holiday_name))
            if r.shift_weekend and d.isoweekday() >= 6:
                want.add((r.region, d + dt.timedelta(days=8 - d.isoweekday()), r.holiday_name + " (observed)"))
    got = [tuple(r) for r in catalog.expand_holiday_rules(spark, small).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_stale_ledger_entries(spark, small):
    ledger = pd.read_parquet(os.path.join(small, "source_ledger.parquet"))
    landed = {brute.parts(p)[:2] for p in pd.read_parquet(os.path.join(small, "landed_files.parquet")).path}
    entries = collections.Counter(zip(ledger.system, ledger.archive_id))
    listed = {(r["system"], r["archive_id"]) for r in catalog.describe_sources(spark, small).collect()}
    want = {}
    for k, n in entries.items():
        if k not in landed:
            want[k] = "not_landed"
        elif n >= 2:
            want[k] = "repeated"
    for k in landed:
        if k not in entries:
            want[k] = "unrecorded"
    got = {(r[0], r[1]): (r[2], r[3]) for r in catalog.stale_ledger_entries(spark, small).collect()}
    assert got == {k: (v, k in listed) for k, v in want.items()}


def key(t):
    return repr(t)


def test_conform_stations_matches_plain_reader(spark, small):
    want = sorted(set(brute.stations(small)), key=key)
    got = sorted((tuple(r) for r in catalog.conform_stations(spark, small).collect()), key=key)
    assert got == want


def test_station_conflicts_and_unmatched(spark, small, conformed_rows):
    st = set(brute.stations(small))
    per = collections.defaultdict(list)
    for s, a, c, n, la, lo in st:
        per[(s, a, c)].append(n)
    uses = collections.Counter()
    for r in conformed_rows:
        for c in {r[6], r[7]}:
            uses[(r[0], r[1], c)] += 1
    want = {k: (len(v), sorted(x for x in set(v) if x is not None), uses[k]) for k, v in per.items() if len(v) >= 2}
    got = {(r[0], r[1], r[2]): (r[3], list(r[4]), r[5]) for r in catalog.station_code_conflicts(spark, small).collect()}
    assert got == want
    known = {(s, a, c) for s, a, c, *_ in st if c is not None}
    published = {s for s, *_ in st}
    start, end = collections.Counter(), collections.Counter()
    for r in conformed_rows:
        if r[0] not in published:
            continue
        if r[6] is not None and (r[0], r[1], r[6]) not in known:
            start[(r[0], r[1], r[6])] += 1
        if r[7] is not None and (r[0], r[1], r[7]) not in known:
            end[(r[0], r[1], r[7])] += 1
    want = {k: (start[k], end[k]) for k in set(start) | set(end)}
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in catalog.unmatched_station_codes(spark, small).collect()}
    assert got == want


def test_station_history_versions(spark, small):
    rows = {}
    for s, a, c, n, la, lo in set(brute.stations(small)):
        if c is None:
            continue
        rows[(s, a, c)] = min(rows.get((s, a, c), (n, la, lo)), (n, la, lo))
    per = collections.defaultdict(list)
    for (s, a, c), v in rows.items():
        per[(s, c)].append((a, v))
    want = set()
    for (s, c), items in per.items():
        items.sort()
        starts = [i for i, (a, v) in enumerate(items) if i == 0 or v != items[i - 1][1]]
        for j, i in enumerate(starts):
            to = items[starts[j + 1]][0] if j + 1 < len(starts) else None
            want.add((s, c) + items[i][1] + (items[i][0], to))
    got = {tuple(r) for r in catalog.station_history_merge(spark, small).collect()}
    assert got == want


def test_read_trips_long_values(spark, small):
    lines, landed, profiles = brute.load(small)
    want = []
    first = lines[lines.line_no == 0]
    heads = {p: brute.split(t.lstrip("﻿")) for p, t in zip(first.path, first.text)
             if brute.role(p, profiles[brute.parts(p)[0]]) == "trips"}
    for p, ln, t in zip(lines.path, lines.line_no, lines.text):
        if p in heads and ln > 0:
            f = brute.split(t)
            for i, name in enumerate(heads[p]):
                want.append((p, int(ln), i, name, f[i] if i < len(f) else None))
    got = sorted((tuple(r) for r in catalog.read_trips(spark, small).collect()), key=repr)
    assert got == sorted(want, key=repr)


def test_station_joins_multiply_by_matches(spark, small, conformed_rows):
    st = collections.Counter((s, a, c) for s, a, c, *_ in set(brute.stations(small)))
    want_start = collections.Counter()
    want_end = collections.Counter()
    for r in conformed_rows:
        m = st.get((r[0], r[1], r[6]), 0) or 1
        want_start[(r[2], r[3])] += m
        want_end[(r[2], r[3])] += m * (st.get((r[0], r[1], r[7]), 0) or 1)
    got_start = collections.Counter((r[0], r[1]) for r in catalog.join_stations_start(spark, small).collect())
    got_end = collections.Counter((r[0], r[1]) for r in catalog.join_stations_end(spark, small).collect())
    assert got_start == want_start
    assert got_end == want_end


def test_station_name_variants(spark, small, conformed_rows):
    import unicodedata

    uses = collections.Counter()
    for r in conformed_rows:
        if r[6] is not None and r[8] is not None:
            uses[(r[0], r[6], r[8])] += 1
        if r[7] is not None and r[9] is not None:
            uses[(r[0], r[7], r[9])] += 1
    for s, a, c, n, *_ in set(brute.stations(small)):
        if c is not None and n is not None:
            uses[(s, c, n)] += 1
    groups = collections.defaultdict(lambda: [set(), 0])
    for (s, c, n), k in uses.items():
        key = " ".join(unicodedata.normalize("NFKC", n).casefold().split())
        groups[(s, c, key)][0].add(n)
        groups[(s, c, key)][1] += k
    want = {k: (len(v[0]), v[1]) for k, v in groups.items()}
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in catalog.station_name_variants(spark, small).collect()}
    assert got == want


def test_member_share(spark, small, clean_rows, conformed_rows):
    fields = {(r[2], r[3]): r[13] for r in conformed_rows}
    members = {"Annual Member", "Member", "Subscriber", "member"}
    casuals = {"Casual Member", "Casual", "Customer", "casual"}
    per = collections.defaultdict(lambda: [0, 0, 0])
    for r in clean_rows:
        f = fields[(r[2], r[3])]
        cls = None
        if f.get("is_member") is not None:
            cls = {"1": "m", "0": "c"}.get(f["is_member"].strip())
        for col in ("user_type", "member_type", "usertype", "member_casual"):
            if cls is None and f.get(col) is not None:
                v = f[col].strip()
                cls = "m" if v in members else "c" if v in casuals else None
        p = per[(r[0], r[4].year)]
        p[0 if cls == "m" else 1 if cls == "c" else 2] += 1
    got = {(r[0], r[1]): tuple(r)[2:] for r in catalog.member_share(spark, small).collect()}
    assert set(got) == set(per)
    for k, (m, c, u) in per.items():
        assert got[k][:3] == (m, c, u)
        assert got[k][3] == (pytest.approx(m / (m + c)) if m + c else None)


def test_trip_distance_speed(spark, small, clean_rows, conformed_rows):
    fields = {(r[2], r[3]): r[13] for r in conformed_rows}
    st = collections.defaultdict(list)
    for s, a, c, n, la, lo in set(brute.stations(small)):
        st[(s, a, c)].append((la, lo))

    def num(v):
        try:
            return float(v.strip()) if v is not None else None
        except ValueError:
            return None

    def hav(a1, o1, a2, o2):
        p1, p2 = math.radians(a1), math.radians(a2)
        dl = math.radians(o2) - math.radians(o1)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(h))

    want = {}
    for r in clean_rows:
        f = fields[(r[2], r[3])]
        own = [num(f.get(c)) for c in ("start_lat", "start_lng", "end_lat", "end_lng")]
        if None not in own:
            coords = own
        else:
            a, b = st.get((r[0], r[1], r[6]), []), st.get((r[0], r[1], r[7]), [])
            if len(a) != 1 or len(b) != 1 or None in a[0] + b[0]:
                continue
            coords = [a[0][0], a[0][1], b[0][0], b[0][1]]
        d = hav(*coords)
        want[(r[2], r[3])] = (d, d / (r[10] / 3600) if r[10] != 0 else None)
    got = {(r[0], r[1]): (r[2], r[3]) for r in catalog.trip_distance_speed(spark, small).collect()}
    assert set(got) == set(want) and got
    for k, (d, v) in want.items():
        assert got[k][0] == pytest.approx(d, rel=1e-9, abs=1e-9)
        assert (got[k][1] is None) == (v is None)
        if v is not None:
            assert got[k][1] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_station_hourly_balance(spark, small, clean_rows):
    counts = collections.defaultdict(lambda: [0, 0])
    for r in clean_rows:
        if r[6] is not None:
            counts[(r[0], r[6], r[4].isoweekday(), r[4].hour)][0] += 1
        if r[7] is not None:
            counts[(r[0], r[7], r[5].isoweekday(), r[5].hour)][1] += 1
    days = collections.defaultdict(set)
    for r in clean_rows:
        days[(r[0], r[4].isoweekday())].add(r[4].date())
    got = {tuple(r)[:4]: tuple(r)[4:] for r in catalog.station_hourly_balance(spark, small).collect()}
    assert set(got) == set(counts)
    for k, (d, a) in counts.items():
        n = len(days.get((k[0], k[2]), ())) or 1
        assert got[k][:3] == (d, a, a - d)
        assert got[k][3] == pytest.approx((a - d) / n)
