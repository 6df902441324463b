"""Trip metrics and graph jobs checked against plain-Python computations over the same clean trips."""

import collections
import math

import numpy as np
import pytest

import brute
from spokewise import catalog


@pytest.fixture(scope="module")
def clean_rows(small):
    return brute.clean(small)


def month(d):
    return d.date().replace(day=1)


def nearest_rank(values, num, den):
    v = sorted(values)
    need = -(-len(v) * num // den)
    return v[need - 1]


def test_duration_stats_monthly(spark, small, clean_rows):
    groups = collections.defaultdict(list)
    for r in clean_rows:
        groups[(r[0], month(r[4]))].append(r[10])
    got = {(r["system"], r["month"]): r for r in catalog.duration_stats_monthly(spark, small).collect()}
    assert set(got) == set(groups)
    for k, v in groups.items():
        g = got[k]
        assert (g["n_trips"], g["min_sec"], g["max_sec"]) == (len(v), min(v), max(v))
        assert g["mean_sec"] == pytest.approx(sum(v) / len(v))
        assert (g["p50_sec"], g["p90_sec"]) == (nearest_rank(v, 1, 2), nearest_rank(v, 9, 10))


def test_approx_quantiles_within_bounds(spark, small, clean_rows):
    groups = collections.defaultdict(list)
    for r in clean_rows:
        groups[(r[0], month(r[4]))].append(r[10])
    for row in catalog.approx_duration_quantiles(spark, small).collect():
        v = groups[(row["system"], row["month"])]
        n = len(v)
        assert row["n_trips"] == n
        for p, q in ((0.5, row["q50_sec"]), (0.9, row["q90_sec"]), (0.99, row["q99_sec"])):
            assert sum(x <= q for x in v) >= (p - 0.01) * n
            assert sum(x < q for x in v) <= (p + 0.01) * n


def test_station_daily_activity(spark, small, clean_rows):
    want = collections.Counter()
    for r in clean_rows:
        if r[6] is not None:
            want[(r[0], r[6], r[4].date(), "d")] += 1
        if r[7] is not None:
            want[(r[0], r[7], r[5].date(), "a")] += 1
    got = catalog.station_daily_activity(spark, small).collect()
    for g in got:
        assert g["departures"] == want[(g["system"], g["code"], g["dt"], "d")]
        assert g["arrivals"] == want[(g["system"], g["code"], g["dt"], "a")]
        assert g["net_flow"] == g["arrivals"] - g["departures"]
    assert sum(g["departures"] for g in got) == sum(v for k, v in want.items() if k[3] == "d")


def test_top_routes_yearly(spark, small, clean_rows):
    counts = collections.defaultdict(list)
    for r in clean_rows:
        if r[6] is not None and r[7] is not None and r[6] != r[7]:
            counts[(r[0], r[4].year, r[6], r[7])].append(r[10])
    per = collections.defaultdict(list)
    for (s, y, a, b), v in counts.items():
        per[(s, y)].append((-len(v), a, b, v))
    want = {}
    for (s, y), items in per.items():
        for rank, (neg, a, b, v) in enumerate(sorted(items, key=lambda t: t[:3])[:20], start=1):
            want[(s, y, rank)] = (a, b, -neg, nearest_rank(v, 1, 2))
    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in catalog.top_routes_yearly(spark, small).collect()}
    assert got == want


def test_heavy_hitters_exact_bounds(spark, small, clean_rows):
    routes = collections.Counter((r[0], r[6], r[7]) for r in clean_rows if r[6] is not None and r[7] is not None)
    totals = collections.Counter()
    for (s, _, _), c in routes.items():
        totals[s] += c
    got = {(r[0], r[1], r[2]): r[3] for r in catalog.heavy_hitter_routes(spark, small).collect()}
    for k, c in routes.items():
        if c >= 0.01 * totals[k[0]]:
            assert k in got
        if c < 0.009 * totals[k[0]]:
            assert k not in got
    for k, est in got.items():
        assert abs(est - routes[k]) <= 0.001 * totals[k[0]]


def test_approx_distinct_stations(spark, small, clean_rows):
    exact = collections.defaultdict(set)
    for r in clean_rows:
        if r[6] is not None:
            exact[(r[0], r[4].date())].add(r[6])
    for r in catalog.approx_distinct_stations_daily(spark, small).collect():
        n = len(exact[(r["system"], r["dt"])])
        if n <= 20:
            assert r["approx_stations"] == n
        else:
            assert abs(r["approx_stations"] - n) <= 0.05 * n


def test_pagerank_matches_power_iteration(spark, small, clean_rows):
    got = {(r["system"], r["code"]): r["rank"] for r in catalog.station_pagerank(spark, small).collect()}
    for system in {k[0] for k in got}:
        nodes = sorted({c for r in clean_rows if r[0] == system for c in (r[6], r[7]) if c is not None})
        ix = {c: i for i, c in enumerate(nodes)}
        n = len(nodes)
        w = np.zeros((n, n))
        for r in clean_rows:
            if r[0] == system and r[6] is not None and r[7] is not None and r[6] != r[7]:
                w[ix[r[6]], ix[r[7]]] += 1
        out = w.sum(axis=1)
        rank = np.full(n, 1.0 / n)
        for _ in range(1000):
            flow = np.zeros(n)
            for u in range(n):
                if out[u] > 0:
                    flow += rank[u] * w[u] / out[u]
            dangling = rank[out == 0].sum()
            rank = 0.15 / n + 0.85 * (flow + dangling / n)
        assert sum(got[(system, c)] for c in nodes) == pytest.approx(1.0, abs=1e-9)
        for c in nodes:
            assert got[(system, c)] == pytest.approx(rank[ix[c]], abs=1e-9)


def test_components_match_union_find(spark, small, clean_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in clean_rows:
        for c in (r[6], r[7]):
            if c is not None:
                find((r[0], c))
        if r[6] is not None and r[7] is not None:
            a, b = find((r[0], r[6])), find((r[0], r[7]))
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    got = {(r["system"], r["code"]): (r["component"], r["component_size"]) for r in catalog.station_communities(spark, small).collect()}
    assert len(got) == len(parent)
    for root, nodes in members.items():
        smallest = min(c for _, c in nodes)
        for node in nodes:
            assert got[node] == (smallest, len(nodes))


def test_rolling_week_bounds(spark, small):
    daily = {(r["system"], r["code"], r["dt"]): r["departures"] for r in catalog.station_daily_activity(spark, small).collect()}
    import datetime as dt

    for r in catalog.station_rolling_week(spark, small).collect():
        window = [daily.get((r["system"], r["code"], r["dt"] - dt.timedelta(days=k)), 0) for k in range(7)]
        assert r["departures_7d"] == sum(window)
        assert r["active_days_7d"] == sum(1 for v in window if v > 0)
