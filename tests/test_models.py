"""Open-ended jobs held to simple baselines on held-out data, and the anomaly score re-stated."""

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

import brute
from fixtures import enrich_case
from spokewise import catalog


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def test_demand_forecast_beats_training_mean(spark, medium):
    f = catalog.demand_forecast(spark, medium)
    train_mean = f.where("split = 'train'").agg(F.avg("departures")).first()[0]
    test = f.where("split = 'test'")
    mae, base, n = test.agg(
        F.avg(F.abs(F.col("predicted") - F.col("departures"))),
        F.avg(F.abs(F.lit(train_mean) - F.col("departures"))),
        F.count(F.lit(1)),
    ).first()
    assert n > 0
    assert mae < base * 0.98
    assert f.where("predicted < 0").count() == 0
    spans = f.groupBy("system", "code").agg((F.datediff(F.max("dt"), F.min("dt")) + 1 - F.count("dt")).alias("gaps"))
    assert spans.where("gaps <> 0").count() == 0


def test_rider_model_no_worse_than_majority(spark, medium):
    m = catalog.rider_class_model(spark, medium)
    acc, share, lo, hi = m.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")), F.avg("label"), F.min("p_member"), F.max("p_member")
    ).first()
    assert acc >= max(share, 1 - share) - 0.01
    assert 0.0 <= lo <= hi <= 1.0


def test_rider_classes_of_stored_trips_are_learned(spark, medium):
    got = catalog.missing_rider_classes(spark, medium)
    known, right, members, open_ = got.agg(
        F.count("label"), F.avg((F.col("label") == F.col("prediction")).cast("double")), F.avg("label"), F.count_if(F.col("label").isNull())
    ).first()
    trips = spark.read.parquet(f"{medium}/stored_trips.parquet")
    assert open_ == trips.where("rider_class is null").count() and 0.15 < known / trips.where("rider_class is not null").count() < 0.25
    assert right > max(members, 1 - members) + 0.05


def test_station_clusters_cover_stations(spark, small):
    got = catalog.station_clusters(spark, small).collect()
    codes = {(r[0], r[6]) for r in brute.clean(small) if r[6] is not None}
    assert {(r["system"], r["code"]) for r in got} == codes
    assert all(0 <= r["cluster"] < 5 for r in got)
    unplaced = [r for r in got if r["system"] == "birch"]  # its files hold no coordinates
    assert {(r["lat"], r["lon"]) for r in unplaced} == {(None, None)}
    assert len({r["cluster"] for r in unplaced}) > 1


def test_duration_anomalies_restated(spark, small):
    rows = brute.clean(small)

    def block(r):
        return r[4].hour // 6

    def lower_median(values):
        v = sorted(values)
        return v[math.ceil(len(v) / 2) - 1]

    def stats(key):
        groups = collections.defaultdict(list)
        for r in rows:
            groups[key(r)].append(r[10])
        out = {}
        for k, v in groups.items():
            med = lower_median(v)
            out[k] = (med, lower_median([abs(x - med) for x in v]), len(v))
        return out

    route = stats(lambda r: (r[0], r[6], r[7], block(r)))
    wide = stats(lambda r: (r[0], block(r)))
    want = set()
    for r in rows:
        med, mad, n = route[(r[0], r[6], r[7], block(r))]
        if n < 5:
            med, mad, _ = wide[(r[0], block(r))]
        score = (r[10] - med) / (max(mad, 1) * 1.4826)
        if score > 5.0 or r[10] > 86400:
            want.add((r[2], r[3]))
    got = {(r["path"], r["line_no"]) for r in catalog.duration_anomalies(spark, small).collect()}
    assert got == want


def test_station_clusters_parse_trips_once(spark, tmp_path, monkeypatch):
    for name, table in enrich_case(spark).overrides.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    seen, profiles = [], catalog.ML.station_profiles
    monkeypatch.setattr(catalog.ML, "station_profiles", lambda clean, coords: seen.append(clean) or profiles(clean, coords))
    rows = catalog.station_clusters(spark, str(tmp_path)).collect()
    assert sorted((r["code"], r["n"]) for r in rows) == [("1", 1), ("2", 1), ("99", 1)]
    assert "split(" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()
