"""Conforming and cleaning checked against a plain-Python reading of the same lines."""

import datetime as dt
import os

import pytest

import brute
from fixtures import enrich_case
from spokewise import catalog
from spokewise.operators.conform import TripBase


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_conform_trips_matches_plain_reader(spark, folder):
    got = sorted(tuple(r) for r in catalog.conform_trips(spark, folder).collect())
    want = sorted(r[:10] for r in brute.conform(folder))
    assert got == want


def test_clean_trips_matches_plain_reader(spark, folder):
    got = sorted(tuple(r) for r in catalog.clean_trips(spark, folder).collect())
    want = sorted(brute.clean(folder))
    assert got == want


def test_quarantine_and_clean_partition_the_records(spark, folder):
    conformed = catalog.conform_trips(spark, folder).count()
    quarantined = catalog.trip_quarantine(spark, folder)
    reasons = {r[0] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"field_count", "start_invalid", "end_invalid", "end_before_start"}
    plain = [r for r in brute.conform(folder) if r[11] == r[12] and r[4] and r[5] and r[5] >= r[4]]
    assert conformed - quarantined.count() == len(plain)


def test_rejected_archive_left_out_whole(spark, small):
    rejected = catalog.rejected_archives(spark, small).collect()
    assert [(r["system"], list(r["missing"])) for r in rejected] == [("birch", ["start_date", "end_date"])]
    bad = rejected[0]["archive_id"]
    assert catalog.conform_trips(spark, small).where(f"archive_id = '{bad}'").count() == 0


def test_header_order_binds_by_name(spark, small):
    """The birch file with swapped station columns still puts start codes in start_station_code."""
    trips = catalog.conform_trips(spark, small).where("path like '%Q3 2020.csv'")
    plain = {(r[2], r[3]): r[6] for r in brute.conform(small) if r[2].endswith("Q3 2020.csv")}
    got = {(r["path"], r["line_no"]): r["start_station_code"] for r in trips.collect()}
    assert got == plain and got


def test_parse_timestamp_job_agrees_with_plain_parser(spark, small):
    rows = catalog.parse_timestamp(spark, small).collect()
    assert rows
    for raw, parsed in rows:
        assert parsed == brute.parse_ts(raw), raw


def test_read_stations_joins_quoted_line_breaks(spark, small):
    names = [r["name_raw"] for r in catalog.read_stations(spark, small).collect()]
    assert any("\n" in n for n in names if n)


def test_dedupe_equals_conform_stations(spark, small):
    a = sorted((tuple(r)[:6] for r in catalog.dedupe_stations(spark, small).collect()), key=repr)
    b = sorted((tuple(r) for r in catalog.conform_stations(spark, small).collect()), key=repr)
    assert a == b
    union = catalog.union_stations(spark, small).count()
    assert sum(r["n_copies"] for r in catalog.dedupe_stations(spark, small).collect()) == union


def test_null_token_profile_matches_plain_reader(spark, folder):
    got = sorted(tuple(r) for r in catalog.null_token_profile(spark, folder).collect())
    assert got == brute.token_profile(folder)


def test_trip_quarantine_matches_plain_reader(spark, folder):
    want = []
    for r in brute.conform(folder):
        reason = (
            "field_count" if r[11] != r[12]
            else "start_invalid" if r[4] is None
            else "end_invalid" if r[5] is None
            else "end_before_start" if r[5] < r[4]
            else None
        )
        if reason:
            want.append((r[2], r[3], reason, r[10]))
    got = sorted(tuple(r) for r in catalog.trip_quarantine(spark, folder).collect())
    assert got == sorted(want) and got


def test_filters_do_not_parse_trips_again(spark):
    clean = TripBase(enrich_case(spark)).clean()
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert sorted(r["line_no"] for r in clean.collect()) == [1, 2, 3]
