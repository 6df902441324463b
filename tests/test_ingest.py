import os
import tempfile

import pytest

from spokewise import catalog
from spokewise.tables import Landing


def test_capped_files(spark, small):
    rows = catalog.write_trips_capped(spark, small, 40)
    got = rows.collect()
    assert got and all(1 <= r["file_rows"] <= 40 for r in got)
    summary = {(r["system"], r["archive_id"]): r["n_rows"] for r in catalog.output_summary(spark, small).collect()}
    per = {}
    for r in got:
        per[(r["system"], r["archive_id"])] = per.get((r["system"], r["archive_id"]), 0) + r["file_rows"]
    assert per == summary


def test_type_map_casts_passed_through_columns(spark, small):
    from spokewise.operators.conform import TripBase
    from spokewise.plans.enrich import enrich_base

    out = enrich_base(TripBase(Landing(spark, small)), types={"duration_sec": "bigint"})
    assert dict(out.dtypes)["duration_sec"] == "bigint"
    assert out.where("duration_sec is not null").count() > 0
