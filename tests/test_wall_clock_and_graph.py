"""Hours that a time zone skips, long station chains, and the enriched schema."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from spokewise import catalog
from spokewise.functions.datetimes import wall_clock_hour
from spokewise.operators import graph


def test_hour_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 02:30 does not exist there on this day
        row = spark.sql("select timestamp_ntz'2024-03-10 02:30:15' t").select(wall_clock_hour(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == dt.datetime(2024, 3, 10, 2, 0)


def test_a_long_chain_is_one_component(spark):
    codes = [f"{i:05d}" for i in range(1200)]
    nodes = spark.createDataFrame([("x", c) for c in codes], "system string, code string")
    edges = spark.createDataFrame([("x", a, b) for a, b in zip(codes, codes[1:], strict=False)], "system string, src string, dst string")
    found = graph.connected_components(nodes, edges).select("component", "component_size").distinct().collect()
    assert [tuple(r) for r in found] == [("00000", 1200)]


def test_unconverged_ranks_are_an_error(spark):
    nodes = spark.createDataFrame([("x", "a"), ("x", "b"), ("x", "c")], "system string, code string")
    edges = spark.createDataFrame([("x", "a", "b", 1.0), ("x", "b", "c", 1.0), ("x", "b", "a", 2.0)], "system string, src string, dst string, w double")
    with pytest.raises(RuntimeError):
        graph.pagerank(nodes, edges, max_iter=2)


def test_spent_columns_describe_the_enriched_table(spark, small):
    names = catalog.enrich_trips(spark, small).columns
    assert catalog.drop_spent_columns(spark, small).count() == len(names)
