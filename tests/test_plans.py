"""Physical plan shapes the jobs must keep at any scale."""

from spokewise import catalog


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_conform_trips_scans_once_with_pushed_filters(spark, small):
    plan = plan_of(catalog.conform_trips(spark, small))
    assert "GreaterThan(line_no,0)" in plan
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan


def test_metrics_combine_before_shuffle(spark, small):
    plan = plan_of(catalog.station_daily_activity(spark, small))
    assert "partial_sum" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_calendar_join_is_broadcast(spark, small):
    plan = plan_of(catalog.add_holidays(spark, small))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 2
