"""Correcting the holiday columns of stored enriched trips after the holiday list changed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.holidays import attach_holidays, holiday_reach
from spokewise.operators.sizing import materialize, sized_broadcast
from spokewise.plans.enrich import HOLIDAY_COLUMNS
from spokewise.sources.versions import VersionedTable

_KEYS = ["system", "archive_id"]


def apply_holiday_changes(table: VersionedTable, holidays: DataFrame, regions: DataFrame) -> DataFrame:
    """Brings ``next_*`` and ``prev_*`` in line with ``holidays`` and returns the stored trips with ``changed``.

    ``table`` holds enriched trips by archive, ``regions`` each system's region. Each
    archive's distinct dates with their stored holidays tell which archives need it;
    only these are written again, as one new version, and raw lines are not read.
    ``changed`` marks the rows that this call altered.
    """
    base, stored = table.latest(), table.read()
    reach = sized_broadcast(holiday_reach(holidays))
    before = F.struct(*HOLIDAY_COLUMNS)

    def corrected(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_before", before).drop(*HOLIDAY_COLUMNS).join(F.broadcast(regions.select("system", "region")), "system", "left")
        return attach_holidays(rows, reach, "region", "start_dt").withColumn("_same", before.eqNullSafe(F.col("_before"))).drop("_before", "region")

    dates = stored.select(*_KEYS, "start_dt", *HOLIDAY_COLUMNS).distinct()
    affected = materialize(corrected(dates).where("not _same").select(*_KEYS).distinct())
    run = uuid.uuid4().hex
    if not affected.isEmpty():
        rows = corrected(stored.join(F.broadcast(affected), _KEYS, "left_semi"))
        made = rows.select(*(c for c in stored.columns if c != "corrected_by"), F.when(~F.col("_same"), run).alias("corrected_by"))
        table.commit(table.write(made, affected), base)
        stored = table.read()
    changed = F.coalesce(F.col("corrected_by") == run, F.lit(False)) if "corrected_by" in stored.columns else F.lit(False)
    return stored.withColumn("changed", changed).drop("corrected_by")
