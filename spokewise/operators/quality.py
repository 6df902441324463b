"""Data quality: repeated records, late rows, missing-value tokens and name variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spokewise.functions.text import NULL_TOKENS


def duplicate_trip_lines(records: DataFrame) -> DataFrame:
    """Repeated trip records.

    ``same_line``: rows of one path with identical raw text (n = rows).
    ``cross_file``: rows of one system in different paths with equal start,
    end and codes (nulls equal) and both timestamps set (n = distinct paths).
    Both are plain aggregations, combined map-side before the shuffle.
    """
    same = (
        records.groupBy("system", "path", "text")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line"))
        .where(F.col("n") >= 2)
        .select("system", F.lit("same_line").alias("kind"), F.col("path").alias("first_path"), "first_line", "n")
    )
    keys = ["system", "start_date", "end_date", "start_station_code", "end_station_code"]
    per_path = (
        records.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .groupBy(*keys, "path")
        .agg(F.min("line_no").alias("line_no"))
    )
    cross = (
        per_path.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("path", "line_no")).alias("first"))
        .where(F.col("n") >= 2)
        .select(
            "system",
            F.lit("cross_file").alias("kind"),
            F.col("first.path").alias("first_path"),
            F.col("first.line_no").alias("first_line"),
            "n",
        )
    )
    return same.unionByName(cross)


def file_period_start(path_col) -> F.Column:
    """First day of the period a trip file covers, read from its base name, or null.

    'yyyyMM' prefix: that month; 'Q<q> yyyy': that quarter; 'OD_yyyy' or a bare
    year: that year.
    """
    base = F.substring_index(path_col, "/", -1)
    ym = F.regexp_extract(base, r"^(\d{4})(\d{2})", 0)
    q = F.regexp_extract(base, r"^Q([1-4]) (\d{4})", 1)
    qy = F.regexp_extract(base, r"^Q([1-4]) (\d{4})", 2)
    od = F.regexp_extract(base, r"^(?:OD_)?(\d{4})(?:\.|$|[^0-9])", 1)
    month = F.substring(ym, 5, 2).try_cast("int")
    return (
        F.when((ym != "") & month.between(1, 12), F.make_date(F.substring(ym, 1, 4).try_cast("int"), month, F.lit(1)))
        .when(q != "", F.make_date(qy.try_cast("int"), (q.try_cast("int") - 1) * 3 + 1, F.lit(1)))
        .when(od != "", F.make_date(od.try_cast("int"), F.lit(1), F.lit(1)))
    )


def late_trips(clean: DataFrame) -> DataFrame:
    """Per trip file, trips starting before the file's period, with how early the earliest is."""
    period = clean.withColumn("period_start", file_period_start(F.col("path"))).where(F.col("period_start").isNotNull())
    start = F.to_date("start_date")
    late = start < F.col("period_start")
    per_file = period.groupBy("path").agg(
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.count(F.lit(1)).alias("n_trips"),
        F.max(F.when(late, F.datediff("period_start", start))).cast("int").alias("max_days_early"),
    )
    return per_file.where(F.col("n_late") > 0)


def null_token_profile(long_fields: DataFrame) -> DataFrame:
    """Per system and conformed column: fields holding each missing-value token, and all fields."""
    tagged = long_fields.withColumn("token", F.when(F.col("value").isin(*NULL_TOKENS), F.col("value")))
    counts = tagged.groupBy("system", "column").agg(
        F.count(F.lit(1)).alias("n_fields"),
        *[F.sum(F.when(F.col("token") == t, 1).otherwise(0)).cast("bigint").alias(f"t{i}") for i, t in enumerate(NULL_TOKENS)],
    )
    stacked = counts.select(
        "system",
        "column",
        "n_fields",
        F.explode(F.array(*[F.struct(F.lit(t).alias("token"), F.col(f"t{i}").alias("n")) for i, t in enumerate(NULL_TOKENS)])).alias("s"),
    )
    return stacked.select("system", "column", "s.token", "s.n", "n_fields").where(F.col("n") > 0)


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a station name: NFKC, case-folded, trimmed, white space runs as one space.

    Spark has no Unicode normalization function, so this small helper runs on
    Arrow batches; callers apply it to distinct names only.
    """
    return names.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFKC", s).casefold().split()))


def station_name_variants(names: DataFrame) -> DataFrame:
    """Group names (system, code, name) that differ only in case, spacing or Unicode form.

    Uses are first counted per distinct raw name on the JVM; only those distinct
    names go through the Python key function.
    """
    per_raw = (
        names.where(F.col("code").isNotNull() & F.col("name").isNotNull())
        .groupBy("system", "code", "name")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    keyed = per_raw.withColumn("key_name", name_key(F.col("name")))
    return keyed.groupBy("system", "code", "key_name").agg(
        F.count(F.lit(1)).alias("n_variants"), F.sum("uses").cast("bigint").alias("n_uses")
    )
