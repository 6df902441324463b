"""Conforming trip files of many header dialects into one typed trip table.

The read plan has one entry per landed trip file: its header parsed into
conformed names (lower-cased, punctuation to '_', aliases applied). Data lines
are joined to that plan by path and their fields are looked up by name, so two
files with the same columns in another order bind correctly. Archives with a
trip file lacking ``start_date`` or ``end_date`` are rejected whole and
reported, never silently mis-read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import text as T
from spokewise.functions.datetimes import parse_wall_clock, slash_date, whole_seconds_between
from spokewise.operators.sizing import broadcast_if, checked_dimension, sized_broadcast
from spokewise.sources import landing as L
from spokewise.tables import Landing

TRIP_KEY_COLUMNS = ["system", "archive_id", "path", "line_no"]
CONFORMED_TRIP_COLUMNS = TRIP_KEY_COLUMNS + [
    "start_date",
    "end_date",
    "start_station_code",
    "end_station_code",
    "name",
    "end_name",
]
CANONICAL_TRIP_NAMES = ("start_date", "end_date", "start_station_code", "end_station_code", "name", "end_name")


def named(name: str) -> Column:
    """A record's field by conformed header name (raw text, null if the file lacks it)."""
    return T.field(F.col("fields"), F.col("names"), name)


def text_field(name: str) -> Column:
    """A record's field by name with missing-value tokens turned into null."""
    return T.null_token(named(name))


def date_orders(records: DataFrame) -> DataFrame:
    """Per file (path), whether its slash dates put the day or the month first.

    ``day_first`` if some start or end text is a date only that way and none only the
    other way, ``mixed`` if both kinds occur, else ``month_first``.
    """
    texts = records.select("path", F.explode(F.array(text_field("start_date"), text_field("end_date"))).alias("text"))
    day, month = (slash_date(F.col("text"), order).isNotNull() for order in (True, False))
    seen = texts.groupBy("path").agg(F.bool_or(day & ~month).alias("day"), F.bool_or(month & ~day).alias("month"))
    order = F.when(F.col("day") & F.col("month"), "mixed").when(F.col("day"), "day_first").otherwise("month_first")
    return seen.select("path", order.alias("date_order"))


def computed_once(rows: DataFrame, values: Column, names: list[str]) -> DataFrame:
    """Add the fields of the struct ``values`` as columns that later filters read as they are.

    A filter on plain derived columns is moved below them and works them out again,
    with all that they are derived from, every time it mentions one.
    """
    return rows.withColumn("_values", values).select(*rows.columns, F.inline(F.array("_values")).alias(*names))


def conform_fields(records: DataFrame) -> DataFrame:
    """Add the canonical typed trip columns to bound data lines.

    With a column ``date_order``, slash dates are read day first where it says so.
    """

    def moment(text: str) -> Column:
        if "date_order" not in records.columns:
            return parse_wall_clock(F.col(text))
        return F.when(F.col("date_order") == "day_first", parse_wall_clock(F.col(text), day_first=True)).otherwise(parse_wall_clock(F.col(text)))

    texts = F.struct(text_field("start_date").alias("start"), text_field("end_date").alias("end"))
    moments = F.struct(moment("_start_text").alias("start"), moment("_end_text").alias("end"))
    timed = computed_once(computed_once(records, texts, ["_start_text", "_end_text"]), moments, ["start_date", "end_date"])
    return timed.drop("_start_text", "_end_text").select(
        "*",
        T.clean_code(text_field("start_station_code")).alias("start_station_code"),
        T.clean_code(text_field("end_station_code")).alias("end_station_code"),
        text_field("name").alias("name"),
        text_field("end_name").alias("end_name"),
        F.size("fields").alias("n_fields"),
        F.size("names").alias("n_header"),
    )


def with_extras(records: DataFrame, columns: list[str], extras: list[str] | tuple[str, ...]) -> DataFrame:
    """``columns`` of conformed records, and further fields by name as text.

    One expression for all further fields keeps the generated code small enough to compile.
    """
    if not extras:
        return records.select(*columns)
    place = lambda name: F.array_position("names", name).cast("int") - 1
    values = F.transform(F.array(*map(F.lit, extras)), lambda name: T.null_token(F.get("fields", place(name))))
    rows = records.select(*columns, values.alias("_texts"))
    texts = F.struct(*(F.get("_texts", F.lit(i)).alias(c) for i, c in enumerate(extras)))
    return computed_once(rows, texts, list(extras)).drop("_texts")


def quarantine_reason() -> Column:
    """First reason a conformed record cannot be used, or null."""
    return (
        F.when(F.col("n_fields") != F.col("n_header"), F.lit("field_count"))
        .when(F.col("start_date").isNull(), F.lit("start_invalid"))
        .when(F.col("end_date").isNull(), F.lit("end_invalid"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start"))
    )


class TripBase:
    """Conformed trips and stations of one landing store, sharing one read plan.

    The per-file header plan is materialized once (checkpointed, size-checked
    broadcast); every frame built from it is lazy. With ``infer_date_order`` every
    file's slash dates are read in the order that its own texts show, at the price of
    one more scan; otherwise the month comes first.
    """

    def __init__(self, landing: Landing, root: str = L.DEFAULT_ROOT, aliases: dict[str, tuple[str, ...]] | None = None, infer_date_order: bool = False):
        self.landing = landing
        self.infer_date_order = infer_date_order
        self.aliases = aliases
        self.root = root

    @cached_property
    def roles(self) -> DataFrame:
        return L.classify_files(self.landing.landed_files, self.landing.profiles, self.root)

    @cached_property
    def header_plan(self) -> tuple[DataFrame, bool]:
        """The materialized header plan and whether it is small enough to broadcast."""
        return checked_dimension(L.file_headers(self.landing.file_lines, self.roles, self.aliases))

    @cached_property
    def headers(self) -> DataFrame:
        """Read plan of every trip and station file (materialized; broadcast when its size allows)."""
        frozen, small = self.header_plan
        return broadcast_if(frozen, small)

    @cached_property
    def rejected(self) -> DataFrame:
        return L.rejected_files(self.headers)

    @cached_property
    def trip_headers(self) -> DataFrame:
        """Headers of trip files in archives that are not rejected."""
        bad = self.rejected.select("system", "archive_id").distinct()
        accepted = self.headers.where(F.col("role") == "trips").join(bad, ["system", "archive_id"], "left_anti")
        if self.infer_date_order:
            orders = date_orders(L.data_lines(self.lines, broadcast_if(accepted, self.header_plan[1])))
            accepted = accepted.join(sized_broadcast(orders), "path", "left").withColumn("date_order", F.coalesce("date_order", F.lit("month_first")))
        return broadcast_if(accepted, self.header_plan[1])

    @cached_property
    def extra_columns(self) -> list[str]:
        """Conformed names beyond the canonical ones, over all accepted trip files.

        In the order in which files, by path, first have them. Collected on the
        driver: one short list of distinct header names.
        """
        names = self.trip_headers.select("path", F.posexplode("names").alias("place", "name"))
        firsts = names.where((F.col("name") != "") & ~F.col("name").isin(*CANONICAL_TRIP_NAMES)).groupBy("name").agg(F.min(F.struct("path", "place")).alias("first"))
        return [r["name"] for r in firsts.orderBy("first").collect()]

    @property
    def lines(self) -> DataFrame:
        """The landed lines. Their splits follow the row groups and ``spark.sql.files.maxPartitionBytes``."""
        return self.landing.file_lines

    def records(self) -> DataFrame:
        """Bound, conformed data lines of accepted trip files (internal columns kept)."""
        return conform_fields(L.data_lines(self.lines, self.trip_headers))

    def conformed(self, extras: list[str] | tuple[str, ...] = ()) -> DataFrame:
        """The typed trip table, one row per data line, with optional extra columns by name."""
        return with_extras(self.records(), CONFORMED_TRIP_COLUMNS, extras)

    def quarantine(self) -> DataFrame:
        """Records that cannot be used, with the first reason that applies."""
        return (
            self.records()
            .withColumn("reason", quarantine_reason())
            .where(F.col("reason").isNotNull())
            .select("path", "line_no", "reason", "text")
        )

    def clean(self, extras: list[str] | tuple[str, ...] = ()) -> DataFrame:
        """Usable trips: parsed, time-ordered, repeated lines of a file counted once.

        Every parsed value is a function of (path, text), so repeated lines are
        removed first, on the raw lines, with a plain combining aggregation
        (smallest line_no per path and text); only the survivors are parsed.
        """
        paths = self.trip_headers.select("path")
        firsts = (
            self.lines.where(F.col("line_no") > 0)
            .join(paths, "path", "left_semi")
            .groupBy("path", "text")
            .agg(F.min("line_no").alias("line_no"))
        )
        usable = conform_fields(L.data_lines(firsts, self.trip_headers)).where(quarantine_reason().isNull())
        seconds = whole_seconds_between(F.col("start_date"), F.col("end_date"))
        return with_extras(usable.withColumn("duration_sec", seconds), [*CONFORMED_TRIP_COLUMNS, "duration_sec"], extras)

    def regions(self) -> DataFrame:
        """system -> region, one row per configured system (a fixed, tiny table)."""
        return F.broadcast(self.landing.profiles.select("system", "region"))


def read_trips_long(base: TripBase) -> DataFrame:
    """Raw field values of every trip file record, one row per record and header position."""
    trips = base.headers.where(F.col("role") == "trips")
    lines = L.data_lines(base.lines, trips)
    return lines.select(
        "path",
        "line_no",
        F.posexplode(F.transform("raw", lambda name, i: F.struct(name.alias("column"), F.get("fields", i).alias("value")))).alias("position", "field"),
    ).select("path", "line_no", F.col("position").cast("int").alias("position"), "field.column", "field.value")
