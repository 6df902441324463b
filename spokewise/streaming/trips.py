"""Structured Streaming over arriving landed files.

The lines of landed files (path, line_no, text) arrive as Parquet files, in any number
of pieces. A landed file is handled once all its lines have arrived, that is, when they
add up to its length in the landing folder's listing, and a trip file not before its
archive's station files. Until then its lines are held back in a table of their own,
where each is written once. The file source tracks which pieces were consumed in the
query's checkpoint; each micro-batch is handled by ``foreachBatch`` with the same batch
operators as the batch jobs.

Exactly-once: every batch writes under ``batch_id=<n>`` with overwrite, so a
batch replayed after a restart replaces its own earlier attempt. Station rows
and rejected archives are kept as state tables written the same way. Reading
the result unions the batch outputs and drops archives rejected by any batch,
so an archive whose bad file arrives late is still left out whole.

Hourly departures keep per-batch partial counts as a table instead of
in-memory aggregation state with an event-time watermark: files arrive in
landing order across systems, so one system's trips can be years older than
another's already seen, and a global watermark would drop them. The partial
counts are summed on read, so late rows of any age are counted and the state
lives on shared storage, not in executor memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.datetimes import wall_clock_hour
from spokewise.operators import stations as S
from spokewise.operators.conform import TripBase
from spokewise.operators.sizing import sized_broadcast
from spokewise.plans.enrich import enrich
from spokewise.sources import landing as L
from spokewise.tables import Landing

LINES_SCHEMA = "path string, line_no bigint, text string"


@dataclass
class StreamFolders:
    """Folders of one streaming job: its checkpoint and its state and output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def stations(self) -> str:
        return f"{self.root}/stations"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def arrived(self) -> str:
        """Bytes that came in per batch and landed file."""
        return f"{self.root}/arrived"

    @property
    def held(self) -> str:
        """Lines of files that were not ready in their batch."""
        return f"{self.root}/held"

    @property
    def done(self) -> str:
        """Files handled per batch."""
        return f"{self.root}/done"


def _read_or_empty(spark: SparkSession, path: str, schema: str, until: int | None = None) -> DataFrame:
    """A state table without its batch numbers, optionally only up to one of them."""
    try:
        df = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
        df.inputFiles()
        return df.drop("batch_id") if until is None else df.where(F.col("batch_id") <= until).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _batch_base(lines: DataFrame, static: Landing) -> TripBase:
    """A TripBase over one micro-batch: its lines, and a listing made from their paths."""
    listing = lines.select("path").distinct().select(
        "path", F.lit(None).cast("timestamp_ntz").alias("modification_time"), F.lit(0).cast("bigint").alias("length")
    )
    return TripBase(static.with_table("file_lines", lines).with_table("landed_files", listing))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def whole_files(lines: DataFrame, batch_id: int, static: Landing, folders: StreamFolders) -> DataFrame:
    """The lines of all trip and station files that became ready with this batch, earlier ones included.

    The other new lines are held back. State is written per batch and read from earlier
    batches only, so a batch that is run again comes to the same result.
    """
    spark = lines.sparkSession
    _write_batch(lines.groupBy("path").agg(F.sum(F.octet_length("text") + 1).alias("bytes")), folders.arrived, batch_id)
    arrived = _read_or_empty(spark, folders.arrived, "path string, bytes bigint", batch_id).groupBy("path").agg(F.sum("bytes").alias("bytes"))
    files = L.classify_files(static.landed_files, static.profiles).where("role is not null").join(static.landed_files.select("path", "length"), "path")
    files = files.join(arrived, "path", "left").withColumn("whole", F.coalesce(F.col("bytes") >= F.col("length"), F.lit(False)))
    waiting = files.where("role = 'stations' and not whole").select("system", "archive_id", F.lit("trips").alias("role")).distinct()
    done = _read_or_empty(spark, folders.done, "path string", batch_id - 1)
    ready = files.where("whole").join(waiting, ["system", "archive_id", "role"], "left_anti").join(done, "path", "left_anti").select("path")
    _write_batch(ready, folders.done, batch_id)
    ready = sized_broadcast(ready)
    _write_batch(lines.join(ready, "path", "left_anti"), folders.held, batch_id)
    held = _read_or_empty(spark, folders.held, LINES_SCHEMA, batch_id - 1)
    return lines.unionByName(held).join(ready, "path", "left_semi")


STATION_STATE = "system string, archive_id string, code string, name string, latitude double, longitude double"
REJECTED_STATE = "system string, archive_id string"


def _record_state(base: TripBase, folders: StreamFolders, batch_id: int) -> None:
    _write_batch(S.union_stations(base).select(*S.STATION_COLUMNS), folders.stations, batch_id)
    _write_batch(base.rejected.select("system", "archive_id").distinct(), folders.rejected, batch_id)


def enrich_batch(lines: DataFrame, batch_id: int, static: Landing, folders: StreamFolders) -> None:
    """Enrich the landed files that one micro-batch completes, with all stations seen so far."""
    spark = lines.sparkSession
    lines = whole_files(lines, batch_id, static, folders).persist()
    base = _batch_base(lines, static)
    _record_state(base, folders, batch_id)
    stations = S.dedupe_stations(_read_or_empty(spark, folders.stations, STATION_STATE)).select(*S.STATION_COLUMNS)
    out = enrich(base.conformed(), stations, static.holiday_dates, base.regions())
    _write_batch(out, folders.output, batch_id)
    lines.unpersist()


def hourly_batch(lines: DataFrame, batch_id: int, static: Landing, folders: StreamFolders) -> None:
    """Departures per station and hour of the landed files that one micro-batch completes, kept per archive."""
    lines = whole_files(lines, batch_id, static, folders).persist()
    base = _batch_base(lines, static)
    _record_state(base, folders, batch_id)
    clean = base.clean().where(F.col("start_station_code").isNotNull())
    counts = clean.groupBy(
        "system", "archive_id", F.col("start_station_code").alias("code"),
        wall_clock_hour(F.col("start_date")).alias("hour_start"),
    ).agg(F.count(F.lit(1)).alias("departures"))
    _write_batch(counts, folders.output, batch_id)
    lines.unpersist()


def run_stream(
    spark: SparkSession,
    source: str,
    static: Landing,
    folders: StreamFolders,
    handler,
    files_per_trigger: int | None = None,
) -> None:
    """Consume every file now in ``source`` (available-now trigger), resuming from the checkpoint."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    query = (
        stream.writeStream.option("checkpointLocation", folders.checkpoint)
        .foreachBatch(lambda df, batch_id: handler(df, batch_id, static, folders))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def enriched_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Enriched rows of all batches so far, without archives any batch rejected."""
    out = spark.read.parquet(folders.output).drop("batch_id")
    bad = _read_or_empty(spark, folders.rejected, REJECTED_STATE).distinct()
    return out.join(sized_broadcast(bad), ["system", "archive_id"], "left_anti")


def hourly_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Departures per (system, code, hour_start) summed over batches, rejected archives left out."""
    parts = spark.read.parquet(folders.output).drop("batch_id")
    bad = _read_or_empty(spark, folders.rejected, REJECTED_STATE).distinct()
    kept = parts.join(sized_broadcast(bad), ["system", "archive_id"], "left_anti")
    return kept.groupBy("system", "code", "hour_start").agg(F.sum("departures").cast("bigint").alias("departures"))
