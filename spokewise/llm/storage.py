"""Intermediate results as Parquet tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from spokewise.session import checkpoint_root

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` once and reads it back, so later steps neither recompute it nor depend on its executors.

    Columnar files of ids, positions and hashes take about a third of the space of
    a checkpoint. They stay in the folder that ``spark.checkpoint.dir`` names until
    ``discard`` removes them. Shuffle files of the write go as soon as it ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _paths[id(table)] = table, path
    return table


_paths: dict[int, tuple[DataFrame, str]] = {}


def discard(*tables: DataFrame) -> None:
    """Removes the files of tables that ``stored`` wrote, once no later step reads them."""
    for table in tables:
        _, path = _paths.pop(id(table))
        spark = table.sparkSession
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
