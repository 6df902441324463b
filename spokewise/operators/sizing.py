"""Size-checked broadcasts and lineage cuts for dimension tables.

A dimension (file headers, stations, the holiday calendar) is materialized once
with a reliable checkpoint, measured, and only then broadcast when its size in
bytes is under a limit. Above the limit the join is left to a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import checkpoint_root

# Size in memory, as compressed columns, above which a dimension is not broadcast.
MAX_BROADCAST_BYTES = 32 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the read-back frame.

    The frame is cached while it is checkpointed, so it is computed once (a
    reliable checkpoint otherwise recomputes its input to write it).
    """
    return _materialize_measured(df)[0]


def _materialize_measured(df: DataFrame) -> tuple[DataFrame, int]:
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        cached.count()
        size = cached.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return cached.checkpoint(eager=True), int(size)
    finally:
        cached.unpersist()


def sized_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialize a dimension and hint a broadcast only if it takes at most ``max_bytes``."""
    frozen, small = checked_dimension(df, max_bytes)
    return F.broadcast(frozen) if small else frozen


def checked_dimension(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Materialize a dimension; return it with whether it is small enough to broadcast."""
    frozen, size = _materialize_measured(df)
    return frozen, size <= max_bytes


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast hint for a frame derived from a dimension whose size was checked."""
    return F.broadcast(df) if small else df
