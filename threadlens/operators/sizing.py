"""Size checks for the few places where data reaches the driver or is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimized plan."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark a join side for broadcast only when its estimated size is known to be under
    the limit; otherwise leave the choice to the planner (sort-merge join, adaptive
    skew splitting)."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def measured_bytes(df: DataFrame) -> int:
    """Bytes that a stored or otherwise cheap table really holds, read as JSON text. Use it
    where the planner's estimate follows the size of the input, as after a grouping."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def broadcast_measured(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its measured size is within ``limit``. Tables whose
    files are far too large, compressed as they are, aren't read for that."""
    return F.broadcast(df) if estimated_bytes(df) <= 16 * limit and measured_bytes(df) <= limit else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result that is small by construction (rule tables, level lists,
    one-row statistics), failing loudly instead of pulling an unbounded table."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect to the driver")
    return rows
