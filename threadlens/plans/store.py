"""Materialised job outputs shared by the analyses of one session.

The deduplicated and the cleaned tables are checkpointed (written to the shared
``spark.checkpoint.dir`` and read back) once per session and data folder, which
cuts their lineage: every analysis then starts from a scan of stored files, and
recomputation after a lost executor restarts from those files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadlens.session import work_root

_MEMO: dict[tuple, DataFrame] = {}


def _contents(spark: SparkSession, root: str) -> tuple:
    """Name, time and size of what the data folder holds, so that changed data is read anew."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().getName(), f.getModificationTime(), f.getLen()) for f in found))


def materialized(spark: SparkSession, root: str, name: str,
                 build: Callable[[], DataFrame]) -> DataFrame:
    """Build, checkpoint and remember ``name`` for the data folder ``root``."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"), name, _contents(spark, root))
    found = _MEMO.get(key)
    if found is None:
        work_root(spark)
        found = build().checkpoint(eager=True)
        _MEMO[key] = found
    return found
