"""A stored deduplicated discussion table that absorbs snapshots as they arrive.

A batch is reduced to one row per url and written as an addition; what is stored is never
read or rewritten for it. Readers keep, per url, the row first in delivery order over all
additions. That order uses fields that no later snapshot changes, so snapshots may arrive in
any order. Additions of similar size are merged once there are several, so a row is
rewritten a few times however large the store grows, and readers open few folders. A ledger
entry makes an addition or merger count: one that stopped half-way leaves no trace, and
re-applying a recorded batch is skipped.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.operators.dedup import order_key

#: Delivery order: snapshots without a table entry last, then by label day, nulls last.
ORDER = ("unregistered", "label_day", "snapshot_id", "pos")
#: Additions of similar size that are merged into one, each up to so many times the smallest.
MERGED = 8
#: Ids of a batch; later batches have higher ones, so a url's lowest id is its first.
ID_BLOCK = 1 << 44
_NUMBERED_APART = 64
LEDGER_SCHEMA = "batch_id bigint, seq bigint, folder string, size bigint, replaces array<string>"


class DedupStore:
    """Every write goes to a folder no earlier attempt used; nothing is overwritten or
    removed. ``columns`` include url and those of the delivery order."""

    def __init__(self, spark: SparkSession, path: str, columns: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns)

    def _ledger(self) -> list:
        """All entries, oldest first: a few numbers for each. Mergers have no batch_id."""
        try:
            entries = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.path}/ledger").collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(entries, key=lambda r: r["seq"])

    def applied_batches(self) -> set[int]:
        return {r["batch_id"] for r in self._ledger() if r["batch_id"] is not None}

    def applied_snapshots(self) -> DataFrame:
        """batch_id, snapshot_id of everything applied so far."""
        applied = self.spark.createDataFrame([(b,) for b in self.applied_batches()], "batch_id bigint")
        return (self.spark.read.schema("snapshot_id bigint, batch_id bigint").parquet(f"{self.path}/snapshots")
                .join(F.broadcast(applied), "batch_id", "left_semi").distinct())

    def _current(self) -> list:
        """The entries that no merger replaces."""
        ledger = self._ledger()
        replaced = {folder for r in ledger for folder in r["replaces"]}
        return [r for r in ledger if r["folder"] not in replaced]

    def folders(self) -> list[str]:
        """Where the table's rows lie."""
        return [r["folder"] for r in self._current()]

    def table(self) -> DataFrame | None:
        return self._merged(self.folders())

    def _merged(self, folders: list[str]) -> DataFrame | None:
        if not folders:
            return None
        rows = self.spark.read.parquet(*folders)
        return rows if len(folders) == 1 else self._first_rows(rows, F.min("discussion_id"))

    def _first_rows(self, rows: DataFrame, discussion_id: Column) -> DataFrame:
        return rows.groupBy("url").agg(
            F.min(F.struct(*order_key(ORDER), F.struct(*self.columns).alias("row"))).alias("first"),
            discussion_id.alias("discussion_id")).select("first.row.*", "discussion_id")

    def _record(self, batch_id: int | None, rows: DataFrame, name: str, replaces: list[str]) -> None:
        """Write ``rows`` to a folder of their own, then the entry that makes them count."""
        attempt = uuid.uuid4().hex
        folder = f"{self.path}/versions/{name}-{attempt}"
        rows.write.parquet(folder)
        seq = max((r["seq"] for r in self._ledger()), default=0) + 1
        entry = (batch_id, seq, folder, self.spark.read.parquet(folder).count(), replaces)
        self.spark.createDataFrame([entry], LEDGER_SCHEMA).coalesce(1).write.parquet(f"{self.path}/ledger/attempt={attempt}")

    def apply(self, batch_id: int, rows: DataFrame) -> bool:
        """Add one batch of flattened records; returns False when the batch was already
        applied."""
        ledger = self._ledger()
        if any(r["batch_id"] == batch_id for r in ledger):
            return False
        rows.select("snapshot_id").distinct().write.parquet(
            f"{self.path}/snapshots/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
        first = self._first_rows(rows, F.lit(max((r["seq"] for r in ledger), default=0) + 1))
        part = F.pmod(F.xxhash64("url"), F.lit(_NUMBERED_APART))
        number = F.row_number().over(Window.partitionBy(part).orderBy("url")).cast("long") * _NUMBERED_APART + part
        self._record(batch_id, first.withColumn("discussion_id", F.col("discussion_id") * ID_BLOCK + number), str(batch_id), [])
        self._merge_similar()
        return True

    def _merge_similar(self) -> None:
        while True:
            sizes: dict[int, list[str]] = {}
            for r in self._current():
                sizes.setdefault(int(math.log(max(r["size"], 1), MERGED)), []).append(r["folder"])
            full = next((folders for _, folders in sorted(sizes.items()) if len(folders) >= MERGED), None)
            if full is None:
                return
            self._record(None, self._merged(full), "merged", full)
