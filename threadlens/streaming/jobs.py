"""Batch upserts and Structured Streaming ingestion into the deduplicated store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.sizing import broadcast_if_small
from threadlens.plans import prepare as P
from threadlens.plans import rules as R
from threadlens.session import ensure_utc, new_work_dir
from threadlens.sources.schemas import DISCUSSIONS
from threadlens.sources.tables import read_table
from threadlens.streaming.store import DedupStore

STORE_COLUMNS = ["url", "snapshot_id", "pos", "label", "label_day", "unregistered", "title", "summary",
                 "published", "timestamp", "sentiment", "intensity", "raw", "theory", "themes"]
RESULT_COLUMNS = ["url", "snapshot_id", "pos", "label", "title", "summary", "published", "timestamp",
                  "sentiment", "intensity", "raw", "theory", "themes"]
COUNT_SCHEMA = "label string, sentiment_clean string, emotion_group string, count bigint"


def flatten_batch(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Raw discussion records with the label and label day of their snapshot."""
    labels = broadcast_if_small(P.label_days(snapshots).withColumnRenamed("snapshot_id", "_tl_sid"))
    joined = records.join(labels, records["snapshot_id"] == labels["_tl_sid"], "left")
    return joined.select("snapshot_id", "pos", "label", "label_day", F.col("_tl_sid").isNull().alias("unregistered"),
                         "url", "title", "summary", "published", "timestamp", *P.flatten_leaves(records, "analysis"))


def upsert_in_batches(spark: SparkSession, root: str, store_dir: str, batches: int = 3) -> DedupStore:
    """Apply the snapshots of ``root`` to the store in ``batches`` groups of whole
    snapshots (grouped by a hash of the snapshot id, so delivery order and arrival
    order differ)."""
    ensure_utc(spark)
    store = DedupStore(spark, store_dir, STORE_COLUMNS)
    flat = flatten_batch(read_table(spark, root, "discussions"), read_table(spark, root, "crawl_snapshots"))
    flat = flat.withColumn("_tl_batch", F.pmod(F.xxhash64("snapshot_id"), F.lit(batches)))
    for b in range(batches):
        store.apply(b, flat.where(F.col("_tl_batch") == b).drop("_tl_batch"))
    return store


def upsert_snapshot_batch(spark: SparkSession, root: str) -> DataFrame:
    store = upsert_in_batches(spark, root, new_work_dir(spark, "upsert-store"))
    return store.table().select(*RESULT_COLUMNS)


def sentiment_counts(state: DataFrame, rules: R.RuleSet) -> DataFrame:
    df = P.with_emotion(P.with_sentiment(state), rules)
    return df.groupBy("label", "sentiment_clean", "emotion_group").agg(F.count(F.lit(1)).cast("long").alias("count"))


def run_dedup_stream(spark: SparkSession, source_dir: str, root: str, work_dir: str,
                     files_per_trigger: int = 4, with_counts: bool = False) -> DedupStore:
    """Stream discussion files from ``source_dir`` into the deduplicated store until the
    folder is drained (available-now trigger), checkpointing progress under
    ``work_dir``. With ``with_counts`` the sentiment and emotion counts of the store
    are rewritten after every batch."""
    ensure_utc(spark)
    rules = R.load_rules(spark, root)
    store = DedupStore(spark, f"{work_dir}/store", STORE_COLUMNS)
    stream = (spark.readStream.schema(DISCUSSIONS).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The snapshot table is read anew: it may have grown since the stream began.
        snapshots = read_table(spark, root, "crawl_snapshots")
        applied = store.apply(int(batch_id), flatten_batch(batch, snapshots).select(*STORE_COLUMNS))
        if with_counts and (applied or int(batch_id) not in counted_batches(spark, work_dir)):
            attempt = uuid.uuid4().hex
            folder = f"{work_dir}/counts/{batch_id}-{attempt}"
            sentiment_counts(store.table(), rules).write.parquet(folder)
            spark.createDataFrame([(int(batch_id), folder)], COUNTS_LEDGER_SCHEMA) \
                .write.parquet(f"{work_dir}/counts_ledger/attempt={attempt}")

    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store


COUNTS_LEDGER_SCHEMA = "batch_id bigint, folder string"


def _counts_ledger(spark: SparkSession, work_dir: str) -> list:
    try:
        return spark.read.schema(COUNTS_LEDGER_SCHEMA).parquet(f"{work_dir}/counts_ledger").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


def counted_batches(spark: SparkSession, work_dir: str) -> set[int]:
    return {int(r["batch_id"]) for r in _counts_ledger(spark, work_dir)}


def latest_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Counts written after the newest counted batch."""
    rows = _counts_ledger(spark, work_dir)
    if not rows:
        return spark.createDataFrame([], COUNT_SCHEMA)
    latest = max(rows, key=lambda r: int(r["batch_id"]))
    return spark.read.schema(COUNT_SCHEMA).parquet(latest["folder"])
