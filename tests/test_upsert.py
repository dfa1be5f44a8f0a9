"""The upsert store: any arrival order, re-runs and a stopped batch give batch deduplication."""

import os

from pyspark.sql import functions as F

from threadlens.plans import prepare as P
from threadlens.sources.schemas import DISCUSSIONS
from threadlens.sources.tables import read_table
from threadlens.streaming import jobs
from threadlens.streaming.store import DedupStore


def test_upsert_equals_dedup_in_any_order(spark, data_dir, tmp_root):
    root = os.path.join(data_dir, "odd")
    store = jobs.upsert_in_batches(spark, root, os.path.join(tmp_root, "store"), batches=4)
    got = store.table()
    want = P.dedup_discussions(spark, root).select(*jobs.RESULT_COLUMNS)
    assert got.select(*jobs.RESULT_COLUMNS).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*jobs.RESULT_COLUMNS)).count() == 0
    assert got.select("discussion_id").distinct().count() == got.count()


def test_rerun_and_restart_are_idempotent(spark, data_dir, tmp_root):
    root = os.path.join(data_dir, "odd")
    flat = jobs.flatten_batch(read_table(spark, root, "discussions"), read_table(spark, root, "crawl_snapshots"))
    flat = flat.withColumn("_b", F.pmod(F.xxhash64("snapshot_id"), F.lit(2)))
    path = os.path.join(tmp_root, "store2")
    store = DedupStore(spark, path, jobs.STORE_COLUMNS)
    first = flat.where("_b = 0").drop("_b")
    assert store.apply(0, first)
    ids_before = {r.url: r.discussion_id for r in store.table().collect()}
    assert not store.apply(0, first)
    # A batch that wrote its table but stopped before its ledger entry leaves no trace.
    flat.where("_b = 1").drop("_b").limit(3).select(*jobs.STORE_COLUMNS) \
        .withColumn("discussion_id", F.lit(None).cast("long")).write.parquet(os.path.join(path, "versions", "1-stopped"))
    assert store.applied_batches() == {0}
    assert store.apply(1, flat.where("_b = 1").drop("_b"))
    after = {r.url: r.discussion_id for r in store.table().collect()}
    assert all(after[u] == i for u, i in ids_before.items() if u in after)
    want = P.dedup_discussions(spark, root).select(*jobs.RESULT_COLUMNS)
    assert store.table().select(*jobs.RESULT_COLUMNS).exceptAll(want).count() == 0


def _record(spark, snapshot, urls):
    rows = [(snapshot, i, u, "b", f"title {snapshot}", None, None, None, 1, 1, None) for i, u in enumerate(urls)]
    return spark.createDataFrame(rows, DISCUSSIONS)


def test_earlier_snapshot_that_arrives_later_replaces_the_row(spark, tmp_root):
    """Snapshot 9 is of day1, snapshot 5 of week1; made-up records of two threads."""
    known = spark.createDataFrame([(5, "week1")], "snapshot_id bigint, label string")
    later = spark.createDataFrame([(5, "week1"), (9, "day1")], "snapshot_id bigint, label string")
    store = DedupStore(spark, os.path.join(tmp_root, "store3"), jobs.STORE_COLUMNS)
    assert store.apply(0, jobs.flatten_batch(_record(spark, 5, ["u1", "u2", "u3"]), known))
    before = {r.url: r.discussion_id for r in store.table().collect()}
    folders = store.folders()
    assert store.apply(1, jobs.flatten_batch(_record(spark, 9, ["u1"]), later))
    after = {r.url: (r.snapshot_id, r.discussion_id) for r in store.table().collect()}
    assert after == {"u1": (9, before["u1"]), "u2": (5, before["u2"]), "u3": (5, before["u3"])}
    assert store.folders()[:-1] == folders, "what is stored isn't rewritten"
    assert {r.snapshot_id for r in store.applied_snapshots().collect()} == {5, 9}


def test_many_small_batches_are_merged_now_and_then(spark, tmp_root):
    """Made-up records: twenty snapshots deliver one thread of their own and one that all have."""
    path = os.path.join(tmp_root, "store4")
    labels = spark.createDataFrame([(i, "day1") for i in range(20)], "snapshot_id bigint, label string")
    ids = {}
    for i in reversed(range(20)):
        store = DedupStore(spark, path, jobs.STORE_COLUMNS)
        assert store.apply(i, jobs.flatten_batch(_record(spark, i, [f"u{i}", "all"]), labels))
        rows = {r.url: (r.snapshot_id, r.discussion_id) for r in store.table().collect()}
        assert len(rows) == 21 - i and rows["all"][0] == i
        ids = {u: ids.get(u, number) for u, (_, number) in rows.items()}
        assert {u: number for u, (_, number) in rows.items()} == ids and len(set(ids.values())) == len(ids)
    assert len(store.folders()) < 8 and store.applied_batches() == set(range(20))
    stored = sum(spark.read.parquet(f).count() for f in store.folders())
    assert stored < 40, "merged additions hold the shared thread once"
