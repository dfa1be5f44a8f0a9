"""Exact and near copies against brute force, over rows made up for these tests."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadlens.llm import exact_dedup, simhash
from threadlens.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key int, bucket string"
LONG = "one very long text " * 20_000


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "s", None, 1, "b") for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return ["Same TEXT", "same text", "same text ", None, "", "É", "é", "ÉA", "Éa", LONG, LONG.upper(), "alone"] + ["hot"] * 300


@pytest.mark.parametrize("bucket_keys", [1_000_000, 2])
def test_exact_copies(spark, texts, bucket_keys):
    got = {r.doc_id: r for r in exact_dedup.exact_copies(table(spark, texts), bucket_keys).collect()}
    normal = [(t or "").encode().lower() for t in texts]
    assert len(got) == len(texts)
    for i, text in enumerate(normal):
        same = [j for j, other in enumerate(normal) if other == text]
        row = got[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), i == max(same))
        assert row.text_sha256 == sha256(text).hexdigest()


def test_buckets_split_until_they_fit(spark):
    entries = spark.range(1000).selectExpr("xxhash64(id) AS key")
    index, directory = exact_dedup.build_index(entries.union(entries.limit(10)), 100)
    assert index.where(directory(F.col("key")) != F.col("bucket")).isEmpty()
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert max(sizes) <= 100 and sum(sizes) == 1000 and index.where("chain = 2").count() == 10


def test_dropping_exact_copies_keeps_columns_and_repeated_ids(spark, texts):
    kept = exact_dedup.drop_exact_copies(table(spark, texts))
    assert kept.columns == table(spark, []).columns
    assert kept.count() == len({(t or "").encode().lower() for t in texts})
    again = table(spark, ["x", "x", "y", "x", "z"], [5, 5, 5, 3, None])
    rows = sorted((r.doc_id or 0, r.text) for r in exact_dedup.drop_exact_copies(again).collect())
    assert rows == [(0, "z"), (5, "x"), (5, "y")]


def test_empty_tables(spark):
    empty = table(spark, [])
    assert exact_dedup.exact_copies(empty).count() == 0 and exact_dedup.drop_exact_copies(empty).count() == 0
    assert simhash.near_copies(empty).count() == 0 and simhash.drop_near_copies(empty).count() == 0


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - 2)
    hashes = [simhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(n)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > n)


@pytest.mark.parametrize("tree_size", [simhash.TREE_SIZE, 3])
def test_near_copies_match_brute_force(spark, tree_size):
    rng = np.random.default_rng(1)
    words = np.array([f"w{i}" for i in range(500)])
    texts = [None, "", " \n", "one", "one two", "One TWO"]
    for _ in range(12):
        base = list(rng.choice(words, 300))
        for _ in range(12):
            base[int(rng.integers(300))] = "edit"
            texts.append(" ".join(base))
    got = {r.doc_id: r for r in simhash.near_copies(table(spark, texts), tree_size=tree_size).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    group = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(group)
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
        if group == before:
            break
    assert [got[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(set(prints)), "some different fingerprints are linked"
    kept = simhash.drop_near_copies(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == table(spark, []).columns


def test_fingerprint_hash_is_that_of_spark(spark):
    want = spark.sql("SELECT xxhash64('a b c')").first()[0]
    assert simhash.fingerprint("A  b\tC") == want


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 101), (7, 7)]
    got = dict(components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100, 102: 100} or got == {
        **{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}
