"""Exact deduplication with an extendible-hash index kept in shared files.

Each text gets a 64-bit key. The index's directory lists ranges of keys, one bucket each;
a bucket with too many keys is split in half, as extendible hashing splits by one more
bit. Each bucket is one index file, in key order, with the length of every key's chain.
Every text looks its key up in the bucket that the directory names. Those in a chain of
several are compared by their bytes within the bucket, so different texts of one key part.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.text import lower_ascii, read_documents, without
from threadlens.operators.sequence import range_of
from threadlens.operators.sizing import broadcast_measured
from threadlens.session import stored

#: Keys that a bucket may hold before it is split.
BUCKET_KEYS = 1_000_000
_LOWEST = -(1 << 63)


def build_index(entries: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, Callable[[Column], Column]]:
    """bucket, key, chain (entries of the key) from rows with a ``key``; stored, one file
    per bucket. Also the directory: what gives the bucket of a key. The driver holds only
    that, two numbers per bucket."""
    chains = stored(entries.groupBy("key").agg(F.count("*").alias("chain")), "key-chains")
    widths = {_LOWEST: 1 << 64}
    while True:
        starts = sorted(widths)
        directory = partial(range_of, splits=starts[1:], kind=T.LongType())
        bucket = directory(F.col("key"))
        full = (chains.groupBy(bucket.alias("bucket")).count()
                .where(F.col("count") > bucket_keys).select("bucket").collect())
        if not full:
            return stored(chains.select(bucket.alias("bucket"), "key", "chain")
                          .repartitionById(len(widths), "bucket").sortWithinPartitions("key"), "key-index"), directory
        for start in (starts[row["bucket"]] for row in full):
            widths[start] //= 2
            widths[start + widths[start]] = widths[start]


def exact_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and
    text_sha256, the digest of the normalised text.

    Texts are equal if their bytes are equal once A-Z are lower-cased; null counts as
    empty. The largest doc_id of a group stays. Rows without a doc_id count in their
    group's size and are always kept. Rows that share doc_id and text are all marked
    kept; :func:`drop_exact_copies` leaves one of them. Other columns are not read.
    """
    normal = docs.select("doc_id", lower_ascii(F.col("text")).alias("normal"))
    entries = stored(normal.select("doc_id", F.xxhash64("normal").alias("key"),
                                   F.sha2("normal", 256).alias("text_sha256")), "text-keys")
    index, directory = build_index(entries, bucket_keys)
    chained = stored(index.where("chain > 1").select("bucket", "key"), "chained-keys")
    texts = normal.select("doc_id", "normal", F.xxhash64("normal").alias("key")).withColumn("bucket", directory(F.col("key")))
    texts = texts.join(broadcast_measured(chained), ["bucket", "key"], "left_semi")
    groups = stored(texts.groupBy("bucket", "key", "normal").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1")
                    .select(F.sha2("normal", 256).alias("text_sha256"), "keep_id", "group_size"), "copy-groups")
    keep = F.coalesce("keep_id", "doc_id")
    return (entries.join(broadcast_measured(groups), "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    (F.col("doc_id").isNull() | (F.col("doc_id") == keep)).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    copies = stored(exact_copies(docs), "exact-copies")
    left = without(docs, copies.where("NOT kept").distinct())
    again = stored(copies.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1"), "repeated-ids")
    if again.isEmpty():
        return left
    return without(left, again).unionByName(
        left.join(broadcast_measured(again.select("doc_id")), "doc_id", "left_semi").select(docs.columns)
        .dropDuplicates(["doc_id", "text"]))


def exact_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the documents table with the copy of its text that stays."""
    return exact_copies(read_documents(spark, root))
