"""Drawing documents that resemble a target text collection, by importance resampling.

A document's weight is the log-likelihood ratio of its word n-grams between the target and
the documents, both counted in hashed buckets. Adding Gumbel noise to the weights and taking
the highest sums draws documents in proportion to their weights, without replacement.

The highest sums are found by parallel sorting by regular sampling. Every task sorts its own
rows; rows at regular places of these runs give the splitters; rows move to the range that
they belong to, where they are sorted; and what earlier ranges hold gives the exact ranks.
Ranges that no drawn document can be in stay where they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm.text import read_documents
from threadlens.operators.sequence import range_of
from threadlens.session import stored

#: Buckets that n-grams of up to three words are hashed to.
BUCKETS = 10_000
#: Documents with fewer words are never drawn; of the others, so many of a hundred are.
LEAST_WORDS, PERCENT = 20, 5
#: Regular samples for each range of the sort.
SAMPLES_PER_RANGE = 64
#: Bytes of text that are split into words at once, or one text if it is longer.
_TEXT_BYTES = 1 << 21
#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def _shift_tables() -> np.ndarray:
    """[k, i, b]: what 2**k zero bytes make of a CRC-32 register whose byte i is b."""
    registers = np.arange(256, dtype=np.uint32) << 8 * np.arange(4, dtype=np.uint32)[:, None]
    zero = zlib.crc32(b"\0")
    tables = [np.array([[zlib.crc32(b"\0", int(r)) ^ zero for r in row] for row in registers], np.uint32)]
    while len(tables) < 32:
        tables.append(_shifted(tables[-1], tables[-1]))
    return np.stack(tables)


def _shifted(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_SHIFTS = _shift_tables()


def _joined(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of strings whose left part has the checksum ``left``, followed by a space and
    a word with the checksum ``right`` and so many bytes."""
    crc = _shifted(_SHIFTS[0], left) ^ np.uint32(zlib.crc32(b" "))
    for k in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> k & 1)
        crc[longer] = _shifted(_SHIFTS[k], crc[longer])
    return crc ^ right


def _grams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text; the bucket of each run of one to three words and
    the place of its text."""
    split = [(t or b"").translate(_WORD_BYTES).split() for t in texts]
    n_words = np.array([len(words) for words in split], np.int64)
    words = [w for text in split for w in text]
    one = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    of = np.repeat(np.arange(len(texts)), n_words)
    two = _joined(one[:-1], one[1:], lengths[1:])
    three = _joined(two[:-1], one[2:], lengths[2:])
    in_one = (slice(None), of[:-1] == of[1:], of[:-2] == of[2:])
    return (n_words, np.concatenate([crc[keep] for crc, keep in zip((one, two, three), in_one)]) % BUCKETS,
            np.concatenate([of, of[:-1][in_one[1]], of[:-2][in_one[2]]]))


def _pieces(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of a batch in pieces of at most _TEXT_BYTES, or one row."""
    ends = np.cumsum([len(t or b"") for t in batch["text"]]) // _TEXT_BYTES
    starts = np.flatnonzero(np.diff(ends, prepend=-1))
    for first, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.iloc[first:end]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all rows of ``texts`` (text) fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in _pieces(batch):
                total += np.bincount(_grams(piece["text"])[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(BUCKETS, np.int64)
    for row in (texts.select(F.col("text").cast("binary")).mapInPandas(count, "bucket int, n bigint")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row["bucket"]] = row["n"]
    return counts


def target_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What an n-gram of each bucket adds to a weight, in thousandths."""
    ratio = ((target + 1) * float(documents.sum() + BUCKETS)) / ((documents + 1) * float(target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _with_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of each row."""
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for piece in _pieces(batch):
                n_words, buckets, of = _grams(piece["text"])
                yield pd.DataFrame({"doc_id": piece["doc_id"].array, "n_words": n_words,
                                    "n_features": np.bincount(of, minlength=len(piece)),
                                    "weight": np.bincount(of, gains[buckets], len(piece)).astype(np.int64)})

    # as text, large ids keep all digits beside nulls
    return docs.select(F.col("doc_id").cast("string"), F.col("text").cast("binary")).mapInPandas(
        weigh, "doc_id string, n_words bigint, n_features bigint, weight bigint").withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def rank_first(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """Add ``rank`` to the stored table ``rows``: 1, 2, ... for the ``most`` rows with the
    lowest ``key``, null for the others. No two keys may be equal. The driver gets
    SAMPLES_PER_RANGE keys and one count for each range, and a key of each task."""
    if not most:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(key.alias("key"))
    step = max(1, rows.count() // (ranges * SAMPLES_PER_RANGE))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # within the task's sorted run
    regular = sorted(r["key"] for r in keys.sortWithinPartitions("key").select("key", place.alias("place"))
                     .where(F.col("place") % step == 0).collect())
    splits = regular[len(regular) // ranges or 1::len(regular) // ranges or 1]
    placed = rows.withColumn("_range", range_of(key, splits, keys.schema["key"].dataType))
    sizes = {r["_range"]: r["count"] for r in placed.groupBy("_range").count().collect()}
    before = [0, *accumulate(sizes.get(i, 0) for i in range(len(splits) + 1))]
    last = next((i for i, held in enumerate(before[1:]) if held >= most), len(splits))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    rank = F.get(F.array(*[F.lit(b).cast("long") for b in before]), F.col("_range")) + within
    drawn = placed.where(F.col("_range") <= last).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return drawn.unionByName(placed.where(F.col("_range") > last).withColumn("rank", F.lit(None).cast("long"))).drop("_range")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of a hundred rows of ``docs`` (doc_id, text) that resemble ``target`` (text).

    Returns for each row of ``docs``: doc_id, n_features (n-grams), weight, score (weight
    plus noise, in thousandths) and rank (1 for the highest score; null if not drawn). Null
    and empty texts have no n-grams and weight 0. Only rows with LEAST_WORDS words can be
    drawn. Equal scores go by the smaller doc_id, rows without one last; rows that share a
    doc_id are drawn one by one. The same rows and seed give the same draw. Other columns
    are not read.
    """
    gains = target_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = stored(_with_weights(docs, gains).select("*", (F.col("weight") + noise).alias("score"),
                                                      F.monotonically_increasing_id().alias("row")), "resampling-scores")
    usable = scored.where(F.col("n_words") >= LEAST_WORDS)
    order = F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    ranked = rank_first(usable, order, percent * usable.count() // 100)
    short = scored.where(F.col("n_words") < LEAST_WORDS).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A draw of the documents table whose n-grams resemble the benchmark table's."""
    return resample(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
