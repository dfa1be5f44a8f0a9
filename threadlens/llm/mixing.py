"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. Every document of a source has the same
expected number of copies, target over size; their running sum in order of document size,
plus one random offset, crosses an integer once for each copy taken. Ordering by size
spreads the copies evenly over short and long documents, so the words taken come close
to the target, not just the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.text import WORD, read_documents
from threadlens.operators.sequence import sequential_id
from threadlens.operators.sizing import broadcast_measured
from threadlens.session import stored

#: Relative weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Most copies of a document, and so of a source's size, in the mix.
MOST_COPIES = 3


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size, target from rows of source and size; stored.

    The sources share the sum of all sizes by weight. A target stops at ``most`` times
    the source's size, and the rest is shared again until no target is above its stop.
    """
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    place = (F.col("place") - 1) % len(weights)
    sources = stored(sequential_id(sizes, ["source"], out="place")
                     .select("source", "source_size", F.get(F.array(*map(F.lit, weights)), place.cast("int"))
                             .cast("double").alias("weight")), "weighted-sources")
    stop, share, stopped = F.col("source_size") * most, 0.0, -1
    while True:
        above = F.col("weight") * share > stop
        sums = sources.agg(F.sum("source_size").alias("all"), F.count_if(above).alias("stopped"),
                           F.sum(F.when(above, stop).otherwise(0)).alias("held"),
                           F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if sums["stopped"] == stopped or not sums["open"]:
            break
        stopped, share = sums["stopped"], (sums["all"] - sums["held"]) / sums["open"]
    return stored(sources.select("source", "source_size",
                                 F.least(F.col("weight") * share, stop.cast("double")).alias("target")), "source-targets")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 42) -> DataFrame:
    """For each row of ``docs`` (doc_id, source, text): doc_id, size in words, source_size,
    target, copies and taken, the words that the mix takes from it.

    A null text has size 0; null is a source of its own, after all others. Documents of a
    source without words are not taken. The same rows and seed give the same mix.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")), "document-sizes")
    targets = source_targets(sized, weights, most).withColumnRenamed("source", "of")
    placed = sequential_id(sized, ["size", F.xxhash64("doc_id"), "doc_id"], out="place", partition_by=["source"])
    each = F.least(F.try_divide("target", F.col("source_size").cast("double")), F.lit(float(most)))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("place") * each + offset) - F.floor((F.col("place") - 1) * each + offset)
    return (placed.join(broadcast_measured(targets), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.coalesce(copies, F.lit(0)).cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of the mix, each as often as it is taken, columns unchanged. Rows that
    share a doc_id are all taken as often as one of them, and so are rows without one."""
    copies = stored(mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id"))
                    .agg(F.max("copies").cast("int").alias("taken_copies")), "mix-copies")
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(broadcast_measured(copies), F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return rows.select(F.explode(F.array_repeat("row", F.col("taken_copies"))).alias("row")).select("row.*")


def mix_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of each document of the documents table."""
    return mix_sources(read_documents(spark, root))
