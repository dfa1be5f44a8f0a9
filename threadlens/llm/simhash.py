"""Near-duplicates by SimHash fingerprints and BK-trees.

A fingerprint bit is the majority over the hashes of a text's word shingles, so similar
texts have fingerprints few bits apart. Fingerprints are cut into blocks; two within the
radius agree on all but ``radius`` blocks, so every link lies inside a shard that shares
the other blocks. Each shard builds a BK-tree, whose children are keyed by their distance
to the parent, and searches it along the edges within the radius. A shard that holds too
many fingerprints is searched in parts: each part builds a tree of its own share, and the
whole shard is sent to every part as queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from threadlens.llm.components import components
from threadlens.llm.text import read_documents, without
from threadlens.operators.sizing import broadcast_measured
from threadlens.session import stored

SHINGLE_WORDS = 3
RADIUS = 3
#: Fingerprints in one BK-tree.
TREE_SIZE = 20_000
_SEED = 42
_CHUNK = 100_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the shingles of ``words`` words, repeats included, after
    lower-casing A-Z. Fewer words make one shingle; a text without words gives 0."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate(([0], ends[:-1]))
    last = min(words, len(tokens)) - 1
    starts, ends = starts[: len(tokens) - last].tolist(), (ends[last:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        shingles = [joined[a:b] for a, b in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(shingles))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed bigint) of each row of ``docs``."""
    @F.pandas_udf("bigint")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")
    return docs.select("doc_id", of("text").alias("fingerprint"))


class BKTree:
    """Fingerprints by Hamming distance."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        at = self.root
        while True:
            distance = (at[0] ^ value).bit_count()
            if distance not in at[1]:
                at[1][distance] = (value, {})
                return
            at = at[1][distance]

    def near(self, value: int, radius: int) -> Iterator[int]:
        """The values within ``radius``: only children whose distance to their parent
        differs from the value's by at most ``radius`` can lead to one."""
        todo = [self.root]
        while todo:
            found, children = todo.pop()
            distance = (found ^ value).bit_count()
            if distance <= radius:
                yield found
            if len(children) <= 2 * radius:
                todo += [c for edge, c in children.items() if -radius <= edge - distance <= radius]
            else:
                todo += [children[e] for e in range(distance - radius, distance + radius + 1) if e in children]


class Shard:
    """A shard's BK-tree and the groups that its fingerprints already form."""

    def __init__(self, radius: int):
        self.radius, self.tree, self.parent = radius, None, {}

    def _top(self, value: int) -> int:
        while (above := self.parent[value]) != value:
            self.parent[value] = value = self.parent[above]
        return value

    def links(self, value: int, add: bool) -> Iterator[tuple[int, int]]:
        """One link from ``value`` to each group that has a member within the radius;
        the groups are one from then on. ``add`` puts the value into the tree."""
        joined = None
        for other in self.tree.near(value, self.radius) if self.tree else ():
            group = self._top(other)
            if group != joined:
                yield value, other
                if joined is not None:
                    self.parent[group] = joined
                else:
                    joined = group
        if add:
            self.parent[value] = value if joined is None else joined
            if self.tree:
                self.tree.add(value)
            else:
                self.tree = BKTree(value)


def _block_masks(radius: int) -> list[int]:
    """Masks of every two blocks out of radius + 2 that cover the 64 bits."""
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """a, b: links between the distinct values of ``prints`` (fingerprint) that connect
    all those within ``radius`` bits of each other, directly or over others."""
    keys = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("shard"))
                     for i, mask in enumerate(_block_masks(radius))])
    sharded = prints.select("fingerprint", F.inline(keys))
    sizes = stored(sharded.groupBy("blocks", "shard").count().where("count > 1"), "shard-sizes")
    parts = F.ceil(F.col("count") / tree_size).cast("int")
    dealt = (sharded.join(broadcast_measured(sizes), ["blocks", "shard"])
             .select("fingerprint", "blocks", "shard", F.pmod(F.xxhash64("fingerprint"), parts).cast("int").alias("home"),
                     F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
             .select("blocks", "shard", "part", (F.col("home") != F.col("part")).alias("guest"), "fingerprint")
             .repartition("blocks", "shard", "part").sortWithinPartitions("blocks", "shard", "part", "guest"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = shard = None
        for batch in batches:
            found = []
            for *at, guest, value in zip(*[c.to_pylist() for c in batch.columns]):
                if at != key:
                    key, shard = at, Shard(radius)
                found += shard.links(value & (1 << 64) - 1, not guest)
            yield pa.RecordBatch.from_arrays([pa.array([_signed(x[i]) for x in found], pa.int64()) for i in (0, 1)],
                                             ["a", "b"])

    return dealt.mapInArrow(search, "a bigint, b bigint").distinct()


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, fingerprint as 16 hex digits, and
    component_id, the smallest doc_id that links of at most ``radius`` bits lead to.

    Null and wordless texts have fingerprint 0 and are linked like others. Rows without a
    doc_id get the component of their fingerprint. Other columns are not read.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(near_links(distinct, radius, tree_size))
    joined = distinct.join(broadcast_measured(groups), F.col("fingerprint") == F.col("node"), "left")
    head = F.coalesce("component", "fingerprint")
    linked = stored(joined.select("fingerprint", "first", head.alias("head")), "linked-fingerprints")
    smallest = linked.groupBy("head").agg(F.min("first").alias("component_id"))
    heads = linked.join(smallest, "head").select(F.col("fingerprint").alias("of"), "component_id")
    return (prints.join(heads, F.col("fingerprint") == F.col("of"))
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, that of the smallest doc_id."""
    dropped = stored(near_copies(docs).where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return without(docs, dropped)


def near_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the documents table with its fingerprint and component."""
    return near_copies(read_documents(spark, root))
