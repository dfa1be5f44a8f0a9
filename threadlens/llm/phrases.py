"""Lempel-Ziv phrase fingerprints.

An LZ78 parse cuts a text into phrases, each the longest earlier phrase plus one character.
Texts that would compress well together share phrases, so the Jaccard likeness of their
phrase sets stands for compression distance. A fingerprint keeps the smallest hashes of
the set, which is enough to estimate that likeness.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.text import read_documents
from threadlens.operators.sequence import range_of, range_splits

#: Hashes in a fingerprint, 32 bits each. A text with fewer phrases keeps them all.
HASHES = 64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 16


class Parser:
    """An LZ78 dictionary that can go back to where it was."""

    def __init__(self) -> None:
        self.root: dict = {}
        self.node = self.root

    def parse(self, text: str, at: int, undo: list | None = None) -> list[int]:
        """Ends of the phrases that ``text`` completes, counted from ``at``."""
        root, node, ends = self.root, self.node, []
        for i, character in enumerate(text, at + 1):
            below = node.get(character)
            if below is None:
                node[character] = {}
                ends.append(i)
                if undo is not None:
                    undo.append((node, character))
                node = root
            else:
                node = below
        self.node = node
        return ends


def _phrase_hashes(text: str, ends: list[int]) -> np.ndarray:
    """A 32-bit hash of each phrase from differences of running polynomial hashes."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    stops = np.array(ends, np.int64)
    hashes = []
    for i in range(0, len(stops), _BLOCK):
        block = stops[i:i + _BLOCK]
        first = stops[i - 1] if i else 0
        part = codes[first:block[-1]].astype(np.uint64) + np.uint64(1)
        powers = np.cumprod(np.full(len(part), _BASE, np.uint64))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * powers)))
        starts = np.concatenate(([0], block[:-1] - first))
        back = np.cumprod(np.full(len(part), _INVERSE, np.uint64))[starts]
        mixed = (sums[block - first] - sums[starts]) * back
        mixed ^= mixed >> np.uint64(32)
        hashes.append((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32))
    return np.concatenate(hashes).astype(np.int64) if hashes else np.zeros(0, np.int64)


def _with_rest(text: str, ends: list[int]) -> list[int]:
    """The ends with that of the unfinished last phrase, if there is one."""
    return [*ends, len(text)] if len(text) > (ends[-1] if ends else 0) else ends


def _smallest(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.flatnonzero(np.diff(hashes, prepend=np.int64(-1)))[:HASHES]]


def signature(text: str | None) -> np.ndarray:
    """The smallest phrase hashes of a text, ascending; none for null or empty text."""
    text = text or ""
    return _smallest(_phrase_hashes(text, _with_rest(text, Parser().parse(text, 0))))


def edited_signatures(text: str, replacement: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The text with its last half replaced by as much of ``replacement``, and the
    signatures of both. The phrases of the half they share are found and hashed once."""
    half = len(text) - len(text) // 2
    edited = text[:half] + replacement[:len(text) // 2]
    parser, undo = Parser(), []
    ends = parser.parse(text[:half], 0)
    cut = ends[-1] if ends else 0
    shared, node = _phrase_hashes(text[:cut], ends), parser.node
    own = _phrase_hashes(text[cut:], _with_rest(text[cut:], parser.parse(text[half:], half - cut, undo)))
    for parent, character in reversed(undo):
        del parent[character]
    parser.node = node
    changed = _phrase_hashes(edited[cut:], _with_rest(edited[cut:], parser.parse(edited[half:], half - cut)))
    return edited, _smallest(np.concatenate((shared, own))), _smallest(np.concatenate((shared, changed)))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common: the share among the
    smallest hashes of their union. Exact for texts with few phrases; 1 for two empty ones."""
    union = _smallest(np.concatenate((a, b)))
    if not len(union):
        return 1.0
    return (np.searchsorted(a, union[-1], "right") + np.searchsorted(b, union[-1], "right") - len(union)) / len(union)


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """doc_id, text, place, guest with each row followed by its successor in the whole table,
    by descending doc_id (nulls last) and in a circle. A range of ids lies together and
    ends with the first row of the next range, marked as a guest."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits, kind = range_splits(docs, F.col("doc_id"), parts)
    ranged = docs.select("doc_id", "text", range_of(F.col("doc_id"), splits, kind).alias("range"))
    heads = sorted((r["range"], r["head"]) for r in ranged.groupBy("range").agg(F.max("doc_id").alias("head")).collect())
    visits = {at: above for (at, _), (above, _) in zip(heads, heads[1:] + heads[:1])}
    head = dict(heads)
    known = range(len(splits) + 1)
    own = F.struct("range", F.lit(False).alias("guest"))
    visit = F.struct(F.get(F.array(*[F.lit(visits.get(r, 0)) for r in known]), "range").alias("range"),
                     F.lit(True).alias("guest"))
    is_head = F.col("doc_id").eqNullSafe(F.get(F.array(*[F.lit(head.get(r)).cast(kind) for r in known]), "range"))
    return (ranged.select("doc_id", "text", F.inline(F.when(is_head, F.array(own, visit)).otherwise(F.array(own)))
                          .alias("place", "guest"))
            .repartitionById(len(splits) + 1, "place")
            .sortWithinPartitions("place", "guest", F.desc_nulls_last("doc_id"), F.xxhash64("text")))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), fingerprints of its text and of the text
    with its last half taken from the next document, by descending doc_id and in a circle.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next, the likeness to the edited text and to the next document. Null counts as
    empty, and an empty text has an empty fingerprint. Rows without a doc_id come last,
    and rows that share one are ordered by text. Other columns are not read.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = scored = None
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(batch["doc_id"], batch["text"], batch["guest"]):
                text = text or ""
                if waiting:
                    edited, own, changed = edited_signatures(waiting[1], text)
                    if scored:
                        rows.append((*scored[0], likeness(scored[1], own)))
                    scored = (_row(*waiting, edited, own, changed), own)
                if guest and scored:
                    rows.append((*scored[0], likeness(scored[1], signature(text))))
                    scored = None
                waiting = None if guest else (doc_id, text)
            yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return in_order_with_next(docs).mapInPandas(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def _row(doc_id: int, text: str, edited: str, own: np.ndarray, changed: np.ndarray) -> tuple:
    digest = sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return (doc_id, len(text), digest, _hex(own), _hex(changed), likeness(own, changed))


def _hex(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def phrase_fingerprints_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Phrase fingerprints of every row of the documents table."""
    return fingerprint_edits(read_documents(spark, root))
