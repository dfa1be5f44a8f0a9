"""Scoring text by context-tree weighting.

Each byte is eight binary decisions. A decision is predicted by Krichevsky-Trofimov estimates
from the counts in the context of the last 0, 1, ... bytes, and context-tree weighting mixes
the depths: a context's weight against its extensions follows from how well either would
have coded the training text. The result is a log-probability, or a code length in bits per
byte. Every context of the training text counts. The decisions after the contexts that share
their last bytes are mixed in one task, and the shortest contexts, few whatever the size of
the text, on the driver. Workers hold the log-probabilities of frequent bytes in context;
the others are joined from the stored table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.text import read_documents
from threadlens.session import stored

#: Longest context in bytes.
DEPTH = 5
#: Most bytes in context whose log-probabilities every worker holds.
COMMON_GRAMS = 400_000
#: Contexts that share so many last bytes are mixed in one task.
_SHARED = 3
#: Frequent words whose counts every worker holds, and the most bytes in one of them.
COMMON_WORDS, COMMON_BYTES = 100_000, 64
#: Ends a text, as a byte after its last word and as a token.
END = b"\n"
_REMEMBERED = 1 << 21
#: Words and byte contexts that a worker holds before it passes their counts on, and the
#: texts between two looks at that.
_WORDS_HELD, _GRAMS_HELD, _TEXTS = 300_000, 2_000_000, 400
#: Bytes in context that are mixed at once, or more where they share their last bytes.
_MIXED = 500_000


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased, then its end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def grams(lines: list[list[bytes]]) -> np.ndarray:
    """For each byte of the texts, words joined by spaces, that byte and the DEPTH bytes
    before it as one number; a text begins as if after other ends."""
    before = END * DEPTH
    joined = np.frombuffer(b"".join(before + b" ".join(words[:-1]) + END for words in lines), np.uint8).astype(np.int64)
    out = np.zeros(max(0, len(joined) - DEPTH), np.int64)
    for i in range(DEPTH + 1):
        out = (out << 8) | joined[i:len(joined) - DEPTH + i]
    lengths = np.array([sum(map(len, words)) + max(0, len(words) - 2) for words in lines])
    starts = np.cumsum(lengths + DEPTH) - lengths - DEPTH
    own = np.ones(len(out) + DEPTH, bool)
    for i in range(DEPTH):  # the bytes put before each further text are not its own
        own[starts[1:] - DEPTH + i] = False
    return out[own[:len(out)]]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """By Stirling's series at x + 7."""
    y = x + 7
    shifted = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5) * (x + 6))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shifted


def _decisions(found: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each of the eight decisions of the bytes ``found`` in context, seen ``n`` times:
    its distinct keys in ascending order (the bits decided before, then the context from its
    last byte to its first), their counts of 0 and 1, and for each byte its key and bit."""
    turned = sum((found >> 8 * i & 255) << 8 * (DEPTH - i) for i in range(1, DEPTH + 1))
    for bit in range(7, -1, -1):
        before = 1 << 7 - bit | (found & 255) >> bit + 1
        keys, at = np.unique(before << 8 * DEPTH | turned, return_inverse=True)
        one = found >> bit & 1
        yield keys, np.bincount(at, n * (1 - one), len(keys)), np.bincount(at, n * one, len(keys)), at, one


def _mix(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, extended: np.ndarray, depth: int, least: int) -> tuple:
    """Mix the estimates for a 1 in contexts of ``depth`` down to ``least`` bytes.

    ``extended`` is how well longer contexts would have coded the same decisions. Returns for
    each key the mixture and the weight that it leaves to longer contexts, then keys, zeros,
    ones and extended of the contexts one byte shorter than ``least``."""
    at, mixture, left = np.arange(len(keys)), np.zeros(len(keys)), np.ones(len(keys))
    for d in range(depth, least - 1, -1):
        coded = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)
        weight = np.ones(len(keys))
        if d < DEPTH:
            weight = 1 / (1 + np.exp(np.clip(extended - coded, -700, 700)))
            coded = np.logaddexp(coded, extended) - np.log(2)
        own = weight * (ones + 0.5) / (zeros + ones + 1)
        mixture, left = own[at] + (1 - weight[at]) * mixture, (1 - weight[at]) * left
        starts = np.diff(keys >> 8, prepend=-1) != 0
        first, at = np.flatnonzero(starts), (np.cumsum(starts) - 1)[at]
        keys = keys[first] >> 8
        zeros, ones, extended = (np.add.reduceat(x, first) for x in (zeros, ones, coded))
    return mixture, left, (keys, zeros, ones, extended)


def _whole_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order of the last bytes of ``gram``, never parted where these are equal."""
    waiting, rows = [], 0
    for batch in batches:
        if not len(batch):
            continue
        ends = batch["gram"].to_numpy() >> 8 & (1 << 8 * _SHARED) - 1
        last = int(np.searchsorted(ends, ends[-1]))
        if last and rows + last > _MIXED:
            yield pd.concat([*waiting, batch.iloc[:last]])
            waiting, rows, batch = [], 0, batch.iloc[last:]
        waiting.append(batch)
        rows += len(batch)
    if waiting:
        yield pd.concat(waiting)


def context_logs(counted: DataFrame) -> DataFrame:
    """gram, times, log: log10 of each byte's probability after its context, for the distinct rows
    of ``counted`` (gram as from :func:`grams`, n in the training text, or 0, times); stored. All rows
    take part in the mixture. The driver gets the decisions after the last two bytes, of
    which there are at most 255 for each of 65,536 contexts."""
    ends = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * _SHARED) - 1))
    dealt = (counted.select("gram", "n", "times", ends.alias("ends")).repartition("ends").sortWithinPartitions("ends")
             .select("gram", "n", "times"))

    def shorter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_contexts(batches):
            for keys, zeros, ones, _, _ in _decisions(rows["gram"].to_numpy(), rows["n"].to_numpy()):
                above = _mix(keys, zeros, ones, np.zeros(len(keys)), DEPTH, _SHARED)[2]
                yield pd.DataFrame(dict(zip(("key", "zeros", "ones", "extended"), above)))

    sums = [F.sum(c).alias(c) for c in ("zeros", "ones", "extended")]
    top = (dealt.mapInPandas(shorter, "key bigint, zeros double, ones double, extended double")
           .groupBy("key").agg(*sums).toPandas().sort_values("key"))
    tops = top["key"].to_numpy(np.int64)
    mixtures = _mix(*(top[c].to_numpy() for c in top), _SHARED - 1, 0)[:2] if len(top) else None
    shared = counted.sparkSession.sparkContext.broadcast((tops, mixtures))

    def logs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tops, mixtures = shared.value
        for rows in _whole_contexts(batches):
            found, out = rows["gram"].to_numpy(), np.zeros(len(rows))
            for keys, zeros, ones, at, one in _decisions(found, rows["n"].to_numpy()):
                place = np.searchsorted(tops, keys >> 8 * (DEPTH - _SHARED + 1))
                likely = mixtures[0][place] + mixtures[1][place] * _mix(keys, zeros, ones, np.zeros(len(keys)), DEPTH, _SHARED)[0]
                out += np.log10(np.where(one == 1, likely[at], 1 - likely[at]))
            yield pd.DataFrame({"gram": found, "times": rows["times"].to_numpy(), "log": out})

    return stored(dealt.mapInPandas(logs, "gram bigint, times bigint, log double"), "context-logs")


class CommonLogs:
    """Log10-probabilities of frequent bytes in context."""

    def __init__(self, found: np.ndarray, logs: np.ndarray):
        """found: numbers from :func:`grams`, ascending."""
        self.found, self.logs = found, logs

    def __getstate__(self) -> dict:
        return {"found": self.found, "logs": self.logs}

    def _look_up(self, found: np.ndarray) -> np.ndarray:
        if not len(self.found):
            return np.full(len(found), np.nan)
        at = np.minimum(np.searchsorted(self.found, found), len(self.found) - 1)
        return np.where(self.found[at] == found, self.logs[at], np.nan)

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(_REMEMBERED, -1, np.int64), np.zeros(_REMEMBERED)

    def log_probabilities(self, found: np.ndarray) -> np.ndarray:
        """log10 of each byte's probability after its context, or NaN where it isn't held."""
        known, values = self._memory
        slot = (found * 0x9E3779B97F4A7C1 >> 20) & (_REMEMBERED - 1)
        out = values[slot]
        missing = np.flatnonzero(known[slot] != found)
        if len(missing):
            out[missing] = fresh = self._look_up(found[missing])
            known[slot[missing]] = found[missing]
            values[slot[missing]] = fresh
        return out


def _count_words(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: Counter = Counter()
        for batch in batches:
            for i, text in enumerate(batch["text"], 1):
                sums.update(tokens(text))
                if i % _TEXTS == 0 and len(sums) > _WORDS_HELD:
                    yield pd.DataFrame({"word": list(sums), "n": list(sums.values())})
                    sums.clear()
        yield pd.DataFrame({"word": list(sums), "n": list(sums.values())})
    return stored(docs.select("text").mapInPandas(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")),
                  "word-counts")


def _merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of several tables of numbers and their counts."""
    found, n = (np.concatenate(column) for column in zip(*counts))
    order = np.argsort(found)
    found = found[order]
    first = np.flatnonzero(np.diff(found, prepend=-1))
    return found[first], np.add.reduceat(n[order], first) if len(first) else n


def count_bytes(docs: DataFrame) -> DataFrame:
    """gram, n, times: how often each byte in its context is in the rows of ``docs`` (text,
    held_out) that aren't held out, and in all rows; stored."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for i in range(0, len(batch), _TEXTS):
                for held, texts in batch.iloc[i:i + _TEXTS].groupby("held_out")["text"]:
                    found, times = np.unique(grams([tokens(t) for t in texts]), return_counts=True)
                    waiting.append((found, np.column_stack((times * (not held), times))))
                if sum(len(found) for found, _ in waiting) > _GRAMS_HELD:
                    waiting = [_merged(waiting)]
                    found, n = waiting[0]
                    if len(found) > _GRAMS_HELD // 2:
                        yield pd.DataFrame({"gram": found, "n": n[:, 0], "times": n[:, 1]})
                        waiting = []
        if waiting:
            found, n = _merged(waiting)
            yield pd.DataFrame({"gram": found, "n": n[:, 0], "times": n[:, 1]})

    return stored(docs.select("text", "held_out").mapInPandas(count, "gram bigint, n bigint, times bigint")
                  .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("times").alias("times")), "byte-contexts")


def _frequent(counted: DataFrame, times: str, most: int) -> DataFrame:
    """The rows of a stored table with the highest ``times``, at most ``most`` of them. Their
    least count comes from a histogram, so no task orders the table."""
    size = F.floor(F.log2(times) * 8)
    least, held = math.inf, 0
    for row in counted.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["size"]
    return counted.where(size >= F.lit(float(least)))


def score_texts(docs: DataFrame, held_out: Column, common_grams: int = COMMON_GRAMS) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) by models of the rows not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (tokens that the training rows have),
    train_tokens, base_score (log10-probability under single word counts), score (under the
    context tree) and bits_per_byte. Null counts as empty: a text of its end alone. Without
    training rows all bytes are equally likely. Workers hold the log-probabilities of at most
    ``common_grams`` bytes in context, which changes no score. Other columns are not read.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(held_out, F.lit(False))
    training = docs.where(~held_out)
    words = _count_words(training)
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    frequent = _frequent(words.where((F.octet_length("word") <= COMMON_BYTES)), "n", COMMON_WORDS).toPandas()
    common = dict(zip(map(bytes, frequent["word"]), frequent["n"].tolist()))
    counted = count_bytes(docs.select("text", held_out.alias("held_out")))
    in_context = context_logs(counted)
    table = _frequent(in_context, "times", common_grams).select("gram", "log").toPandas().sort_values("gram")
    shared = spark.sparkContext.broadcast((CommonLogs(table["gram"].to_numpy(np.int64), table["log"].to_numpy(float)), common))
    del table, frequent

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        contexts, frequent = shared.value
        logs = {w: math.log10(n + 0.5) for w, n in frequent.items()}
        for batch in batches:
            for i in range(0, len(batch), _TEXTS):
                part = batch.iloc[i:i + _TEXTS]
                lines = [tokens(t) for t in part["text"]]
                n_bytes = np.array([sum(map(len, words)) + max(0, len(words) - 2) for words in lines])
                starts, found = np.cumsum(n_bytes) - n_bytes, grams(lines)
                likely = contexts.log_probabilities(found)
                open_ = np.flatnonzero(np.isnan(likely))
                likely[open_] = 0
                others = [np.unique(g, return_counts=True) for g in np.split(found[open_], np.searchsorted(open_, starts[1:]))]
                rows = []
                for words in lines:
                    counted = Counter(words)
                    rare = [w for w in counted if w not in logs]
                    times = [counted.pop(w) for w in rare]
                    rows.append((len(words), len(words) - sum(times), sum([n * logs[w] for w, n in counted.items()]), rare, times))
                yield pd.DataFrame(rows, columns=["n_tokens", "common", "logs", "rare", "times"]).assign(
                    **{c: part[c].to_numpy() for c in ("row", "doc_id", "held_out")}, n_bytes=n_bytes,
                    known_score=np.add.reduceat(likely, starts), open=[g for g, _ in others], open_times=[n for _, n in others])

    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), "text")
                    .mapInPandas(score, f"row bigint, doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, n_tokens bigint, "
                                        "common bigint, logs double, rare array<binary>, times array<bigint>, "
                                        "known_score double, n_bytes bigint, open array<bigint>, open_times array<bigint>"), "scored-texts")
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), "times"))).join(words, "word", "left")
    rest = rare.groupBy(F.col("row").alias("of")).agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"))
    others = (scored.select("row", F.inline(F.arrays_zip(F.col("open").alias("gram"), "open_times"))).join(in_context.select("gram", "log"), "gram")
              .groupBy(F.col("row").alias("open_row")).agg(F.sum(F.col("log") * F.col("open_times")).alias("open_score")))
    norm = float(np.log10(totals["n"] + 0.5 * (totals["v"] + 1)))
    return scored.join(rest, F.col("row") == F.col("of"), "left").join(others, F.col("row") == F.col("open_row"), "left").withColumn(
        "score", F.col("known_score") + F.coalesce("open_score", F.lit(0.0))).select(
        "doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(totals["n"]).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * norm).alias("base_score"), "score",
        (-F.col("score") / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"))


def scores_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every row of the documents table. Four fifths of the rows, by a checksum of
    doc_id, train the models; the others are marked as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(read_documents(spark, root), held_out)
