"""Language identification as a mixture of languages.

Each language is a distribution over letter trigrams. A text's trigrams are drawn from a
mixture of them, whose proportions expectation-maximisation finds. Small proportions may
only fit chance, so the language set is the one with the best likelihood after a penalty
for each language in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.text import read_documents

#: Trigrams are hashed to so many values.
GRAMS = 1 << 14
UNKNOWN = "und"
#: Log-likelihood that each further language must add, per log of the trigram count.
#: Neighbouring trigrams overlap, so it is above the 0.5 for independent draws.
PENALTY = 3.0
_STEPS = 40


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Hashes of the trigrams around each letter of the lower-cased text, anything else
    counting as a space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    padded = np.full(len(codes) + 2, 32, np.uint32)
    padded[1:-1] = np.where(letter, codes, 32)
    mixed = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return ((mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(18))[letter]


class Mixture:
    """Trigram distributions of the known languages."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.names = sorted(counts)
        table = np.array([counts[n] for n in self.names], float).reshape(-1, GRAMS) + 0.5
        self.log = np.log(table / table.sum(axis=1, keepdims=True)).T

    def proportions(self, text: str | None) -> dict[str, float]:
        """The languages of a text and their shares, largest first; none without letters."""
        grams = trigrams(text)
        if not len(grams) or not self.names:
            return {}
        counts = np.bincount(grams, minlength=GRAMS)
        used = np.flatnonzero(counts)
        counts, log = counts[used].astype(float), self.log[used]
        highest = log.max(axis=1)
        relative, base = np.exp(log - highest[:, None]), counts @ highest
        shares, most = _maximise(relative, counts)
        order = np.argsort(-shares, kind="stable")
        price = PENALTY * np.log(len(grams) + 1)
        best = (counts @ log[:, order[0]] - base - price, order[:1], np.ones(1))
        for size in range(2, len(order) + 1):
            if most - size * price <= best[0]:
                break  # no larger set can win: none is likelier than all languages together
            part, likelihood = _maximise(relative[:, order[:size]], counts)
            best = max(best, (likelihood - size * price, order[:size], part), key=lambda b: b[0])
        found = sorted(zip(-best[2], (self.names[i] for i in best[1])))
        return {name: -share for share, name in found}


def _maximise(likelihoods: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the columns that maximise the likelihood of ``counts``, and its log."""
    total = counts.sum()
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_STEPS):
        mixed = likelihoods @ shares
        after = shares * ((counts / mixed) @ likelihoods) / total
        moved = np.abs(after - shares).max()
        shares = after
        if moved < 1e-3:
            break
    return shares, float(counts @ np.log(likelihoods @ shares))


def learn_languages(docs: DataFrame) -> Mixture:
    """The trigram distributions of every ``lang`` value, over all rows of ``docs`` (lang,
    text) with one. The model holds one number per language and trigram hash."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found = np.bincount(trigrams(text), minlength=GRAMS)
                sums[lang] = sums[lang] + found if lang in sums else found
        for lang, found in sums.items():
            used = np.flatnonzero(found)
            yield pd.DataFrame({"lang": lang, "gram": used, "n": found[used]})

    counts = (docs.where("lang IS NOT NULL").select("lang", "text").mapInPandas(count, "lang string, gram int, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.collect_list(F.struct("gram", "n")).alias("counts")))
    tables = {}
    for row in counts.toLocalIterator():
        tables[row["lang"]] = np.zeros(GRAMS, np.int64)
        tables[row["lang"]][[c["gram"] for c in row["counts"]]] = [c["n"] for c in row["counts"]]
    return Mixture(tables)


def language(model: Mixture, text: Column) -> Column:
    """A struct of lang_pred, the text's largest language, score, its share, and languages,
    all of them with their shares. A text that is null or has no letter gets ``und`` and 0."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, languages map<string, double>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [shared.value.proportions(t) for t in batch]
            yield pd.DataFrame({"lang_pred": [next(iter(f), UNKNOWN) for f in found],
                                "score": [min(1.0, next(iter(f.values()), 0.0)) for f in found], "languages": found})
    return of(text)


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every row of the documents table: doc_id, held_out, lang_pred,
    score, languages. Learns from the text and lang of two thirds of the rows, by a
    checksum of doc_id, and marks the others as held out."""
    docs = read_documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(docs.where(~F.coalesce(held_out, F.lit(False))))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language(model, F.col("text")).alias("l"))
            .select("doc_id", "held_out", "l.*"))
