"""Toxicity by a classifier chain.

The categories are predicted one after another by linear models over words and word
beginnings. Each later model also sees the probabilities of the earlier categories. In
training these come from models that have not seen the row (out-of-fold predictions), so
the later model learns how far it can trust them on new text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.text import read_documents
from threadlens.session import stored

#: Labelled rows that the chain is fitted on, those with the smallest hashes of doc_id.
TRAIN_ROWS = 12_000
#: Terms kept for each category: those that tell its rows from the others best.
TERMS = 400
#: Label columns in the order of the chain; the last one decides.
CATEGORIES = ("quality", "toxic")
FOLDS = 4
THRESHOLD = 0.5
_BEGINNINGS = range(3, 9)
_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")


def terms(word: str) -> list[str]:
    """A word followed by a space, and its beginnings without one."""
    return [word + " ", *[word[:n] for n in _BEGINNINGS if n < len(word)]]


def _words(text: str | None) -> set[str]:
    return {_EDGES.sub("", w) if not w.isalpha() else w for w in set((text or "").lower().split())}


def _row(text: str | None, places: dict[str, int]) -> np.ndarray:
    """The number of distinct words, 255 at most, for each term that ``places`` numbers."""
    words = _words(text)
    found = [places[w + " "] for w in words if w + " " in places]
    for n in _BEGINNINGS:
        found += [places[w[:n]] for w in words if len(w) > n and w[:n] in places]
    return np.minimum(np.bincount(np.array(found, int), minlength=len(places)), 255).astype(np.uint8)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights and, last, the intercept of a ridge logistic regression, by Newton steps."""
    x = np.column_stack((x, np.ones(len(x), x.dtype)))
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights.astype(x.dtype), -30, 30)))
        gradient = x.T @ (p - y).astype(x.dtype) + penalty * weights
        step = np.linalg.solve((x.T * (p * (1 - p)).astype(x.dtype)) @ x + np.diag(penalty), gradient)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _probability(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1].astype(x.dtype) + weights[-1], -30, 30)))


class Chain:
    """Linear models of several categories, each fed with the probabilities before it."""

    def __init__(self, categories: Sequence[str], vocabulary: Sequence[str], counts: np.ndarray, y: np.ndarray):
        """counts: for each row the words of each term; y: its categories, 0 or 1."""
        self.categories, self.places = list(categories), {t: i for i, t in enumerate(vocabulary)}
        self.weights: list[np.ndarray] = []
        x, fold = np.log1p(counts, dtype=np.float32), np.arange(len(counts)) % FOLDS
        for known in y.T if len(x) else ():
            self.weights.append(fit_logistic(x, known))
            unseen = np.zeros(len(x))
            for k in range(min(FOLDS, len(x)) if len(x) > 1 else 0):
                unseen[fold == k] = _probability(fit_logistic(x[fold != k], known[fold != k]), x[fold == k])
            x = np.column_stack((x, unseen.astype(x.dtype)))

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """A probability for each text and category; 0 for a text without words, and if there
        was nothing to learn from."""
        x = np.log1p(np.array([_row(t, self.places) for t in texts], np.float32)).reshape(len(texts), len(self.places))
        if not self.weights:
            return np.zeros((len(texts), len(self.categories)))
        for weights in self.weights:
            x = np.column_stack((x, _probability(weights, x)))
        blank = np.array([not (t or "").strip() for t in texts], bool)
        return np.where(blank[:, None], 0, x[:, len(self.places):])


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES,
              train_rows: int = TRAIN_ROWS) -> Chain:
    """Fit the chain on ``docs`` (doc_id, text) that ``labels`` (doc_id and a 0/1 column for
    each category) covers in full; on ``train_rows`` of them if there are more. Where several
    labels of a document disagree, 1 counts."""
    chosen = (labels.select("doc_id", *categories).dropna().groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    kinds = [F.col(c).cast("int").alias(c) for c in categories]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, Counter] = {}
        for batch in batches:
            for text, *known in zip(batch["text"], *[batch[c] for c in categories]):
                sums.setdefault(tuple(known), Counter()).update(set(chain.from_iterable(map(terms, _words(text)))))
        for known, found in ((k, f) for k, f in sums.items() if f):
            yield pd.DataFrame({"term": list(found), "n": list(found.values())}).assign(**dict(zip(categories, known)))

    columns = ", ".join(f"`{c}` int" for c in categories)
    counts = stored(sample.select("text", *kinds).mapInPandas(count, f"term string, n bigint, {columns}")
                    .groupBy("term").agg(F.sum("n").alias("n"), *[F.sum(F.col(c) * F.col("n")).alias(c) for c in categories])
                    .where("n >= 3"), "toxicity-terms")
    totals = sample.agg(F.count("*").alias("n"), *[F.sum(F.col(c).cast("int")).alias(c) for c in categories]).first()
    vocabulary = sorted({row["term"] for c in categories for row in counts.orderBy(
        F.desc(_association(F.col("n"), F.col(c), totals["n"], totals[c] or 0)), "term").limit(TERMS).collect()})
    places = {t: i for i, t in enumerate(vocabulary)}

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", *categories]].assign(counts=[_row(t, places).tobytes() for t in batch["text"]])

    rows = (sample.select("doc_id", "text", *kinds).mapInPandas(describe, f"doc_id bigint, {columns}, counts binary")
            .orderBy("doc_id").collect())
    counted = np.frombuffer(b"".join(r["counts"] for r in rows), np.uint8).reshape(len(rows), len(vocabulary))
    return Chain(categories, vocabulary, counted, np.array([[r[c] for c in categories] for r in rows], float).reshape(len(rows), len(categories)))


def _association(n: Column, positive: Column, rows: int, positives: int) -> Column:
    """Chi-square of a term against a category."""
    expected = n * (positives / max(rows, 1))
    spread = expected * (1 - positives / max(rows, 1)) * (1 - n / max(rows, 1)) + 1e-9
    return (positive - expected) * (positive - expected) / spread


def probabilities(model: Chain, text: Column) -> Column:
    """A struct with the probability of each category, 0 for null and blank texts."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in model.categories))
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            parts = [shared.value.predict(batch[i:i + 1000].tolist()) for i in range(0, len(batch), 1000)]
            yield pd.DataFrame(np.concatenate(parts) if parts else None, columns=shared.value.categories, dtype=float)
    return of(text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose last category reaches the threshold, columns unchanged."""
    model = fit_chain(docs, labels)
    return docs.where(probabilities(model, F.col("text"))[model.categories[-1]] < THRESHOLD)


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, toxic and the probability of each category for every row of the documents
    table, by a chain fitted on rows of the labels table."""
    docs = read_documents(spark, root)
    model = fit_chain(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = docs.select("doc_id", probabilities(model, F.col("text")).alias("p"))
    return scored.select("doc_id", (F.col(f"p.{model.categories[-1]}") >= THRESHOLD).alias("toxic"),
                         *[F.col(f"p.{c}").alias(f"{c}_probability") for c in model.categories])
