"""Whitening embeddings: principal components scaled to unit variance.

The eigendecomposition grows by rank-one updates. Each task centres its vectors, condenses
them to as many rows as there are dimensions (a triangular factor, which has the same
covariance) and adds these one by one: the new eigenvalues solve a secular equation, and
directions that an update doesn't touch are deflated. The spectra of the tasks are combined
by the same updates, a few at a time. Rounding adds up on the way, so a last pass over all
vectors measures their covariance within the basis found (Rayleigh-Ritz) and turns the basis
to its eigenvectors, which are then exact to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.session import stored

#: Components returned for each vector.
COMPONENTS = 16
#: Entries are counted in steps of 1 / STEPS, from OFFSET; entries beyond LARGEST steps count as that.
STEPS, OFFSET, LARGEST = 64, 1_000_000, 1 << 40
#: Matrices of tasks that are combined in one task.
_COMBINED = 8
_EPS = np.finfo(float).eps


def _secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of diag(d) + z z', for ascending distinct d and z without zeros, and
    the differences d[j] - eigenvalue[i] at [i, j].

    There is one root above each d. It is sought as its distance from the closer pole, by
    Newton's method between bounds, so small distances keep all their digits.
    """
    above = np.append(d[1:], d[-1] + z @ z)
    half = (above - d) / 2
    squares = z * z
    middle = 1 + (squares / (d - (d + half)[:, None])).sum(1)
    upper = (middle < 0) & (np.arange(len(d)) < len(d) - 1)
    near = np.arange(len(d)) + upper
    gaps = d - d[near][:, None]
    low, high = np.where(upper, -half, 0.0), np.where(upper, 0.0, np.where(np.arange(len(d)) < len(d) - 1, half, 2 * half))
    at = (low + high) / 2
    rows, own = np.arange(len(d)), squares[near]
    for step in range(200):  # few are needed
        away = gaps - at[:, None]
        away[rows, near] = np.inf
        terms = squares / away
        rest = 1 + terms.sum(1)
        value = at * rest - own  # has the sign of the secular function, times that of ``at``
        if (np.abs(value) <= len(d) * _EPS * (np.abs(at) * (1 + np.abs(terms).sum(1)) + own)).all():
            break  # the rest is rounding
        rising = value * np.sign(at) > 0
        high, low = np.where(rising, at, high), np.where(rising, low, at)
        with np.errstate(divide="ignore", invalid="ignore"):
            new = at - value / (rest + at * (terms / away).sum(1))
        at = np.where((new >= low) & (new <= high) & (new != 0) & ((step < 16) | step % 2), new, (low + high) / 2)
    return d[near] + at, gaps - at[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of A + row row', from ascending eigenvalues and eigenvectors (columns) of A."""
    z = vectors.T @ row
    length = np.linalg.norm(z)
    least = 8 * _EPS * max(values[-1], length * length)
    if not length:
        return values, vectors
    vectors = vectors.copy()
    ends = np.append(np.flatnonzero(np.diff(values) > least) + 1, len(values))
    for first, end in zip(np.append(0, ends[:-1]), ends):
        if end - first > 1 and (norm := np.linalg.norm(z[first:end])):
            # equal eigenvalues: turn their eigenvectors so that the update touches only one
            mirror = z[first:end].copy()
            mirror[-1] += np.copysign(norm, mirror[-1])
            part = vectors[:, first:end]
            part -= np.outer(part @ mirror, mirror * (2 / (mirror @ mirror)))
            z[end - 1] = -np.copysign(norm, z[end - 1])
            z[first:end - 1] = 0
    touched = np.flatnonzero(np.abs(z) * length > least)
    if not len(touched):
        return values, vectors
    d, z = values[touched], z[touched]
    roots, away = _secular_roots(d, z)
    # the update that has exactly these roots: its eigenvectors are orthogonal
    before = np.arange(len(d))[:, None] < np.arange(len(d))
    poles = np.where(before, d[:, None], np.append(d[1:], 0)[:, None]) - d
    poles[-1] = -1
    exact = np.copysign(np.sqrt(np.abs(np.prod(away / poles, 0))), z)
    turned = (exact / away).T
    values = values.copy()
    values[touched] = roots
    vectors[:, touched] = vectors[:, touched] @ (turned / np.linalg.norm(turned, axis=0))
    order = np.argsort(values)
    return values[order], vectors[:, order]


def _add_rows(spectrum: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A spectrum (eigenvalues, then a matrix of eigenvectors) updated by each row."""
    values, vectors = spectrum[0], spectrum[1:]
    for row in rows:
        values, vectors = rank_one_update(values, vectors, row)
    return np.vstack((values, vectors))


def _combine_spectra(spectra: list[np.ndarray]) -> np.ndarray:
    total = spectra[0]
    for other in spectra[1:]:
        total = _add_rows(total, (other[1:] * np.sqrt(np.maximum(other[0], 0))).T)
    return total


def _reduced(vectors: DataFrame, summarise: Callable[[Iterator[np.ndarray]], np.ndarray],
             combine: Callable[[list[np.ndarray]], np.ndarray] = sum) -> np.ndarray:
    """One matrix from all rows of ``vectors`` (x): each task makes its own by ``summarise``,
    and tasks combine a few at a time until one is left."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = summarise(np.stack(b["x"].to_numpy()) for b in batches if len(b))
        if made is not None:
            yield pd.DataFrame({"body": [made.tobytes()], "kind": made.dtype.str, "wide": made.shape[-1]})

    def merge(found: pd.DataFrame) -> pd.DataFrame:
        whole = combine([np.frombuffer(b, k).reshape(-1, w) for b, k, w in zip(found["body"], found["kind"], found["wide"])])
        return found[["part", "kind", "wide"]].head(1).assign(part=found["part"].min() // _COMBINED, body=whole.tobytes())

    schema = "body binary, kind string, wide int"
    parts = stored(vectors.select("x").mapInPandas(each, schema).withColumn("part", F.spark_partition_id().cast("long")), "task-matrices")
    while (parts.agg(F.max("part")).first()[0] or 0) > 0:
        parts = stored(parts.groupBy(F.floor(F.col("part") / _COMBINED)).applyInPandas(merge, f"{schema}, part bigint"), "task-matrices")
    row = parts.first()
    return np.frombuffer(row["body"], row["kind"]).reshape(-1, row["wide"])


def _total(make: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[np.ndarray]], np.ndarray | None]:
    """The sum of ``make`` over a task's batches."""
    def summarise(batches: Iterator[np.ndarray]) -> np.ndarray | None:
        total = None
        for x in batches:
            total = make(x) if total is None else total + make(x)
        return total
    return summarise


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n. The difference is taken in whole numbers, so no digit is lost."""
    middle = sums // n
    return (x - middle) - (sums - middle * n) / n


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact squared lengths of n * x - sums; None beyond 64 bits."""
    away = np.abs(x - sums / n).max(initial=0) * n + 1
    if away * away * x.shape[1] < 2.0**62:
        d = (x - sums // n) * n - sums % n
        return (d * d).sum(1).tolist()
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    return [e if e < 1 << 63 else None for e in exact]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of each row of ``embeddings`` (vec_id, embedding).

    Rows whose vector is null or holds a null or non-finite entry are left out, and so are
    vectors of another length than most. Every distinct vector counts once in the mean and
    the covariance. Returns for each row and component: vec_id, component (from 1, by
    falling variance), n (distinct vectors), deviation (exact squared distance from the
    mean, times n squared; null beyond 64 bits), whitened, explained (share of the variance)
    and identity_error (largest error of the whitened covariance). Directions without
    variance have no component, so one distinct vector alone gives no rows. Other columns
    are not read.
    """
    spark = embeddings.sparkSession
    steps = F.transform("embedding", lambda c: F.least(F.greatest(
        F.floor(F.least(F.greatest(c.cast("double") * STEPS, F.lit(-2.0**60)), F.lit(2.0**60))), F.lit(-LARGEST)), F.lit(LARGEST)) + OFFSET)
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    usable = stored(embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", steps.alias("x")), "stepped-vectors")
    lengths = usable.where("size(x) > 0").groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    kind = embeddings.schema["vec_id"].dataType
    schema = "vec_id string, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    nothing = spark.createDataFrame([], schema).withColumn("vec_id", F.col("vec_id").cast(kind))
    if lengths is None:
        return nothing
    dims = lengths["dims"]
    rows = usable.where(F.size("x") == dims)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = _reduced(fit, _total(lambda x: x.sum(0)[None]))[0]

    def spectrum(batches: Iterator[np.ndarray]) -> np.ndarray | None:
        factor = None
        for x in batches:
            block = _centred(x, n, sums)
            factor = np.linalg.qr(block if factor is None else np.vstack((factor, block)), mode="r")
        return None if factor is None else _add_rows(np.vstack((np.zeros(dims), np.eye(dims))), factor)

    basis = np.linalg.qr(_reduced(fit, spectrum, _combine_spectra)[1:])[0]

    def within(directions: np.ndarray) -> np.ndarray:
        """The covariance of the vectors in these directions, measured over all of them."""
        def products(x: np.ndarray) -> np.ndarray:
            seen = _centred(x, n, sums) @ directions
            return seen.T @ seen
        return _reduced(fit, _total(products)) / n

    values, turn = np.linalg.eigh(within(basis))
    values, turn = values[::-1], turn[:, ::-1]
    found = int((values[:components] > values[0] * dims * _EPS * 8).sum()) if values[0] > 0 else 0
    if not found:
        return nothing
    scaled = basis @ turn[:, :found] / np.sqrt(values[:found])
    error = float(np.abs(within(scaled) - np.eye(found)).max())
    explained = values[:found] / values.sum()

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"].to_numpy())
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(found).array, "component": np.tile(np.arange(1, found + 1), len(batch)), "n": n,
                "deviation": pd.array(_deviations(x, n, sums), "Int64").repeat(found),
                "whitened": (_centred(x, n, sums) @ scaled).ravel(), "explained": np.tile(explained, len(batch)), "identity_error": error})

    # as text, large ids keep all digits beside nulls
    return (rows.select(F.col("vec_id").cast("string"), "x").mapInPandas(project, schema)
            .withColumn("vec_id", F.col("vec_id").cast(kind)))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector of the embeddings table in its first whitened components."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
