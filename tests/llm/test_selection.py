"""Whitening, resampling and quality rules against brute force on small rows."""

import hashlib
import math
import re
import zlib
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadlens.llm.line_rules import clean_lines, judge_documents
from threadlens.llm.resampling import rank_first, resample
from threadlens.llm.whitening import rank_one_update, whiten

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


# --- whitening

@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(40, 7)) * np.arange(7),  # one direction without variance
    np.vstack([np.eye(5)] * 3),                                   # equal eigenvalues throughout
    np.round(np.random.default_rng(2).normal(size=(90, 12))),
    np.exp(np.random.default_rng(3).normal(size=(60, 9)) * 8),    # eigenvalues of very different size
    np.zeros((3, 4)),
])
def test_rank_one_updates_give_the_spectrum_of_the_sum(rows):
    values, vectors = np.zeros(rows.shape[1]), np.eye(rows.shape[1])
    for row in rows:
        values, vectors = rank_one_update(values, vectors, row)
    wanted = rows.T @ rows
    scale = max(np.abs(wanted).max(), 1)
    assert np.abs(vectors * values @ vectors.T - wanted).max() < 1e-12 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert (np.diff(values) >= 0).all()


def embeddings_with_odd_rows():
    rng = np.random.default_rng(4)
    rows = [(i, [float(v) for v in rng.normal(size=5) * [3, 2, 1, .5, .2]]) for i in range(300)]
    rows += [((1 << 62) + 2 * i + 1, rows[0][1]) for i in range(400)] + [(None, rows[1][1])]
    return rows, [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0]), (2002, [float("nan")] * 5),
                  (2003, [float("inf"), 1.0, 1.0, 1.0, 1.0]), (2004, [1.0, 2.0]), (2005, [])]


def test_whitening_matches_a_dense_decomposition(spark):
    good, odd = embeddings_with_odd_rows()
    df = spark.createDataFrame([(*r, "x", 1) for r in good + odd], "vec_id long, embedding array<double>, x string, part int").repartition(7)
    whitened = whiten(df, components=3)
    x = np.floor(np.array([e for _, e in good]) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    away = fit - sums / n
    values, vectors = np.linalg.eigh(away.T @ away / n)
    ids = np.array([-1 if i is None else i for i, _ in good])
    out = whitened.withColumn("vec_id", F.coalesce("vec_id", F.lit(-1))).toPandas()
    assert set(out["vec_id"]) == set(ids.tolist())
    assert len(out) == 3 * len(good) and set(out["n"]) == {n}
    for c in (1, 2, 3):
        mine = out[out["component"] == c].sort_values("vec_id")
        wanted = (x - sums / n) @ vectors[:, -c] / np.sqrt(values[-c])
        got, wanted = mine["whitened"].to_numpy(), wanted[np.argsort(ids)]
        assert np.abs(got * np.sign(got[5] * wanted[5]) - wanted).max() < 1e-9
        assert mine["explained"].iloc[0] == pytest.approx(values[-c] / values.sum(), rel=1e-12)
        assert mine["deviation"].tolist() == ((n * x - sums) ** 2).sum(1)[np.argsort(ids)].tolist()
    assert out["identity_error"].max() < 1e-9


def test_whitening_without_variance_or_rows_is_empty(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, []), (2, [])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0


def test_huge_entries_give_a_result(spark):
    rows = [(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (3, [5.0, 2.0])]
    out = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert set(out["vec_id"]) == {1, 2, 3} and np.isfinite(out["whitened"]).all() and out["deviation"].isna().any()


# --- resampling

def grams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_resampling_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vocabulary = ["The", "cat", "straße", "don't", "猫", "x1", "ÉTÉ", "a" * 70, "run-of", "end."]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 60))) for _ in range(300)]
    rows = [(i, t, "s", 0) for i, t in enumerate(texts)] + [(7, texts[7], None, 1)] * 200 + [
        (None, texts[8] + " cat" * 30, "s", 2), (900, None, None, None), ((1 << 62) + 1, "", "s", 3), (902, "cat\0Cat " * 5000, "s", 4)]
    target = [("The cat runs. The cat ends.",), (None,), ("猫 猫 straße",)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string, row int").repartition(6)
    got = Counter(map(tuple, resample(docs, spark.createDataFrame(target, "text string"), percent=20).collect()))

    bucket = lambda g: zlib.crc32(g.encode()) % 10000
    counted = [(r[0], *grams(r[1])) for r in rows]
    ours, theirs = Counter(bucket(g) for *_, gs in counted for g in gs), Counter(bucket(g) for (t,) in target for g in grams(t)[1])
    size, wanted_size = ours.total() + 10000, theirs.total() + 10000
    gain = {b: math.floor(1000 * math.log((theirs[b] + 1) * size / ((ours[b] + 1) * wanted_size))) for b in ours}
    scored = []
    for doc_id, n, found in counted:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(g)] for g in found)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    usable = sorted((s for s in scored if s[4] >= 20), key=lambda s: (-s[3], s[0] is None, s[0]))
    drawn = len(usable) * 20 // 100
    wanted = Counter((*s[:4], i + 1 if i < drawn else None) for i, s in enumerate(usable))
    wanted += Counter((*s[:4], None) for s in scored if s[4] < 20)
    assert got == wanted


def test_resampling_of_no_documents_is_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    assert resample(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), none).collect()[0]["rank"] is None


@pytest.mark.parametrize("most", [0, 1, 700, 5000])
def test_ranks_are_exact_with_many_ties(spark, most):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") * 37 % 100).alias("v"))
    ranked = rank_first(rows, F.struct("v", "id"), most).collect()
    wanted = sorted((r["v"], r["id"]) for r in ranked)
    got = sorted((r["rank"], r["v"], r["id"]) for r in ranked if r["rank"] is not None)
    assert len(ranked) == 5000 and got == [(i + 1, *w) for i, w in enumerate(wanted[:most])]


# --- quality rules

SENTENCE = "The old mill stands by the river, and few people know who built it."


def prose(n):
    return "\n".join(f"On day {i} boat{i} left port{i} with crate{i}, sails{i} and {i * 3} men." for i in range(n))


@pytest.mark.parametrize("line, kept", [
    (SENTENCE, True), ("“Is it so?” she asked", True), ("他们来了。", True), ("", True), ("Les.", True),
    ("a heading without an end", False), ("Home | About us | News | Contact.", False), ("yes no up down", False),
    ("All rights reserved. Example Press.", False), ("This page uses cookies.", False),
    ("the### mill*** stands&&& by%%% the$$$ river.", False), ("Costs rose 5% and then fell.", True),
    ("Write to anna@example.org or 10.0.0.1. Thanks, 10.0.0.1", True),
])
def test_lines_pass_or_fail(spark, line, kept):
    row = clean_lines(spark.createDataFrame([(f"{SENTENCE}\n{line}", "mine", "old")], "text string, source string, kept string")).first()
    assert row["text"] == (f"{SENTENCE}\n{line}" if kept else SENTENCE) and row["source"] == "mine"


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_measures_match_brute_force(spark):
    rng = np.random.default_rng(6)
    texts = [None, "", " \n\t ", "a", "a b", "a a a a", "a b a b a b", "a b c a b c", "x\n\nx\n x\nx", "é é 猫|*", prose(12), prose(5) + "\n" + prose(5)]
    texts += [" ".join(rng.choice(list("abcd"), rng.integers(3, 40))).replace("d a", "d\na") for _ in range(60)] + ["tick tock " * 20_000]
    docs = spark.createDataFrame([(i, t, False, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept boolean, n_words string")
    got = {r["doc_id"]: tuple(r)[1:7] for r in judge_documents(docs).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_documents_that_lose_most_of_their_text_are_rejected(spark):
    menu = "\n".join(f"Start{i} | News{i} | Forum{i} | Shop{i}" for i in range(80))
    rows = [(1, prose(12)), (2, prose(12) + "\nHome | News | Forum | Shop"), (3, prose(12) + "\n" + menu), (4, menu), (None, prose(12))]
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (False, True), 2: (False, True), 3: (False, False), 4: (False, False), None: (False, True)}
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
