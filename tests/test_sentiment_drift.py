"""Sentiment drift between crawl labels against a pandas version over the kept rows."""

import math
import os
from statistics import NormalDist

import numpy as np
import pytest

from threadlens.plans import explore as X

DAYS = {"day1": 1, "day3": 3, "week1": 7}


def rint(x, d=4):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(np.rint(x * 10 ** d) / 10 ** d)


def brute_force(kept):
    kept = kept[kept["label"].isin(list(DAYS))]
    out = []
    for board, rows in kept.groupby("board", dropna=False):
        per = []
        for label, g in rows.groupby("label"):
            s = g["sentiment_clean"]
            per.append((DAYS[label], label, len(g), int((s == "positive").sum()), int((s == "negative").sum()),
                        g["engagement_score_v2"].mean()))
        per.sort()
        for a, b in zip(per, per[1:]):
            p1, p2 = a[3] / a[2], b[3] / b[2]
            pooled = (a[3] + b[3]) / (a[2] + b[2])
            se = math.sqrt(pooled * (1 - pooled) * (1 / a[2] + 1 / b[2]))
            z = (p2 - p1) / se if se > 0 else None
            out.append({
                "board": None if isinstance(board, float) else board, "from_label": a[1], "to_label": b[1],
                "n_from": a[2], "n_to": b[2], "share_positive_from": rint(p1), "share_positive_to": rint(p2),
                "delta_positive": rint(p2 - p1), "delta_negative": rint(b[4] / b[2] - a[4] / a[2]),
                "delta_engagement": rint(b[5] - a[5]) if not (math.isnan(a[5]) or math.isnan(b[5])) else None,
                "z": rint(z), "p": None if z is None else 2 * (1 - NormalDist().cdf(abs(z)))})
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sentiment_drift_matches_pandas(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r["board"], r["from_label"]): r.asDict() for r in X.sentiment_drift(spark, root).collect()}
    kept = X.kept_with_board(spark, root).toPandas()
    want = {(r["board"], r["from_label"]): r for r in brute_force(kept)}
    assert set(got) == set(want) and want
    for key, w in want.items():
        g = got[key]
        for col, v in w.items():
            if isinstance(v, float):
                # values rounded to 4 decimals may land one unit apart at a tie, as the two
                # sides sum in different orders
                tol = 1e-9 if col == "p" else 1.0001e-4
                assert g[col] is not None and math.isclose(g[col], v, rel_tol=1e-6, abs_tol=tol), (key, col, g[col], v)
            else:
                assert g[col] == v, (key, col, g[col], v)
