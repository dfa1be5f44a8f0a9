"""Enrichment columns against a row-by-row Python version over whole tables."""

import json
import math
import os
import re
from datetime import datetime, timezone

import numpy as np
import pytest

from threadlens.plans import prepare as P
from threadlens.plans import rules as R

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?$")


def rint2(x, d):
    return float(np.rint(x * 10 ** d) / 10 ** d)


def parse(text):
    if text is None:
        return None
    s = text.strip()
    if not ISO.match(s):
        return None
    try:
        dt = datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def theory(text):
    try:
        items = json.loads(text) if text is not None else None
    except ValueError:
        items = None
    if not isinstance(items, list):
        return 0, None, None
    flagged = [e for e in items if isinstance(e, dict) and bool(e.get("has_theory"))]
    scores = [float(e["plausibility"]) for e in flagged
              if isinstance(e.get("plausibility"), (int, float)) and not isinstance(e.get("plausibility"), bool)]
    if not scores:
        return len(flagged), None, None
    return len(flagged), rint2(sum(scores) / len(scores), 2), max(scores)


def themes(text, taxonomy):
    try:
        items = json.loads(text) if text is not None else None
    except ValueError:
        items = None
    if not isinstance(items, list):
        return 0, [0] * len(taxonomy)
    texts = [e.lower().strip() for e in items if isinstance(e, str)]
    return len(items), [int(any(k in t for t in texts for k in kws)) for _, kws in taxonomy]


def emotion(raw, rules):
    m = re.search(r'"key_emotion":\s*"([^"]*)"', raw) if raw is not None else None
    key = m.group(1).lower().strip() if m else None
    key = key or None
    group, code = "other", 8
    if key:
        for term, c, g in sorted(rules.substring_terms, key=lambda t: t[1]):
            if term in key:
                group, code = g, c
                break
    return key, group, code


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrichment_matches_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rules = R.load_rules(spark, root)
    rows = P.derived_table(spark, root).collect()
    first = min((parse(r.published) for r in rows if parse(r.published)), default=None)
    for r in rows:
        n, mean, top = theory(r.theory)
        assert (r.num_theories, r.avg_theory_plausibility, r.max_theory_plausibility) == (n, mean, top), r.theory
        count, flags = themes(r.themes, rules.taxonomy)
        assert r.num_themes == count and [r[f"theme_{t}"] for t, _ in rules.taxonomy] == flags, r.themes
        assert r.num_canonical_themes == sum(flags)
        key, group, code = emotion(r.raw, rules)
        assert (r.key_emotion_raw, r.emotion_group, r.emotion_encoded) == (key, group, code), r.raw
        sentiment = r.sentiment if r.sentiment is not None else next(
            (lab for lab in ("positive", "negative", "mixed") if r.raw is not None and lab in r.raw), "unknown")
        assert r.sentiment_clean == sentiment
        value = r.intensity if r.intensity is not None and not math.isnan(r.intensity) else None
        m = re.search(r'"intensity":\s*(\d+)', r.raw) if r.raw else None
        assert r.intensity_clean == value
        assert r.intensity_with_fallback == (value if value is not None else (float(int(m.group(1))) if m else None))
        words = len(r.summary.split()) if r.summary else 0
        assert r.summary_length == words
        eng = rint2(0.5 * (value or 0.0) + 0.3 * min(n, 5) + 0.2 * min(count, 5), 2)
        assert abs(r.engagement_score - eng) < 1e-12
        pub, crawl = parse(r.published), parse(r.timestamp)
        if pub is None:
            assert (r.published_hour, r.published_dayofweek, r.days_since_first_post) == (None, None, None)
        else:
            pub_utc = pub.astimezone(timezone.utc)
            assert (r.published_hour, r.published_dayofweek, r.published_month) == (pub_utc.hour, pub_utc.weekday(), pub_utc.month)
            assert r.days_since_first_post == math.floor((pub - first).total_seconds() / 86400)
            if crawl is not None:
                assert r.crawl_lag_hours == rint2((crawl - pub).total_seconds() / 3600, 1)
