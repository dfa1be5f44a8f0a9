"""Rule tables read from the data folder and turned into expressions.

The tables are small and fixed by design (tens of rows); they are collected with a
hard size check and compiled into ``when`` chains that run inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from threadlens.operators.sizing import collect_bounded
from threadlens.sources.tables import read_table

MAX_RULE_ROWS = 10_000

# Days after the finale that each crawl label stands for.
LABEL_DAYS = {"day1": 1, "day3": 3, "week1": 7}
# Sentiment labels, in the order they are searched for in raw annotation text.
SENTIMENT_LABELS = ("positive", "negative", "mixed")
# Ordinal code of each sentiment label.
SENTIMENT_CODES = {"positive": 1, "mixed": 0, "negative": -1}
OTHER_GROUP = "other"
OTHER_CODE = 8
UNKNOWN_SENTIMENT = "unknown"


@dataclass(frozen=True)
class RuleSet:
    substring_terms: tuple[tuple[str, int, str], ...]
    exact_terms: dict[str, tuple[str, int]]
    group_codes: dict[str, int]
    taxonomy: tuple[tuple[str, tuple[str, ...]], ...]
    intensity_pairs: dict[tuple[str, str], float]
    intensity_by_sentiment: dict[str, float]
    intensity_default: float | None


def load_rules(spark: SparkSession, root: str) -> RuleSet:
    terms = collect_bounded(read_table(spark, root, "emotion_terms"), MAX_RULE_ROWS, "emotion_terms")
    keywords = collect_bounded(read_table(spark, root, "theme_keywords")
                               .orderBy("tag_order", "keyword"), MAX_RULE_ROWS, "theme_keywords")
    intensity = collect_bounded(read_table(spark, root, "intensity_rules"), MAX_RULE_ROWS, "intensity_rules")
    substring = tuple((r.term, int(r.group_code), r.emotion_group)
                      for r in terms if r.match_kind == "substring")
    exact = {r.term: (r.emotion_group, int(r.group_code)) for r in terms if r.match_kind == "exact"}
    codes = {r.emotion_group: int(r.group_code) for r in terms}
    tags: dict[str, tuple[int, list[str]]] = {}
    for r in keywords:
        tags.setdefault(r.tag, (int(r.tag_order), []))[1].append(r.keyword)
    taxonomy = tuple((tag, tuple(kws)) for tag, (_, kws) in sorted(tags.items(), key=lambda t: t[1][0]))
    pairs, by_sentiment, default = {}, {}, None
    for r in intensity:
        if r.sentiment is not None and r.emotion_group is not None:
            pairs.setdefault((r.sentiment, r.emotion_group), float(r.intensity))
        elif r.sentiment is not None:
            by_sentiment.setdefault(r.sentiment, float(r.intensity))
        elif r.emotion_group is None and default is None:
            default = float(r.intensity)
    return RuleSet(substring, exact, codes, taxonomy, pairs, by_sentiment, default)


def tag_names(rules: RuleSet) -> list[str]:
    return [f"theme_{tag}" for tag, _ in rules.taxonomy]


def lookup_intensity(rules: RuleSet, sentiment: str, group: str) -> F.Column:
    """Rule intensity for (sentiment, group): the exact pair, else the sentiment's
    fallback, else the last fallback; matching is exact and case-sensitive."""
    s, g = F.col(sentiment), F.col(group)
    expr = None
    for (sv, gv), val in rules.intensity_pairs.items():
        cond = (s == F.lit(sv)) & (g == F.lit(gv))
        expr = F.when(cond, F.lit(val)) if expr is None else expr.when(cond, F.lit(val))
    for sv, val in rules.intensity_by_sentiment.items():
        cond = s == F.lit(sv)
        expr = F.when(cond, F.lit(val)) if expr is None else expr.when(cond, F.lit(val))
    fallback = F.lit(rules.intensity_default).cast("double")
    return fallback if expr is None else expr.otherwise(fallback).cast("double")
