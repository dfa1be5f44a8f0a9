"""Five hand-made crawl records (invented for the test) through dedup, enrichment and cleaning."""

import json
import os

import pytest

from helpers import write_tables
from threadlens.plans import clean as CL
from threadlens.plans import prepare as P
from threadlens.sources.schemas import DISCUSSIONS

SNAPSHOT_DDL = ("snapshot_id bigint, label string, file_name string, crawled_at timestamp, crawl_date string, "
                "total_sources int, model string, positive_count int, mixed_count int")


def record(sid, pos, url, published, ts, sentiment=None, theory=None, themes=None, analysis=True):
    ana = None
    if analysis:
        ana = (sentiment, json.dumps(theory) if theory is not None else None,
               json.dumps(themes) if themes is not None else None, "annotator-test")
    return (sid, pos, url, "board", f"title {url}", "two words", published, ts, 1, 0, ana)


@pytest.fixture(scope="module")
def edge_root(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edge"))
    t0, t2 = "2026-01-01T23:00:00+00:00", "2026-01-02T01:00:00+00:00"
    rows = [
        record(1, 0, "a", t0, "2026-01-02T01:30:00+00:00", (("positive", 9.0, None)),
               [{"has_theory": True, "plausibility": 7}, {"has_theory": True, "plausibility": 8},
                {"has_theory": False, "plausibility": 2}], ["Character Arc", " Soundtrack "]),
        record(1, 1, "b", t2, t2, (None, None, '{"sentiment": "negative", "intensity": 4, "key_emotion": "Anger"}')),
        record(2, 0, "a", t2, t2, ("negative", 1.0, None)),
        record(2, 1, "c", t2, t2, (None, None, '{"sentiment": "mixed", "note": "not positive", "key_emotion": "disinterest"}'),
               {"fan_theories": [{"has_theory": True, "plausibility": 6}]},
               ["nostalgia", "plot twist", "fan theory", "relationships", "music", "pacing"]),
        (3, 0, "d", "board", "title d", None, "not a date", "not a date", 1, 0,
         (None, json.dumps([{"has_theory": True}, "junk"]), json.dumps("music"), None)),
    ]
    snaps = [(1, "day1", "f1", None, None, None, None, None, None), (2, "day3", "f2", None, None, None, None, None, None),
             (3, "week1", "f3", None, None, None, None, None, None)]
    write_tables(spark, root, {"crawl_snapshots": (snaps, SNAPSHOT_DDL)})
    spark.createDataFrame(rows, DISCUSSIONS).coalesce(1).write.parquet(os.path.join(root, "discussions.parquet"))
    for name in ["emotion_terms", "theme_keywords", "intensity_rules", "test_specs"]:
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def test_duplicates(spark, edge_root):
    stats = P.duplicate_stats(spark, edge_root).first()
    assert (stats.total, stats.duplicates, stats.duplicate_pct) == (5, 1, 20.0)
    dup = sorted((r.snapshot_id, r.pos) for r in P.duplicate_rows(spark, edge_root).collect())
    assert dup == [(1, 0), (2, 0)]


def test_enriched_and_cleaned_values(spark, edge_root):
    rows = {r.discussion_id: r for r in CL.cleaned_table(spark, edge_root).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert [rows[i].url for i in (1, 2, 3, 4)] == ["a", "b", "c", "d"]
    r1, r2, r3, r4 = rows[1], rows[2], rows[3], rows[4]
    assert (r1.sentiment_clean, r1.emotion_group, r1.intensity_clean, r1.num_theories) == ("positive", "other", 9.0, 2)
    assert (r1.avg_theory_plausibility, r1.max_theory_plausibility) == (7.5, 8.0)
    assert (r1.num_themes, r1.num_canonical_themes, r1.theme_character_development, r1.theme_music) == (2, 2, 1, 1)
    assert (r1.engagement_score, r1.engagement_score_v2) == (5.5, 5.5)
    assert (r1.published_hour, r1.published_dayofweek, r1.crawl_lag_hours, r1.days_since_first_post) == (23, 3, 2.5, 0)
    assert (r2.sentiment_clean, r2.emotion_group, r2.emotion_group_v2, r2.intensity_clean) == ("negative", "other", "frustration", None)
    assert (r2.intensity_imputed, r2.engagement_score, r2.engagement_score_v2) == (6.0, 0.0, 3.0)
    assert (r2.days_since_first_post, r2.avg_plausibility_imputed) == (0, 0.0)
    assert (r3.sentiment_clean, r3.emotion_group, r3.key_emotion_raw) == ("positive", "curiosity", "disinterest")
    assert (r3.num_theories, r3.num_themes, r3.num_canonical_themes, r3.theme_theories) == (0, 6, 5, 1)
    assert (r3.intensity_imputed, r3.engagement_score, r3.engagement_score_v2) == (5.0, 1.0, 3.5)
    assert (r4.sentiment_clean, r4.sentiment_encoded, r4.emotion_group) == ("unknown", None, "other")
    assert (r4.num_theories, r4.avg_theory_plausibility, r4.avg_plausibility_imputed, r4.plausibility_was_imputed) == (1, None, 7.0, 1)
    assert (r4.num_themes, r4.intensity_imputed, r4.engagement_score, r4.engagement_score_v2) == (0, 5.0, 0.3, 2.8)
    assert (r4.published_hour, r4.days_since_first_post, r4.crawl_lag_hours) == (None, None, None)
    weekend = {r.discussion_id: r.is_weekend for r in CL.sentiment_indicators_view(spark, edge_root).collect()}
    assert weekend[4] == 0


def test_timestamp_forms(spark):
    from pyspark.sql import functions as F
    from threadlens.functions.text import parse_iso_utc
    cases = {
        "2026-02-13T16:44:48Z": "2026-02-13 16:44:48", "2026-02-10 12:54:48": "2026-02-10 12:54:48",
        "2026-02-11T19:06:35.505782+00:00": "2026-02-11 19:06:35.505782",
        "2026-02-14T16:21:43-05:00": "2026-02-14 21:21:43", " 2026-02-14 ": "2026-02-14 00:00:00",
        "\t2026-02-14T01:02:03Z\t": "2026-02-14 01:02:03",
        "1770382738": None, "05/02/2026 20:05": None, "2026-02-30T10:00:00Z": None, "not a date": None, "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", F.date_format(parse_iso_utc("s"), "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
                                         .alias("t")).collect()}
    for text, want in cases.items():
        if want is None:
            assert got[text] is None, text
        else:
            assert got[text] is not None and got[text].startswith(want), (text, got[text])


def optimized_plan(spark, df):
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        return df._jdf.queryExecution().optimizedPlan().toString().lower()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)


def test_annotations_are_parsed_once(spark, edge_root):
    deduped = P.deduped_table(spark, edge_root)
    derived = P.derive(deduped, P.R.load_rules(spark, edge_root)).select(*P.ENRICHED_COLUMNS)
    assert optimized_plan(spark, derived).replace("_", "").count("parsejson") == 2, "theories once and themes once"


def test_times_are_read_without_pattern_rewrites(spark, edge_root):
    assert "regexp_" not in optimized_plan(spark, P.with_timestamps(P.deduped_table(spark, edge_root)))
