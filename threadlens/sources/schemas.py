"""Declared schemas of the input tables. Reading with a declared schema keeps a
schema change in the crawler from silently changing column types downstream."""

from pyspark.sql import types as T

SENTIMENT = T.StructType([
    T.StructField("sentiment", T.StringType()),
    T.StructField("intensity", T.DoubleType()),
    T.StructField("raw", T.StringType()),
])

ANALYSIS = T.StructType([
    T.StructField("sentiment", SENTIMENT),
    T.StructField("theory", T.StringType()),
    T.StructField("themes", T.StringType()),
    T.StructField("model", T.StringType()),
])

DISCUSSIONS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("board", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("upvotes", T.LongType()),
    T.StructField("comment_count", T.IntegerType()),
    T.StructField("analysis", ANALYSIS),
])

CRAWL_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
    T.StructField("crawl_date", T.StringType()),
    T.StructField("total_sources", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("positive_count", T.IntegerType()),
    T.StructField("mixed_count", T.IntegerType()),
])

EMOTION_TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("emotion_group", T.StringType()),
    T.StructField("group_code", T.IntegerType()),
    T.StructField("match_kind", T.StringType()),
])

THEME_KEYWORDS = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tag_order", T.IntegerType()),
])

INTENSITY_RULES = T.StructType([
    T.StructField("sentiment", T.StringType()),
    T.StructField("emotion_group", T.StringType()),
    T.StructField("intensity", T.DoubleType()),
])

TEST_SPECS = T.StructType([
    T.StructField("hypothesis_id", T.StringType()),
    T.StructField("test", T.StringType()),
    T.StructField("column_a", T.StringType()),
    T.StructField("column_b", T.StringType()),
    T.StructField("level_a", T.StringType()),
    T.StructField("level_b", T.StringType()),
    T.StructField("h0", T.StringType()),
    T.StructField("h1", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
])

BY_NAME = {
    "discussions": DISCUSSIONS,
    "crawl_snapshots": CRAWL_SNAPSHOTS,
    "emotion_terms": EMOTION_TERMS,
    "theme_keywords": THEME_KEYWORDS,
    "intensity_rules": INTENSITY_RULES,
    "test_specs": TEST_SPECS,
}

_SIMPLE = {"bigint": T.LongType(), "int": T.IntegerType(), "smallint": T.ShortType(), "tinyint": T.ByteType(),
           "string": T.StringType(), "double": T.DoubleType(), "float": T.FloatType(),
           "boolean": T.BooleanType(), "timestamp": T.TimestampType()}


def flat_schema(ddl: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."`` with simple type names; usable
    before any session exists."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE[type_name]))
    return T.StructType(fields)
