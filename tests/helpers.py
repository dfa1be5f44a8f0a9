import math
import os

import duckdb

TABLES = ["discussions", "crawl_snapshots", "emotion_terms", "theme_keywords", "intensity_rules", "test_specs"]


def duckdb_rows(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def write_tables(spark, root, tables):
    """Write {name: (rows, ddl)} as Parquet tables under root."""
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
