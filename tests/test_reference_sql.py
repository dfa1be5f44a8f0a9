"""The first-job queries against their DuckDB reference statements."""

import os

import pytest

from helpers import canon, duckdb_rows
from threadlens.plans import explore as X
from threadlens.plans import prepare as P

CASES = [
    ("duplicate_stats", P.duplicate_stats, P.DUPLICATE_STATS_SQL),
    ("dedup_discussions", P.dedup_discussions, P.DEDUP_DISCUSSIONS_SQL),
    ("title_frequency", P.title_frequency, P.TITLE_FREQUENCY_SQL),
    ("sentiment_label", P.sentiment_label, P.SENTIMENT_LABEL_SQL),
    ("duplicate_rows", P.duplicate_rows, P.DUPLICATE_ROWS_SQL),
    ("ingest_snapshots", P.ingest, P.INGEST_SNAPSHOTS_SQL),
    ("null_profile", X.null_profile, P.NULL_PROFILE_SQL),
    ("column_profile", X.column_profile, P.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, query, sql):
    root = os.path.join(data_dir, folder)
    got = [tuple(r) for r in query(spark, root).collect()]
    want = duckdb_rows(root, sql)
    assert len(got) == len(want)
    assert canon(got) == canon(want)
