"""CSV export round trips, including awkward text (invented for the test)."""

import os

import pytest

from threadlens.plans.exports import export_roundtrip

ROWS = [
    (1, None, "", " lead", "trail ", 'q"uote', "a,b", "multi\nline", "\tTab", 1.5),
    (2, "plain", "x", "é ü 中文 🎉", "", "null", "NULL", "\r\nwin", "  ", None),
]
DDL = "id bigint, a string, b string, c string, d string, e string, f string, g string, h string, v double"


def test_round_trip_keeps_nulls_empty_text_and_spaces(spark, tmp_root):
    df = spark.createDataFrame(ROWS, DDL).repartition(2)
    back = export_roundtrip(df, os.path.join(tmp_root, "out"))
    assert sorted(back.collect()) == sorted(df.collect())
