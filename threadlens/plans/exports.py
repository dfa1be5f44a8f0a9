"""CSV exports of result tables, read back with declared schemas and checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.plans import prepare as P
from threadlens.plans.clean import cleaned_table
from threadlens.session import new_work_dir
from threadlens.sources.sinks import read_csv, write_csv


class RoundTripError(AssertionError):
    """A table read back from its CSV export differs from the table written."""


def export_roundtrip(df: DataFrame, path: str, check: bool = True) -> DataFrame:
    """Write ``df`` as headed CSV under ``path`` and read it back with ``df``'s schema;
    with ``check``, fail when any row differs (nulls and empty text kept apart)."""
    write_csv(df, path)
    back = read_csv(df.sparkSession, path, df.schema)
    if check:
        missing = df.exceptAll(back).limit(1).count()
        extra = back.exceptAll(df).limit(1).count()
        if missing or extra:
            raise RoundTripError(f"CSV round trip of {path} changed rows")
    return back


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated table exported to CSV, read back and checked."""
    return export_roundtrip(P.dedup_discussions(spark, root), new_work_dir(spark, "export-csv"))


def cleaned_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table exported to CSV, read back with its declared schema, and
    checked row for row against the stored table."""
    return export_roundtrip(cleaned_table(spark, root), new_work_dir(spark, "cleaned-csv"), check=True)
