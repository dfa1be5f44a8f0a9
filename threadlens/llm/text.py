"""What the text operators share: reading documents and plain-ASCII normal forms."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.sizing import broadcast_measured

#: One word: a run of anything but the ASCII white space that bytes.split() splits at.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null becomes empty. Text without other letters
    takes the faster built-in function."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in the stored table ``dropped``. Rows
    without a doc_id stay."""
    return docs.join(broadcast_measured(dropped.select("doc_id")), "doc_id", "left_anti").select(docs.columns)
