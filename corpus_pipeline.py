"""From raw documents to training tokens, in stages that each keep their result as Parquet.

Toxic documents go, then exact copies, then near copies. What is left is mixed by source
and written as vocabulary pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.llm.exact_dedup import drop_exact_copies
from threadlens.llm.mixing import take_mix
from threadlens.llm.pieces import encode_documents
from threadlens.llm.simhash import drop_near_copies
from threadlens.llm.text import read_documents
from threadlens.llm.toxicity import drop_toxic
from threadlens.session import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier fitted on the labels table doesn't find toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of each document."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of the data folder ``root``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs
