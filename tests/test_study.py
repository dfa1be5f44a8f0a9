"""The study from snapshot files, and the model table's exact column names."""

import os

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from threadlens.plans import features
from threadlens.sources.tables import read_table


@pytest.fixture(scope="module")
def files(spark, small_root, tmp_path_factory):
    """One JSON file per snapshot, made from the records table."""
    folder = str(tmp_path_factory.mktemp("files") / "snapshots")
    records = read_table(spark, small_root, "discussions").dropDuplicates(["snapshot_id", "pos"])
    fields = [c for c in records.columns if c not in ("snapshot_id", "pos")]
    lists = records.groupBy("snapshot_id").agg(F.array_sort(F.collect_list(F.struct("pos", F.struct(*fields).alias("r"))))["r"].alias("discussions"))
    (lists.select("snapshot_id", F.to_json(F.struct(F.struct("snapshot_id").alias("metadata"), "discussions")).alias("value"))
     .write.partitionBy("snapshot_id").text(folder))
    return folder


def test_columns_of_the_model_table(spark, small_root, tmp_root):
    rows = features.ml_ready_table_columns(spark, small_root).collect()
    kept = [r["column"] for r in rows if r["dropped_for"] is None]
    assert [r["position"] for r in rows if r["dropped_for"] is None] == list(range(1, len(kept) + 1))
    ready = features.ml_ready_table(spark, small_root)
    assert len(ready.columns) == len(kept) and {r["dropped_for"] for r in rows} <= {None, "text", "redundant", "low_variance"}
    labels = features.transformed_table(spark, small_root).groupBy("sentiment_clean").count().collect()
    counts = {r["column"]: r["true_rows"] for r in rows if r["column"].startswith("sentiment_clean_")}
    assert counts == {f"sentiment_clean_{r.sentiment_clean}": r["count"] for r in labels if r.sentiment_clean is not None}
    features.write_exact_names(spark.createDataFrame([(1, 2)], "a int, b int"), ["x_Yes", "x_yes"], f"{tmp_root}/exact")
    assert ds.dataset(f"{tmp_root}/exact", format="parquet", exclude_invalid_files=True).schema.names == ["x_Yes", "x_yes"]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
