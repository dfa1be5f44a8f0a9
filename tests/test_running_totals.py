"""Running totals over tables larger than the sampler that balances their ranges reads."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from threadlens.operators import sequence

N = 400_000


@pytest.fixture(scope="module")
def wide(spark):
    """Distinct scrambled values in groups of very unequal size; a few values are null."""
    x = (F.col("id") * 7919) % N
    g = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), (F.col("id") % 1000).cast("string")))
    return spark.range(N, numPartitions=16).select("id", x.alias("x"), g.alias("g"))


def test_ids_are_gap_free_beyond_the_sample(wide):
    got = sequence.sequential_id(wide, ["x"], out="n").agg(
        F.countDistinct("n"), F.min("n"), F.max("n"), F.count_if(F.col("n") != F.col("x") + 1)).first()
    assert tuple(got) == (N, 1, N, 0)


def test_ids_within_groups(wide):
    got = sequence.sequential_id(wide, [-F.col("x")], out="n", partition_by=["g"]).toPandas()
    assert len(got) == N
    want = got.groupby("g")["x"].rank(ascending=False).astype(int)
    assert (got["n"] == want).all()


def test_mid_ranks_match_pandas(wide):
    frame = wide.withColumn("y", F.when(F.col("id") % 50 != 0, F.floor(F.col("x") / 3)))
    got = sequence.attach_ranks(frame, "y", "rank", ["g"]).toPandas()
    want = got.groupby("g")["y"].rank(method="average")
    assert len(got) == N
    pd.testing.assert_series_equal(got["rank"], want, check_names=False)


def test_sums_of_several_weights_with_null_groups_and_keys(spark):
    rows = [(None if i % 7 == 0 else i % 3, None if i % 11 == 0 else (i * 37) % 101, i, float(i) / 4) for i in range(3000)]
    frame = spark.createDataFrame(rows, "g int, k int, id int, w double")
    got = sequence.prefix_sums(frame, ["k", "id"], {"r": "w", "c": F.lit(1)}, ["g"]).toPandas()
    got = got.sort_values(["k", "id"], na_position="last")
    by = got.fillna({"g": -1}).groupby("g")
    assert np.allclose(got["r"], by["w"].cumsum()) and (got["c"] == by.cumcount() + 1).all()


def test_empty_table(spark):
    frame = spark.createDataFrame([], "g int, k int")
    assert sequence.sequential_id(frame, ["k"], partition_by=["g"]).count() == 0
