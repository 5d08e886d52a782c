"""Tables that jobs leave behind, and jobs whose result needs a measure of its own."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cinesift.jobs import enrichment, models
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rating_model_is_no_worse_than_the_mean(spark, scale):
    folder = data_dir(scale)
    train = spark.read.parquet(f"{folder}/ml_ratings.parquet").where(F.col("timestamp") < models.SPLIT_TIMESTAMP)
    mean = train.agg(F.avg("rating")).first()[0]
    error, base = models.train_rating_model(spark, folder).agg(
        F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)), F.avg(F.pow(F.col("rating") - F.lit(mean), 2))
    ).first()
    assert math.sqrt(error) <= math.sqrt(base) + 1e-9


def test_votes_order_the_titles_when_no_list_was_saved(spark, tmp_path, small_folder):
    for name in ("title_basics", "title_ratings"):
        spark.read.parquet(f"{small_folder}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    got = enrichment.priority_by_recs(spark, str(tmp_path))
    assert got.columns == ["position", "tconst", "numVotes"]
    assert got.collect() == enrichment.priority_by_votes(spark, small_folder).collect()
