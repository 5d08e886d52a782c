"""Jobs that estimate, sweep thresholds, learn ratings and recommend titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.config import scratch_path
from cinesift.jobs.common import EDGES_SQL, edges, rated, rekeyed_log
from cinesift.operators import graph, model, sketches
from cinesift.operators.relational import with_position

# Ratings before this time (September 2020) train the model; later ones test it.
SPLIT_TIMESTAMP = 1_600_000_000


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.distinct_per_group(edges(spark, folder), "imdbId", "userId").select("imdbId", "raters", "rows")


def approx_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.quantiles_per_group(rated(spark, folder), "titleType", "numVotes")


def approx_top_rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    titles = spark.read.parquet(f"{folder}/ml_links.parquet").count()
    return sketches.heavy_hitters(edges(spark, folder), "imdbId", 20, counters=max(20, titles))


def k_core_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return graph.k_core_sweep(edges(spark, folder))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return graph.core_numbers(edges(spark, folder))


def train_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Biases learned from ratings before the split time, predicting every later rating."""
    log = rekeyed_log(spark, folder).select("userId", "imdbId", "timestamp", "rating")
    train = log.where(F.col("timestamp") < SPLIT_TIMESTAMP)
    test = log.where(F.col("timestamp") >= SPLIT_TIMESTAMP)
    fitted, _ = model.fit_validated(train)
    return model.predict(fitted, test).select("userId", "imdbId", "timestamp", "rating", "prediction")


def recommend_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unrated titles for every rater of the dense core, also saved as a ranked candidate
    table (tconst, rating, seq) for enrichment."""
    core = graph.k_core(edges(spark, folder), graph.DEFAULT_K)
    fitted = model.fit_biases(core)
    recs = model.recommend(fitted, core, 10).withColumn("tconst", F.concat(F.lit("tt"), F.col("imdbId")))
    recs = recs.select(F.col("userId").cast("bigint"), "rank", "imdbId", "tconst", "score").checkpoint(eager=True)
    candidates = with_position(
        recs.select("tconst", F.col("score").alias("rating"), "rank", "userId"),
        [F.asc("rank"), F.desc("rating"), F.asc("userId"), F.asc("tconst")],
        "seq",
    ).select("tconst", "rating", "seq")
    candidates.write.mode("errorifexists").parquet(scratch_path(spark, "recommended_candidates"))
    return recs


APPROX_DISTINCT_RATERS_SQL = f"""
SELECT imdbId, count(DISTINCT userId) AS raters, count(*) AS rows FROM ({EDGES_SQL}) e GROUP BY imdbId
"""
