"""Jobs over the episode dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.jobs.common import table


def episode_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number of episodes of each series and season."""
    episodes = table(spark, folder, "title_episode")
    return episodes.groupBy("parentTconst", "seasonNumber").agg(F.count("*").alias("n_episodes"))


EPISODE_SUMMARY_SQL = "SELECT parentTconst, seasonNumber, count(*) AS n_episodes FROM title_episode GROUP BY ALL"


def season_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of each season's episodes, weighted by votes. Episodes are summed before the series'
    titles are joined, so a long series moves one row per season."""
    scores = table(spark, folder, "title_ratings").dropna(subset=["averageRating", "numVotes"])
    rated = table(spark, folder, "title_episode").join(scores, "tconst", "left")
    seasons = rated.groupBy("parentTconst", "seasonNumber").agg(
        F.count("numVotes").alias("n_rated"),
        F.try_divide(F.sum(F.col("averageRating") * F.col("numVotes")), F.sum("numVotes")).alias("mean_rating"),
    )
    names = table(spark, folder, "title_basics").select(F.col("tconst").alias("parentTconst"), "primaryTitle")
    return seasons.join(names, "parentTconst", "left").select(
        "parentTconst", "seasonNumber", "primaryTitle", "n_rated", "mean_rating"
    )


SEASON_RATINGS_SQL = """
SELECT e.parentTconst, e.seasonNumber, any_value(b.primaryTitle) AS primaryTitle, count(r.numVotes) AS n_rated,
       sum(r.averageRating * r.numVotes) / nullif(sum(r.numVotes), 0) AS mean_rating
FROM title_episode e
LEFT JOIN title_ratings r ON r.tconst = e.tconst AND r.averageRating IS NOT NULL AND r.numVotes IS NOT NULL
LEFT JOIN title_basics b ON b.tconst = e.parentTconst
GROUP BY 1, 2
"""
