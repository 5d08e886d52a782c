"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift import tables
from cinesift.operators import catalog as cat
from cinesift.operators import graph


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.load(spark, folder, name)


def rated(spark: SparkSession, folder: str) -> DataFrame:
    return cat.rated_titles(table(spark, folder, "title_basics"), table(spark, folder, "title_ratings"))


def catalog_all(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_cut(rated(spark, folder), "all")


def rekeyed_log(spark: SparkSession, folder: str) -> DataFrame:
    """The rating log with catalog ids (all columns)."""
    return graph.rekey_ratings(table(spark, folder, "ml_ratings"), table(spark, folder, "ml_links"))


def edges(spark: SparkSession, folder: str) -> DataFrame:
    """The rating graph: userId, imdbId, rating."""
    return rekeyed_log(spark, folder).select("userId", "imdbId", "rating")


# SQL pieces shared by the reference statements.
RATED_SQL = """
SELECT b.tconst, b.titleType, b.primaryTitle, b.originalTitle, b.isAdult, b.startYear, b.endYear,
       b.runtimeMinutes, b.genres, r.averageRating, r.numVotes
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
"""
CATALOG_ALL_SQL = f"""
SELECT * FROM ({RATED_SQL}) rated
WHERE titleType IN ('movie', 'tvSeries', 'tvMiniSeries') AND numVotes >= 50
"""
EDGES_SQL = """
SELECT r.userId, l.imdbId, r.rating FROM ml_ratings r LEFT JOIN ml_links l ON r.movieId = l.movieId
"""
