"""Jobs that gather what several sources know about a title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.jobs.common import table
from cinesift.operators.catalog import directors
from cinesift.operators.store import first_per_title


def title_master(spark: SparkSession, folder: str) -> DataFrame:
    """One row per title with its ratings, directors, counts of related rows and fetched metadata.

    Every source is reduced to one row per title before it is joined, so none multiplies another's rows.
    """
    basics = table(spark, folder, "title_basics").select("tconst", "titleType", "primaryTitle", "startYear", "genres")
    named = directors(table(spark, folder, "title_crew"), table(spark, folder, "name_basics")).dropna(subset=["primaryName"])
    listed = named.groupBy("tconst").agg(F.array_sort(F.collect_list(F.struct("position", "primaryName"))).alias("_d"))
    akas = table(spark, folder, "title_akas").groupBy(F.col("titleId").alias("tconst")).agg(F.count("*").alias("n_akas"))
    episodes = table(spark, folder, "title_episode").groupBy(F.col("parentTconst").alias("tconst")).agg(
        F.count("*").alias("n_episodes")
    )
    movies = table(spark, folder, "ml_ratings").groupBy("movieId").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    tconst = F.concat(F.lit("tt"), F.col("imdbId")).alias("tconst")
    rated = movies.join(table(spark, folder, "ml_links"), "movieId").groupBy(tconst).agg(
        F.sum("n").alias("n_user_ratings"), (F.sum("total") / F.sum("n")).alias("mean_user_rating")
    )
    fetched = first_per_title(table(spark, folder, "tmdb_store")).select(
        "tconst", "date_release", "popularity", "original_language"
    )
    out = basics
    for part in (table(spark, folder, "title_ratings"), listed, akas, episodes, rated, fetched):
        out = out.join(part, "tconst", "left")
    return out.select(
        *basics.columns, "averageRating", "numVotes",
        F.coalesce(F.col("_d.primaryName"), F.array().cast("array<string>")).alias("director_names"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_akas", "n_episodes", "n_user_ratings")],
        "mean_user_rating", "date_release", "popularity", "original_language",
    )


TITLE_MASTER_SQL = """
WITH entries AS (
  SELECT tconst, unnest(string_split(directors, ',')) AS nconst, generate_subscripts(string_split(directors, ','), 1) AS i
  FROM title_crew
), named AS (
  SELECT tconst, list(primaryName ORDER BY i) AS names FROM entries JOIN name_basics USING (nconst) GROUP BY tconst
), rated AS (
  SELECT 'tt' || imdbId AS tconst, count(*) AS n, avg(rating) AS mean FROM ml_ratings JOIN ml_links USING (movieId) GROUP BY 1
), fetched AS (
  SELECT * FROM tmdb_store QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY seq) = 1
)
SELECT b.tconst, titleType, primaryTitle, startYear, genres, averageRating, numVotes,
       coalesce(names, []) AS director_names,
       (SELECT count(*) FROM title_akas a WHERE a.titleId = b.tconst) AS n_akas,
       (SELECT count(*) FROM title_episode e WHERE e.parentTconst = b.tconst) AS n_episodes,
       coalesce(rated.n, 0) AS n_user_ratings, mean AS mean_user_rating, date_release, popularity, original_language
FROM title_basics b LEFT JOIN title_ratings r ON r.tconst = b.tconst LEFT JOIN named ON named.tconst = b.tconst
LEFT JOIN rated ON rated.tconst = b.tconst LEFT JOIN fetched ON fetched.tconst = b.tconst
"""


def title_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags of each title by the number of users who gave them, whatever their case and padding."""
    tags = table(spark, folder, "ml_tags").join(table(spark, folder, "ml_links"), "movieId")
    tags = tags.select("imdbId", F.trim(F.lower("tag")).alias("tag"), "userId").where(F.col("tag") != "")
    counts = tags.groupBy("imdbId", "tag").agg(F.count_distinct("userId").alias("n_users"))
    best_first = Window.partitionBy("imdbId").orderBy(F.desc("n_users"), "tag")
    return counts.withColumn("rank", F.row_number().over(best_first))


TITLE_TAGS_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY imdbId ORDER BY n_users DESC, tag) AS INTEGER) AS rank
FROM (SELECT imdbId, trim(lower(tag), ' ') AS tag, count(DISTINCT userId) AS n_users
      FROM ml_tags JOIN ml_links USING (movieId) GROUP BY 1, 2)
WHERE tag <> ''
"""
