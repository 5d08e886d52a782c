"""Jobs over the credits of each title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.jobs.common import table


def person_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Titles, active years, main kind of work and most-voted title of each credited person."""
    credits = table(spark, folder, "title_principals").select("nconst", "tconst", "category").distinct()
    kinds = credits.groupBy("nconst", "category").agg(F.count("*").alias("n"))
    main = kinds.groupBy("nconst").agg(F.min(F.struct(-F.col("n"), "category"))["category"].alias("main_category"))

    years = table(spark, folder, "title_basics").select("tconst", "startYear")
    votes = table(spark, folder, "title_ratings").select("tconst", "numVotes").dropna()
    titles = credits.select("nconst", "tconst").distinct().join(years, "tconst", "left").join(votes, "tconst", "left")
    by_votes = F.when(F.col("numVotes").isNotNull(), F.struct(-F.col("numVotes"), "tconst"))
    careers = titles.groupBy("nconst").agg(
        F.count("*").alias("n_titles"), F.min("startYear").alias("first_year"), F.max("startYear").alias("last_year"),
        F.min(by_votes)["tconst"].alias("top_title"),
    )
    names = table(spark, folder, "name_basics").select("nconst", "primaryName")
    return careers.join(main, "nconst").join(names, "nconst", "left").select(
        "nconst", "primaryName", "n_titles", "first_year", "last_year", "main_category", "top_title"
    )


def collaborations(spark: SparkSession, folder: str) -> DataFrame:
    """For every two people credited on a common title, the number of titles they share.

    A title credits a handful of people, so its pairs are few. Names are attached to credits, of which
    there are fewer than pairs.
    """
    names = table(spark, folder, "name_basics").select("nconst", F.col("primaryName").alias("name"))
    credits = table(spark, folder, "title_principals").select("tconst", "nconst").distinct().join(names, "nconst", "left")
    first = credits.select("tconst", F.col("nconst").alias("nconst_a"), F.col("name").alias("name_a"))
    second = credits.select("tconst", F.col("nconst").alias("nconst_b"), F.col("name").alias("name_b"))
    pairs = first.join(second, "tconst").where("nconst_a < nconst_b").groupBy("nconst_a", "nconst_b")
    return pairs.agg(F.max("name_a").alias("name_a"), F.max("name_b").alias("name_b"), F.count("*").alias("n_titles"))


COLLABORATIONS_SQL = """
WITH credits AS (SELECT DISTINCT tconst, nconst FROM title_principals), pairs AS (
  SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS n_titles
  FROM credits a JOIN credits b ON a.tconst = b.tconst AND a.nconst < b.nconst GROUP BY 1, 2
)
SELECT nconst_a, nconst_b, a.primaryName AS name_a, b.primaryName AS name_b, n_titles
FROM pairs LEFT JOIN name_basics a ON a.nconst = nconst_a LEFT JOIN name_basics b ON b.nconst = nconst_b
"""
PERSON_CAREERS_SQL = """
WITH kinds AS (
  SELECT nconst, category, count(DISTINCT tconst) AS n FROM title_principals GROUP BY 1, 2
), main AS (
  SELECT nconst, category FROM kinds QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY n DESC, category) = 1
), titles AS (
  SELECT DISTINCT p.nconst, p.tconst, b.startYear, r.numVotes FROM title_principals p
  LEFT JOIN title_basics b ON b.tconst = p.tconst LEFT JOIN title_ratings r ON r.tconst = p.tconst
), top AS (
  SELECT nconst, tconst FROM titles WHERE numVotes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY numVotes DESC, tconst) = 1
)
SELECT t.nconst, any_value(n.primaryName) AS primaryName, count(*) AS n_titles, min(startYear) AS first_year,
       max(startYear) AS last_year, any_value(main.category) AS main_category, any_value(top.tconst) AS top_title
FROM titles t LEFT JOIN main ON main.nconst = t.nconst LEFT JOIN top ON top.nconst = t.nconst
LEFT JOIN name_basics n ON n.nconst = t.nconst
GROUP BY t.nconst
"""
