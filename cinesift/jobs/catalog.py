"""Jobs over the title, rating, crew, people and alternative-title dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.config import scratch_path
from cinesift.functions.columns import count_list, recode_title_type
from cinesift.jobs.common import CATALOG_ALL_SQL, RATED_SQL, catalog_all as _catalog_all, rated, table
from cinesift.operators import catalog as cat
from cinesift.operators import profile
from cinesift.plans import catalog as catalog_plan
from cinesift.schemas import TITLE_AKAS
from cinesift.sources.snapshots import materialize_if_missing as reuse_or_build
from cinesift.sources.snapshots import read_snapshot, write_snapshot

AKAS_COLUMNS = [f.name for f in TITLE_AKAS.fields]


def ingest_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that have a ratings row, with their average rating and votes."""
    return catalog_plan.ingest_titles(
        spark, table(spark, folder, "title_basics"), table(spark, folder, "title_ratings"), scratch_path(spark, "rated_titles")
    )


INGEST_TITLES_SQL = RATED_SQL


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The default catalog cut, built and saved to a fresh folder."""
    return catalog_plan.build_catalog(
        spark, table(spark, folder, "title_basics"), table(spark, folder, "title_ratings"),
        scratch_path(spark, "catalog_all"), "all",
    )


BUILD_CATALOG_SQL = CATALOG_ALL_SQL


def catalog_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movies, series and mini-series with at least 50 votes."""
    return _catalog_all(spark, folder)


def catalog_movies(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_cut(rated(spark, folder), "movies")


CATALOG_MOVIES_SQL = f"""
SELECT tconst, primaryTitle, originalTitle, isAdult, startYear, runtimeMinutes, genres, averageRating, numVotes
FROM ({RATED_SQL}) rated WHERE titleType = 'movie'
"""


def catalog_series(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_cut(rated(spark, folder), "series")


CATALOG_SERIES_SQL = f"SELECT * FROM ({RATED_SQL}) rated WHERE titleType IN ('tvSeries', 'tvMiniSeries')"


def materialize_if_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The default cut saved to a new folder (nothing is there yet, so it is built) and read back."""
    return reuse_or_build(spark, scratch_path(spark, "catalog_copy"), lambda: _catalog_all(spark, folder))


def snapshot_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The default cut written as a snapshot and read back with its types."""
    path = write_snapshot(_catalog_all(spark, folder), scratch_path(spark, "snapshot"))
    return read_snapshot(spark, path)


def feature_filter(spark: SparkSession, folder: str) -> DataFrame:
    return cat.feature_films(table(spark, folder, "title_basics"))


FEATURE_FILTER_SQL = """
SELECT * FROM title_basics WHERE titleType = 'movie' AND runtimeMinutes > 50 AND startYear > 1990
"""


def join_crew_names(spark: SparkSession, folder: str) -> DataFrame:
    return cat.crew_with_names(
        table(spark, folder, "title_basics"), table(spark, folder, "title_ratings"),
        table(spark, folder, "title_crew"), table(spark, folder, "name_basics"),
    )


JOIN_CREW_NAMES_SQL = """
SELECT b.tconst, b.titleType, b.primaryTitle, b.startYear, r.averageRating, r.numVotes, c.directors,
       c.writers, n.primaryName, n.birthYear, n.deathYear, n.primaryProfession, n.knownForTitles
FROM title_basics b
LEFT JOIN title_ratings r ON b.tconst = r.tconst
LEFT JOIN title_crew c ON b.tconst = c.tconst
LEFT JOIN name_basics n ON n.nconst = c.directors
"""


def top_titles_with_directors(spark: SparkSession, folder: str) -> DataFrame:
    return cat.top_titles_with_directors(
        table(spark, folder, "title_basics"), table(spark, folder, "title_ratings"),
        table(spark, folder, "title_crew"), table(spark, folder, "name_basics"),
    )


TOP_TITLES_WITH_DIRECTORS_SQL = """
WITH films AS (
  SELECT b.*, r.averageRating, r.numVotes
  FROM title_basics b LEFT JOIN title_ratings r ON b.tconst = r.tconst
  WHERE b.titleType = 'movie' AND b.runtimeMinutes > 50 AND b.startYear > 1990
), top AS (
  SELECT * FROM films ORDER BY numVotes DESC NULLS LAST, tconst LIMIT 10
)
SELECT t.tconst, t.primaryTitle, t.originalTitle, t.isAdult, t.startYear, t.endYear, t.runtimeMinutes,
       t.genres, t.averageRating, t.numVotes, c.directors, c.writers, n.primaryName, n.birthYear,
       n.deathYear, n.primaryProfession, n.knownForTitles,
       CAST(coalesce(len(string_split(c.directors, ',')), 1) AS INTEGER) AS n_directors
FROM top t
LEFT JOIN title_crew c ON t.tconst = c.tconst
LEFT JOIN name_basics n ON n.nconst = c.directors
"""


def top_k_titles(spark: SparkSession, folder: str) -> DataFrame:
    titles = table(spark, folder, "title_basics").join(
        table(spark, folder, "title_ratings").select("tconst", "numVotes"), "tconst", "left"
    )
    return cat.most_voted(titles, 10).select("position", "tconst", "titleType", "primaryTitle", "numVotes")


TOP_K_TITLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY r.numVotes DESC NULLS LAST, b.tconst) AS BIGINT) AS position,
       b.tconst, b.titleType, b.primaryTitle, r.numVotes
FROM title_basics b LEFT JOIN title_ratings r ON b.tconst = r.tconst
ORDER BY r.numVotes DESC NULLS LAST, b.tconst LIMIT 10
"""


def split_count(spark: SparkSession, folder: str) -> DataFrame:
    crew = table(spark, folder, "title_crew")
    return crew.select("tconst", "directors", count_list("directors").alias("n_directors"))


SPLIT_COUNT_SQL = """
SELECT tconst, directors, CAST(coalesce(len(string_split(directors, ',')), 1) AS INTEGER) AS n_directors
FROM title_crew
"""


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    b = table(spark, folder, "title_basics")
    return b.select("tconst", "titleType", recode_title_type("titleType").alias("type"))


RECODE_VALUES_SQL = """
SELECT tconst, titleType,
       CASE WHEN titleType = 'movie' THEN 'movie'
            WHEN titleType IN ('tvSeries', 'tvMiniSeries') THEN 'tv' ELSE titleType END AS type
FROM title_basics
"""


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_values(table(spark, folder, "title_basics"), "titleType")


DISTINCT_VALUES_SQL = "SELECT DISTINCT titleType FROM title_basics"


def log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.log_histogram(table(spark, folder, "title_ratings"), "numVotes")


# For a positive integer, the number of decimal digits minus one is its base-10 bin.
LOG_HISTOGRAM_SQL = """
SELECT CAST(length(CAST(numVotes AS VARCHAR)) - 1 AS INTEGER) AS bin,
       CAST(pow(10, length(CAST(numVotes AS VARCHAR)) - 1) AS BIGINT) AS lower,
       count(*) AS n
FROM title_ratings WHERE numVotes > 0 GROUP BY 1, 2
"""


def akas_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.akas_summary(table(spark, folder, "title_akas"))


AKAS_SUMMARY_SQL = """
SELECT titleId AS tconst, count(*) AS n,
       coalesce(string_agg(DISTINCT region, ',' ORDER BY region), '') AS regions,
       count(region) AS n_regions, coalesce(bool_or(region = 'IN'), false) AS india
FROM title_akas GROUP BY titleId
"""


def count_of_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.count_of_counts(table(spark, folder, "title_akas"))


COUNT_OF_COUNTS_SQL = """
SELECT n, count(*) AS titles FROM (SELECT titleId, count(*) AS n FROM title_akas GROUP BY titleId) GROUP BY n
"""


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(table(spark, folder, "title_akas"), "region")


VALUE_COUNTS_SQL = """
SELECT region AS value, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, region ASC NULLS LAST) AS BIGINT) AS position
FROM title_akas GROUP BY region
"""


def title_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Alternative titles of the title that has the most of them (ties: smallest id)."""
    akas = table(spark, folder, "title_akas")
    busiest = (
        akas.groupBy("titleId").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("titleId")).select("titleId").first()
    )
    if busiest is None:
        return akas.limit(0)
    return cat.title_lookup(akas, busiest["titleId"])


TITLE_LOOKUP_SQL = """
SELECT * FROM title_akas WHERE titleId = (
  SELECT titleId FROM title_akas GROUP BY titleId ORDER BY count(*) DESC, titleId LIMIT 1)
"""


def head_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The first 10,000 alternative-title rows in key order."""
    out = profile.head_tail(table(spark, folder, "title_akas"), ["titleId", "ordering"], 10_000, "head")
    return out.select("position", *AKAS_COLUMNS)


HEAD_TAIL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY titleId, ordering) AS BIGINT) AS position, *
FROM title_akas ORDER BY titleId, ordering LIMIT 10000
"""


def join_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated title with its average rating and vote count."""
    return rated(spark, folder)


JOIN_TITLE_RATINGS_SQL = RATED_SQL


def title_directors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per title and director, with the director's details if they are known."""
    return cat.directors(table(spark, folder, "title_crew"), table(spark, folder, "name_basics"))


TITLE_DIRECTORS_SQL = """
WITH listed AS (
    SELECT tconst, list_filter(string_split(directors, ','), lambda x: x <> '') AS people FROM title_crew WHERE directors IS NOT NULL
), entries AS (
    SELECT tconst, unnest(people) AS nconst, generate_subscripts(people, 1)::INT AS position FROM listed
)
SELECT e.tconst, e.position, e.nconst, n.primaryName, n.birthYear, n.deathYear
FROM entries e LEFT JOIN name_basics n USING (nconst)
"""
