"""Jobs over the rating log and its link file: re-keying, degrees, pruning and the dense set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.config import scratch_path
from cinesift.jobs.common import CATALOG_ALL_SQL, EDGES_SQL, catalog_all, edges, rekeyed_log, table
from cinesift.operators import graph, relational, similarity, tastes
from cinesift.plans import dense

K = graph.DEFAULT_K


def join_rating_links(spark: SparkSession, folder: str) -> DataFrame:
    return rekeyed_log(spark, folder)


JOIN_RATING_LINKS_SQL = """
SELECT r.userId, r.movieId, r.rating, r.timestamp, l.imdbId, l.tmdbId
FROM ml_ratings r LEFT JOIN ml_links l ON r.movieId = l.movieId
"""


def degree_counts(spark: SparkSession, folder: str) -> DataFrame:
    return graph.degree_table(edges(spark, folder))


DEGREE_COUNTS_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT 'title' AS side, imdbId AS id, count(*) AS n FROM e GROUP BY imdbId
UNION ALL
SELECT 'user' AS side, CAST(userId AS VARCHAR) AS id, count(*) AS n FROM e GROUP BY userId
"""


def min_degree(spark: SparkSession, folder: str) -> DataFrame:
    return graph.min_degree(edges(spark, folder))


MIN_DEGREE_SQL = f"""
WITH e AS ({EDGES_SQL}),
t AS (SELECT min(n) AS min_title FROM (SELECT count(*) AS n FROM e GROUP BY imdbId)),
u AS (SELECT min(n) AS min_user FROM (SELECT count(*) AS n FROM e GROUP BY userId))
SELECT min_title, min_user, least(min_title, min_user) AS min_degree FROM t, u
"""


def group_size_filter(spark: SparkSession, folder: str) -> DataFrame:
    return graph.group_size_filter(edges(spark, folder), "imdbId", K)


GROUP_SIZE_FILTER_SQL = f"""
SELECT userId, imdbId, rating FROM ({EDGES_SQL}) e QUALIFY count(*) OVER (PARTITION BY imdbId) >= {K}
"""


def k_core_sql(k: int) -> str:
    """The k-core as a recursive query: each step prunes titles then users and carries the previous
    row count; the recursion stops when the count repeats."""
    return f"""
WITH RECURSIVE r(it, prev, userId, imdbId, rating) AS (
  SELECT 0, CAST(-1 AS BIGINT), userId, imdbId, rating FROM ({EDGES_SQL}) e
  UNION ALL
  SELECT it + 1, n, userId, imdbId, rating FROM (
    SELECT * FROM (SELECT *, count(*) OVER () AS n FROM r) WHERE n <> prev
    QUALIFY count(*) OVER (PARTITION BY imdbId) >= {k})
  QUALIFY count(*) OVER (PARTITION BY userId) >= {k})
SELECT userId, imdbId, rating FROM r
QUALIFY it = max(it) OVER () AND count(*) OVER (PARTITION BY it) = prev
"""


def k_core(spark: SparkSession, folder: str) -> DataFrame:
    return graph.k_core(edges(spark, folder), K)


K_CORE_SQL = k_core_sql(K)


def k_core_bounded(spark: SparkSession, folder: str) -> DataFrame:
    return graph.k_core_bounded(edges(spark, folder), K, rounds=3)


def _bounded_sql(k: int, rounds: int) -> str:
    steps = [f"e0 AS ({EDGES_SQL})"]
    for i in range(1, rounds + 1):
        steps.append(f"t{i} AS (SELECT * FROM e{i - 1} QUALIFY count(*) OVER (PARTITION BY imdbId) >= {k})")
        steps.append(f"e{i} AS (SELECT * FROM t{i} QUALIFY count(*) OVER (PARTITION BY userId) >= {k})")
    return "WITH " + ",\n".join(steps) + f"\nSELECT userId, imdbId, rating FROM e{rounds}"


K_CORE_BOUNDED_SQL = _bounded_sql(K, 3)


def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    return dense.narrow_types(edges(spark, folder))


NARROW_TYPES_SQL = f"""
SELECT CAST(userId AS INTEGER) AS userId, imdbId, CAST(trunc(rating) AS INTEGER) AS rating FROM ({EDGES_SQL}) e
"""


def dictionary_encode(spark: SparkSession, folder: str) -> DataFrame:
    ids = edges(spark, folder).where(F.col("imdbId").isNotNull()).select("imdbId").distinct()
    coded = relational.with_position(ids, [F.asc("imdbId")], "code")
    return coded.select("imdbId", F.col("code").cast("int"))


DICTIONARY_ENCODE_SQL = f"""
SELECT imdbId, CAST(row_number() OVER (ORDER BY imdbId) AS INTEGER) AS code
FROM (SELECT DISTINCT imdbId FROM ({EDGES_SQL}) e WHERE imdbId IS NOT NULL)
"""


def build_dense_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return dense.build_dense_ratings(
        spark, table(spark, folder, "ml_ratings"), table(spark, folder, "ml_links"), scratch_path(spark, "dense"),
        K, report={},
    )


BUILD_DENSE_RATINGS_SQL = f"""
SELECT CAST(userId AS INTEGER) AS userId, imdbId, CAST(trunc(rating) AS INTEGER) AS rating
FROM ({k_core_sql(K)}) core
"""


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each source table, of the rating log before and after pruning to the dense core, and
    of the default catalog cut."""
    names = ["title_basics", "title_ratings", "ml_ratings", "ml_links", "tmdb_store", "fetch_candidates"]
    counts = [(n, table(spark, folder, n).count()) for n in names]
    rounds: list[dict] = []
    graph.k_core(edges(spark, folder), K, on_round=rounds.append)
    counts += [
        ("ratings_before", dict(counts)["ml_ratings"]),
        ("ratings_after", rounds[-1]["rows"] if rounds else 0),
        ("catalog_all", catalog_all(spark, folder).count()),
    ]
    return spark.createDataFrame(counts, "name string, n bigint")


ROW_COUNTS_SQL = f"""
SELECT 'title_basics' AS name, count(*) AS n FROM title_basics
UNION ALL SELECT 'title_ratings', count(*) FROM title_ratings
UNION ALL SELECT 'ml_ratings', count(*) FROM ml_ratings
UNION ALL SELECT 'ml_links', count(*) FROM ml_links
UNION ALL SELECT 'tmdb_store', count(*) FROM tmdb_store
UNION ALL SELECT 'fetch_candidates', count(*) FROM fetch_candidates
UNION ALL SELECT 'ratings_before', count(*) FROM ml_ratings
UNION ALL SELECT 'ratings_after', count(*) FROM ({k_core_sql(K)}) core
UNION ALL SELECT 'catalog_all', count(*) FROM ({CATALOG_ALL_SQL}) c
"""


def sort_degree_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users and titles of the rating graph, the ones with the fewest ratings first."""
    log = edges(spark, folder)
    sides = []
    for side, key, last in (("user", "userId", F.col("userId").asc()), ("title", "imdbId", F.col("imdbId").asc_nulls_last())):
        ranked = relational.with_position(log.groupBy(key).agg(F.count("*").alias("n")), ["n", last])
        sides.append(ranked.select(F.lit(side).alias("side"), "position", F.col(key).cast("string").alias("id"), "n"))
    return sides[0].union(sides[1])


SORT_DEGREE_REPORT_SQL = f"""
WITH edges AS ({EDGES_SQL}),
users AS (SELECT userId, count(*) AS n FROM edges GROUP BY 1),
titles AS (SELECT imdbId, count(*) AS n FROM edges GROUP BY 1)
SELECT 'user' AS side, row_number() OVER (ORDER BY n, userId) AS position, userId::VARCHAR AS id, n FROM users
UNION ALL
SELECT 'title', row_number() OVER (ORDER BY n, imdbId NULLS LAST), imdbId, n FROM titles
"""


# The log is taken in as it grew: up to July 2017, up to September 2020, and the rest.
ADDITION_TIMES = (1_500_000_000, 1_600_000_000)


def update_dense_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The dense set of the older ratings, kept up to date while two later parts of the log are added."""
    log = rekeyed_log(spark, folder)
    saved = dense.GrowingDenseRatings(spark, scratch_path(spark, "growing_dense_ratings"))
    for first, last in zip((None, *ADDITION_TIMES), (*ADDITION_TIMES, None), strict=True):
        new = log if first is None else log.where(F.col("timestamp") >= first)
        result = saved.add(new if last is None else new.where(F.col("timestamp") < last))
    return dense.narrow_types(result, "since")


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """For every title, the ten others liked by the same users. A rating of 4 or more is a like."""
    return similarity.most_similar(edges(spark, folder).where(F.col("rating") >= 4))


SIMILAR_TITLES_SQL = f"""
WITH likes AS (SELECT DISTINCT userId, imdbId FROM ({EDGES_SQL}) e WHERE rating >= 4 AND imdbId IS NOT NULL),
sizes AS (SELECT imdbId, count(*) AS n FROM likes GROUP BY imdbId),
pairs AS (
  SELECT a.imdbId, b.imdbId AS other_imdbId, count(*) AS common
  FROM likes a JOIN likes b ON a.userId = b.userId AND a.imdbId <> b.imdbId GROUP BY ALL),
scored AS (
  SELECT p.*, common / (s.n + o.n - common) AS score
  FROM pairs p JOIN sizes s ON p.imdbId = s.imdbId JOIN sizes o ON p.other_imdbId = o.imdbId)
SELECT imdbId, row_number() OVER (PARTITION BY imdbId ORDER BY score DESC, other_imdbId) AS rank, other_imdbId, common, score
FROM scored QUALIFY rank <= 10
"""


def genre_tastes(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's taste by genre."""
    return tastes.genre_profile(*(table(spark, folder, t) for t in ("ml_ratings", "ml_links", "title_basics")))


GENRE_TASTES_SQL = """
WITH r AS (
  SELECT userId, rating, tconst, genres FROM ml_ratings r JOIN ml_links l ON r.movieId = l.movieId
  JOIN title_basics b ON b.tconst = 'tt' || l.imdbId),
o AS (SELECT userId, avg(rating) AS overall_mean FROM r GROUP BY userId),
g AS (SELECT userId, rating, tconst, unnest(list_distinct(string_split(genres, ','))) AS genre FROM r)
SELECT g.userId, genre, count(DISTINCT tconst) AS n_titles, count(*) AS n_ratings, avg(rating) AS mean_rating, any_value(overall_mean) AS overall_mean
FROM g JOIN o ON g.userId = o.userId WHERE genre <> '' GROUP BY g.userId, genre
"""
