"""Jobs over the enrichment store as left by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.config import scratch_path
from cinesift.jobs.common import CATALOG_ALL_SQL, catalog_all, table
from cinesift.jobs.responses import fields_sql
from cinesift.operators import relational, store
from cinesift.plans import enrich, responses
from cinesift.schemas import STORE_COLUMNS

STORE_SQL_COLUMNS = "tconst, type, date_release, popularity, original_language, overview, poster_path, date_fetched"
WITH_SEQ_SQL_COLUMNS = "seq, " + STORE_SQL_COLUMNS


def _store(spark, folder):
    return table(spark, folder, "tmdb_store")


def _batch(spark, folder):
    """One normalized batch of records, shaped like the store without fetch date and seq."""
    return responses.normalize_responses(table(spark, folder, "tmdb_responses")).select(
        "tconst", "type", "date_release", "popularity", "original_language", "overview", "poster_path"
    )


BATCH_SQL = f"""
SELECT tconst, type, date_release, popularity, original_language, overview, poster_path
FROM ({fields_sql()}) f WHERE type IS NOT NULL
"""


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return store.first_per_title(_store(spark, folder)).select("tconst", "seq", *store.STORE_COLUMNS[1:])


DEDUP_KEEP_FIRST_SQL = """
SELECT tconst, seq, type, date_release, popularity, original_language, overview, poster_path, date_fetched
FROM tmdb_store QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY seq) = 1
"""


def evict_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return store.evict_incomplete(_store(spark, folder)).select(*store.STORE_WITH_SEQ)


EVICT_INCOMPLETE_SQL = f"SELECT {WITH_SEQ_SQL_COLUMNS} FROM tmdb_store WHERE date_release IS NOT NULL"


def evict_stale(spark: SparkSession, folder: str) -> DataFrame:
    return store.evict_stale(_store(spark, folder)).select(*store.STORE_WITH_SEQ)


EVICT_STALE_SQL = f"SELECT {WITH_SEQ_SQL_COLUMNS} FROM tmdb_store WHERE date_fetched > current_date - 365999"


def evict_all_null(spark: SparkSession, folder: str) -> DataFrame:
    return store.evict_all_null(_store(spark, folder)).select(*store.STORE_WITH_SEQ)


EVICT_ALL_NULL_SQL = f"""
SELECT {WITH_SEQ_SQL_COLUMNS} FROM tmdb_store
WHERE NOT (overview IS NULL AND date_release IS NULL AND popularity IS NULL AND original_language IS NULL
           AND poster_path IS NULL)
"""


def coalesce_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return store.backfill_type(_store(spark, folder)).select(*store.STORE_WITH_SEQ)


COALESCE_BACKFILL_SQL = """
SELECT seq, tconst, coalesce(type, 'movie') AS type, date_release, popularity, original_language, overview,
       poster_path, date_fetched
FROM tmdb_store
"""


def repair_type_from_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Store types replaced from the default catalog cut, saved as the store's next generation."""
    layout = enrich.StoreLayout(spark, scratch_path(spark, "store"))
    layout.save_generation(_store(spark, folder))
    layout.save_generation(store.repair_type_from_catalog(layout.read(), catalog_all(spark, folder)))
    return layout.read().select(*store.STORE_WITH_SEQ)


REPAIR_TYPE_FROM_CATALOG_SQL = f"""
SELECT s.seq, s.tconst,
       CASE WHEN c.titleType = 'movie' THEN 'movie' WHEN c.titleType IN ('tvSeries', 'tvMiniSeries') THEN 'tv'
            ELSE c.titleType END AS type,
       s.date_release, s.popularity, s.original_language, s.overview, s.poster_path, s.date_fetched
FROM tmdb_store s LEFT JOIN ({CATALOG_ALL_SQL}) c ON s.tconst = c.tconst
"""


def store_profile(spark: SparkSession, folder: str) -> DataFrame:
    return store.store_profile(_store(spark, folder))


STORE_PROFILE_SQL = """
SELECT CASE WHEN grouping(type) = 1 THEN 'total' ELSE 'type' END AS scope, type, count(*) AS n,
       min(date_release) AS first_release, max(date_release) AS last_release
FROM tmdb_store GROUP BY GROUPING SETS ((type), ())
"""


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    return store.release_range(_store(spark, folder))


DATE_RANGE_SQL = "SELECT min(date_release) AS first_release, max(date_release) AS last_release FROM tmdb_store"


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    ranked = relational.with_position(_store(spark, folder), [F.desc_nulls_last("popularity"), F.asc("seq")])
    return ranked.select("position", "seq", "tconst", "type", "popularity", "date_release", "date_fetched")


SORT_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, seq) AS BIGINT) AS position,
       seq, tconst, type, popularity, date_release, date_fetched
FROM tmdb_store
"""


def append_by_name(spark: SparkSession, folder: str) -> DataFrame:
    out = relational.append_by_name(_store(spark, folder), _batch(spark, folder))
    return out.select(*store.STORE_COLUMNS, "seq")


APPEND_BY_NAME_SQL = f"""
SELECT {STORE_SQL_COLUMNS}, seq FROM tmdb_store
UNION ALL
SELECT tconst, type, date_release, popularity, original_language, overview, poster_path,
       CAST(NULL AS DATE) AS date_fetched, CAST(NULL AS BIGINT) AS seq
FROM ({BATCH_SQL}) b
"""


def empty_store(spark: SparkSession, folder: str) -> DataFrame:
    """The typed empty store of a first run with one normalized batch appended."""
    return relational.append_by_name(enrich.empty_store(spark), _batch(spark, folder)).select(*store.STORE_COLUMNS, "seq")


EMPTY_STORE_SQL = f"""
SELECT tconst, type, date_release, popularity, original_language, overview, poster_path,
       CAST(NULL AS DATE) AS date_fetched, CAST(NULL AS BIGINT) AS seq
FROM ({BATCH_SQL}) b
"""


def enriched_catalog(spark: SparkSession, folder: str) -> DataFrame:
    first = store.first_per_title(_store(spark, folder)).select(
        "tconst", F.lit(True).alias("fetched"), "type", "date_release", "popularity", "original_language",
        "poster_path", "date_fetched",
    )
    c = catalog_all(spark, folder).select("tconst", "titleType", "primaryTitle", "startYear", "averageRating", "numVotes")
    out = c.join(first, "tconst", "left").withColumn("fetched", F.coalesce(F.col("fetched"), F.lit(False)))
    return out.select(
        "tconst", "titleType", "primaryTitle", "startYear", "averageRating", "numVotes", "fetched", "type",
        "date_release", "popularity", "original_language", "poster_path", "date_fetched",
    )


ENRICHED_CATALOG_SQL = f"""
WITH first AS (SELECT * FROM tmdb_store QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY seq) = 1)
SELECT c.tconst, c.titleType, c.primaryTitle, c.startYear, c.averageRating, c.numVotes,
       f.seq IS NOT NULL AS fetched, f.type, f.date_release, f.popularity, f.original_language, f.poster_path,
       f.date_fetched
FROM ({CATALOG_ALL_SQL}) c LEFT JOIN first f ON c.tconst = f.tconst
"""


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The public columns of the enrichment store, in their order."""
    return relational.project(table(spark, folder, "tmdb_store"), STORE_COLUMNS)


PROJECT_COLUMNS_SQL = f"SELECT {', '.join(STORE_COLUMNS)} FROM tmdb_store"
