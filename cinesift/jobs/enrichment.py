"""Jobs that plan and run enrichment: frontiers, batches, coverage, lookups and store runs.

Lookups are answered by a recorded service built from the response table: each title's latest
response, or a transport failure when it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.config import path_exists, scratch_path
from cinesift.jobs.common import CATALOG_ALL_SQL, catalog_all, table
from cinesift.jobs.responses import LATEST_SQL, fields_sql
from cinesift.operators import relational
from cinesift.operators.lookup import DEFAULT_FIND_BASE, RecordedService, distributed_lookup as lookup_all, request_urls
from cinesift.operators.store import retained_store
from cinesift.plans import enrich, frontier, refresh
from cinesift.tables import table_path


def _store(spark, folder):
    return table(spark, folder, "tmdb_store")


def _candidates(spark, folder):
    return table(spark, folder, "fetch_candidates")


def _service(spark, folder):
    return RecordedService(table(spark, folder, "tmdb_responses"))


RETAINED_SQL = """
SELECT * FROM tmdb_store
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY seq) = 1
"""
RETAINED_FRESH_SQL = f"SELECT * FROM ({RETAINED_SQL}) s WHERE date_fetched > current_date - 365999"

VOTES_FRONTIER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY numVotes DESC NULLS LAST, tconst) AS BIGINT) AS position, tconst, numVotes
FROM ({CATALOG_ALL_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({RETAINED_FRESH_SQL}) s WHERE s.tconst IS NOT DISTINCT FROM c.tconst)
ORDER BY position LIMIT 200
"""

RECS_PENDING_SQL = f"""
WITH cand AS (SELECT * FROM fetch_candidates QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY seq) = 1)
SELECT CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS position, tconst, rating, seq
FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM ({RETAINED_FRESH_SQL}) s WHERE s.tconst IS NOT DISTINCT FROM c.tconst)
"""
RECS_FRONTIER_SQL = f"{RECS_PENDING_SQL} ORDER BY position LIMIT 999999"


def anti_join_pending(spark: SparkSession, folder: str) -> DataFrame:
    return frontier.pending_titles(catalog_all(spark, folder), _store(spark, folder))


ANTI_JOIN_PENDING_SQL = f"""
SELECT tconst, numVotes FROM ({CATALOG_ALL_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM tmdb_store s WHERE s.tconst IS NOT DISTINCT FROM c.tconst)
"""


def limit_frontier(spark: SparkSession, folder: str) -> DataFrame:
    return frontier.limit_frontier(catalog_all(spark, folder), _store(spark, folder))


LIMIT_FRONTIER_SQL = VOTES_FRONTIER_SQL


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    work = frontier.limit_frontier(catalog_all(spark, folder), _store(spark, folder))
    return relational.assign_batches(work, frontier.DEFAULT_BATCH_SIZE).select("position", "tconst", "batch")


ASSIGN_BATCHES_SQL = f"""
SELECT position, tconst, CAST((position - 1) // 100 + 1 AS INTEGER) AS batch FROM ({VOTES_FRONTIER_SQL}) f
"""


def batch_math(spark: SparkSession, folder: str) -> DataFrame:
    work = frontier.limit_frontier(catalog_all(spark, folder), _store(spark, folder))
    return frontier.batch_bounds(work, frontier.DEFAULT_BATCH_SIZE)


BATCH_MATH_SQL = f"""
SELECT CAST((position - 1) // 100 + 1 AS INTEGER) AS batch, min(position) AS first_position,
       max(position) AS last_position, count(*) AS size
FROM ({VOTES_FRONTIER_SQL}) f GROUP BY 1
"""


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    f = frontier.plan(
        catalog_all(spark, folder).select("tconst", "numVotes"), _store(spark, folder), frontier.votes_order(),
        frontier.REFRESH_LIMIT, unique_titles=True,
    )
    return frontier.coverage(f, frontier.DEFAULT_BATCH_SIZE)


COVERAGE_REPORT_SQL = f"""
WITH c AS (SELECT count(*) AS n_candidates FROM ({CATALOG_ALL_SQL}) x),
     f AS (SELECT count(*) AS n_fetched FROM ({RETAINED_FRESH_SQL}) y),
     p AS (SELECT count(*) AS n_pending FROM ({VOTES_FRONTIER_SQL}) z)
SELECT n_candidates, n_fetched,
       CAST(CASE WHEN n_candidates > 0 THEN round_even(100.0 * n_fetched / n_candidates, 0) END AS BIGINT) AS pct_fetched,
       n_pending, CAST(ceil(n_pending / 100.0) AS BIGINT) AS n_batches
FROM c, f, p
"""


def plan_frontier(spark: SparkSession, folder: str) -> DataFrame:
    return frontier.plan_frontier(_candidates(spark, folder), _store(spark, folder))


PLAN_FRONTIER_SQL = RECS_FRONTIER_SQL


def frontier_max_priority(spark: SparkSession, folder: str) -> DataFrame:
    pending = frontier.plan_frontier(_candidates(spark, folder), _store(spark, folder))
    return frontier.max_pending(pending, "rating")


FRONTIER_MAX_PRIORITY_SQL = f"""
SELECT CASE WHEN count(rating) = count(*) AND count(*) > 0 THEN max(rating) END AS max_rating
FROM ({RECS_FRONTIER_SQL}) f
"""


def priority_by_votes(spark: SparkSession, folder: str) -> DataFrame:
    return frontier.priority_by_votes(catalog_all(spark, folder))


PRIORITY_BY_VOTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY numVotes DESC NULLS LAST, tconst) AS BIGINT) AS position, tconst, numVotes
FROM ({CATALOG_ALL_SQL}) c
"""


def _saved_list(spark, folder):
    """The recommender's candidate list, or None if none was saved."""
    return _candidates(spark, folder) if path_exists(spark, table_path(folder, "fetch_candidates")) else None


def priority_by_recs(spark: SparkSession, folder: str) -> DataFrame:
    """The recommender's candidates in stored order; without a saved list, catalog titles by votes."""
    return frontier.priority_by_recs(_saved_list(spark, folder), catalog_all(spark, folder))


PRIORITY_BY_RECS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS position, tconst, rating, seq FROM fetch_candidates
"""


def build_request_url(spark: SparkSession, folder: str) -> DataFrame:
    return request_urls(_candidates(spark, folder), DEFAULT_FIND_BASE)


BUILD_REQUEST_URL_SQL = f"""
SELECT seq, tconst, '{DEFAULT_FIND_BASE}' || tconst || '?external_source=imdb_id' AS url FROM fetch_candidates
"""


def distributed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    pending = frontier.plan_frontier(_candidates(spark, folder), _store(spark, folder))
    return lookup_all(pending.select("tconst"), _service(spark, folder), scratch_path(spark, "raw_answers"))


DISTRIBUTED_LOOKUP_SQL = f"""
SELECT f.tconst, l.status, l.body FROM ({RECS_FRONTIER_SQL}) f LEFT JOIN ({LATEST_SQL}) l ON f.tconst = l.tconst
"""


def _enriched_sql(frontier_sql: str) -> str:
    """Retained rows plus one row per pending title whose latest answer parsed."""
    answers = f"(SELECT l.* FROM ({frontier_sql}) f JOIN ({LATEST_SQL}) l ON f.tconst = l.tconst)"
    return f"""
SELECT tconst, type, date_release, popularity, original_language, overview, poster_path, date_fetched
FROM ({RETAINED_FRESH_SQL}) s
UNION ALL
SELECT tconst, type, date_release, popularity, original_language, overview, poster_path, current_date AS date_fetched
FROM ({fields_sql(answers)}) a
"""


def enrich_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The recommender's candidates enriched into a new store generation, in batches of 100."""
    return enrich.enrich_incremental(
        spark, _candidates(spark, folder), scratch_path(spark, "store"), _service(spark, folder),
        initial_store=_store(spark, folder),
    )


ENRICH_INCREMENTAL_SQL = _enriched_sql(RECS_FRONTIER_SQL)


def resume_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """An enrichment run stopped inside its third batch, then started again and run to the end."""
    root = scratch_path(spark, "store")
    args = (spark, _candidates(spark, folder), root, _service(spark, folder))
    try:
        enrich.enrich_incremental(*args, initial_store=_store(spark, folder), stop_after_batches=2)
    except enrich.RunInterrupted:
        pass
    return enrich.enrich_incremental(*args, initial_store=_store(spark, folder))


RESUME_ENRICHMENT_SQL = ENRICH_INCREMENTAL_SQL


def _refresh(spark, folder, recommendations=None):
    paths = refresh.RefreshPaths(
        catalog=scratch_path(spark, "catalog_all"), dense=scratch_path(spark, "dense"), store=scratch_path(spark, "store")
    )
    return refresh.refresh_all(
        spark, table(spark, folder, "title_basics"), table(spark, folder, "title_ratings"),
        table(spark, folder, "ml_ratings"), table(spark, folder, "ml_links"), paths, _service(spark, folder),
        initial_store=_store(spark, folder), recommendations=recommendations,
    )


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog cut, dense rating set, then the 200 most-voted pending titles enriched."""
    return _refresh(spark, folder)


REFRESH_ALL_SQL = _enriched_sql(VOTES_FRONTIER_SQL)


def refresh_from_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """As `refresh_all`, with the first 200 pending titles of the recommender's saved list, if there is one."""
    return _refresh(spark, folder, _saved_list(spark, folder))


REFRESH_FROM_RECOMMENDATIONS_SQL = _enriched_sql(f"{RECS_PENDING_SQL} ORDER BY position LIMIT 200")


def rank_pending_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each pending title's place under every fetch order of the catalog and of the recommender's list."""
    return frontier.rank_pending(catalog_all(spark, folder), _candidates(spark, folder), retained_store(_store(spark, folder)))


RANK_PENDING_TITLES_SQL = f"""
WITH votes AS (
  SELECT tconst, row_number() OVER (ORDER BY numVotes DESC, tconst) AS by_votes,
         row_number() OVER (ORDER BY numVotes, tconst) AS by_votes_reversed
  FROM ({CATALOG_ALL_SQL}) c WHERE tconst NOT IN (SELECT tconst FROM ({RETAINED_FRESH_SQL}) s)
), listed AS (
  SELECT * FROM fetch_candidates WHERE tconst NOT IN (SELECT tconst FROM ({RETAINED_FRESH_SQL}) s)
), recs AS (
  SELECT tconst, row_number() OVER (ORDER BY min(seq)) AS by_recs FROM listed GROUP BY tconst
), reversed AS (
  SELECT tconst, row_number() OVER (ORDER BY rating NULLS LAST, seq) AS by_recs_reversed
  FROM (SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY rating NULLS LAST, seq) = 1)
)
SELECT tconst, by_votes, by_votes_reversed, by_recs, by_recs_reversed
FROM votes FULL JOIN (recs JOIN reversed USING (tconst)) USING (tconst)
"""
