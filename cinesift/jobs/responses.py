"""Jobs over the raw lookup responses: parsing, choosing a match, normalizing, latest answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.config import scratch_path
from cinesift.jobs.common import table
from cinesift.plans import responses, retries


def _responses(spark, folder):
    return table(spark, folder, "tmdb_responses")


def _parsed(spark, folder):
    return responses.save_parsed(_responses(spark, folder), scratch_path(spark, "parsed_responses"))


# Reference SQL building blocks. A response counts when its status is 2xx and its body is a JSON
# object; the chosen result is the first movie result, else the first TV result.
PARSED_SQL = """
SELECT *, coalesce(status BETWEEN 200 AND 299, false)
          AND CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
          AS parsed
FROM {source}
"""

MATCHED_SQL = """
SELECT tconst, received_at, status,
       CASE WHEN coalesce(json_array_length(body, '$.movie_results'), 0) > 0 THEN 'movie'
            WHEN coalesce(json_array_length(body, '$.tv_results'), 0) > 0 THEN 'tv' END AS type,
       CASE WHEN coalesce(json_array_length(body, '$.movie_results'), 0) > 0 THEN json_extract(body, '$.movie_results[0]')
            ELSE json_extract(body, '$.tv_results[0]') END AS r
FROM ({parsed}) p WHERE parsed
"""

LEADING_DATE = r"'^(\d{1,4})-(\d{1,2})-(\d{1,2})'"


def date_sql(text: str) -> str:
    """SQL for the lenient release-date rule applied to the text expression ``text``."""
    parts = [f"regexp_extract({text}, {LEADING_DATE}, {i})" for i in (1, 2, 3)]
    canonical = f"lpad({parts[0]}, 4, '0') || '-' || lpad({parts[1]}, 2, '0') || '-' || lpad({parts[2]}, 2, '0')"
    return f"CASE WHEN regexp_matches({text}, {LEADING_DATE}) THEN TRY_CAST({canonical} AS DATE) END"


DATE_TEXT = (
    "CASE WHEN type = 'tv' THEN json_extract_string(r, '$.first_air_date') "
    "ELSE json_extract_string(r, '$.release_date') END"
)

FIELDS_SQL = f"""
SELECT *,
       TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS tmdbid,
       CASE WHEN type = 'movie' THEN json_extract_string(r, '$.title') END AS title,
       CASE WHEN type = 'tv' THEN json_extract_string(r, '$.name') END AS name,
       CASE WHEN type = 'tv' THEN json_extract_string(r, '$.original_name')
            ELSE json_extract_string(r, '$.original_title') END AS original_title,
       {DATE_TEXT} AS date_text,
       {date_sql(DATE_TEXT)} AS date_release,
       TRY_CAST(json_extract_string(r, '$.popularity') AS DOUBLE) AS popularity,
       json_extract_string(r, '$.original_language') AS original_language,
       json_extract_string(r, '$.overview') AS overview,
       json_extract_string(r, '$.poster_path') AS poster_path
FROM (__MATCHED__) m
"""


def fields_sql(source: str = "tmdb_responses") -> str:
    """Harmonized fields of every parsed response of ``source`` (misses have a null type)."""
    parsed = PARSED_SQL.format(source=source)
    return FIELDS_SQL.replace("__MATCHED__", MATCHED_SQL.format(parsed=parsed))


LATEST_SQL = """
SELECT tconst, status, body, received_at, count(*) OVER (PARTITION BY tconst) AS attempts
FROM tmdb_responses QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY received_at DESC) = 1
"""


def parse_response_json(spark: SparkSession, folder: str) -> DataFrame:
    """What each response holds; the raw text of those that do not parse is saved with the results."""
    return responses.document_shape(_parsed(spark, folder))


PARSE_RESPONSE_JSON_SQL = f"""
SELECT tconst, received_at, status, parsed,
       CASE WHEN parsed THEN CAST(coalesce(json_array_length(body, '$.movie_results'), 0) AS INTEGER) END AS n_movie,
       CASE WHEN parsed THEN CAST(coalesce(json_array_length(body, '$.tv_results'), 0) AS INTEGER) END AS n_tv,
       CASE WHEN parsed THEN CAST(coalesce(json_array_length(body, '$.person_results'), 0) AS INTEGER) END AS n_person
FROM ({PARSED_SQL.format(source="tmdb_responses")}) p
"""


def pick_first_match(spark: SparkSession, folder: str) -> DataFrame:
    return responses.first_matches(_responses(spark, folder))


PICK_FIRST_MATCH_SQL = f"SELECT tconst, received_at, type, tmdbid FROM ({fields_sql()}) f"


def harmonize_fields(spark: SparkSession, folder: str) -> DataFrame:
    out = responses.chosen_results(_responses(spark, folder))
    return out.select("tconst", "received_at", "type", "tmdbid", "title", "name", "original_title", "date_text")


HARMONIZE_FIELDS_SQL = f"""
SELECT tconst, received_at, type, tmdbid, title, name, original_title, date_text
FROM ({fields_sql()}) f WHERE type IS NOT NULL
"""


def parse_release_date(spark: SparkSession, folder: str) -> DataFrame:
    out = responses.chosen_results(_responses(spark, folder))
    return out.select("tconst", "received_at", "date_text", "date_release")


PARSE_RELEASE_DATE_SQL = f"""
SELECT tconst, received_at, date_text, date_release FROM ({fields_sql()}) f WHERE type IS NOT NULL
"""


def normalize_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The typed records; failures are saved beside them."""
    return responses.records(_parsed(spark, folder))


NORMALIZE_RESPONSES_SQL = f"""
SELECT tconst, received_at, type, tmdbid, original_title, date_release, popularity, original_language,
       overview, poster_path
FROM ({fields_sql()}) f WHERE type IS NOT NULL
"""


def latest_response_per_title(spark: SparkSession, folder: str) -> DataFrame:
    return responses.latest_responses(_responses(spark, folder))


LATEST_RESPONSE_PER_TITLE_SQL = LATEST_SQL


def lookup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return responses.lookup_outcomes(_responses(spark, folder), scratch_path(spark, "lookup_outcomes"))


LOOKUP_OUTCOMES_SQL = f"""
SELECT tconst,
       CASE WHEN NOT parsed THEN 'failed'
            WHEN coalesce(json_array_length(body, '$.movie_results'), 0) > 0 THEN 'movie'
            WHEN coalesce(json_array_length(body, '$.tv_results'), 0) > 0 THEN 'tv'
            ELSE 'miss' END AS outcome,
       attempts, status AS last_status, received_at AS last_received
FROM ({PARSED_SQL.format(source=f"({LATEST_SQL})")}) p
"""


def widen_struct(spark: SparkSession, folder: str) -> DataFrame:
    return responses.widen_latest(_responses(spark, folder))


WIDE_SQL = f"""
SELECT tconst, type, date_release, popularity, original_language, overview, poster_path
FROM ({fields_sql(f"({LATEST_SQL})")}) f
"""
WIDEN_STRUCT_SQL = WIDE_SQL


def stamp_fetch_date(spark: SparkSession, folder: str) -> DataFrame:
    stamped = responses.stamp_fetch_date(responses.widen_latest(_responses(spark, folder)))
    return stamped.select("tconst", "type", "date_fetched", "cutoff")


STAMP_FETCH_DATE_SQL = f"""
SELECT tconst, type, current_date AS date_fetched, CAST(current_date - 365999 AS DATE) AS cutoff FROM ({WIDE_SQL}) w
"""


def plan_retries(spark: SparkSession, folder: str) -> DataFrame:
    """When to ask again for each title whose last lookup failed."""
    return retries.plan_retries(_responses(spark, folder))


PLAN_RETRIES_SQL = f"""
WITH a AS (SELECT tconst, received_at, parsed FROM ({PARSED_SQL.format(source="tmdb_responses")}) p),
s AS (SELECT tconst, max(received_at) AS last_success FROM a WHERE parsed GROUP BY tconst)
SELECT a.tconst, count(*) AS failures, max(received_at) AS last_failed,
       max(received_at) + to_hours(CAST(least(24 * pow(2, least(count(*) - 1, 10)), 720) AS INTEGER)) AS next_attempt
FROM a LEFT JOIN s ON a.tconst = s.tconst
WHERE NOT parsed AND (last_success IS NULL OR received_at > last_success) GROUP BY a.tconst
"""


def audit_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each match that the lookup found is the work that was asked for."""
    return responses.audit_matches(_responses(spark, folder), table(spark, folder, "title_basics"), table(spark, folder, "title_akas"))


AUDIT_MATCHES_SQL = f"""
WITH m AS (SELECT *, coalesce(title, name) AS matched_title FROM ({fields_sql(f"({LATEST_SQL})")}) f WHERE type IS NOT NULL),
names AS (
  SELECT tconst, primaryTitle AS name FROM title_basics UNION ALL SELECT tconst, originalTitle FROM title_basics
  UNION ALL SELECT titleId, title FROM title_akas),
plain AS (SELECT DISTINCT tconst, trim(nfc_normalize(lower(name)), ' ') AS name FROM names)
SELECT m.tconst, type, matched_title,
       type = CASE WHEN titleType = 'movie' THEN 'movie' WHEN titleType IN ('tvSeries', 'tvMiniSeries') THEN 'tv' END AS type_agrees,
       EXISTS (FROM plain p WHERE p.tconst = m.tconst AND p.name IN (
         trim(nfc_normalize(lower(matched_title)), ' '), trim(nfc_normalize(lower(m.original_title)), ' '))) AS title_agrees,
       CAST(year(date_release) - startYear AS INTEGER) AS year_gap
FROM m LEFT JOIN title_basics b ON b.tconst = m.tconst
"""
