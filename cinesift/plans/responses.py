"""Normalizing raw lookup responses into typed metadata records.

Each response body is parsed once, by its syntax alone; bodies that are not complete JSON objects
keep their raw text in a corrupt-record field and are set aside as failures, never as records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.dates import as_date, refetch_cutoff
from cinesift.functions.names import plain_name
from cinesift.functions.responses import first_match, first_match_type, harmonized, is_parsed, is_success, parse_body
from cinesift.operators.duplicates import names_of_titles
from cinesift.schemas import PAYLOAD_COLUMNS

RECORD_COLUMNS = [
    "tconst", "received_at", "type", "tmdbid", "original_title", "date_release", "popularity",
    "original_language", "overview", "poster_path",
]
WIDE_COLUMNS = ["tconst", "type"] + PAYLOAD_COLUMNS


def parse_responses(responses: DataFrame) -> DataFrame:
    """Every response with its parsed document ``doc`` and a ``parsed`` flag: true for a 2xx status
    and a complete JSON object body."""
    return responses.withColumn("doc", parse_body("body")).withColumn(
        "parsed", is_success("status") & is_parsed("doc", "body")
    )


def _length(field: str):
    return F.when(F.col("parsed"), F.coalesce(F.array_size(F.col("doc")[field]), F.lit(0))).cast("int")


def save_parsed(responses: DataFrame, path: str) -> DataFrame:
    """Parse every response once, save the results and return them as saved.

    ``outcome`` is movie, tv, miss or failed and names the folder that holds the row, so failures lie apart from
    records and neither is read with the other. A failure keeps its raw ``body``; other rows have the lengths
    of their result lists and the fields of the chosen result. Extra columns of ``responses`` are kept.
    """
    p = parse_responses(responses).withColumn("type", F.when(F.col("parsed"), first_match_type("doc")))
    p = p.withColumn("match", F.when(F.col("parsed"), first_match("doc")))
    fields = harmonized("match", "type")
    out = p.select(
        *[c for c in responses.columns if c != "body"], "type",
        _length("movie_results").alias("n_movie"), _length("tv_results").alias("n_tv"),
        _length("person_results").alias("n_person"), *[fields[c].alias(c) for c in RECORD_COLUMNS[3:]],
        F.when(~F.col("parsed"), F.col("body")).alias("body"),
        F.when(~F.col("parsed"), F.lit("failed")).otherwise(F.coalesce("type", F.lit("miss"))).alias("outcome"),
    )
    out.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return responses.sparkSession.read.schema(out.schema).parquet(path)


def document_shape(parsed: DataFrame) -> DataFrame:
    """Per saved response: whether it parsed and the lengths of its movie, TV and person result lists."""
    return parsed.select(
        "tconst", "received_at", "status", (F.col("outcome") != "failed").alias("parsed"), "n_movie", "n_tv", "n_person"
    )


def records(parsed: DataFrame) -> DataFrame:
    """The typed record of each saved response that has one."""
    return parsed.where(F.col("outcome").isin("movie", "tv")).select(*RECORD_COLUMNS)


def failures(parsed: DataFrame) -> DataFrame:
    """Saved responses to ask for again, with their raw bodies."""
    return parsed.where(F.col("outcome") == "failed").select("tconst", "received_at", "status", "body")


def matched(responses: DataFrame) -> DataFrame:
    """Parsed responses with their chosen ``type`` (movie, tv or null for a miss) and ``match``."""
    p = parse_responses(responses).where(F.col("parsed"))
    return p.withColumn("type", first_match_type("doc")).withColumn("match", first_match("doc"))


def chosen_results(responses: DataFrame) -> DataFrame:
    """Parsed responses that chose a result, in the one harmonized shape."""
    m = matched(responses).where(F.col("type").isNotNull())
    fields = harmonized("match", "type")
    return m.select("tconst", "received_at", "type", *[c.alias(n) for n, c in fields.items()])


def first_matches(responses: DataFrame) -> DataFrame:
    """Per parsed response: the chosen type and the id of the chosen result; null on a miss."""
    m = matched(responses)
    return m.select("tconst", "received_at", "type", F.try_variant_get("match", "$.id", "bigint").alias("tmdbid"))


def normalize_responses(responses: DataFrame) -> DataFrame:
    """At most one typed record per response: its first movie result, else its first TV result."""
    return chosen_results(responses).select(*RECORD_COLUMNS)


def widened(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per parsed response, store-shaped columns: the chosen result, or an all-null payload for a
    miss (a tombstone, so the title is not fetched again). ``keep`` names extra input columns to
    carry along."""
    m = matched(responses)
    fields = harmonized("match", "type")
    return m.select("tconst", *keep, "type", *[fields[c].alias(c) for c in PAYLOAD_COLUMNS])


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest response of each title, with the number of attempts.

    A grouped ``max_by`` keeps one candidate per title and task before the shuffle, so a title with
    many retries never gathers in one place.
    """
    return responses.groupBy("tconst").agg(
        F.max_by(F.struct("status", "body", "received_at"), "received_at").alias("_last"),
        F.count(F.lit(1)).alias("attempts"),
    ).select("tconst", "_last.status", "_last.body", "_last.received_at", F.col("attempts").cast("bigint"))


def lookup_outcomes(responses: DataFrame, path: str) -> DataFrame:
    """Each title's latest response classified as movie, tv, miss or failed, and saved that way below ``path``."""
    return save_parsed(latest_responses(responses), path).select(
        "tconst", "outcome", "attempts", F.col("status").alias("last_status"), F.col("received_at").alias("last_received")
    )


def widen_latest(responses: DataFrame) -> DataFrame:
    """One store-shaped row per title whose latest response succeeded; tombstones for misses."""
    return widened(latest_responses(responses)).select(*WIDE_COLUMNS)


def stamp_fetch_date(records: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """New records stamped with the run date, with the default refetch cutoff beside it."""
    return records.withColumn("date_fetched", as_date(as_of)).withColumn("cutoff", refetch_cutoff(as_of))


def audit_matches(responses: DataFrame, basics: DataFrame, akas: DataFrame) -> DataFrame:
    """Each title's latest answer that has a match, compared with the catalog.

    ``type_agrees`` compares the kinds, where the catalog has a movie or series; ``title_agrees`` says whether a name of the
    match is one that the title is known by, without regard to case, outer blanks and Unicode form; ``year_gap`` is the
    year of release less the catalog's. Titles missing from ``basics`` stay, with nulls.
    """
    found = chosen_results(latest_responses(responses)).withColumn("matched_title", F.coalesce("title", "name"))
    of_matched = found.select("tconst", F.explode(F.array("matched_title", "original_title")).alias("name"))
    agreeing = (
        of_matched.where(F.col("name").isNotNull()).withColumn("name", plain_name("name"))
        .join(names_of_titles(basics, akas), ["tconst", "name"], "left_semi")
        .select("tconst").distinct().withColumn("title_agrees", F.lit(True))
    )
    kind = F.when(F.col("titleType") == "movie", "movie").when(F.col("titleType").isin("tvSeries", "tvMiniSeries"), "tv")
    listed = basics.select("tconst", kind.alias("kind"), "startYear")
    return found.join(listed, "tconst", "left").join(agreeing, "tconst", "left").select(
        "tconst", "type", "matched_title", (F.col("type") == F.col("kind")).alias("type_agrees"),
        F.coalesce("title_agrees", F.lit(False)).alias("title_agrees"), (F.year("date_release") - F.col("startYear")).alias("year_gap"),
    )
