"""When to ask again for titles whose lookup failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.responses import is_parsed, is_success, parse_body

FIRST_DELAY_HOURS = 24
LONGEST_DELAY_HOURS = 720


def plan_retries(attempts: DataFrame, first_hours: float = FIRST_DELAY_HOURS, longest_hours: float = LONGEST_DELAY_HOURS) -> DataFrame:
    """One row per title whose last lookup failed: its failures since the last success, and when it is due again.

    ``attempts`` has every raw answer (tconst, status, body, received_at), in any order; repeated rows are attempts of
    their own. An answer succeeds if it is a 2xx one with one JSON object, with or without a match. The delay starts at ``first_hours`` and
    doubles with every further failure up to ``longest_hours``; a success ends it. A success counts as later than a
    failure of the same time. Only the times of successes and counts of failures are grouped, so a title with many attempts is no burden.
    """
    succeeded = is_success() & is_parsed(parse_body())
    told = attempts.select("tconst", "received_at", succeeded.alias("succeeded"))
    successes = told.where("succeeded").groupBy("tconst").agg(F.max("received_at").alias("last_success"))
    since = told.where(~F.col("succeeded")).join(successes, "tconst", "left")
    since = since.where(F.col("last_success").isNull() | (F.col("received_at") > F.col("last_success")))
    failing = since.groupBy("tconst").agg(F.count("*").alias("failures"), F.max("received_at").alias("last_failed"))
    # 2^40 times any first delay is beyond every limit, so the power cannot overflow.
    hours = F.least(F.lit(float(first_hours)) * F.pow(F.lit(2.0), F.least(F.col("failures") - 1, F.lit(40))), F.lit(float(longest_hours)))
    return failing.withColumn("next_attempt", F.col("last_failed") + F.make_dt_interval(secs=(hours * 3600).cast("decimal(18,6)")))


def due(retries: DataFrame, now: str) -> DataFrame:
    """The titles of a retry plan to ask for at ``now``, the longest overdue first."""
    return retries.where(F.col("next_attempt") <= F.lit(now).cast("timestamp")).orderBy("next_attempt", "tconst")
