"""Checks across the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.jobs.common import table

# Table, column, and the table and column it refers to.
REFERENCES = (
    ("title_ratings", "tconst", "title_basics", "tconst"),
    ("title_akas", "titleId", "title_basics", "tconst"),
    ("title_crew", "tconst", "title_basics", "tconst"),
    ("title_episode", "tconst", "title_basics", "tconst"),
    ("title_episode", "parentTconst", "title_basics", "tconst"),
    ("title_principals", "tconst", "title_basics", "tconst"),
    ("tmdb_store", "tconst", "title_basics", "tconst"),
    ("fetch_candidates", "tconst", "title_basics", "tconst"),
    ("ml_links", "imdbId", "title_basics", "tconst"),
    ("title_principals", "nconst", "name_basics", "nconst"),
    ("ml_ratings", "movieId", "ml_links", "movieId"),
    ("ml_tags", "movieId", "ml_links", "movieId"),
)


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """For every link between tables, the rows and distinct values that point to nothing.

    Rows are counted per value before the join, so a value that many rows share moves once.
    """
    reports = []
    for name, column, other, key in REFERENCES:
        value = F.concat(F.lit("tt"), F.col(column)) if column == "imdbId" else F.col(column)
        used = table(spark, folder, name).groupBy(value.alias("value")).agg(F.count("*").alias("n"))
        known = table(spark, folder, other).select(F.col(key).alias("value")).distinct().withColumn("known", F.lit(True))
        missing = F.col("known").isNull()
        reports.append(
            used.join(known, "value", "left").agg(
                F.lit(f"{name}.{column}").alias("reference"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("missing_rows"),
                F.count_if(missing).alias("missing_keys"),
            )
        )
    return reduce(DataFrame.union, reports)


def _reference_sql(name: str, column: str, other: str, key: str) -> str:
    value = f"'tt' || {column}" if column == "imdbId" else column
    missing = f"{value} NOT IN (SELECT {key} FROM {other})"
    return (
        f"SELECT '{name}.{column}' AS reference, count(*) AS n_rows, count(*) FILTER (WHERE {missing}) AS missing_rows,"
        f" count(DISTINCT {value}) FILTER (WHERE {missing}) AS missing_keys FROM {name}"
    )


CHECK_REFERENCES_SQL = " UNION ALL ".join(_reference_sql(*r) for r in REFERENCES)
