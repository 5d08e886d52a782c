"""Upkeep of the enrichment store: keep-first deduplication, evictions, type repairs and profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.columns import recode_title_type
from cinesift.functions.dates import cutoff_column
from cinesift.operators.relational import keep_first
from cinesift.schemas import PAYLOAD_COLUMNS, STORE_COLUMNS

STORE_WITH_SEQ = ["seq"] + STORE_COLUMNS


def first_per_title(store: DataFrame) -> DataFrame:
    """The row with the lowest ``seq`` of each title; later rows are dropped even when fresher."""
    return keep_first(store, "tconst", [F.asc("seq")])


def evict_incomplete(store: DataFrame) -> DataFrame:
    """Drop rows without a release date so those titles are fetched again."""
    return store.where(F.col("date_release").isNotNull())


def evict_stale(store: DataFrame, cutoff: dt.date | str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """Keep rows fetched strictly after ``cutoff`` (default: far before the run date); rows without a
    fetch date are dropped."""
    return store.where(F.col("date_fetched") > cutoff_column(cutoff, as_of))


def evict_all_null(store: DataFrame) -> DataFrame:
    """Drop rows whose whole payload is null; type and fetch date play no part."""
    return store.dropna(how="all", subset=PAYLOAD_COLUMNS)


def retained_store(
    store: DataFrame,
    cutoff: dt.date | str | None = None,
    as_of: dt.date | str | None = None,
    redo_incomplete: bool = False,
) -> DataFrame:
    """The store rows a run keeps: first row per title, then (optionally) rows with a release date,
    then rows fetched after the cutoff. Deduplication comes first, so a stale first row hides a
    fresher repeat."""
    kept = first_per_title(store)
    if redo_incomplete:
        kept = evict_incomplete(kept)
    return evict_stale(kept, cutoff, as_of)


def backfill_type(store: DataFrame, default: str = "movie") -> DataFrame:
    """A missing type becomes ``default``; nothing else changes."""
    return store.withColumn("type", F.coalesce(F.col("type"), F.lit(default)))


def repair_type_from_catalog(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace each row's type by the catalog's title type recoded to movie or tv; titles missing
    from the catalog get null. The catalog key is unique, so no row repeats."""
    kinds = catalog.select("tconst", recode_title_type("titleType").alias("_kind"))
    cols = [F.col("_kind").alias("type") if c == "type" else F.col(c) for c in store.columns]
    return store.join(kinds, "tconst", "left").select(*cols)


def release_range(store: DataFrame) -> DataFrame:
    """Earliest and latest non-null release date."""
    return store.agg(F.min("date_release").alias("first_release"), F.max("date_release").alias("last_release"))


def store_profile(store: DataFrame) -> DataFrame:
    """Rows and release-date range per type (null its own group), plus one total row.

    Both come from one aggregation with grouping sets: the empty grouping set is the total.
    """
    agg = store.rollup("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date_release").alias("first_release"),
        F.max("date_release").alias("last_release"),
        F.grouping("type").alias("_total"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.lit("type")).alias("scope"),
        "type", F.col("n").cast("bigint"), "first_release", "last_release",
    )
