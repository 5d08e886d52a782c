"""Physical plans: filters reach the scans, only needed columns are read, limits avoid full sorts,
and Python runs only where the work needs it."""

from __future__ import annotations

from cinesift.jobs import catalog, enrichment, ratings, responses, store


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_filters_reach_both_scans(spark, small_folder):
    text = plan_text(catalog.catalog_all(spark, small_folder))
    assert "In(titleType, [movie,tvMiniSeries,tvSeries])" in text
    assert "GreaterThanOrEqual(numVotes,50)" in text


def test_frontier_reads_only_needed_columns(spark, small_folder):
    text = plan_text(enrichment.limit_frontier(spark, small_folder))
    assert "ReadSchema: struct<tconst:string,titleType:string>" in text
    assert "ReadSchema: struct<tconst:string,numVotes:bigint>" in text
    assert "TakeOrderedAndProject" in text


def test_keep_first_trims_before_the_shuffle(spark, small_folder):
    text = plan_text(store.dedup_keep_first(spark, small_folder))
    assert "WindowGroupLimit" in text


def test_no_python_outside_lookups(spark, small_folder):
    for df in (
        catalog.top_titles_with_directors(spark, small_folder),
        ratings.degree_counts(spark, small_folder),
        responses.normalize_responses(spark, small_folder),
        responses.lookup_outcomes(spark, small_folder),
        enrichment.plan_frontier(spark, small_folder),
    ):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_degree_counts_use_partial_aggregation(spark, small_folder):
    text = plan_text(ratings.degree_counts(spark, small_folder))
    assert "partial_count" in text


def test_top_titles_do_not_shuffle_crew_or_people(spark, small_folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(catalog.top_titles_with_directors(spark, small_folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in text and "hashpartitioning(tconst" not in text


def test_titles_without_director_spread_over_tasks(spark, small_folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(catalog.join_crew_names(spark, small_folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(_dkey" in text
    assert "isnotnull(directors" in text
